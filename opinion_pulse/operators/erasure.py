"""Which posts must go when posts or accounts were deleted: these and all reposts of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinion_pulse.operators.posts import post_day
from opinion_pulse.session import cut_lineage


def reposts_of(links: DataFrame, gone: DataFrame) -> DataFrame:
    """``post_id`` of all posts that repost one of ``gone``, over any number of reposts.

    links: ``post_id`` and the ``ref_id`` it reposts. In each round links get twice
    as long, so a chain of a thousand reposts takes ten rounds. A round that finds
    nothing ends the search: if a post further away were left, one on its chain
    would have been in reach.
    """
    known = gone.select("post_id")
    links = cut_lineage(links.join(known, "post_id", "left_anti").distinct())
    found = None
    while True:
        reached = links.join(known.select(F.col("post_id").alias("ref_id")), "ref_id", "left_semi").select("post_id").distinct()
        reached = cut_lineage(reached)
        found = reached if found is None else found.unionByName(reached)
        if reached.isEmpty():
            return found
        known = known.unionByName(reached)
        # Posts just found still show the way to those that repost them.
        further = links.select(F.col("post_id").alias("ref_id"), F.col("ref_id").alias("next"))
        links = cut_lineage(links.join(reached, "post_id", "left_anti").join(further, "ref_id").select("post_id", F.col("next").alias("ref_id")).distinct())


def erased_posts(posts: DataFrame, deleted_posts: DataFrame, deleted_accounts: DataFrame) -> DataFrame:
    """The posts to erase: ``post_id``, ``cause`` (``post``, ``account`` or ``repost``, the first that applies) and ``day``.

    posts: one row for each post, with its ``referenced`` list. A deleted post need
    not be among them for its reposts to go. Quotes and replies stay.
    """
    deleted, accounts = deleted_posts.select("post_id").distinct(), deleted_accounts.select("author_id").distinct()
    of_accounts = posts.join(accounts, "author_id", "left_semi").select("post_id")
    gone = cut_lineage(
        deleted.withColumn("cause", F.lit(0)).unionByName(of_accounts.withColumn("cause", F.lit(1))).groupBy("post_id").agg(F.min("cause").alias("cause"))
    )
    reposted = F.filter("referenced", lambda r: r["kind"] == "retweeted")
    links = posts.select("post_id", F.explode(F.transform(reposted, lambda r: r["ref_id"])).alias("ref_id")).where("ref_id IS NOT NULL")
    causes = gone.unionByName(reposts_of(links, gone).withColumn("cause", F.lit(2)))
    names = F.array(F.lit("post"), F.lit("account"), F.lit("repost"))
    return posts.select("post_id", post_day(posts).alias("day")).join(causes, "post_id").select("post_id", F.get(names, F.col("cause")).alias("cause"), "day")
