"""Feed posts: referenced ids, originals, topic rules, event times and the latest delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinion_pulse.functions.rules import rule_ids

FEED_COLUMNS = ("post_id", "author_id", "lang", "text", "created_at", "received_at")


def with_reference(feed: DataFrame) -> DataFrame:
    """Add ``referenced_id`` and ``referenced_kind`` of the first referenced post."""
    first = F.get(F.col("referenced"), 0)
    return feed.withColumn("referenced_id", first.getField("ref_id")).withColumn(
        "referenced_kind", first.getField("kind")
    )


def is_original(referenced: Column | None = None) -> Column:
    ref = F.col("referenced") if referenced is None else referenced
    return ref.isNull() | (F.size(ref) == 0)


def keep_originals(feed: DataFrame) -> DataFrame:
    """Posts with text (empty counts) that refer to no other post."""
    return feed.where(F.col("text").isNotNull() & is_original())


def event_time(created: Column | None = None, received: Column | None = None) -> Column:
    """Creation time when the feed sent one, otherwise the landing time."""
    return F.coalesce(
        F.col("created_at") if created is None else created, F.col("received_at") if received is None else received
    )


def post_day(feed: DataFrame) -> Column:
    """UTC date of the post's event time."""
    return F.to_date(event_time())


def match_rules(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Posts matching at least one rule, with ``rule_ids`` listing the matches.

    The matches are computed once per post inside a generator that emits the
    post only when it matched; a filter on the new column would be rewritten
    to run every pattern twice and below any repartitioning.
    """
    ids = rule_ids(rules, F.col("text"), F.col("lang"))
    row = F.struct(*[F.col(c) for c in feed.columns], ids.alias("rule_ids"))
    return feed.select(F.inline(F.filter(F.array(row), lambda r: F.size(r["rule_ids"]) > 0)))


def latest_delivery(feed: DataFrame, count_as: str | None = None) -> DataFrame:
    """One row per post: the delivery with the latest ``received_at``.

    Redeliveries with the same ``received_at`` are copies, so ties do not
    matter. Optionally counts the post's deliveries.
    """
    cols = [c for c in feed.columns if c != "post_id"]
    aggs = [F.max_by(F.struct(*cols), "received_at").alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = feed.groupBy("post_id").agg(*aggs).select("post_id", "_latest.*", *([count_as] if count_as else []))
    return out


def merge_latest(summaries: DataFrame) -> DataFrame:
    """Combine the per-post summaries of several batches: latest delivery wins, delivery counts add up.

    The combination is associative and commutative, so batches can be merged
    in any order with the same result.
    """
    cols = [c for c in summaries.columns if c not in ("post_id", "deliveries")]
    return (
        summaries.groupBy("post_id")
        .agg(F.max_by(F.struct(*cols), "received_at").alias("_latest"), F.sum("deliveries").alias("deliveries"))
        .select("post_id", "_latest.*", F.col("deliveries").cast("bigint").alias("deliveries"))
    )
