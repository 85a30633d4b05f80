"""Post archives: cleaned scored posts from the line stream, and landed feed posts by id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinion_pulse.config import POST_ARCHIVE_TRIGGER
from opinion_pulse.operators import posts as P
from opinion_pulse.operators import records
from opinion_pulse.operators.erasure import erased_posts
from opinion_pulse.schemas import SCORED_POSTS
from opinion_pulse.session import cut_lineage
from opinion_pulse.sources.files import exists
from opinion_pulse.streaming.runner import start_to_table

# Columns of the archive of landed feed posts, one row per post id.
POST_ARCHIVE_COLUMNS = (*P.FEED_COLUMNS, "referenced_id", "deliveries")


def archive_clean_posts_stream(lines: DataFrame) -> DataFrame:
    """Cleaned lines with their UTC ``day``; no watermark, so every kept line is archived."""
    return records.clean_lines(lines).withColumn("day", F.to_date("event_time"))


def start_post_archive(
    lines: DataFrame, path: str, checkpoint: str, trigger: str | None = POST_ARCHIVE_TRIGGER
) -> StreamingQuery:
    """Append cleaned posts to an archive table partitioned by day."""
    return start_to_table(
        archive_clean_posts_stream(lines), path, checkpoint, trigger, query_name=None, partition_by=["day"]
    )


def read_clean_post_archive(spark: SparkSession, path: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Archived posts; with ``start`` and ``end`` in epoch seconds, only the UTC days that the range touches are read."""
    posts = spark.read.schema(SCORED_POSTS).parquet(path)
    if start is not None and end is not None:
        first, last = (dt.datetime.fromtimestamp(s, dt.UTC).date() for s in (start, end))
        posts = posts.where(F.col("day").between(F.lit(first), F.lit(last)))
    return posts.select(*[f.name for f in SCORED_POSTS.fields])


def merge_post_batch(batch: DataFrame, archive: str, batch_id: int | str) -> None:
    """Add a batch of feed deliveries to the post archive: one row for each of its posts.

    A row holds the batch's latest delivery of the post and how many there were.
    Writing a batch again replaces its own rows, so repeats and batches that were cut
    off do no harm, and batches may come in any order.
    """
    posts = P.with_reference(batch).select(*P.FEED_COLUMNS, "referenced_id", "referenced")
    P.latest_delivery(posts, "deliveries").write.mode("overwrite").parquet(f"{archive}/batch={batch_id}")


def _without_erased(posts: DataFrame, erased: str | None) -> DataFrame:
    """``posts`` without those that the table ``erased`` names."""
    spark = posts.sparkSession
    if erased is None or not exists(spark, erased):
        return posts
    return posts.join(spark.read.parquet(erased).select("post_id"), "post_id", "left_anti")


def start_feed_archive(
    feed: DataFrame, archive: str, checkpoint: str, trigger: str | None = POST_ARCHIVE_TRIGGER, erased: str | None = None
) -> StreamingQuery:
    """Keep merging landed posts into the archive; without a trigger, those landed so far.

    Posts that the table ``erased`` names are left out, so redeliveries do not bring them back.
    """
    writer = feed.writeStream.foreachBatch(lambda batch, number: merge_post_batch(_without_erased(batch, erased), archive, number))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def read_post_archive(spark: SparkSession, archive: str, columns: tuple[str, ...] = POST_ARCHIVE_COLUMNS) -> DataFrame:
    """The post archive, one row per post id: its latest delivery, and the number of all."""
    return P.merge_latest(spark.read.parquet(archive).select(*columns)).select(*columns)


def erase_posts(spark: SparkSession, archive: str, kept: str, erased: str, deleted_posts: DataFrame, deleted_accounts: DataFrame) -> DataFrame:
    """Write the archive to ``kept`` without deleted posts, posts of deleted accounts and all reposts of either.

    Returns what was erased and why. The ids are added to the table ``erased``, for
    this job's next run and for the stream, which must be stopped meanwhile and goes
    on with ``kept`` and its old checkpoint. The old folder still holds the texts:
    delete it once this has returned. A run that was cut off can be repeated.
    """
    if exists(spark, erased):
        deleted_posts = deleted_posts.select("post_id").unionByName(spark.read.parquet(erased).select("post_id"))
    deleted_posts = cut_lineage(deleted_posts.select("post_id").distinct())
    posts = read_post_archive(spark, archive, (*POST_ARCHIVE_COLUMNS, "referenced"))
    gone = cut_lineage(erased_posts(posts.select("post_id", "author_id", "created_at", "received_at", "referenced"), deleted_posts, deleted_accounts))
    gone.select("post_id").unionByName(deleted_posts).distinct().write.mode("append").parquet(erased)
    # Batches stay apart, so that one which the stream repeats still replaces its own rows.
    left = spark.read.parquet(archive).join(gone, "post_id", "left_anti")
    left.hint("rebalance", "batch").write.mode("overwrite").partitionBy("batch").parquet(kept)
    return gone
