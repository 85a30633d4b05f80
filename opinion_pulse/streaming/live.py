"""The live sentiment flow: topic posts are scored once into an archive, and windows are read from it.

Two streams with a checkpoint each. The first appends every selected post to the
archive unless it is there already, so redeliveries and restarts add nothing and no
stream has to remember the posts it has seen. The second follows the archive and
appends each window once it has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinion_pulse.config import POST_ARCHIVE_TRIGGER, WINDOW_TRIGGER
from opinion_pulse.functions.sentiment import score_sentiment
from opinion_pulse.functions.text import clean_text
from opinion_pulse.operators import posts as P
from opinion_pulse.operators.sentiment_model import Scorer
from opinion_pulse.operators.windows import streaming_window_sentiment
from opinion_pulse.schemas import SCORED_POST_ARCHIVE
from opinion_pulse.sources.files import make_folder
from opinion_pulse.streaming.runner import start_to_table


def topic_posts(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Deliveries of original posts that match a topic rule and say more than links, mentions and repost marks."""
    chosen = P.match_rules(P.keep_originals(feed), rules)
    return chosen.where(clean_text(F.col("text")) != "").select("post_id", "author_id", "text", "created_at", "received_at")


def archive_new_posts(deliveries: DataFrame, archive: str, score: Scorer = score_sentiment) -> None:
    """Score and append the posts that the archive does not hold, each by its earliest delivery.

    Ids rise with time, so only the files with ids of the batch's range are looked
    through. An append that was cut off is completed by running it again.
    """
    spark = deliveries.sparkSession
    columns = ("text", "created_at", "received_at")
    first = deliveries.groupBy("post_id").agg(F.min_by(F.struct(*columns), "received_at").alias("of")).select("post_id", "of.*").persist()
    try:
        low, high = first.agg(F.min("post_id"), F.max("post_id")).first()
        if low is None:
            return
        held = spark.read.schema(SCORED_POST_ARCHIVE).parquet(archive).where(F.col("post_id").between(low, high)).select("post_id")
        scored = score(first.join(held, "post_id", "left_anti")).withColumn("event_time", F.date_trunc("second", P.event_time()))
        rows = scored.withColumn("text", clean_text(F.col("text"))).withColumn("day", F.to_date("event_time"))
        # A few large files for each day, whatever the number of tasks; a full day is split.
        rows.select(*SCORED_POST_ARCHIVE.names).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(archive)
    finally:
        first.unpersist()


def start_live_archive(
    feed: DataFrame, rules: DataFrame, archive: str, checkpoint: str, trigger: str | None = POST_ARCHIVE_TRIGGER, score: Scorer = score_sentiment
) -> StreamingQuery:
    """Keep archiving scored topic posts; without a trigger, those landed so far.

    feed: posts in the order of their landing, so that the earliest delivery comes first.
    """
    make_folder(feed.sparkSession, archive)
    writer = topic_posts(feed, rules).writeStream.foreachBatch(lambda batch, _: archive_new_posts(batch, archive, score))
    writer = writer.option("checkpointLocation", checkpoint).queryName("live_archive")
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def start_live_windows(spark: SparkSession, archive: str, windows: str, checkpoint: str, trigger: str | None = WINDOW_TRIGGER) -> StreamingQuery:
    """Keep appending the closed windows of archived posts, per label."""
    make_folder(spark, archive)
    posts = spark.readStream.schema(SCORED_POST_ARCHIVE).parquet(archive)
    return start_to_table(streaming_window_sentiment(posts), windows, checkpoint, trigger, "live_windows")


def read_scored_posts(spark: SparkSession, archive: str) -> DataFrame:
    """The archive of scored posts, one row per post id."""
    return spark.read.schema(SCORED_POST_ARCHIVE).parquet(archive)
