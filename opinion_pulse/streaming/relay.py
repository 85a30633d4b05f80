"""The relay: scored posts become six-field lines in the line stream's landing folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.functions.sentiment import lexicon_scores
from opinion_pulse.operators import posts as P
from opinion_pulse.operators import records


def scored_lines(posts: DataFrame, scorer: Callable[[Column], Column] = lexicon_scores) -> DataFrame:
    """``post_id, value, arrived_at``: raw text scored, encoded with exact scores."""
    scored = posts.select(
        "post_id",
        "text",
        P.event_time().alias("event_time"),
        F.col("received_at").alias("arrived_at"),
        scorer(F.col("text")).alias("s"),
    ).select("post_id", "text", "event_time", "arrived_at", "s.*")
    return scored.select("post_id", records.encode_lines(scored, score_format=None).alias("value"), "arrived_at")


def land_scored_lines(
    spark: SparkSession, posts: DataFrame, landing: str, scorer: Callable[[Column], Column] = lexicon_scores
) -> DataFrame:
    """Write scored lines into ``landing`` (read by the line stream as ``value, arrived_at``)."""
    scored_lines(posts, scorer).write.mode("append").parquet(landing)
    return spark.read.parquet(landing).select("post_id", "value", "arrived_at")
