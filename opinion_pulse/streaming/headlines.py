"""Headline ingest: extract headlines as archive snapshots land and append unseen ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinion_pulse.config import HEADLINE_LATENESS
from opinion_pulse.operators import headlines as H
from opinion_pulse.schemas import INGESTED_HEADLINES
from opinion_pulse.streaming.runner import start_to_table


def ingest_stream(pages: DataFrame, stored_days: DataFrame, lateness: str = HEADLINE_LATENESS) -> DataFrame:
    """New keyword headlines of landing snapshots, one per ``(day, title)``.

    Candidates already stored for their day are removed with an anti-join on
    ``(day, title)``; repeats across snapshots are removed by a deduplication
    whose state is kept for ``lateness`` past each day.
    """
    fresh = H.keyword_candidates(H.good_pages(pages)).join(stored_days, ["day", "title"], "left_anti")
    return (
        fresh.withColumn("day_ts", F.to_timestamp(F.col("day")))
        .withWatermark("day_ts", lateness)
        .dropDuplicates(["day_ts", "title"])
        .select("day", "title", "outlet", F.col("fetched_at").alias("seen_at"))
    )


def start_ingest(
    spark: SparkSession,
    pages: DataFrame,
    stored_days: DataFrame,
    store: str,
    checkpoint: str,
    trigger: str | None = "5 minutes",
) -> StreamingQuery:
    """Start the ingest job appending to the headline store at ``store``."""
    return start_to_table(ingest_stream(pages, stored_days), store, checkpoint, trigger)


def read_ingested(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(INGESTED_HEADLINES).parquet(store)


def known_headlines(spark: SparkSession, stored_titles: DataFrame, store: str) -> DataFrame:
    """``(day, title)`` already stored: the stored collection plus what earlier runs appended to ``store``.

    Read when the ingest starts, so a restart long after the deduplication
    state expired still appends nothing that is already stored.
    """
    known = H.stored_days(stored_titles)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{store}/_spark_metadata")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        known = known.unionByName(read_ingested(spark, store).select("day", "title"))
    return known
