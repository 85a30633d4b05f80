"""Archive page snapshots: coverage, addresses to refetch and polling gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opinion_pulse.functions.days import archive_url
from opinion_pulse.operators.headlines import good_pages, with_day


def outlet_days(pages: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Every outlet (with its layout) and every day of ``[first_day, last_day]``, with its address."""
    outlets = pages.select("outlet", "layout").distinct()
    days = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)), F.expr("INTERVAL 1 DAY"))
    return outlets.select("outlet", "layout", F.explode(days).alias("day")).withColumn(
        "url", archive_url(F.col("outlet"), F.col("layout"), F.col("day"))
    )


def missing_days(pages: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Outlet-days without a parseable snapshot, with the count of failed fetches."""
    wanted = outlet_days(pages, first_day, last_day)
    fetched = with_day(pages.select("outlet", "fetched_at", "status", F.col("html").isNull().alias("no_body")))
    good = fetched.where((F.col("status") == 200) & ~F.col("no_body")).select("outlet", "day")
    failed = (
        fetched.where((F.col("status") != 200) | F.col("no_body"))
        .groupBy("outlet", "day")
        .agg(F.count(F.lit(1)).alias("failed_fetches"))
    )
    return (
        wanted.join(good, ["outlet", "day"], "left_anti")
        .join(failed, ["outlet", "day"], "left")
        .select("outlet", "day", "url", F.coalesce("failed_fetches", F.lit(0).cast("bigint")).alias("failed_fetches"))
    )


def poll_gaps(pages: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Consecutive fetches of an outlet more than ``max_gap_seconds`` apart.

    Fetches are ordered within each outlet and UTC day; the step from one
    day's last fetch to the next fetched day's first is found on a per-day
    summary. No task ever holds more than one outlet-day of fetches.
    """
    fetches = with_day(pages.select("outlet", "fetched_at"))
    within = fetches.select(
        "outlet",
        F.lag("fetched_at").over(Window.partitionBy("outlet", "day").orderBy("fetched_at")).alias("gap_start"),
        F.col("fetched_at").alias("gap_end"),
    )
    per_day = fetches.groupBy("outlet", "day").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    across = per_day.select(
        "outlet",
        F.lag("last").over(Window.partitionBy("outlet").orderBy("day")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    )
    gap_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        within.unionByName(across)
        .where(F.col("gap_start").isNotNull() & (gap_us > max_gap_seconds * 1_000_000))
        .select("outlet", "gap_start", "gap_end", F.floor(gap_us / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"))
    )


def parseable_snapshots(pages: DataFrame) -> DataFrame:
    """Snapshots with status 200 and a body, with their UTC day."""
    return with_day(good_pages(pages)).select("snapshot_id", "outlet", "url", "fetched_at", "day", "html")
