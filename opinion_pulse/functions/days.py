"""Fixed-length days, day labels and archive page addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.config import DAY_LABEL_PATTERN, DAY_LABEL_ZONE, DAY_SECONDS


def format_day(ts: Column, zone: str = DAY_LABEL_ZONE, pattern: str = DAY_LABEL_PATTERN) -> Column:
    """Calendar date of ``ts`` in ``zone``, as text (session time zone UTC)."""
    return F.date_format(F.from_utc_timestamp(ts, zone), pattern)


def day_count(start: int, end: int, step: int = DAY_SECONDS) -> int:
    """Number of whole days ``[start + k*step, start + (k+1)*step)`` ending at or before ``end``."""
    return max((end - start) // step, 0)


def day_spine(
    spark: SparkSession,
    start: int,
    end: int,
    step: int = DAY_SECONDS,
    zone: str = DAY_LABEL_ZONE,
    pattern: str = DAY_LABEL_PATTERN,
) -> DataFrame:
    """One row per fixed-length day, empty days included: ``day_index, day_start, date_label``."""
    n = day_count(start, end, step)
    return (
        spark.range(n)
        .select(F.col("id").alias("day_index"))
        .withColumn("day_start", F.timestamp_seconds(F.lit(start) + F.col("day_index") * F.lit(step)))
        .withColumn("date_label", format_day(F.col("day_start"), zone, pattern))
    )


def day_index(ts: Column, start: int, step: int = DAY_SECONDS) -> Column:
    """Index k of the fixed-length day holding ``ts`` (may be out of range)."""
    offset = F.unix_micros(ts) - F.lit(start * 1_000_000)
    unit = F.lit(step * 1_000_000)
    return ((offset - F.pmod(offset, unit)) / unit).cast("bigint")


def day_index_of_epoch(epoch_s: Column, start: int, step: int = DAY_SECONDS) -> Column:
    offset = epoch_s - F.lit(start)
    return ((offset - F.pmod(offset, F.lit(step))) / F.lit(step)).cast("bigint")


def day_start_of(index: Column, start: int, step: int = DAY_SECONDS) -> Column:
    return F.timestamp_seconds(F.lit(start) + index * F.lit(step))


def date_from_label(c: Column, pattern: str = "dd.MM.yyyy") -> Column:
    """Strictly parsed date from text; NULL when it does not match the pattern."""
    return F.try_to_date(c, pattern)


# Archive page addresses by layout: https://www.<outlet>.example/archiv/yyyy/MM/d/index.html
# (day not padded) for list pages, and
# https://www.<outlet>.example/schlagzeilen/nachrichten-vom-dd-MM-yyyy.html for delimited pages.
LIST_URL_SUFFIX = "/index.html"
DELIMITED_URL_SUFFIX = ".html"


def archive_url(outlet: Column, layout: Column, day: Column) -> Column:
    """Archive page address of ``outlet`` for calendar ``day``, by its layout."""
    host = F.concat(F.lit("https://www."), outlet, F.lit(".example/"))
    list_url = F.concat(
        host,
        F.lit("archiv/"),
        F.date_format(day, "yyyy/MM/"),
        F.dayofmonth(day).cast("string"),
        F.lit(LIST_URL_SUFFIX),
    )
    delimited_url = F.concat(
        host,
        F.lit("schlagzeilen/nachrichten-vom-"),
        F.date_format(day, "dd-MM-yyyy"),
        F.lit(DELIMITED_URL_SUFFIX),
    )
    return F.when(layout == "list", list_url).when(layout == "delimited", delimited_url)
