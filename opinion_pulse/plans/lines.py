"""Jobs over the scored line stream (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.operators import records, windows
from opinion_pulse.schemas import FEED_LINES
from opinion_pulse.session import new_work_dir, prepare, spread
from opinion_pulse.sources import read_back, read_table, write_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return spread(read_table(spark, tables_dir, "feed_lines"))


def parse_six_field_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into the six positional fields of the current layout, untyped."""
    return records.parse_six_field_lines(_lines(spark, tables_dir))


def parse_four_field_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the older four-field layout as stored-post records."""
    return records.parse_four_field_lines(_lines(spark, tables_dir))


def clean_wire_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed, cleaned and typed six-field lines; incomplete records dropped."""
    return records.clean_lines(_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every line the cleaning drops to a quarantine table and return that table."""
    bad = records.quarantine_lines(_lines(spark, tables_dir))
    path = write_table(bad, new_work_dir(spark, "quarantine_lines"))
    return read_back(spark, path, FEED_LINES)


def window_sentiment_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean scores per label and 15-minute window over all cleaned lines."""
    return windows.window_sentiment(records.clean_lines(_lines(spark, tables_dir)))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, the cleaned lines that arrived after a stream had closed the window."""
    kept = records.clean_lines(_lines(spark, tables_dir), keep=("arrived_at",))
    return windows.late_line_report(kept)


def line_layout_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day and layout: how many lines, and how many the cleaning keeps."""
    cleaned = records.with_cleaning(_lines(spark, tables_dir))
    return cleaned.groupBy(
        F.to_date("arrived_at").alias("day"), records.layout_of(F.col("value")).alias("layout")
    ).agg(F.count(F.lit(1)).alias("lines"), F.count_if("kept").alias("kept"))


# Cleaned lines, stated in DuckDB SQL: positional fields, URL/mention/marker
# removal, plain-decimal epochs floored to the second, doubles, then dropping
# any row with a missing or NaN field.
CLEANED_LINES_SQL = r"""
WITH pieces AS (
  SELECT value, arrived_at, string_split(value, ';') AS p FROM feed_lines
), typed AS (
  SELECT value, arrived_at,
    nullif(replace(regexp_replace(regexp_replace(p[1], 'http[^ \t\n\x0B\f\r]+', '', 'g'),
                                  '@[A-Za-z0-9_]+', '', 'g'), 'RT:', ''), '') AS text,
    CASE WHEN regexp_full_match(p[2], '-?[0-9]+(\.[0-9]+)?')
          AND floor(TRY_CAST(p[2] AS DECIMAL(38,18))) BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(CAST(floor(TRY_CAST(p[2] AS DECIMAL(38,18))) AS BIGINT) * 1000000) END
      AS event_time,
    nullif(p[3], '') AS sentiment,
    TRY_CAST(p[4] AS DOUBLE) AS p_positive,
    TRY_CAST(p[5] AS DOUBLE) AS p_negative,
    TRY_CAST(p[6] AS DOUBLE) AS p_neutral
  FROM pieces
), flagged AS (
  SELECT *, (text IS NOT NULL AND event_time IS NOT NULL AND sentiment IS NOT NULL
             AND p_positive IS NOT NULL AND NOT isnan(p_positive)
             AND p_negative IS NOT NULL AND NOT isnan(p_negative)
             AND p_neutral IS NOT NULL AND NOT isnan(p_neutral)) AS kept
  FROM typed
)
"""

CLEAN_WIRE_LINES_SQL = CLEANED_LINES_SQL + r"""
SELECT text, event_time, sentiment, p_positive, p_negative, p_neutral FROM flagged WHERE kept
"""

QUARANTINE_BAD_LINES_SQL = CLEANED_LINES_SQL + r"""
SELECT value, timezone('UTC', arrived_at) AS arrived_at FROM flagged WHERE NOT kept
"""

PARSE_SIX_FIELD_LINES_SQL = r"""
SELECT p[1] AS text, p[2] AS epoch, p[3] AS label, p[4] AS positive, p[5] AS negative, p[6] AS neutral
FROM (SELECT string_split(value, ';') AS p FROM feed_lines)
"""

PARSE_FOUR_FIELD_LINES_SQL = r"""
SELECT p[1] AS text, p[2] AS timestamp, p[3] AS sentiment, p[4] AS sentiment_probabilities,
       timezone('UTC', arrived_at) AS arrived_at
FROM (SELECT string_split(value, ';') AS p, arrived_at FROM feed_lines)
WHERE len(p) = 4
"""

WINDOW_SENTIMENT_BATCH_SQL = CLEANED_LINES_SQL + r"""
SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 900000000) AS BIGINT) * 900000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(event_time) / 900000000) AS BIGINT) * 900000000 + 900000000) AS window_end,
       sentiment, CAST(count(*) AS BIGINT) AS sentiment_count,
       avg(p_positive) AS avg_positive, avg(p_negative) AS avg_negative, avg(p_neutral) AS avg_neutral
FROM flagged WHERE kept
GROUP BY ALL
"""

LATE_LINE_REPORT_SQL = CLEANED_LINES_SQL + r"""
, kept_lines AS (
  SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 900000000) AS BIGINT) * 900000000) AS window_start,
         event_time, timezone('UTC', arrived_at) AS arrived_at
  FROM flagged WHERE kept
), marks AS (
  SELECT DISTINCT arrived_at FROM kept_lines
), watermark AS (
  SELECT m.arrived_at, max(k.event_time) - INTERVAL 15 MINUTE AS wm
  FROM marks m JOIN kept_lines k ON k.arrived_at < m.arrived_at
  GROUP BY m.arrived_at
)
SELECT l.window_start, l.window_start + INTERVAL 15 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS late_lines, min(l.arrived_at) AS first_arrival, max(l.arrived_at) AS last_arrival
FROM kept_lines l JOIN watermark w ON w.arrived_at = l.arrived_at
WHERE l.window_start + INTERVAL 15 MINUTE <= w.wm
GROUP BY l.window_start
"""

LINE_LAYOUT_MIX_SQL = CLEANED_LINES_SQL + r"""
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day,
       CASE WHEN len(string_split(value, ';')) >= 6 THEN 'six_field'
            WHEN len(string_split(value, ';')) = 4 THEN 'four_field' ELSE 'other' END AS layout,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept
FROM flagged GROUP BY ALL
"""


def window_lateness_profile(spark: SparkSession, tables_dir: str, bound_seconds: int = 900) -> DataFrame:
    """Per UTC day of event time: how long after their window ended the cleaned lines arrived.

    ``gap`` is arrival time minus the end of the line's 15-minute window, in
    seconds (negative when the line arrived before its window ended). The
    report counts the lines, those whose gap is within the lateness bound (so
    a stream with that bound would still count them when lines arrive in
    event-time order), the exact largest gap and approximate median and 99th
    percentile gaps, to choose the bound from data.
    """
    kept = records.clean_lines(_lines(spark, tables_dir), keep=("arrived_at",))
    end = F.window("event_time", "15 minutes").getField("end")
    gaps = kept.select(
        F.to_date("event_time").alias("day"),
        ((F.unix_micros("arrived_at") - F.unix_micros(end)) / F.lit(1_000_000.0)).alias("gap"),
    )
    q = F.percentile_approx("gap", [0.5, 0.99], 10000)
    return gaps.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("gap") <= bound_seconds).alias("within_bound"),
        F.max("gap").alias("max_gap_s"),
        q.alias("q"),
    ).select("day", "lines", "within_bound", "max_gap_s", F.col("q")[0].alias("p50_gap_s"), F.col("q")[1].alias("p99_gap_s"))
