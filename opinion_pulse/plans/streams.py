"""Streaming jobs run over the landed tables.

Each job here has a long-running form (``start_*`` with a processing-time
trigger, running until stopped) and is run below with an available-now
trigger: it processes everything landed so far into its table with a
checkpoint of its own, stops, and returns what the table holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.config import DAILY_KEYWORD_COLUMNS, DAILY_KEYWORDS
from opinion_pulse.operators import daily
from opinion_pulse.operators.daily import DayRange
from opinion_pulse.plans.daily import read_daily_view
from opinion_pulse.plans.lines import CLEANED_LINES_SQL
from opinion_pulse.schemas import FEED_LINES
from opinion_pulse.session import new_work_dir, prepare
from opinion_pulse.sources import overwrite_partitions, read_table, stream_table
from opinion_pulse.streaming import archive, headlines, posts, windows
from opinion_pulse.streaming.alerts import read_alerts, start_alerts
from opinion_pulse.streaming.runner import run_available

# Arrival-time cut-offs of the three-run restart check of the window job.
RESUME_CUTOFFS = ("2022-12-07 00:00:00", "2022-12-14 00:00:00")


def read_line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the landed line stream, unparsed, through a replayable checkpointed stream."""
    prepare(spark)
    work = new_work_dir(spark, "line_stream")
    run_available(stream_table(spark, tables_dir, "feed_lines"), f"{work}/lines", f"{work}/checkpoint")
    return spark.read.schema(FEED_LINES).parquet(f"{work}/lines")


def live_window_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 15-minute windows of per-label sentiment from the line stream."""
    prepare(spark)
    work = new_work_dir(spark, "live_windows")
    query = windows.start_window_job(
        stream_table(spark, tables_dir, "feed_lines"), f"{work}/windows", f"{work}/checkpoint", trigger=None
    )
    query.awaitTermination()
    return windows.read_windows(spark, f"{work}/windows")


def alert_sentiment_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of the line stream with far more posts of a label than in the 24 hours before."""
    prepare(spark)
    work = new_work_dir(spark, "sentiment_alerts")
    lines = stream_table(spark, tables_dir, "feed_lines")
    windows.start_window_job(lines, f"{work}/windows", f"{work}/windows_checkpoint", trigger=None).awaitTermination()
    start_alerts(spark, f"{work}/windows", f"{work}/alerts", f"{work}/alerts_checkpoint", None).awaitTermination()
    return read_alerts(spark, f"{work}/alerts")


def resume_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window job run three times on one checkpoint over arrival-time chunks of the lines."""
    prepare(spark)
    work = new_work_dir(spark, "resumed_windows")
    lines = read_table(spark, tables_dir, "feed_lines")
    return windows.replay_in_chunks(
        spark, lines, RESUME_CUTOFFS, f"{work}/landing", f"{work}/windows", f"{work}/checkpoint"
    )


def post_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed windows of per-label sentiment of original German topic posts, scored once each."""
    prepare(spark)
    work = new_work_dir(spark, "post_windows")
    feed = stream_table(spark, tables_dir, "post_feed")
    rules = read_table(spark, tables_dir, "feed_rules")
    run_available(posts.post_sentiment_stream(feed, rules), f"{work}/windows", f"{work}/checkpoint")
    return windows.read_windows(spark, f"{work}/windows")


def _start_archive_posts(spark: SparkSession, tables_dir: str, work: str):
    lines = stream_table(spark, tables_dir, "feed_lines")
    return archive.start_post_archive(lines, f"{work}/posts", f"{work}/posts_checkpoint", trigger=None)


def _archive_posts(spark: SparkSession, tables_dir: str, work: str) -> str:
    _start_archive_posts(spark, tables_dir, work).awaitTermination()
    return f"{work}/posts"


def archive_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned scored lines streamed into a post archive partitioned by day."""
    prepare(spark)
    work = new_work_dir(spark, "clean_post_archive")
    return archive.read_clean_post_archive(spark, _archive_posts(spark, tables_dir, work))


def _start_ingest(spark: SparkSession, tables_dir: str, work: str):
    pages = stream_table(spark, tables_dir, "archive_pages")
    known = headlines.known_headlines(spark, read_table(spark, tables_dir, "stored_titles"), f"{work}/headlines")
    return headlines.start_ingest(spark, pages, known, f"{work}/headlines", f"{work}/headlines_checkpoint", None)


def _ingest(spark: SparkSession, tables_dir: str, work: str) -> str:
    _start_ingest(spark, tables_dir, work).awaitTermination()
    return f"{work}/headlines"


def ingest_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New keyword headlines of the landed snapshots, appended once per day and title."""
    prepare(spark)
    work = new_work_dir(spark, "headline_ingest")
    return headlines.read_ingested(spark, _ingest(spark, tables_dir, work))


def daily_view_from_archive(
    spark: SparkSession,
    tables_dir: str,
    keywords: Sequence[str] = DAILY_KEYWORDS,
    columns: Sequence[str] = DAILY_KEYWORD_COLUMNS,
) -> DataFrame:
    """Daily view fed by the repaired flow: archived clean posts and stored plus ingested headlines.

    Both streams write their tables first; the view reads them back, is
    written with recomputed days overwritten, and is returned from its table.
    """
    prepare(spark)
    work = new_work_dir(spark, "daily_view_from_archive")
    days = DayRange()
    # The two streams are independent; they run side by side.
    running = [_start_archive_posts(spark, tables_dir, work), _start_ingest(spark, tables_dir, work)]
    for query in running:
        query.awaitTermination()
    archived = archive.read_clean_post_archive(spark, f"{work}/posts", days.start, days.last)
    ingested = headlines.read_ingested(spark, f"{work}/headlines").select(
        F.date_format("day", "dd.MM.yyyy").alias("date"), "title", F.lit(None).cast("bigint").alias("epoch_s")
    )
    stored = read_table(spark, tables_dir, "stored_titles").select("date", "title", "epoch_s")
    placed_titles = daily.place_titles(stored.unionByName(ingested), days)
    placed_posts = daily.assign_days(archived, days)
    view = daily.daily_view(spark, placed_titles, placed_posts, days, keywords, columns)
    overwrite_partitions(view, f"{work}/view", ["date_label"])
    return read_daily_view(spark, f"{work}/view", columns)


# Stream results stated as batch DuckDB SQL over the whole tables.

_WINDOWED = CLEANED_LINES_SQL + r"""
, kept_lines AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(event_time) / 900000000) AS BIGINT) * 900000000) AS window_start
  FROM flagged WHERE kept
)
"""

READ_LINE_STREAM_SQL = "SELECT value, timezone('UTC', arrived_at) AS arrived_at FROM feed_lines"

LIVE_WINDOW_SENTIMENT_SQL = _WINDOWED + r"""
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, sentiment,
       CAST(count(*) AS BIGINT) AS sentiment_count,
       avg(p_positive) AS avg_positive, avg(p_negative) AS avg_negative, avg(p_neutral) AS avg_neutral
FROM kept_lines GROUP BY window_start, sentiment
HAVING window_start + INTERVAL 15 MINUTE <= (SELECT max(event_time) FROM kept_lines) - INTERVAL 15 MINUTE
"""

RESUME_WINDOW_STREAM_SQL = _WINDOWED + r"""
, chunked AS (
  SELECT *, CASE WHEN timezone('UTC', arrived_at) < TIMESTAMP '2022-12-07 00:00:00' THEN 1
                 WHEN timezone('UTC', arrived_at) < TIMESTAMP '2022-12-14 00:00:00' THEN 2 ELSE 3 END AS chunk
  FROM kept_lines
), marks AS (
  SELECT c, (SELECT max(event_time) FROM chunked k WHERE k.chunk <= c) - INTERVAL 15 MINUTE AS wm
  FROM range(1, 4) AS t(c)
), counted AS (
  SELECT k.* FROM chunked k LEFT JOIN marks m ON m.c = k.chunk - 1
  WHERE m.wm IS NULL OR k.window_start + INTERVAL 15 MINUTE > m.wm
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, sentiment,
       CAST(count(*) AS BIGINT) AS sentiment_count,
       avg(p_positive) AS avg_positive, avg(p_negative) AS avg_negative, avg(p_neutral) AS avg_neutral
FROM counted GROUP BY window_start, sentiment
HAVING window_start + INTERVAL 15 MINUTE <= (SELECT wm FROM marks WHERE c = 3)
"""

ARCHIVE_CLEAN_POSTS_SQL = CLEANED_LINES_SQL + r"""
SELECT text, event_time, sentiment, p_positive, p_negative, p_neutral, CAST(event_time AS DATE) AS day
FROM flagged WHERE kept
"""
