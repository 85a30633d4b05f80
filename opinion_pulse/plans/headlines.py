"""Jobs over archive page snapshots (``archive_pages``) and the headline store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.config import BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY, POLL_INTERVAL_SECONDS
from opinion_pulse.operators import headlines as H
from opinion_pulse.operators import pages as G
from opinion_pulse.session import cut_lineage, new_work_dir, prepare, spread
from opinion_pulse.sources import append_table, read_table, stream_table
from opinion_pulse.streaming.headline_store import backfill_store, create_store, read_store, start_store_ingest


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "archive_pages")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.stored_days(read_table(spark, tables_dir, "stored_titles"))


def load_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parseable snapshots (status 200 with a body) with their UTC day."""
    return G.parseable_snapshots(_pages(spark, tables_dir))


def extract_list_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines of list-layout snapshots with their position in the list."""
    out = H.list_headlines(spread(H.good_pages(_pages(spark, tables_dir))))
    return out.select("snapshot_id", "fetched_at", "position", "title")


def extract_delimited_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines of delimited-layout snapshots with their piece position."""
    out = H.delimited_headlines(spread(H.good_pages(_pages(spark, tables_dir))))
    return out.select("snapshot_id", "fetched_at", "position", "title")


def extract_all_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines of every parseable snapshot by its layout, both layouts stacked."""
    return H.all_headlines(spread(H.good_pages(_pages(spark, tables_dir))))


def headline_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet, day and title: first and last sighting and how many snapshots listed it."""
    return H.sightings(H.all_headlines(spread(H.good_pages(_pages(spark, tables_dir)))))


def backfill_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword headlines of each outlet-day's last good snapshot not yet stored for the day.

    The rows are appended to a headline store table, which is returned.
    """
    pages = H.latest_good_snapshots(_pages(spark, tables_dir))
    fresh = H.not_yet_stored(H.keyword_candidates(pages), _stored(spark, tables_dir))
    rows = fresh.select("outlet", "day", "snapshot_id", "position", "title")
    store = append_table(rows, new_work_dir(spark, "backfilled_headlines"))
    return spark.read.schema(rows.schema).parquet(store).select("outlet", "day", "snapshot_id", "position", "title")


def replay_headline_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the scrapers would append when replaying all snapshots poll by poll.

    A headline not stored for its day is appended by the first snapshot of
    that day listing it (fetch time, then id), as often as that snapshot lists it.
    """
    pages = spread(H.good_pages(_pages(spark, tables_dir)))
    # The candidates are read twice (first listing, then its rows); they are
    # checkpointed so the pages are parsed once.
    fresh = cut_lineage(H.not_yet_stored(H.keyword_candidates(pages), _stored(spark, tables_dir)))
    return H.first_listing(fresh).select("snapshot_id", "outlet", "day", "position", "title")


def archive_backfill_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive page address of every outlet for every day of the backfill range."""
    days = G.outlet_days(_pages(spark, tables_dir), BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)
    return days.select("outlet", "day", "url")


def missing_archive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlet-days of the backfill range without a usable snapshot, to fetch again."""
    return G.missing_days(_pages(spark, tables_dir), BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


def archive_poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches longer than two poll intervals without a fetch of an outlet's page."""
    return G.poll_gaps(_pages(spark, tables_dir), 2 * POLL_INTERVAL_SECONDS)


# Archive page queries in DuckDB SQL.
ARCHIVE_BACKFILL_URLS_SQL = r"""
SELECT o.outlet, CAST(d.day AS DATE) AS day,
  CASE o.layout
    WHEN 'list' THEN 'https://www.' || o.outlet || '.example/archiv/' || strftime(d.day, '%Y/%m/')
                     || CAST(day(d.day) AS VARCHAR) || '/index.html'
    ELSE 'https://www.' || o.outlet || '.example/schlagzeilen/nachrichten-vom-' || strftime(d.day, '%d-%m-%Y') || '.html'
  END AS url
FROM (SELECT DISTINCT outlet, layout FROM archive_pages) o
CROSS JOIN generate_series(DATE '2022-11-30', DATE '2022-12-20', INTERVAL 1 DAY) AS d(day)
"""

MISSING_ARCHIVE_DAYS_SQL = r"""
WITH days AS (""" + ARCHIVE_BACKFILL_URLS_SQL + r"""),
fetches AS (
  SELECT outlet, CAST(timezone('UTC', fetched_at) AS DATE) AS day, (status = 200 AND html IS NOT NULL) AS good
  FROM archive_pages
)
SELECT d.outlet, d.day, d.url,
  CAST((SELECT count(*) FROM fetches f WHERE f.outlet = d.outlet AND f.day = d.day AND NOT f.good) AS BIGINT)
    AS failed_fetches
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM fetches f WHERE f.outlet = d.outlet AND f.day = d.day AND f.good)
"""

ARCHIVE_POLL_GAPS_SQL = r"""
WITH f AS (
  SELECT outlet, timezone('UTC', fetched_at) AS t,
         lag(timezone('UTC', fetched_at)) OVER (PARTITION BY outlet ORDER BY fetched_at) AS prev
  FROM archive_pages
)
SELECT outlet, prev AS gap_start, t AS gap_end,
       CAST(floor((epoch_us(t) - epoch_us(prev)) / 1000000) AS BIGINT) AS gap_seconds
FROM f WHERE prev IS NOT NULL AND epoch_us(t) - epoch_us(prev) > 600000000
"""

LOAD_ARCHIVE_PAGES_SQL = r"""
SELECT snapshot_id, outlet, url, timezone('UTC', fetched_at) AS fetched_at,
       CAST(timezone('UTC', fetched_at) AS DATE) AS day, html
FROM archive_pages WHERE status = 200 AND html IS NOT NULL
"""


def outlet_keyword_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and UTC day: distinct headlines listed, those with a tracked keyword, and their share.

    Keywords are the outlet's layout keywords, as the ingest uses them; a
    headline listed by several snapshots of the day counts once.
    """
    heads = H.all_headlines(spread(H.good_pages(_pages(spark, tables_dir))))
    layouts = _pages(spark, tables_dir).select("outlet", "layout").distinct()
    titles = heads.select("outlet", "day", "title").distinct().join(F.broadcast(layouts), "outlet")
    hit = H.layout_keyword_hit(F.col("layout"), F.col("title"))
    return titles.groupBy("outlet", "day").agg(
        F.count(F.lit(1)).alias("listed_titles"),
        F.count_if(hit).alias("keyword_titles"),
    ).withColumn("keyword_share", F.col("keyword_titles") / F.col("listed_titles"))


#: The first of the three runs over the headline store sees snapshots fetched before this time.
FIRST_INGEST_UNTIL = "2022-12-10 00:00:00"


def maintain_headline_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline store after an ingest of early snapshots, a backfill, and an ingest of all snapshots."""
    prepare(spark)
    work = new_work_dir(spark, "headline_store")
    store = f"{work}/store"
    create_store(read_table(spark, tables_dir, "stored_titles"), store)
    pages = stream_table(spark, tables_dir, "archive_pages")
    early = pages.where(F.col("fetched_at") < F.lit(FIRST_INGEST_UNTIL).cast("timestamp"))
    start_store_ingest(early, store, f"{work}/first_checkpoint", None).awaitTermination()
    backfill_store(spread(_pages(spark, tables_dir)), store)
    start_store_ingest(pages, store, f"{work}/second_checkpoint", None).awaitTermination()
    return read_store(spark, store).select("doc_id", "day", "title", "origin")
