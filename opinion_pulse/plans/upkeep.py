"""Upkeep of the stored tables: joining small files, refreshing the daily view, one archive of all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.config import SENTIMENT_CLASSES
from opinion_pulse.functions.text import clean_text
from opinion_pulse.operators import records
from opinion_pulse.operators.stored import normalize_posts
from opinion_pulse.plans.lines import CLEANED_LINES_SQL
from opinion_pulse.plans.stored import NORMALIZED_POSTS_SQL
from opinion_pulse.schemas import FEED_LINES, SCORED_POSTS
from opinion_pulse.session import new_work_dir, prepare, spread
from opinion_pulse.sources import read_table, stream_table, write_table
from opinion_pulse.streaming.archive import start_post_archive
from opinion_pulse.streaming.compaction import compacted_files, files_by_day, start_compaction
from opinion_pulse.streaming.headline_store import create_store, start_store_ingest
from opinion_pulse.streaming.recovery import read_recovered, start_recovery
from opinion_pulse.streaming.view_refresh import refresh_view

#: What the daily view's last run had seen: lines that arrived, and pages fetched, before this time.
LAST_VIEW_RUN = "2022-12-12 00:00:00"


def compact_post_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the lines in one batch for each arrival day, join the archive's files, and count them before and after."""
    prepare(spark)
    work = new_work_dir(spark, "compacted_archive")
    lines = read_table(spark, tables_dir, "feed_lines").withColumn("arrival", F.to_date("arrived_at"))
    lines.repartition("arrival").write.partitionBy("arrival").parquet(f"{work}/lines")
    landed = spark.readStream.schema(FEED_LINES).option("maxFilesPerTrigger", 1).parquet(f"{work}/lines")
    start_post_archive(landed, f"{work}/posts", f"{work}/posts_checkpoint", None).awaitTermination()
    start_compaction(spark, f"{work}/posts", f"{work}/joined", f"{work}/joined_checkpoint").awaitTermination()
    before = files_by_day(spark.read.schema(SCORED_POSTS).parquet(f"{work}/posts")).withColumnRenamed("files", "files_before")
    after = compacted_files(spark, f"{work}/joined").select("day", F.col("files").alias("files_after"))
    return before.join(after, "day").select("day", "rows", "files_before", "files_after")


def refresh_daily_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days of the daily view that changed since its last run, after rewriting them."""
    prepare(spark)
    work = new_work_dir(spark, "refreshed_view")
    posts, store = f"{work}/posts", f"{work}/headlines"
    create_store(read_table(spark, tables_dir, "stored_titles"), store)
    lines, pages = read_table(spark, tables_dir, "feed_lines"), stream_table(spark, tables_dir, "archive_pages")
    until = F.lit(LAST_VIEW_RUN).cast("timestamp")
    changed = None
    for run, (new_lines, new_pages) in enumerate([(F.col("arrived_at") < until, F.col("fetched_at") < until), (F.col("arrived_at") >= until, F.col("fetched_at") >= until)]):
        lines.where(new_lines).write.mode("append").parquet(f"{work}/lines")
        landed = spark.readStream.schema(FEED_LINES).parquet(f"{work}/lines")
        streams = [start_post_archive(landed, posts, f"{work}/posts_checkpoint", None), start_store_ingest(pages.where(new_pages), store, f"{work}/ingest_{run}", None)]
        for stream in streams:
            stream.awaitTermination()
        changed = refresh_view(spark, posts, store, f"{work}/view", f"{work}/changes", f"{work}/view_checkpoint")
    return changed


def recover_quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the lines that cleaning drops, and bring back the posts that can still be read from them."""
    prepare(spark)
    work = new_work_dir(spark, "recovered_lines")
    write_table(records.quarantine_lines(spread(read_table(spark, tables_dir, "feed_lines"))), f"{work}/quarantine")
    start_recovery(spark, f"{work}/quarantine", f"{work}/recovered", f"{work}/left", f"{work}/checkpoint").awaitTermination()
    return read_recovered(spark, f"{work}/recovered").drop("day")


def consolidate_post_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One archive of stored posts and lines of both layouts, each post once, partitioned by day."""
    prepare(spark)
    lines = spread(read_table(spark, tables_dir, "feed_lines"))
    nothing = F.lit(None)
    stored = normalize_posts(read_table(spark, tables_dir, "stored_posts"), keep=("doc_id", "text"))
    stored = stored.withColumns({"arrived_at": nothing.cast("timestamp"), "value": nothing.cast("string"), "source": F.lit(0)})
    older = records.parse_four_field_lines(lines).withColumn("value", F.concat_ws(records.SEPARATOR, *records.FOUR_FIELDS))
    older = normalize_posts(older, keep=("text", "arrived_at", "value")).withColumns({"doc_id": nothing.cast("string"), "source": F.lit(1)})
    current = records.clean_lines(lines, keep=("arrived_at", "value")).withColumns({"doc_id": nothing.cast("string"), "source": F.lit(2)})
    cleaned = stored.unionByName(older).withColumns({"text": clean_text(F.col("text")), "event_time": F.date_trunc("second", "event_time")})
    rows = records.drop_incomplete(
        records.blank_to_null(cleaned.unionByName(current)), ["text", "event_time", "sentiment", *(f"p_{c}" for c in SENTIMENT_CLASSES)]
    )
    values = F.struct("sentiment", *(f"p_{c}" for c in SENTIMENT_CLASSES), "source")
    posts = rows.groupBy("text", "event_time").agg(
        F.min_by(values, F.struct("source", "doc_id", "arrived_at", "value")).alias("of"), F.count("*").alias("copies")
    )
    names = F.array(F.lit("stored"), F.lit("four_field"), F.lit("six_field"))
    posts = posts.select("text", "event_time", "of.*", "copies").withColumn("source", F.get(names, F.col("source")))
    path = write_table(posts.withColumn("day", F.to_date("event_time")), new_work_dir(spark, "consolidated_posts"), ["day"])
    return spark.read.parquet(path).drop("day")


# The order of a post's copies is put into one text: its source's number, then its id or arrival and line.
_TYPED_SOURCES = NORMALIZED_POSTS_SQL.replace(
    "FROM stored_posts",
    r"""FROM (
    SELECT '0' || doc_id AS doc_id, text, timestamp, sentiment, sentiment_probabilities FROM stored_posts
    UNION ALL
    SELECT '1' || strftime(timezone('UTC', arrived_at), '%Y-%m-%d %H:%M:%S.%f') || value, p[1], p[2], p[3], p[4]
    FROM (SELECT *, string_split(value, ';') AS p FROM feed_lines) WHERE len(p) = 4
  )""",
)

CONSOLIDATE_POST_ARCHIVE_SQL = _TYPED_SOURCES + r"""
, posts AS (
  SELECT replace(regexp_replace(regexp_replace(text, 'http[^ \t\n\x0B\f\r]+', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), 'RT:', '') AS text,
         date_trunc('second', event_time) AS event_time, sentiment, p_positive, p_negative, p_neutral, doc_id AS place
  FROM normalized
  UNION ALL
  SELECT text, event_time, sentiment, p_positive, p_negative, p_neutral,
         '2' || strftime(timezone('UTC', arrived_at), '%Y-%m-%d %H:%M:%S.%f') || value
  FROM (""" + CLEANED_LINES_SQL + r"""SELECT * FROM flagged WHERE kept)
)
SELECT text, event_time, arg_min(sentiment, place) AS sentiment, arg_min(p_positive, place) AS p_positive,
       arg_min(p_negative, place) AS p_negative, arg_min(p_neutral, place) AS p_neutral,
       CASE left(min(place), 1) WHEN '0' THEN 'stored' WHEN '1' THEN 'four_field' ELSE 'six_field' END AS source,
       CAST(count(*) AS BIGINT) AS copies
FROM posts
WHERE text <> '' AND event_time IS NOT NULL AND sentiment <> ''
  AND NOT isnan(p_positive) AND NOT isnan(p_negative) AND NOT isnan(p_neutral)
GROUP BY text, event_time
"""
