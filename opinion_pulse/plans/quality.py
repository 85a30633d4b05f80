"""Data-quality profile of the stored posts.

The profiled table is the normalized stored posts with their raw text:
``doc_id, text, event_time, sentiment, p_positive, p_negative, p_neutral``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F

from opinion_pulse.operators import quality as Q
from opinion_pulse.operators import stored
from opinion_pulse.plans.stored import NORMALIZED_POSTS_SQL
from opinion_pulse.session import new_work_dir, prepare
from opinion_pulse.sources import read_table, write_table

SCORE_COLUMNS = ("p_positive", "p_negative", "p_neutral")
RAW_TEXT_COLUMNS = ("text", "timestamp", "sentiment", "sentiment_probabilities")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "stored_posts")


def profiled_posts(spark: SparkSession, tables_dir: str, raw_sentiment: bool = False) -> DataFrame:
    raw = _raw(spark, tables_dir)
    if raw_sentiment:
        return stored.normalize_posts(raw.withColumn("raw_sentiment", F.col("sentiment")),
                                      keep=("doc_id", "text", "raw_sentiment"))
    return stored.normalize_posts(raw, keep=("doc_id", "text"))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the profiled posts: type, non-null count, missing share, distinct values."""
    return Q.profile_columns(profiled_posts(spark, tables_dir))


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, missing cells and duplicated records (ignoring the document id)."""
    return Q.profile_table(profiled_posts(spark, tables_dir), ignore=("doc_id",))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics and exact quartiles of each score column."""
    return Q.profile_numeric(profiled_posts(spark, tables_dir), SCORE_COLUMNS)


def profile_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and deciles of each score column."""
    return Q.profile_numeric_approx(profiled_posts(spark, tables_dir), SCORE_COLUMNS)


def profile_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of each score and of the event time."""
    return Q.profile_histogram(profiled_posts(spark, tables_dir), (*SCORE_COLUMNS, "event_time"))


def profile_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent labels (typed and raw) and texts, with counts and shares."""
    return Q.profile_frequencies(profiled_posts(spark, tables_dir, True), ("sentiment", "raw_sentiment", "text"))


def profile_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length statistics, empty, blank and NULL counts of the raw text columns."""
    return Q.profile_text(_raw(spark, tables_dir), RAW_TEXT_COLUMNS)


def profile_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the scores and the event time."""
    return Q.profile_correlations(profiled_posts(spark, tables_dir), (*SCORE_COLUMNS, "event_time"))


def profile_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values of every raw stored-post column."""
    return Q.profile_distinct_approx(_raw(spark, tables_dir))


REPORT_SCHEMA = "section string, column_name string, metric string, item string, value double"


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All profile sections as one long table ``(section, column_name, metric, item, value)``."""
    return report_of(profiled_posts(spark, tables_dir, True), _raw(spark, tables_dir))


def report_of(posts: DataFrame, raw: DataFrame) -> DataFrame:
    """The report over typed posts (with ``raw_sentiment``) and the raw stored posts."""
    base = posts.drop("raw_sentiment")

    def long(df: DataFrame, section: str, column: str, item, metrics) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            (F.col(column) if column else F.lit(None).cast("string")).alias("column_name"),
            F.inline(F.array(*[
                F.struct(F.lit(m).alias("metric"), (item if item is not None else F.lit(None).cast("string")).alias("item"),
                         F.col(m).cast("double").alias("value"))
                for m in metrics
            ])),
        )

    sections = [
        long(Q.profile_columns(base), "columns", "column_name", F.col("data_type"),
             ("non_null", "missing_share", "distinct_values")),
        long(Q.profile_table(base, ignore=("doc_id",)), "table", None, None,
             ("row_count", "column_count", "missing_cells", "duplicate_rows")),
        long(Q.profile_numeric(base, SCORE_COLUMNS), "numeric", "column_name", None,
             ("n", "min", "max", "mean", "stddev", "p25", "p50", "p75", "skewness", "kurtosis", "zeros")),
        long(Q.profile_histogram(base, (*SCORE_COLUMNS, "event_time")), "histogram", "column_name",
             F.col("bin").cast("string"), ("lower", "upper", "count")),
        long(Q.profile_frequencies(posts, ("sentiment", "raw_sentiment", "text")), "frequencies", "column_name",
             F.col("value"), ("rank", "count", "share")),
        long(Q.profile_text(raw, RAW_TEXT_COLUMNS), "text", "column_name", None,
             ("min_length", "mean_length", "max_length", "empty", "blank", "nulls")),
        long(Q.profile_correlations(base, (*SCORE_COLUMNS, "event_time")), "correlations", "column_a",
             F.col("column_b"), ("n", "correlation")),
    ]
    report = sections[0]
    for s in sections[1:]:
        report = report.unionByName(s)
    return report


def post_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quality report of the stored posts to a report table and return it."""
    # Seven sections read the typed posts; they are computed once and kept,
    # spilling to disk when large, while the report is written.
    posts = profiled_posts(spark, tables_dir, True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path = write_table(report_of(posts, _raw(spark, tables_dir)), new_work_dir(spark, "quality_report"))
    finally:
        posts.unpersist()
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


# Profile statements in DuckDB SQL over the same typed posts.
_PROFILED = NORMALIZED_POSTS_SQL + r"""
, pp AS (SELECT doc_id, text, event_time, sentiment, p_positive, p_negative, p_neutral FROM normalized)
"""

PROFILE_COLUMNS_SQL = _PROFILED + r"""
SELECT 'doc_id' AS column_name, 'string' AS data_type, count(doc_id) AS non_null,
       1 - count(doc_id) / count(*) AS missing_share, count(DISTINCT doc_id) AS distinct_values FROM pp
UNION ALL SELECT 'text', 'string', count(text), 1 - count(text) / count(*), count(DISTINCT text) FROM pp
UNION ALL SELECT 'event_time', 'timestamp', count(event_time), 1 - count(event_time) / count(*),
                 count(DISTINCT event_time) FROM pp
UNION ALL SELECT 'sentiment', 'string', count(sentiment), 1 - count(sentiment) / count(*),
                 count(DISTINCT sentiment) FROM pp
UNION ALL SELECT 'p_positive', 'double', count(p_positive), 1 - count(p_positive) / count(*),
                 count(DISTINCT p_positive) FROM pp
UNION ALL SELECT 'p_negative', 'double', count(p_negative), 1 - count(p_negative) / count(*),
                 count(DISTINCT p_negative) FROM pp
UNION ALL SELECT 'p_neutral', 'double', count(p_neutral), 1 - count(p_neutral) / count(*),
                 count(DISTINCT p_neutral) FROM pp
"""

PROFILE_TABLE_SQL = _PROFILED + r"""
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count,
  CAST(sum((doc_id IS NULL)::INT + (text IS NULL)::INT + (event_time IS NULL)::INT + (sentiment IS NULL)::INT
      + (p_positive IS NULL)::INT + (p_negative IS NULL)::INT + (p_neutral IS NULL)::INT) AS BIGINT) AS missing_cells,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT text, event_time, sentiment, p_positive, p_negative,
                                                 p_neutral FROM pp)) AS BIGINT) AS duplicate_rows
FROM pp
"""

_NUMERIC_ONE = r"""
SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, min({c}) AS min, max({c}) AS max, avg({c}) AS mean,
  stddev_samp({c}) AS stddev, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75,
  CASE WHEN var_pop({c}) > 0 THEN avg(power({c} - m, 3)) / power(var_pop({c}), 1.5) END AS skewness,
  CASE WHEN var_pop({c}) > 0 THEN avg(power({c} - m, 4)) / power(var_pop({c}), 2) - 3 END AS kurtosis,
  CASE WHEN count({c}) > 0 THEN CAST(count(*) FILTER (WHERE {c} = 0) AS BIGINT) END AS zeros
FROM pp, (SELECT avg({c}) AS m FROM pp) mm
"""

PROFILE_NUMERIC_SQL = _PROFILED + "\nUNION ALL\n".join(_NUMERIC_ONE.format(c=c) for c in SCORE_COLUMNS)

_HIST_ONE = r"""
SELECT '{c}' AS column_name, x FROM (SELECT {x} AS x FROM pp) WHERE x IS NOT NULL
"""

PROFILE_HISTOGRAM_SQL = _PROFILED + r"""
, vals AS (""" + "\nUNION ALL\n".join(
    _HIST_ONE.format(c=c, x=c) for c in SCORE_COLUMNS
) + "\nUNION ALL\n" + _HIST_ONE.format(c="event_time", x="epoch_us(event_time) / 1000000.0") + r"""
), rng AS (SELECT column_name, min(x) AS a, max(x) AS b, (max(x) - min(x)) / 10 AS w FROM vals GROUP BY 1),
binned AS (
  SELECT v.column_name, CASE WHEN r.w = 0 THEN 0 ELSE least(greatest(
      CASE WHEN v.x < r.a + floor((v.x - r.a) / r.w) * r.w THEN floor((v.x - r.a) / r.w) - 1
           WHEN v.x >= r.a + (floor((v.x - r.a) / r.w) + 1) * r.w THEN floor((v.x - r.a) / r.w) + 1
           ELSE floor((v.x - r.a) / r.w) END, 0), 9) END AS bin
  FROM vals v JOIN rng r USING (column_name)
)
SELECT r.column_name, CAST(g.bin AS INTEGER) AS bin, r.a + g.bin * r.w AS lower, r.a + (g.bin + 1) * r.w AS upper,
       CAST((SELECT count(*) FROM binned b WHERE b.column_name = r.column_name AND b.bin = g.bin) AS BIGINT) AS count
FROM rng r CROSS JOIN range(0, 10) AS g(bin)
"""

PROFILE_FREQUENCIES_SQL = _PROFILED + r"""
, vals AS (
  SELECT 'sentiment' AS column_name, sentiment AS value FROM pp WHERE sentiment IS NOT NULL
  UNION ALL SELECT 'raw_sentiment', sentiment FROM stored_posts WHERE sentiment IS NOT NULL
  UNION ALL SELECT 'text', text FROM pp WHERE text IS NOT NULL
), counted AS (SELECT column_name, value, count(*) AS count FROM vals GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C" ASC) AS rank,
         sum(count) OVER (PARTITION BY column_name) AS total
  FROM counted
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, CAST(count AS BIGINT) AS count, count / total AS share
FROM ranked WHERE rank <= 5
"""

_TEXT_ONE = r"""
SELECT '{c}' AS column_name, CAST(min(length({c})) AS BIGINT) AS min_length, avg(length({c})) AS mean_length,
  CAST(max(length({c})) AS BIGINT) AS max_length, CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS empty,
  CAST(count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+')) AS BIGINT) AS blank,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls
FROM stored_posts
"""

PROFILE_TEXT_SQL = "\nUNION ALL\n".join(_TEXT_ONE.format(c=c) for c in RAW_TEXT_COLUMNS)

_CORR_ONE = r"""
SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM (SELECT {xa} AS x, {xb} AS y FROM pp) WHERE x IS NOT NULL AND y IS NOT NULL
"""

_CORR_COLS = [(c, c) for c in SCORE_COLUMNS] + [("event_time", "epoch_us(event_time) / 1000000.0")]

PROFILE_CORRELATIONS_SQL = _PROFILED + "\nUNION ALL\n".join(
    _CORR_ONE.format(a=a, b=b, xa=xa, xb=xb)
    for i, (a, xa) in enumerate(_CORR_COLS)
    for (b, xb) in _CORR_COLS[i + 1:]
)
