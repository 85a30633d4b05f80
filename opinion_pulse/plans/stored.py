"""Jobs over the stored post and headline collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.config import DAILY_END_EPOCH, DAILY_KEYWORDS, DAILY_START_EPOCH, LIST_PAGE_KEYWORDS
from opinion_pulse.operators import records, stored
from opinion_pulse.operators.daily import DayRange, assign_days as place_in_days
from opinion_pulse.functions.epochs import raw_epoch_between
from opinion_pulse.functions.text import contains_any, keyword_hits
from opinion_pulse.session import prepare
from opinion_pulse.sources import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "stored_posts")


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "stored_titles")


def normalize_stored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored post with typed time, label and scores; bad fields NULL, no row dropped."""
    return stored.normalize_posts(_posts(spark, tables_dir))


def validate_epoch_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored timestamp under the lenient and the old strict epoch format."""
    return stored.validate_epochs(_posts(spark, tables_dir))


def filter_time_range(
    spark: SparkSession, tables_dir: str, start: int = DAILY_START_EPOCH, end: int = DAILY_END_EPOCH
) -> DataFrame:
    """Stored posts with ``start <= event_time < end``, comparing timestamps."""
    posts = _posts(spark, tables_dir).where(raw_epoch_between(F.col("timestamp"), start, end))
    posts = stored.normalize_posts(posts)
    t = F.col("event_time")
    return posts.where((t >= F.timestamp_seconds(F.lit(start))) & (t < F.timestamp_seconds(F.lit(end)))).select(
        "doc_id", "event_time"
    )


def assign_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored post with the start of the fixed-length day holding its event time."""
    days = DayRange()
    posts = _posts(spark, tables_dir).where(raw_epoch_between(F.col("timestamp"), days.start, days.last))
    return place_in_days(stored.normalize_posts(posts), days).select("doc_id", "event_time", "day_start")


def encode_stored_posts_as_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully valid stored posts as six-field lines (scores half-up to ten decimals)."""
    posts = stored.normalize_posts(_posts(spark, tables_dir), keep=("doc_id", "text"))
    valid = posts.dropna(subset=["event_time", "sentiment", "p_positive", "p_negative", "p_neutral"])
    return valid.select("doc_id", records.encode_lines(valid, score_format="%.10f").alias("value"))


def label_score_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts whose label disagrees with their scores, or whose scores are no distribution."""
    posts = stored.normalize_posts(_posts(spark, tables_dir)).dropna(
        subset=["sentiment", "p_positive", "p_negative", "p_neutral"]
    )
    pp, pn, pu = F.col("p_positive"), F.col("p_negative"), F.col("p_neutral")
    top = F.greatest(pp, pn, pu)
    own = F.when(F.col("sentiment") == "positive", pp).when(F.col("sentiment") == "negative", pn).otherwise(pu)
    flagged = posts.select(
        "doc_id",
        "sentiment",
        F.when((pp >= pn) & (pp >= pu), "positive").when(pn >= pu, "negative").otherwise("neutral").alias("top_class"),
        (pp + pn + pu).alias("score_sum"),
        (own < top).alias("label_mismatch"),
        (F.abs(pp + pn + pu - F.lit(1.0)) > F.lit(1e-6)).alias("sum_off"),
        ((F.least(pp, pn, pu) < 0) | (F.greatest(pp, pn, pu) > 1)).alias("out_of_range"),
    )
    return flagged.where(F.col("label_mismatch") | F.col("sum_off") | F.col("out_of_range"))


def normalize_stored_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored headlines as title, UTC day and sighting time, whichever way they were written."""
    return stored.normalize_titles(_titles(spark, tables_dir))


def filter_headline_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored headlines containing a list-page keyword as a case-sensitive substring."""
    titles = _titles(spark, tables_dir)
    return titles.where(contains_any(F.col("title"), LIST_PAGE_KEYWORDS))


def match_headline_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored headline and daily keyword it contains."""
    titles = _titles(spark, tables_dir)
    return titles.select("doc_id", F.explode(keyword_hits(F.col("title"), DAILY_KEYWORDS)).alias("keyword"))


def duplicate_stored_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines stored two or more times for the same UTC day, with their document ids."""
    titles = stored.normalize_titles(_titles(spark, tables_dir)).where(F.col("day").isNotNull())
    return (
        titles.groupBy("day", "title")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))
        .where(F.col("copies") >= 2)
    )


# Stored posts typed in DuckDB SQL. The score list is read through JSON after
# turning single quotes into double quotes, an independent route to the same rule.
NORMALIZED_POSTS_SQL = r"""
WITH js AS (
  SELECT *, CASE WHEN starts_with(sentiment_probabilities, '[[[''positive'',')
                  AND json_valid(replace(sentiment_probabilities, '''', '"'))
                 THEN CAST(replace(sentiment_probabilities, '''', '"') AS JSON) END AS j
  FROM stored_posts
), shaped AS (
  SELECT *, (j IS NOT NULL AND json_array_length(j) = 1 AND json_array_length(j, '$[0]') = 3
             AND json_array_length(j, '$[0][0]') = 2 AND json_array_length(j, '$[0][1]') = 2
             AND json_array_length(j, '$[0][2]') = 2
             AND json_type(j, '$[0][0][0]') = 'VARCHAR' AND json_type(j, '$[0][1][0]') = 'VARCHAR'
             AND json_type(j, '$[0][2][0]') = 'VARCHAR'
             AND json_type(j, '$[0][0][1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             AND json_type(j, '$[0][1][1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             AND json_type(j, '$[0][2][1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS ok
  FROM js
), normalized AS (
  SELECT doc_id, text, timestamp AS raw_timestamp, sentiment AS raw_sentiment,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{10}(\.[0-9]{1,6})?')
         THEN make_timestamp(CAST(CAST(timestamp AS DECIMAL(38,6)) * 1000000 AS BIGINT)) END AS event_time,
    CASE WHEN sentiment IN ('[''positive'']', '[''negative'']', '[''neutral'']')
         THEN substr(sentiment, 3, length(sentiment) - 4) END AS sentiment,
    CASE WHEN ok THEN CAST(json_extract(j, '$[0][0][1]') AS DOUBLE) END AS p_positive,
    CASE WHEN ok THEN CAST(json_extract(j, '$[0][1][1]') AS DOUBLE) END AS p_negative,
    CASE WHEN ok THEN CAST(json_extract(j, '$[0][2][1]') AS DOUBLE) END AS p_neutral
  FROM shaped
)
"""

NORMALIZE_STORED_POSTS_SQL = NORMALIZED_POSTS_SQL + r"""
SELECT doc_id, event_time, sentiment, p_positive, p_negative, p_neutral FROM normalized
"""

VALIDATE_EPOCH_STRICT_SQL = r"""
SELECT doc_id,
  CASE WHEN regexp_full_match(timestamp, '[0-9]{10}(\.[0-9]{1,6})?')
       THEN make_timestamp(CAST(CAST(timestamp AS DECIMAL(38,6)) * 1000000 AS BIGINT)) END AS lenient,
  CASE WHEN regexp_full_match(timestamp, '[0-9]{10}\.[0-9]{6}')
       THEN make_timestamp(CAST(CAST(timestamp AS DECIMAL(38,6)) * 1000000 AS BIGINT)) END AS strict
FROM stored_posts
"""

FILTER_TIME_RANGE_SQL = NORMALIZED_POSTS_SQL + r"""
SELECT doc_id, event_time FROM normalized
WHERE event_time >= make_timestamp(CAST(1669849620 AS BIGINT) * 1000000)
  AND event_time < make_timestamp(CAST(1671476400 AS BIGINT) * 1000000)
"""

ASSIGN_DAYS_SQL = NORMALIZED_POSTS_SQL + r"""
SELECT doc_id, event_time,
       make_timestamp((1669849620 + 86400 * CAST(floor((epoch_us(event_time) - 1669849620000000) / 86400000000) AS BIGINT)) * 1000000) AS day_start
FROM normalized
WHERE event_time >= make_timestamp(CAST(1669849620 AS BIGINT) * 1000000)
  AND event_time < make_timestamp(CAST(1669849620 + 18 * 86400 AS BIGINT) * 1000000)
"""

ENCODE_STORED_POSTS_AS_LINES_SQL = NORMALIZED_POSTS_SQL + r"""
SELECT doc_id,
  coalesce(regexp_replace(text, '[;\r\n]', ' ', 'g'), '') || ';'
  || CAST(epoch_us(event_time) // 1000000 AS VARCHAR) || '.' || lpad(CAST(epoch_us(event_time) % 1000000 AS VARCHAR), 6, '0')
  || ';' || sentiment
  || ';' || CAST(CAST(CAST(p_positive AS VARCHAR) AS DECIMAL(38,10)) AS VARCHAR)
  || ';' || CAST(CAST(CAST(p_negative AS VARCHAR) AS DECIMAL(38,10)) AS VARCHAR)
  || ';' || CAST(CAST(CAST(p_neutral AS VARCHAR) AS DECIMAL(38,10)) AS VARCHAR) AS value
FROM normalized
WHERE event_time IS NOT NULL AND sentiment IS NOT NULL
  AND p_positive IS NOT NULL AND p_negative IS NOT NULL AND p_neutral IS NOT NULL
"""

LABEL_SCORE_CONSISTENCY_SQL = NORMALIZED_POSTS_SQL + r"""
, f AS (
  SELECT doc_id, sentiment,
    CASE WHEN p_positive >= p_negative AND p_positive >= p_neutral THEN 'positive'
         WHEN p_negative >= p_neutral THEN 'negative' ELSE 'neutral' END AS top_class,
    p_positive + p_negative + p_neutral AS score_sum,
    (CASE sentiment WHEN 'positive' THEN p_positive WHEN 'negative' THEN p_negative ELSE p_neutral END)
      < greatest(p_positive, p_negative, p_neutral) AS label_mismatch,
    abs(p_positive + p_negative + p_neutral - 1.0) > 1e-6 AS sum_off,
    least(p_positive, p_negative, p_neutral) < 0 OR greatest(p_positive, p_negative, p_neutral) > 1 AS out_of_range
  FROM normalized
  WHERE sentiment IS NOT NULL AND p_positive IS NOT NULL
)
SELECT * FROM f WHERE label_mismatch OR sum_off OR out_of_range
"""

TITLES_WITH_DAY_SQL = r"""
WITH titled AS (
  SELECT doc_id, title, date, epoch_s,
    CASE WHEN epoch_s IS NOT NULL THEN CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE)
         WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN TRY_CAST(try_strptime(date, '%d.%m.%Y') AS DATE)
    END AS day,
    CASE WHEN epoch_s IS NOT NULL THEN make_timestamp(epoch_s * 1000000) END AS seen_at
  FROM stored_titles
)
"""

NORMALIZE_STORED_TITLES_SQL = TITLES_WITH_DAY_SQL + r"""
SELECT doc_id, title, day, seen_at FROM titled
"""

FILTER_HEADLINE_KEYWORDS_SQL = r"""
SELECT doc_id, date, title, epoch_s FROM stored_titles
WHERE contains(title, 'Flüchtling') OR contains(title, 'Weidel') OR contains(title, 'Wagenknecht')
   OR contains(title, 'Ukraine')
"""

MATCH_HEADLINE_KEYWORDS_SQL = r"""
SELECT t.doc_id, k.keyword
FROM stored_titles t
JOIN (VALUES ('Flüchtling'), ('Weidel'), ('Wagenknecht'), ('Ukraine'), ('AfD'), ('Putin')) AS k(keyword)
  ON contains(t.title, k.keyword)
"""

DUPLICATE_STORED_TITLES_SQL = TITLES_WITH_DAY_SQL + r"""
SELECT day, title, CAST(count(*) AS BIGINT) AS copies, list_sort(list(doc_id)) AS doc_ids
FROM titled WHERE day IS NOT NULL
GROUP BY day, title HAVING count(*) >= 2
"""
