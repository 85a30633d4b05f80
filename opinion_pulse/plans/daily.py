"""Daily views over fixed-length days, their long forms and the dashboard series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opinion_pulse.config import (
    DAILY_END_EPOCH,
    DAILY_KEYWORD_COLUMNS,
    DAILY_KEYWORDS,
    DAILY_START_EPOCH,
    DAY_LABEL_ZONE,
    DAY_SECONDS,
)
from opinion_pulse.functions.text import keyword_hits
from opinion_pulse.operators import daily, stored
from opinion_pulse.operators.daily import DayRange
from opinion_pulse.plans.stored import NORMALIZED_POSTS_SQL
from opinion_pulse.session import new_work_dir, prepare
from opinion_pulse.functions.epochs import raw_epoch_between
from opinion_pulse.sources import overwrite_partitions, read_table
from opinion_pulse.streaming.headline_store import read_store


def _placed_titles(spark: SparkSession, tables_dir: str, days: DayRange) -> DataFrame:
    prepare(spark)
    return daily.place_titles(read_table(spark, tables_dir, "stored_titles"), days)


def _placed_posts(spark: SparkSession, tables_dir: str, days: DayRange, keep=("doc_id",)) -> DataFrame:
    prepare(spark)
    posts = read_table(spark, tables_dir, "stored_posts").where(raw_epoch_between(F.col("timestamp"), days.start, days.last))
    posts = stored.normalize_posts(posts, keep=keep)
    return daily.assign_days(posts, days)


def _with_day_start(df: DataFrame, days: DayRange) -> DataFrame:
    return df.withColumn("day_start", F.timestamp_seconds(F.lit(days.start) + F.col("day_index") * days.step))


def daily_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and keyword with a hit: the number of stored headlines containing it."""
    days = DayRange()
    counts = daily.daily_keyword_counts(_placed_titles(spark, tables_dir, days))
    return _with_day_start(counts, days).select("day_start", "keyword", "headlines")


def daily_keyword_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the range: one headline count column per keyword, 0 without hits."""
    days = DayRange()
    per_day = daily.daily_headline_columns(_placed_titles(spark, tables_dir, days))
    return daily.on_spine(days.spine(spark), per_day, zero=DAILY_KEYWORD_COLUMNS).select(
        "day_start", *DAILY_KEYWORD_COLUMNS
    )


def daily_headline_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the range: the number of stored headlines, keyword or not."""
    days = DayRange()
    per_day = daily.daily_headline_columns(_placed_titles(spark, tables_dir, days))
    return daily.on_spine(days.spine(spark), per_day, zero=("headline_count",)).select(
        "day_start", "headline_count"
    )


def daily_post_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the range: the number of stored posts, whatever their label or scores."""
    days = DayRange()
    per_day = daily.daily_post_columns(_placed_posts(spark, tables_dir, days))
    return daily.on_spine(days.spine(spark), per_day, zero=("post_count",)).select("day_start", "post_count")


def daily_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the range: stored posts per known label; unknown labels count in none."""
    days = DayRange()
    per_day = daily.daily_post_columns(_placed_posts(spark, tables_dir, days))
    cols = ("n_positive", "n_negative", "n_neutral")
    return daily.on_spine(days.spine(spark), per_day, zero=cols).select("day_start", *cols)


def daily_score_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the range: mean scores over the stored posts with readable scores."""
    days = DayRange()
    per_day = daily.daily_post_columns(_placed_posts(spark, tables_dir, days))
    return daily.on_spine(days.spine(spark), per_day, zero=("scored_posts",)).select(
        "day_start", "scored_posts", "avg_positive", "avg_negative", "avg_neutral"
    )


def compute_daily_view(
    spark: SparkSession,
    tables_dir: str,
    start: int = DAILY_START_EPOCH,
    end: int = DAILY_END_EPOCH,
    keywords: Sequence[str] = DAILY_KEYWORDS,
    columns: Sequence[str] = DAILY_KEYWORD_COLUMNS,
    zone: str = DAY_LABEL_ZONE,
    step: int = DAY_SECONDS,
    store: str | None = None,
) -> DataFrame:
    """The daily view of stored headlines and stored posts, without writing it.

    Headlines come from the headline store at ``store``, or else from the stored titles.
    """
    days = DayRange(start, end, step, zone)
    return daily.daily_view(
        spark,
        daily.place_titles(read_store(spark, store), days) if store else _placed_titles(spark, tables_dir, days),
        _placed_posts(spark, tables_dir, days),
        days,
        keywords,
        columns,
    )


def run_daily_view_job(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    start: int = DAILY_START_EPOCH,
    end: int = DAILY_END_EPOCH,
    keywords: Sequence[str] = DAILY_KEYWORDS,
    columns: Sequence[str] = DAILY_KEYWORD_COLUMNS,
    zone: str = DAY_LABEL_ZONE,
    store: str | None = None,
) -> DataFrame:
    """Compute the daily view for a range and write it to ``output``, replacing recomputed days.

    The table is partitioned by ``date_label``; a rerun overwrites exactly the
    days it recomputes, so every day keeps one row.
    """
    view = compute_daily_view(spark, tables_dir, start, end, keywords, columns, zone, store=store)
    overwrite_partitions(view, output, ["date_label"])
    return read_daily_view(spark, output, columns)


def read_daily_view(spark: SparkSession, path: str, columns: Sequence[str] = DAILY_KEYWORD_COLUMNS) -> DataFrame:
    order = ["day_start", "date_label", "headline_count", *columns, "post_count", "n_positive", "n_negative",
             "n_neutral", "avg_positive", "avg_negative", "avg_neutral"]
    return spark.read.parquet(path).select(*order)


def build_daily_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily view of the tracked range, written to a daily view table and read back."""
    return run_daily_view_job(spark, tables_dir, new_work_dir(spark, "daily_view"))


def dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-format daily series for the four dashboard panels, missing values as 0."""
    return daily.dashboard_series(compute_daily_view(spark, tables_dir))


def keyword_post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and keyword: stored posts mentioning it and their mean scores."""
    days = DayRange()
    posts = _placed_posts(spark, tables_dir, days, keep=("doc_id", "text"))
    hits = posts.select(
        "day_index", "p_positive", "p_negative", "p_neutral",
        F.explode(keyword_hits(F.col("text"), DAILY_KEYWORDS)).alias("keyword"),
    )
    out = hits.groupBy("day_index", "keyword").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("p_positive").alias("avg_positive"),
        F.avg("p_negative").alias("avg_negative"),
        F.avg("p_neutral").alias("avg_neutral"),
    )
    return _with_day_start(out, days).select(
        "day_start", "keyword", "posts", "avg_positive", "avg_negative", "avg_neutral"
    )


def _pearson(x, y):
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def keyword_sentiment_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Across days with posts, Pearson correlation of each keyword count with mean scores."""
    view = compute_daily_view(spark, tables_dir)
    # Days without posts give no value; grouping them too keeps a row for every keyword.
    count = F.when(F.col("avg_positive").isNotNull(), F.col("x"))
    long = view.select(
        "avg_positive",
        "avg_negative",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("keyword_column"), F.col(c).cast("double").alias("x"))
                      for c in DAILY_KEYWORD_COLUMNS])
        ),
    ).withColumn("x", count)
    return long.groupBy("keyword_column").agg(
        F.count("x").alias("days"),
        _pearson(F.col("x"), F.col("avg_positive")).alias("corr_positive"),
        _pearson(F.col("x"), F.col("avg_negative")).alias("corr_negative"),
    )


def headline_keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and pair of keywords: stored headlines containing both."""
    days = DayRange()
    titles = _placed_titles(spark, tables_dir, days)
    hits = keyword_hits(F.col("title"), DAILY_KEYWORDS)
    pairs = F.flatten(
        F.transform(
            hits,
            lambda a, i: F.transform(
                F.slice(hits, i + 2, F.lit(len(DAILY_KEYWORDS))),
                lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")),
            ),
        )
    )
    out = (
        titles.select("day_index", F.inline(pairs))
        .groupBy("day_index", "keyword_a", "keyword_b")
        .agg(F.count(F.lit(1)).alias("headlines"))
    )
    return _with_day_start(out, days).select("day_start", "keyword_a", "keyword_b", "headlines")


# Daily view inputs in DuckDB SQL: 18 days from 2022-11-30 23:07 UTC, labels in
# Europe/Berlin, headlines placed by epoch_s or by label, posts typed as stored.
DAYS_SQL = r"""
, days AS (
  SELECT k AS day_index,
         make_timestamp((1669849620 + 86400 * k) * 1000000) AS day_start,
         strftime(timezone('Europe/Berlin', to_timestamp(1669849620 + 86400 * k)), '%d.%m.%Y') AS date_label
  FROM range(0, 18) AS r(k)
), placed_titles AS (
  SELECT t.*, d.day_index
  FROM stored_titles t JOIN days d
    ON (t.epoch_s IS NOT NULL AND t.epoch_s >= 1669849620 + 86400 * d.day_index
        AND t.epoch_s < 1669849620 + 86400 * (d.day_index + 1))
    OR (t.epoch_s IS NULL AND t.date = d.date_label)
), placed_posts AS (
  SELECT n.*, d.day_index
  FROM normalized n JOIN days d
    ON n.event_time >= d.day_start AND n.event_time < d.day_start + INTERVAL 1 DAY
), kw AS (
  SELECT * FROM (VALUES (1, 'Flüchtling', 'kw_fluechtling'), (2, 'Weidel', 'kw_weidel'),
                        (3, 'Wagenknecht', 'kw_wagenknecht'), (4, 'Ukraine', 'kw_ukraine'),
                        (5, 'AfD', 'kw_afd'), (6, 'Putin', 'kw_putin')) AS k(pos, keyword, col)
)
"""

_BASE = NORMALIZED_POSTS_SQL

DAILY_KEYWORD_COUNTS_SQL = _BASE + DAYS_SQL + r"""
SELECT d.day_start, kw.keyword, CAST(count(*) AS BIGINT) AS headlines
FROM placed_titles t JOIN kw ON contains(t.title, kw.keyword) JOIN days d USING (day_index)
GROUP BY d.day_start, kw.keyword
"""

DAILY_VIEW_SQL = _BASE + DAYS_SQL + r"""
, h AS (
  SELECT day_index, count(*) AS headline_count,
    count(*) FILTER (WHERE contains(title, 'Flüchtling')) AS kw_fluechtling,
    count(*) FILTER (WHERE contains(title, 'Weidel')) AS kw_weidel,
    count(*) FILTER (WHERE contains(title, 'Wagenknecht')) AS kw_wagenknecht,
    count(*) FILTER (WHERE contains(title, 'Ukraine')) AS kw_ukraine,
    count(*) FILTER (WHERE contains(title, 'AfD')) AS kw_afd,
    count(*) FILTER (WHERE contains(title, 'Putin')) AS kw_putin
  FROM placed_titles GROUP BY day_index
), p AS (
  SELECT day_index, count(*) AS post_count,
    count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
    count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
    count(*) FILTER (WHERE sentiment = 'neutral') AS n_neutral,
    count(p_positive) AS scored_posts,
    avg(p_positive) AS avg_positive, avg(p_negative) AS avg_negative, avg(p_neutral) AS avg_neutral
  FROM placed_posts GROUP BY day_index
), view AS (
  SELECT d.day_start, d.date_label,
    CAST(coalesce(h.headline_count, 0) AS BIGINT) AS headline_count,
    CAST(coalesce(h.kw_fluechtling, 0) AS BIGINT) AS kw_fluechtling,
    CAST(coalesce(h.kw_weidel, 0) AS BIGINT) AS kw_weidel,
    CAST(coalesce(h.kw_wagenknecht, 0) AS BIGINT) AS kw_wagenknecht,
    CAST(coalesce(h.kw_ukraine, 0) AS BIGINT) AS kw_ukraine,
    CAST(coalesce(h.kw_afd, 0) AS BIGINT) AS kw_afd,
    CAST(coalesce(h.kw_putin, 0) AS BIGINT) AS kw_putin,
    CAST(coalesce(p.post_count, 0) AS BIGINT) AS post_count,
    CAST(coalesce(p.n_positive, 0) AS BIGINT) AS n_positive,
    CAST(coalesce(p.n_negative, 0) AS BIGINT) AS n_negative,
    CAST(coalesce(p.n_neutral, 0) AS BIGINT) AS n_neutral,
    CAST(coalesce(p.scored_posts, 0) AS BIGINT) AS scored_posts,
    p.avg_positive, p.avg_negative, p.avg_neutral
  FROM days d LEFT JOIN h USING (day_index) LEFT JOIN p USING (day_index)
)
"""

BUILD_DAILY_VIEW_SQL = DAILY_VIEW_SQL + r"""
SELECT day_start, date_label, headline_count, kw_fluechtling, kw_weidel, kw_wagenknecht, kw_ukraine, kw_afd,
       kw_putin, post_count, n_positive, n_negative, n_neutral, avg_positive, avg_negative, avg_neutral
FROM view
"""

DAILY_KEYWORD_COLUMNS_SQL = DAILY_VIEW_SQL + r"""
SELECT day_start, kw_fluechtling, kw_weidel, kw_wagenknecht, kw_ukraine, kw_afd, kw_putin FROM view
"""

DAILY_HEADLINE_COUNT_SQL = DAILY_VIEW_SQL + "SELECT day_start, headline_count FROM view"
DAILY_POST_COUNT_SQL = DAILY_VIEW_SQL + "SELECT day_start, post_count FROM view"
DAILY_LABEL_COUNTS_SQL = DAILY_VIEW_SQL + "SELECT day_start, n_positive, n_negative, n_neutral FROM view"
DAILY_SCORE_MEANS_SQL = DAILY_VIEW_SQL + (
    "SELECT day_start, scored_posts, avg_positive, avg_negative, avg_neutral FROM view"
)

DASHBOARD_SERIES_SQL = DAILY_VIEW_SQL + r"""
SELECT day_start, substr(date_label, 1, 2) AS day_label, m.panel, m.metric,
  coalesce(CASE m.metric
    WHEN 'kw_fluechtling' THEN CAST(kw_fluechtling AS DOUBLE) WHEN 'kw_weidel' THEN CAST(kw_weidel AS DOUBLE)
    WHEN 'kw_wagenknecht' THEN CAST(kw_wagenknecht AS DOUBLE) WHEN 'kw_ukraine' THEN CAST(kw_ukraine AS DOUBLE)
    WHEN 'kw_afd' THEN CAST(kw_afd AS DOUBLE) WHEN 'kw_putin' THEN CAST(kw_putin AS DOUBLE)
    WHEN 'headline_count' THEN CAST(headline_count AS DOUBLE) WHEN 'post_count' THEN CAST(post_count AS DOUBLE)
    WHEN 'n_positive' THEN CAST(n_positive AS DOUBLE) WHEN 'n_negative' THEN CAST(n_negative AS DOUBLE)
    WHEN 'n_neutral' THEN CAST(n_neutral AS DOUBLE) WHEN 'avg_positive' THEN avg_positive
    WHEN 'avg_negative' THEN avg_negative WHEN 'avg_neutral' THEN avg_neutral END, 0.0) AS value
FROM view CROSS JOIN (VALUES
  ('keywords', 'kw_fluechtling'), ('keywords', 'kw_weidel'), ('keywords', 'kw_wagenknecht'),
  ('keywords', 'kw_ukraine'), ('keywords', 'kw_afd'), ('keywords', 'kw_putin'),
  ('volume', 'headline_count'), ('volume', 'post_count'),
  ('labels', 'n_positive'), ('labels', 'n_negative'), ('labels', 'n_neutral'),
  ('scores', 'avg_positive'), ('scores', 'avg_negative'), ('scores', 'avg_neutral')) AS m(panel, metric)
"""

KEYWORD_POST_SENTIMENT_SQL = _BASE + DAYS_SQL + r"""
SELECT d.day_start, kw.keyword, CAST(count(*) AS BIGINT) AS posts,
       avg(p.p_positive) AS avg_positive, avg(p.p_negative) AS avg_negative, avg(p.p_neutral) AS avg_neutral
FROM placed_posts p JOIN kw ON contains(p.text, kw.keyword) JOIN days d USING (day_index)
GROUP BY d.day_start, kw.keyword
"""

KEYWORD_SENTIMENT_CORRELATION_SQL = DAILY_VIEW_SQL + r"""
, long AS (
  SELECT k.col AS keyword_column, CASE k.col
      WHEN 'kw_fluechtling' THEN kw_fluechtling WHEN 'kw_weidel' THEN kw_weidel
      WHEN 'kw_wagenknecht' THEN kw_wagenknecht WHEN 'kw_ukraine' THEN kw_ukraine
      WHEN 'kw_afd' THEN kw_afd ELSE kw_putin END AS x, avg_positive, avg_negative
  FROM view CROSS JOIN kw AS k WHERE avg_positive IS NOT NULL
)
SELECT keyword_column, CAST(count(*) AS BIGINT) AS days,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(avg_positive) > 0
       THEN covar_samp(x, avg_positive) / (stddev_samp(x) * stddev_samp(avg_positive)) END AS corr_positive,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(avg_negative) > 0
       THEN covar_samp(x, avg_negative) / (stddev_samp(x) * stddev_samp(avg_negative)) END AS corr_negative
FROM long GROUP BY keyword_column
"""

HEADLINE_KEYWORD_COOCCURRENCE_SQL = _BASE + DAYS_SQL + r"""
SELECT d.day_start, a.keyword AS keyword_a, b.keyword AS keyword_b, CAST(count(*) AS BIGINT) AS headlines
FROM placed_titles t
JOIN kw a ON contains(t.title, a.keyword)
JOIN kw b ON contains(t.title, b.keyword) AND b.pos > a.pos
JOIN days d USING (day_index)
GROUP BY d.day_start, a.keyword, b.keyword
"""


def daily_sentiment_trend(spark: SparkSession, tables_dir: str, days_back: int = 7) -> DataFrame:
    """Per day: mean scores over the day and the ``days_back - 1`` days before, weighted by posts.

    Daily means cannot be averaged as they are; the trailing window adds up
    per-day sums and counts of scored posts instead. Days without scored
    posts in the whole window have NULL means.
    """
    days = DayRange()
    posts = _placed_posts(spark, tables_dir, days)
    sums = posts.where(F.col("p_positive").isNotNull()).groupBy("day_index").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("p_positive").alias("s_pos"),
        F.sum("p_negative").alias("s_neg"),
        F.sum("p_neutral").alias("s_neu"),
    )
    # One row per day of the range: the window runs over the day spine.
    trailing = Window.orderBy("day_index").rowsBetween(-(days_back - 1), 0)
    spine = daily.on_spine(days.spine(spark), sums, zero=("n",))
    n = F.sum("n").over(trailing)
    return spine.select(
        "day_start",
        "date_label",
        n.alias("window_posts"),
        F.try_divide(F.sum("s_pos").over(trailing), n).alias("trend_positive"),
        F.try_divide(F.sum("s_neg").over(trailing), n).alias("trend_negative"),
        F.try_divide(F.sum("s_neu").over(trailing), n).alias("trend_neutral"),
    )


DAILY_SENTIMENT_TREND_SQL = DAILY_VIEW_SQL + r"""
, sums AS (
  SELECT day_index, count(*) AS n, sum(p_positive) AS s_pos, sum(p_negative) AS s_neg, sum(p_neutral) AS s_neu
  FROM placed_posts WHERE p_positive IS NOT NULL GROUP BY day_index
), filled AS (
  SELECT d.day_index, d.day_start, d.date_label, coalesce(s.n, 0) AS n, s.s_pos, s.s_neg, s.s_neu
  FROM days d LEFT JOIN sums s USING (day_index)
)
SELECT day_start, date_label,
  CAST(sum(n) OVER w AS BIGINT) AS window_posts,
  CASE WHEN sum(n) OVER w > 0 THEN sum(s_pos) OVER w / sum(n) OVER w END AS trend_positive,
  CASE WHEN sum(n) OVER w > 0 THEN sum(s_neg) OVER w / sum(n) OVER w END AS trend_negative,
  CASE WHEN sum(n) OVER w > 0 THEN sum(s_neu) OVER w / sum(n) OVER w END AS trend_neutral
FROM filled
WINDOW w AS (ORDER BY day_index ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def label_agreement_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the range: how often the stored label equals the current scorer's label.

    Over stored posts with a valid label and non-empty text, placed in the
    days of the daily view: ``posts`` counts them, ``agreeing`` counts those
    whose stored label equals the label the scorer gives their raw text, and
    ``agreement`` is the share. A falling share flags drift between the
    model that stored the labels and the one scoring live posts.
    """
    from opinion_pulse.functions.sentiment import lexicon_scores

    days = DayRange()
    posts = _placed_posts(spark, tables_dir, days, keep=("doc_id", "text")).where(
        F.col("sentiment").isNotNull() & F.col("text").isNotNull() & (F.col("text") != "")
    )
    scored = posts.select("day_index", "sentiment", lexicon_scores(F.col("text")).getField("sentiment").alias("now"))
    out = scored.groupBy("day_index").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("sentiment") == F.col("now")).alias("agreeing")
    )
    return _with_day_start(out, days).select(
        "day_start", "posts", "agreeing", (F.col("agreeing") / F.col("posts")).alias("agreement")
    )
