"""Daily aggregates over fixed-length days and the combined daily view.

Days are ``[start + k*step, start + (k+1)*step)`` for every k whose day ends
at or before ``end``. Rows are placed in days by arithmetic on their time
(no range join), aggregated per day with partial aggregation, and joined to
the day spine, which has one row per day, so empty days keep a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.config import (
    DAILY_END_EPOCH,
    DAILY_KEYWORD_COLUMNS,
    DAILY_KEYWORDS,
    DAILY_START_EPOCH,
    DAY_LABEL_ZONE,
    DAY_SECONDS,
)
from opinion_pulse.functions.days import day_count, day_index, day_index_of_epoch, day_spine
from opinion_pulse.functions.text import keyword_hits


# Day ranges up to this many days (about 270 years) are broadcast as label tables.
MAX_BROADCAST_DAYS = 100_000


class DayRange:
    """A run of fixed-length days with its label zone."""

    def __init__(
        self,
        start: int = DAILY_START_EPOCH,
        end: int = DAILY_END_EPOCH,
        step: int = DAY_SECONDS,
        zone: str = DAY_LABEL_ZONE,
    ) -> None:
        self.start, self.end, self.step, self.zone = start, end, step, zone
        self.days = day_count(start, end, step)
        #: Where the last day ends, in epoch seconds.
        self.last = start + self.days * step

    def spine(self, spark: SparkSession) -> DataFrame:
        return day_spine(spark, self.start, self.end, self.step, self.zone)

    def index_of(self, ts: Column) -> Column:
        """Day index of a timestamp, NULL outside the range."""
        k = day_index(ts, self.start, self.step)
        return F.when((k >= 0) & (k < self.days), k)

    def index_of_epoch(self, epoch_s: Column) -> Column:
        k = day_index_of_epoch(epoch_s, self.start, self.step)
        return F.when((k >= 0) & (k < self.days), k)


def assign_days(df: DataFrame, days: DayRange, time_col: str = "event_time") -> DataFrame:
    """Add ``day_index`` and ``day_start``; rows outside every day are dropped."""
    return (
        df.withColumn("day_index", days.index_of(F.col(time_col)))
        .where(F.col("day_index").isNotNull())
        .withColumn("day_start", F.timestamp_seconds(F.lit(days.start) + F.col("day_index") * days.step))
    )


def place_titles(titles: DataFrame, days: DayRange) -> DataFrame:
    """Give each stored headline its ``day_index``.

    A row falls in the day containing ``epoch_s``; without ``epoch_s``, in the
    day whose label equals ``date``. The label lookup joins a table with one
    row per day of the range.
    """
    spark = titles.sparkSession
    labels = days.spine(spark).select(F.col("date_label").alias("date"), F.col("day_index").alias("label_day"))
    # The label table has one row per day of the range, known before the job runs.
    if days.days <= MAX_BROADCAST_DAYS:
        labels = F.broadcast(labels)
    by_epoch = days.index_of_epoch(F.col("epoch_s"))
    # Compared as stored, so that the scan can skip titles of other times.
    titles = titles.where(F.col("epoch_s").isNull() | ((F.col("epoch_s") >= days.start) & (F.col("epoch_s") < days.last)))
    return (
        titles.join(labels, "date", "left")
        .withColumn(
            "day_index",
            F.when(F.col("epoch_s").isNotNull(), by_epoch).otherwise(F.col("label_day")),
        )
        .drop("label_day")
        .where(F.col("day_index").isNotNull())
    )


def daily_headline_columns(
    placed_titles: DataFrame,
    keywords: Sequence[str] = DAILY_KEYWORDS,
    columns: Sequence[str] = DAILY_KEYWORD_COLUMNS,
) -> DataFrame:
    """Per day index: ``headline_count`` and one count column per keyword."""
    title = F.col("title")
    return placed_titles.groupBy("day_index").agg(
        F.count(F.lit(1)).alias("headline_count"),
        *[F.count_if(title.contains(k)).alias(c) for k, c in zip(keywords, columns)],
    )


def daily_keyword_counts(placed_titles: DataFrame, keywords: Sequence[str] = DAILY_KEYWORDS) -> DataFrame:
    """Long form: per day index and keyword with a hit, the number of headlines."""
    return (
        placed_titles.select("day_index", F.explode(keyword_hits(F.col("title"), keywords)).alias("keyword"))
        .groupBy("day_index", "keyword")
        .agg(F.count(F.lit(1)).alias("headlines"))
    )


def daily_post_columns(placed_posts: DataFrame) -> DataFrame:
    """Per day index: post and label counts, and score means over posts with scores."""
    label = F.col("sentiment")
    return placed_posts.groupBy("day_index").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.count_if(label == "positive").alias("n_positive"),
        F.count_if(label == "negative").alias("n_negative"),
        F.count_if(label == "neutral").alias("n_neutral"),
        F.count(F.col("p_positive")).alias("scored_posts"),
        F.avg("p_positive").alias("avg_positive"),
        F.avg("p_negative").alias("avg_negative"),
        F.avg("p_neutral").alias("avg_neutral"),
    )


COUNT_COLUMNS = ("headline_count", *DAILY_KEYWORD_COLUMNS, "post_count", "n_positive", "n_negative", "n_neutral")
VIEW_COLUMNS = (
    "day_start",
    "date_label",
    *COUNT_COLUMNS,
    "avg_positive",
    "avg_negative",
    "avg_neutral",
)


def on_spine(spine: DataFrame, *per_day: DataFrame, zero: Sequence[str] = ()) -> DataFrame:
    """Left-join per-day aggregates onto the day spine; ``zero`` columns default to 0."""
    out = spine
    for agg in per_day:
        out = out.join(agg, "day_index", "left")
    for c in zero:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return out


def daily_view(
    spark: SparkSession,
    placed_titles: DataFrame,
    placed_posts: DataFrame,
    days: DayRange,
    keywords: Sequence[str] = DAILY_KEYWORDS,
    columns: Sequence[str] = DAILY_KEYWORD_COLUMNS,
) -> DataFrame:
    """One row per day: headline and keyword counts, post and label counts, mean scores.

    Counts are 0 on days without data; means are NULL when no post had scores.
    """
    view = on_spine(
        days.spine(spark),
        daily_headline_columns(placed_titles, keywords, columns),
        daily_post_columns(placed_posts).drop("scored_posts"),
        zero=("headline_count", *columns, "post_count", "n_positive", "n_negative", "n_neutral"),
    )
    return view.select(
        "day_start",
        "date_label",
        "headline_count",
        *columns,
        "post_count",
        "n_positive",
        "n_negative",
        "n_neutral",
        "avg_positive",
        "avg_negative",
        "avg_neutral",
    )


# Dashboard panels and the metrics each shows, in display order.
PANELS = (
    ("keywords", DAILY_KEYWORD_COLUMNS),
    ("volume", ("headline_count", "post_count")),
    ("labels", ("n_positive", "n_negative", "n_neutral")),
    ("scores", ("avg_positive", "avg_negative", "avg_neutral")),
)


def dashboard_series(view: DataFrame) -> DataFrame:
    """Long-format series: one row per day and metric, missing values as 0, in day order."""
    items = []
    order = 0
    for panel, metrics in PANELS:
        for m in metrics:
            items.append(
                F.struct(
                    F.lit(panel).alias("panel"),
                    F.lit(m).alias("metric"),
                    F.lit(order).alias("metric_order"),
                    F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value"),
                )
            )
            order += 1
    return (
        view.select("day_start", F.substring("date_label", 1, 2).alias("day_label"), F.inline(F.array(*items)))
        .orderBy("day_start", "metric_order")
        .select("day_start", "day_label", "panel", "metric", "value")
    )
