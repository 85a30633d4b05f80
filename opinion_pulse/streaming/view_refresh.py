"""Bring the stored daily view up to date: recompute the days that got new posts or headlines, and only those.

The job follows the post archive and the headline store as one stream. Its checkpoint
remembers what the last run has seen, and a run that was cut off is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.operators import daily
from opinion_pulse.operators.daily import VIEW_COLUMNS, DayRange
from opinion_pulse.schemas import HEADLINE_STORE, SCORED_POSTS
from opinion_pulse.sources import overwrite_partitions
from opinion_pulse.sources.files import folders_in
from opinion_pulse.streaming.archive import read_clean_post_archive
from opinion_pulse.streaming.headline_store import read_store

CHANGES = "day_start timestamp, new_posts long, new_headlines long"


def _refresh(news: DataFrame, run: int, archive: str, store: str, view: str, report: str, days: DayRange) -> None:
    """Recompute the days of ``news`` into ``report``, and from there into the view."""
    spark = news.sparkSession
    counts = news.groupBy("day_index").agg(F.count_if("is_post").alias("new_posts"), F.count_if(~F.col("is_post")).alias("new_headlines"))
    # One row for each changed day of the range.
    changed = {r.day_index: (r.new_posts, r.new_headlines) for r in counts.collect()}
    starts = [days.start + i * days.step for i in changed]
    dates = spark.createDataFrame([(s,) for s in starts], "s long").select(
        F.explode(F.sequence(F.to_date(F.timestamp_seconds("s")), F.to_date(F.timestamp_seconds(F.col("s") + days.step))))
    )
    posts = read_clean_post_archive(spark, archive).where(F.col("day").isin([r[0] for r in dates.distinct().collect()]))
    of_changed = F.col("day_index").isin(list(changed))
    posts = daily.assign_days(posts, days).where(of_changed)
    titles = daily.place_titles(read_store(spark, store), days).where(of_changed)
    rows = daily.daily_view(spark, titles, posts, days)
    new = spark.createDataFrame([(s, *n) for s, n in zip(starts, changed.values(), strict=True)], "s long, new_posts long, new_headlines long")
    new = new.select(F.timestamp_seconds("s").alias("day_start"), "new_posts", "new_headlines")
    path = f"{report}/run={run}"
    rows.join(F.broadcast(new), "day_start").write.mode("overwrite").parquet(path)
    overwrite_partitions(spark.read.parquet(path).select(*VIEW_COLUMNS), view, ["date_label"])


def refresh_view(spark: SparkSession, archive: str, store: str, view: str, report: str, checkpoint: str, days: DayRange | None = None) -> DataFrame:
    """Rewrite the changed days of the view at ``view`` and return them with the number of their new posts and headlines.

    archive: cleaned posts by day; store: the headline store. ``report`` keeps the
    rows of every run. Without new input nothing is written, and no rows are returned.
    """
    days = days or DayRange()
    posts = spark.readStream.schema(SCORED_POSTS).parquet(archive)
    titles = spark.readStream.schema(HEADLINE_STORE).parquet(store)
    news = daily.assign_days(posts, days).select("day_index", F.lit(True).alias("is_post")).unionByName(
        daily.place_titles(titles, days).select("day_index", F.lit(False).alias("is_post"))
    )
    before = set(folders_in(spark, report))
    writer = news.writeStream.foreachBatch(lambda batch, run: _refresh(batch, run, archive, store, view, report, days))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    new = [f"{report}/{run}" for run in folders_in(spark, report) if run not in before]
    columns = ["day_start", "new_posts", "new_headlines", *VIEW_COLUMNS[1:]]
    if new:
        return spark.read.parquet(*new).select(*columns)
    empty = daily.daily_view(spark, daily.place_titles(read_store(spark, store), days), daily.assign_days(read_clean_post_archive(spark, archive), days), days)
    return empty.where("false").withColumns({"new_posts": F.lit(0).cast("long"), "new_headlines": F.lit(0).cast("long")}).select(*columns)
