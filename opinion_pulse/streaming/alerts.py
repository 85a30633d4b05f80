"""Alerts on sentiment windows with far more posts of a label than in the day before.

The job follows the table of closed windows. Windows are appended in the order of
time, so all that a new window is compared with is there when it comes. Each batch
writes a folder of its own, and writes it again if it was cut off, so a restart
neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from opinion_pulse.config import SENTIMENT_CLASSES, WINDOW_TRIGGER
from opinion_pulse.schemas import SENTIMENT_WINDOWS
from opinion_pulse.sources.files import make_folder

STEP = 900
#: Windows that a window is compared with: those of the 24 hours before it.
BASE = 96
DEVIATIONS = 3

SENTIMENT_ALERTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("sentiment_count", T.LongType()),
        T.StructField("base_mean", T.DoubleType()),
        T.StructField("base_stddev", T.DoubleType()),
    ]
)


def sentiment_spikes(windows: DataFrame) -> DataFrame:
    """Windows whose count is more than three standard deviations above the mean of the day before.

    Windows without posts of a label count as 0. Counts are compared as whole
    numbers: with the sum s and the sum of squares q of the n windows before, c is
    above the bound if n c - s is positive and its square above 9 (n q - s^2).
    Nothing is reported unless some window lies 24 to 48 hours back.
    """
    starts = windows.select("window_start", F.unix_seconds("window_start").alias("second"))
    counts = windows.where(F.col("sentiment").isin(*SENTIMENT_CLASSES)).select("window_start", "sentiment", "sentiment_count")
    count = F.col("sentiment_count").cast("decimal(18,0)")
    # One row for each quarter hour and label.
    before = Window.partitionBy("sentiment").orderBy(F.unix_seconds("window_start")).rangeBetween(-BASE * STEP, -1)
    nothing = F.lit(0).cast("decimal(38,0)")
    summed = counts.withColumns({"s": F.coalesce(F.sum(count).over(before), nothing), "q": F.coalesce(F.sum(count * count).over(before), nothing)})
    s = F.col("s").cast("decimal(18,0)")
    above, spread = (count * BASE - s).cast("decimal(18,0)"), F.col("q") * BASE - s * s
    spikes = summed.where((above > 0) & (above * above > spread * DEVIATIONS**2))
    found = spikes.select(
        "window_start", "sentiment", "sentiment_count",
        (s.cast("double") / BASE).alias("base_mean"), (F.sqrt(spread.cast("double")) / BASE).alias("base_stddev"),
    )
    day = BASE * STEP
    earlier = F.explode(F.sequence(F.unix_seconds("window_start") - 2 * day, F.unix_seconds("window_start") - day - STEP, F.lit(STEP)))
    known = found.select("window_start", earlier.alias("second")).join(starts.select("second"), "second", "left_semi")
    return found.join(known, "window_start", "left_semi")


def alert_batch(batch: DataFrame, number: int, windows: str, alerts: str) -> None:
    """Compare a batch of new windows with those of the two days before."""
    first, last = batch.agg(F.min("window_start"), F.max("window_start")).first()
    if first is None:
        return
    near = F.col("window_start").between(F.lit(first) - F.expr("INTERVAL 48 HOURS"), F.lit(last))
    known = batch.sparkSession.read.schema(SENTIMENT_WINDOWS).parquet(windows).where(near)
    found = sentiment_spikes(known).join(batch.select("window_start", "sentiment"), ["window_start", "sentiment"], "left_semi")
    found.coalesce(1).write.mode("overwrite").parquet(f"{alerts}/batch={number}")


def start_alerts(spark: SparkSession, windows: str, alerts: str, checkpoint: str, trigger: str | None = WINDOW_TRIGGER) -> StreamingQuery:
    """Keep watching the windows that the live flow appends; without a trigger, those appended so far."""
    for folder in (windows, alerts):
        make_folder(spark, folder)
    stream = spark.readStream.schema(SENTIMENT_WINDOWS).parquet(windows)
    writer = stream.writeStream.foreachBatch(lambda batch, number: alert_batch(batch, number, windows, alerts))
    writer = writer.option("checkpointLocation", checkpoint).queryName("sentiment_alerts")
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    return spark.read.schema(SENTIMENT_ALERTS).parquet(alerts).select(*SENTIMENT_ALERTS.names)
