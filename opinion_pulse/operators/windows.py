"""Per-label sentiment over epoch-aligned tumbling windows, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opinion_pulse.session import cut_lineage

from opinion_pulse.config import ALLOWED_LATENESS, WINDOW_LENGTH


def with_lateness(df: DataFrame, time_col: str = "event_time", delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Watermark at the latest event time minus ``delay``; windows behind it are closed."""
    return df.withWatermark(time_col, delay)


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def interval_seconds(interval: str) -> int:
    """Seconds of an interval written ``"<n> <unit>"``, e.g. ``"15 minutes"``."""
    n, unit = interval.split()
    return int(n) * _UNIT_SECONDS[unit.lower().rstrip("s")]


# A stream's first micro-batch runs with the watermark at the epoch, so a
# window ending at or before 1970-01-01 would be discarded as late. Stateful
# window jobs therefore aggregate on event times moved forward by a whole
# number of windows spanning about 2000 years, and move the bounds back.
_EPOCH_SHIFT_SECONDS = 64_000_000_000


def epoch_shift(size: str) -> int:
    step = interval_seconds(size)
    return -(-_EPOCH_SHIFT_SECONDS // step) * step


def watermark_shifted(
    df: DataFrame, size: str = WINDOW_LENGTH, delay: str = ALLOWED_LATENESS, time_col: str = "event_time"
) -> DataFrame:
    """Add ``_shifted_time`` (event time moved forward) carrying the watermark."""
    shift = F.expr(f"INTERVAL {epoch_shift(size)} SECONDS")
    return df.withColumn("_shifted_time", F.col(time_col) + shift).withWatermark("_shifted_time", delay)


def shifted_window_sentiment(shifted: DataFrame, size: str = WINDOW_LENGTH) -> DataFrame:
    """Window sentiment over ``_shifted_time``, with window bounds moved back."""
    shift = F.expr(f"INTERVAL {epoch_shift(size)} SECONDS")
    windows = window_sentiment(shifted, size, "_shifted_time")
    return windows.withColumn("window_start", F.col("window_start") - shift).withColumn(
        "window_end", F.col("window_end") - shift
    )


def streaming_window_sentiment(
    scored: DataFrame,
    size: str = WINDOW_LENGTH,
    delay: str = ALLOWED_LATENESS,
    time_col: str = "event_time",
) -> DataFrame:
    """Watermarked window sentiment; each window is emitted once, when it closes.

    Equal to :func:`window_sentiment` restricted to closed windows, for any
    event time a timestamp can hold.
    """
    return shifted_window_sentiment(watermark_shifted(scored, size, delay, time_col), size)


def window_sentiment(
    scored: DataFrame,
    size: str = WINDOW_LENGTH,
    time_col: str = "event_time",
) -> DataFrame:
    """Count and mean scores per label and window; means are within the label.

    On batch input every window with rows is returned; streaming jobs use
    :func:`streaming_window_sentiment`, which emits each window once it closes.
    """
    return (
        scored.groupBy(F.window(time_col, size).alias("w"), F.col("sentiment"))
        .agg(
            F.count(F.lit(1)).alias("sentiment_count"),
            F.avg("p_positive").alias("avg_positive"),
            F.avg("p_negative").alias("avg_negative"),
            F.avg("p_neutral").alias("avg_neutral"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "sentiment",
            "sentiment_count",
            "avg_positive",
            "avg_negative",
            "avg_neutral",
        )
    )


def closed_windows(windows: DataFrame, max_event_time, delay_seconds: int) -> DataFrame:
    """Windows whose end is at most ``max_event_time - delay``: what a stream has emitted."""
    return windows.where(F.col("window_end") <= max_event_time - F.expr(f"INTERVAL {delay_seconds} SECONDS"))


def late_line_report(
    kept: DataFrame,
    size_seconds: int = 900,
    delay_seconds: int = 900,
    time_col: str = "event_time",
    arrival_col: str = "arrived_at",
) -> DataFrame:
    """Per window, the lines that arrived after a stream had already closed it.

    A line arriving at ``t`` is late when its window end ``W`` is at or before
    the watermark ``max(event_time of lines arrived before t) - delay``, that
    is, when some line with ``event_time >= W + delay`` arrived before ``t``.
    With ``delay`` a whole number of windows, ``W + delay`` is a window
    boundary, so the moment a window closes is the earliest first arrival
    among the windows from that boundary on: a suffix minimum over windows.

    The suffix minimum is taken in two levels. Within a day, a range-frame
    minimum partitioned by day covers the windows of the same day; across
    days, a minimum over later days runs on a table with one row per day.
    The lines then join the per-window result on their window; nothing sorts
    the lines themselves.
    """
    if delay_seconds % size_seconds:
        raise ValueError("the lateness bound must be a whole number of windows")
    step = delay_seconds // size_seconds + 1
    per_day = max(86400 // size_seconds, 1)
    lines = kept.select(
        F.window(time_col, f"{size_seconds} seconds").alias("w"), F.col(arrival_col).alias("arrived_at")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "arrived_at")
    # Both passes read these two timestamps per line; checkpointing them keeps
    # the (expensive) cleaning of the line text to a single pass.
    lines = cut_lineage(lines)
    slot = (F.unix_seconds(F.col("window_start")) / F.lit(size_seconds)).cast("bigint")
    firsts = lines.groupBy("window_start").agg(F.min("arrived_at").alias("value")).select(
        slot.alias("slot"), "value", F.lit(None).cast("bigint").alias("asker")
    )
    # One question per window: the earliest first arrival at or after its closing slot.
    asks = firsts.select(
        (F.col("slot") + step).alias("slot"), F.lit(None).cast("timestamp").alias("value"), F.col("slot").alias("asker")
    )
    rows = firsts.unionByName(asks).withColumn("day", F.floor(F.col("slot") / per_day))
    same_day = Window.partitionBy("day").orderBy("slot").rangeBetween(0, Window.unboundedFollowing)
    answered = rows.withColumn("in_day", F.min("value").over(same_day)).where(F.col("asker").isNotNull())
    day_rows = (
        firsts.withColumn("day", F.floor(F.col("slot") / per_day)).groupBy("day").agg(F.min("value").alias("value"))
        .unionByName(answered.select("day", F.lit(None).cast("timestamp").alias("value")))
    )
    later = Window.orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    after_day = day_rows.select("day", F.min("value").over(later).alias("after")).groupBy("day").agg(
        F.min("after").alias("after")
    )
    closes = answered.join(after_day, "day").select(
        F.timestamp_seconds(F.col("asker") * F.lit(size_seconds)).alias("window_start"),
        F.least("in_day", "after").alias("closed_from"),
    )
    return (
        lines.join(closes, "window_start")
        .where(F.col("arrived_at") > F.col("closed_from"))
        .groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("late_lines"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
