"""The live window job: cleaned lines, watermarked, aggregated per label and window.

Each window is appended once, when the watermark (largest event time seen
minus the allowed lateness) passes its end. The window state lives in the
checkpoint, so a restart continues with the open windows and never emits a
window twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinion_pulse.config import ALLOWED_LATENESS, WINDOW_LENGTH, WINDOW_TRIGGER
from opinion_pulse.operators import records
from opinion_pulse.operators.windows import streaming_window_sentiment
from opinion_pulse.schemas import FEED_LINES, SENTIMENT_WINDOWS
from opinion_pulse.streaming.runner import run_available, start_to_table


def window_stream(lines: DataFrame, size: str = WINDOW_LENGTH, delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Closed-window sentiment of a line stream (or, on a batch, of all its windows)."""
    return streaming_window_sentiment(records.clean_lines(lines), size=size, delay=delay)


def start_window_job(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = WINDOW_TRIGGER,
    size: str = WINDOW_LENGTH,
    delay: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start the window job; with a trigger it runs until stopped."""
    return start_to_table(window_stream(lines, size, delay), path, checkpoint, trigger, query_name=None)


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SENTIMENT_WINDOWS).parquet(path)


def replay_in_chunks(
    spark: SparkSession,
    lines: DataFrame,
    cutoffs: Sequence[str],
    landing: str,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """Replay landed lines through the window job in arrival-time chunks.

    The lines arriving before each cutoff (and after the previous one) land
    as new files in ``landing``; the job then processes them as one batch and
    stops, and the next run resumes from the same checkpoint. Returns every
    window the runs appended.
    """
    bounds = [None, *cutoffs, None]
    for lo, hi in zip(bounds, bounds[1:]):
        chunk = lines
        if lo is not None:
            chunk = chunk.where(F.col("arrived_at") >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            chunk = chunk.where(F.col("arrived_at") < F.lit(hi).cast("timestamp"))
        chunk.select("value", "arrived_at").write.mode("append").parquet(landing)
        stream = spark.readStream.schema(FEED_LINES).parquet(landing)
        run_available(window_stream(stream), sink, checkpoint)
    return read_windows(spark, sink)
