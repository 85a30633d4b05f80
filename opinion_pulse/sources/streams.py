"""Line and post sources for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opinion_pulse.schemas import FEED_LINES, POST_FEED


def read_line_stream(spark: SparkSession, path: str | None = None, format: str = "parquet", **options) -> DataFrame:
    """Unbounded scored text lines as ``value, arrived_at``.

    ``parquet`` (the default) reads landed lines with that schema; ``text``
    reads plain text files, one line per row, stamped with the time they are
    read; ``socket`` reads from ``host``/``port`` and is not replayable, so a
    restart loses what was in flight. File sources are replayable from a
    checkpoint.
    """
    reader = spark.readStream.options(**options)
    if format == "parquet":
        return reader.schema(FEED_LINES).parquet(path)
    if format == "text":
        return reader.text(path).withColumn("arrived_at", F.current_timestamp())
    if format == "socket":
        return reader.format("socket").load().withColumn("arrived_at", F.current_timestamp())
    raise ValueError(f"unsupported line source format {format!r}")


def read_posts(
    spark: SparkSession, path: str, streaming: bool = False, format: str = "json", schema: StructType = POST_FEED
) -> DataFrame:
    """Landed feed posts (JSON documents or Parquet) with the declared feed schema."""
    reader = (spark.readStream if streaming else spark.read).schema(schema)
    return reader.format(format).load(path)
