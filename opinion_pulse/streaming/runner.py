"""Start a checkpointed streaming query into a Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_to_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    query_name: str | None = None,
    partition_by: Sequence[str] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Append a stream to a Parquet table with its own checkpoint.

    ``trigger`` is a processing-time interval such as ``"5 minutes"`` for a
    query that runs until stopped; ``None`` processes everything available
    now and stops. A restart from the same checkpoint resumes where the last
    run committed, so no input is lost or written twice.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def preview_stream(stream: DataFrame, trigger: str = "120 seconds", sink: str = "console", name: str | None = None):
    """Show closed windows as they are emitted: ``console`` prints them, ``memory`` keeps them in a table."""
    writer = stream.writeStream.format(sink).outputMode("append").trigger(processingTime=trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_available(stream: DataFrame, path: str, checkpoint: str, **kwargs) -> None:
    """Process all available input into the table, then stop."""
    query = start_to_table(stream, path, checkpoint, trigger=None, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
