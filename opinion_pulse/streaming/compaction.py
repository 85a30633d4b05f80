"""Join the small files of a streamed archive into few for each day, while the stream goes on.

The job follows the archive as a stream of its own, so its checkpoint knows which files
it has joined. Each run takes the days that got new files, and writes them whole into a
folder of their own: what was joined before, and the new rows. A day is read from the
newest finished folder that holds it. A run that was cut off is done again into the same
folder, and the archive itself is never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opinion_pulse.schemas import SCORED_POSTS
from opinion_pulse.sources.files import exists, folders_in

FILE_BYTES = 128 * 1024 * 1024


def _newest_days(spark: SparkSession, compacted: str, before: int | None = None) -> dict[str, str]:
    """For each day the newest finished folder that holds it; ``before`` leaves out later runs."""
    runs = sorted(int(name.removeprefix("run=")) for name in folders_in(spark, compacted) if name.startswith("run="))
    days: dict[str, str] = {}
    for run in runs:
        folder = f"{compacted}/run={run}"
        if (before is None or run < before) and exists(spark, f"{folder}/_SUCCESS"):
            days |= {day.removeprefix("day="): f"{folder}/{day}" for day in folders_in(spark, folder)}
    return days


def _read_days(spark: SparkSession, compacted: str, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", compacted).parquet(*folders)


def read_compacted(spark: SparkSession, compacted: str, schema: StructType = SCORED_POSTS) -> DataFrame:
    """The archive as the last finished run left it."""
    return _read_days(spark, compacted, list(_newest_days(spark, compacted).values()), schema).select(*schema.names)


def compacted_files(spark: SparkSession, compacted: str, schema: StructType = SCORED_POSTS) -> DataFrame:
    """For each day its rows and files as the last finished run left them."""
    return files_by_day(_read_days(spark, compacted, list(_newest_days(spark, compacted).values()), schema))


def join_files(batch: DataFrame, run: int, compacted: str, schema: StructType, file_bytes: int = FILE_BYTES) -> None:
    """Write the days of newly archived rows whole, each as one file, or as files of about ``file_bytes``.

    batch: rows with ``_file`` and ``_bytes`` of the file that each came from.
    """
    spark = batch.sparkSession
    new_days = {str(r.day) for r in batch.select("day").distinct().collect()}
    older = [folder for day, folder in _newest_days(spark, compacted, run).items() if day in new_days]
    source = (F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"))
    rows = batch
    if older:
        rows = batch.unionByName(_read_days(spark, compacted, older, schema).select(*schema.names, *source))
    sizes = rows.groupBy("day", "_file").agg(F.first("_bytes").alias("bytes")).groupBy("day").agg(F.sum("bytes").alias("bytes"))
    # One row for each day; every file gets a task of its own.
    first, files = 0, []
    for day, size in sizes.orderBy("day").collect():
        files.append((day, first, -(-size // file_bytes)))
        first += files[-1][2]
    plan = F.broadcast(spark.createDataFrame(files, "_day date, _first int, _files int"))
    task = (F.col("_first") + F.monotonically_increasing_id() % F.col("_files")).cast("int")
    placed = rows.join(plan, F.col("day") == F.col("_day")).withColumn("_task", task).repartitionById(first, "_task")
    placed.select(*schema.names).write.mode("overwrite").partitionBy("day").parquet(f"{compacted}/run={run}")


def start_compaction(
    spark: SparkSession, archive: str, compacted: str, checkpoint: str, schema: StructType = SCORED_POSTS, file_bytes: int = FILE_BYTES
) -> StreamingQuery:
    """Join the files that the archive, partitioned by ``day``, has got since the last run, and stop."""
    rows = spark.readStream.schema(schema).parquet(archive).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes")
    )
    writer = rows.writeStream.foreachBatch(lambda batch, run: join_files(batch, run, compacted, schema, file_bytes))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def files_by_day(rows: DataFrame) -> DataFrame:
    """For each day of a table its rows and the data files that hold them."""
    counts = rows.select("day", F.col("_metadata.file_path").alias("_file")).groupBy("day", "_file").agg(F.count("*").alias("n"))
    return counts.groupBy("day").agg(F.sum("n").alias("rows"), F.count("*").alias("files"))
