"""Batch and streaming scans of the landed tables, always with a declared schema.

A table ``name`` lives at ``<tables_dir>/<name>.parquet``, either one file or
a folder of part files. Streams read it replayably through the file source:
every file is read once per checkpoint, in landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opinion_pulse.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _schema(name: str, schema: StructType | None) -> StructType:
    if schema is not None:
        return schema
    if name not in TABLES:
        raise KeyError(f"no declared schema for table {name!r}")
    return TABLES[name]


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    return spark.read.schema(_schema(name, schema)).parquet(table_path(tables_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of one table with its declared schema.

    A folder table streams its files; a single-file table streams that file
    from its parent folder through a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(_schema(name, schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
