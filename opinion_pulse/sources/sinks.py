"""Table sinks: append, whole-table write, and overwrite of recomputed partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new Parquet table (fails if the path exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Append the rows of ``df`` to a Parquet table, creating it if needed."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    A rerun of a job that recomputes some days therefore leaves one copy of
    each day instead of appending duplicates.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def compact_output(df: DataFrame, n: int = 1) -> DataFrame:
    """Send output through ``n`` writers, for sinks that want few files; opt-in, as it limits parallelism."""
    return df.repartition(n)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by these sinks with its declared schema."""
    return spark.read.schema(schema).parquet(path)
