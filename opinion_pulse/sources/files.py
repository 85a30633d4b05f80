"""Questions to the file system that holds the tables, whatever kind it is."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _at(spark, path)
    return files.exists(where)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder with its parents; one that is there stays as it is."""
    files, where = _at(spark, path)
    files.mkdirs(where)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    files, where = _at(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(where) if f.isDirectory()) if files.exists(where) else []
