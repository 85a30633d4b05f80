"""The one-column sample text corpus: a CSV file with the header ``content``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinion_pulse.schemas import SAMPLE_CORPUS

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed one-column CSV corpus, keeping leading and trailing spaces.

    Quoted fields may span lines; an empty unquoted field reads as NULL.
    """
    return (
        spark.read.schema(SAMPLE_CORPUS)
        .options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_text_csv(df: DataFrame, path: str) -> str:
    """Write a one-column text DataFrame as a headed CSV corpus, spaces kept."""
    (
        df.toDF("content")
        .write.options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "true")
        .mode("errorifexists")
        .csv(path)
    )
    return path
