"""Labelled documents to fit a classifier on: a bounded part, the same on every run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 30


def fold(column: str | Column, folds: int) -> Column:
    """The fold of a row by the CRC-32 of its id written as text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(folds))


def labelled(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``limit`` labelled documents, or of all when there are fewer.

    Documents are chosen by a hash of their id. Labels other than 0 and 1 are
    left out; an id labelled twice counts as 1 if any row says so. The chosen
    ids are few by ``limit``, so they are sent to every scan task.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("doc_id"))
        .agg(F.max(F.col(label).cast("double")).alias("label"))
    )
    total = known.count()
    if total > limit:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) < int(PARTS * limit / total))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id").select("text", "label")


def apart_from_own_names(rows: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(rows)`` for a step that keeps all columns and uses names of its own that begin with ``_``.

    Columns of the rows with such names are called differently meanwhile.
    """
    names = {c: f"column {i} {c}" if c.startswith("_") else c for i, c in enumerate(rows.columns)}
    return step(rows.toDF(*names.values())).toDF(*names)
