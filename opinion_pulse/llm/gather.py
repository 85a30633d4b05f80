"""Adding up arrays from all tasks of a job, and grouping linked items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinion_pulse.session import new_work_dir

FAN_IN = 64


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back: a lost executor costs no more than this step."""
    path = new_work_dir(rows.sparkSession, "steps")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sum_arrays(rows: DataFrame, column: str, dtype: str) -> np.ndarray | None:
    """The sum of the arrays whose bytes ``column`` holds, all of one size; None without rows.

    Tasks add up at most 64 arrays each, level by level, so neither a task nor
    the driver ever gets them all.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cell in batch.column(0):
                own = np.frombuffer(cell.as_py(), dtype)
                total = own.copy() if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], [column])

    rows = rows.select(column)
    n = rows.count()
    while n > FAN_IN:
        n = -(-n // FAN_IN)
        rows = stored(rows.repartition(n).mapInArrow(add, f"{column} binary"))
    last = rows.repartition(1).mapInArrow(add, f"{column} binary").collect()
    return np.frombuffer(last[0][0], dtype) if last else None


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of steps.

    edges: two columns, in any direction, repeated or not. Every node takes the
    smallest label among its neighbours and then its label's label, so long
    chains shorten by half in each round.
    """
    a, b = edges.columns
    both = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    both = stored(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    labels = stored(labels)
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        now = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before")
        )
        over = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        now = now.join(over, F.col("component") == F.col("label"), "left").select(
            "node", F.least("component", "further").alias("component"), "before"
        )
        now = stored(now)
        labels = now.select("node", "component")
        if now.where("component <> before").isEmpty():
            return labels
