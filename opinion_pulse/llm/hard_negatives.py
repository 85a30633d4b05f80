"""Hard negatives: for each anchor and each of its nearest rows of one label, near rows of other labels.

All rows are searched exactly, with little of the work of comparing them. Rows are
kept in buckets of similar length. In a bucket each coordinate of the rows, scaled to
length one, is a sorted list. To reach a score, a row's direction must lie close to the
anchor's, so in the coordinates where the anchor is largest it must fall into a narrow
range. These ranges are cut out of the sorted lists and intersected; only what remains
is scored. The bound rises with every good row found, and a bucket whose longest row
cannot reach it ends the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinion_pulse.session import new_work_dir

#: Rows and anchors that one group compares; larger tables make more groups.
ROWS_PER_CELL, ANCHORS_PER_CELL = 32_768, 65_536
BUCKET_ROWS = 2_048
FOCUS = 3
#: Scaled vectors must be shorter than this, so that scores fit 64 bits.
LONGEST = 3e9


class Bucket(NamedTuple):
    """Rows of similar length; ``order`` and ``values`` hold the sorted list of each coordinate."""

    rows: np.ndarray
    longest: float
    unit: np.ndarray
    order: np.ndarray
    values: np.ndarray


def make_buckets(vectors: np.ndarray, size: int = BUCKET_ROWS) -> list[Bucket]:
    """Buckets of rows, the longest rows first."""
    length = np.linalg.norm(vectors, axis=1)
    by_length = np.argsort(-length, kind="stable")
    out = []
    for first in range(0, len(by_length), size):
        rows = by_length[first : first + size]
        unit = vectors[rows] / np.maximum(length[rows], 1e-300)[:, None]
        order = np.argsort(unit, axis=0, kind="stable")
        out.append(Bucket(rows, float(length[rows[0]]), unit, order, np.take_along_axis(unit, order, 0)))
    return out


def feasible(bucket: Bucket, anchor: np.ndarray, length: float, least: float) -> np.ndarray | None:
    """Places in a bucket of all rows that may score ``least``; None if neither this nor a later bucket has any."""
    if least <= 0 or not length:
        return np.arange(len(bucket.rows)) if least <= 0 else None
    nearness = least / (length * max(bucket.longest, 1e-300)) - 1e-9
    if nearness > 1:
        return None
    focus = np.argsort(-np.abs(anchor))[:FOCUS]
    own = anchor[focus] / length
    reach = np.sqrt(np.maximum((1 - own**2) * (1 - nearness**2), 0)) + 1e-9
    low = np.where(own < -nearness, -1.1, own * nearness - reach)
    high = np.where(own > nearness, 1.1, own * nearness + reach)
    spans = [(np.searchsorted(bucket.values[:, f], a, "left"), np.searchsorted(bucket.values[:, f], b, "right")) for f, a, b in zip(focus, low, high, strict=True)]
    best = int(np.argmin([b - a for a, b in spans]))
    found = bucket.order[slice(*spans[best]), focus[best]]
    for i, f in enumerate(focus):
        if i != best:
            value = bucket.unit[found, f]
            found = found[(value >= low[i]) & (value <= high[i])]
    return found


class Want(NamedTuple):
    """The best ``k`` rows with scores from ``low`` to ``high``."""

    low: float
    high: float
    k: int


def search(buckets: list[Bucket], vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, wants: list[Want]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each want the rows found, best first and equal scores by id, and their scores."""
    length = float(np.linalg.norm(anchor))
    found = [(np.zeros(0, np.int64), np.zeros(0, vectors.dtype)) for _ in wants]
    least = [want.low for want in wants]
    for bucket in buckets:
        near = feasible(bucket, anchor, length, min(least))
        if near is None:
            break
        rows = bucket.rows[near]
        rows = rows[allowed[rows]]
        scores = vectors[rows] @ anchor
        for i, want in enumerate(wants):
            fits = (scores >= least[i]) & (scores <= want.high)
            if fits.any():
                both, all_scores = np.concatenate([found[i][0], rows[fits]]), np.concatenate([found[i][1], scores[fits]])
                best = np.lexsort((ids[both], -all_scores))[: want.k]
                found[i] = both[best], all_scores[best]
                if len(best) == want.k:
                    least[i] = max(want.low, float(all_scores[best[-1]]))
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in column.chunks]).reshape(len(column), -1)


def _best_in_cells(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, range_percent: tuple[int, int] | None, cells: tuple[int, int]) -> DataFrame:
    """For each anchor ``key`` and ``goal`` the best ``k`` rows of every group of rows.

    Each group compares one part of the rows with one part of the anchors, so both are copied for the other's parts.
    """
    row_parts, anchor_parts = cells
    kind = rows.schema["id"].dataType.simpleString()

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, goals, others, scores = [], [], [], []
        if len(left) and len(right):
            ids, labels, own = (left[c].to_numpy() for c in ("id", "label", "key"))
            vectors, points = _matrix(left["vector"]), _matrix(right["vector"])
            buckets = make_buckets(vectors)
            if buckets[0].longest * np.linalg.norm(points, axis=1).max() >= 2**53:
                vectors, points = vectors.astype(np.int64), points.astype(np.int64)
            for key, label, aims, point in zip(right["key"].to_pylist(), right["label"].to_pylist(), right["goals"].to_pylist(), points, strict=True):
                allowed = (labels == label if same_label else labels != label) & (own != key)
                if range_percent is None:
                    wants = [Want(-np.inf, np.inf, k)]
                else:
                    low, high = range_percent
                    wants = [Want(-(-low * aim // 100), high * aim // 100, k) for aim in aims]
                for aim, (found, score) in zip(aims, search(buckets, vectors, ids, allowed, point, wants), strict=True):
                    keys.append(np.full(len(found), key))
                    goals.append(np.full(len(found), aim))
                    others.append(found)
                    scores.append(score)
        if not keys:
            return pa.table({c: pa.array([], t) for c, t in (("key", pa.int64()), ("goal", pa.int64()), ("other", left.schema.field("id").type), ("score", pa.int64()))})
        found = np.concatenate(others)
        return pa.table({"key": np.concatenate(keys), "goal": np.concatenate(goals), "other": left["id"].take(pa.array(found)), "score": np.concatenate(scores).astype(np.int64)})

    def copies(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    part = F.xxhash64("key")
    left = rows.select("*", F.size("vector").alias("n"), F.pmod(part, F.lit(row_parts)).cast("int").alias("row_part"), copies(anchor_parts).alias("anchor_part"))
    right = anchors.select("*", F.size("vector").alias("n"), F.pmod(part, F.lit(anchor_parts)).cast("int").alias("anchor_part"), copies(row_parts).alias("row_part"))
    cell = ["n", "row_part", "anchor_part"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, f"key long, goal long, other {kind}, score long")
    order = Window.partitionBy("key", "goal").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    range_percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each anchor row its best ``positives`` of the same label, and for each of these the best ``negatives`` of others.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product with the anchor. Higher scores come first, then smaller ids. A negative
    must score from ``range_percent[0]`` to ``range_percent[1]`` percent of its
    positive, so a positive below zero has none. Rows need an id, a ``label`` and a vector of
    finite components (scaled length under 3e9); others take no part. Vectors
    of different sizes are not compared. Repeated rows count as other rows, and repeated anchors as
    anchors of their own.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Anchors without a positive, or positives
    without a negative, have no rows.
    """
    spark = vectors.sparkSession
    parts = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.coalesce(F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector_column) > 0)
    rows = vectors.where(F.col(id_column).isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col(id_column).alias("id"), F.col("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), parts.alias("vector")
    )
    rows = rows.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < LONGEST**2)
    path = new_work_dir(spark, "scaled_vectors")
    rows.withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).drop("is_anchor")
    anchors = spark.read.parquet(path).where("is_anchor").drop("is_anchor")
    cells = (max(1, -(-rows.count() // ROWS_PER_CELL)), max(1, -(-anchors.count() // ANCHORS_PER_CELL)))

    near = _best_in_cells(rows, anchors.withColumn("goals", F.array(F.lit(0).cast("long"))), True, positives, None, cells)
    path = new_work_dir(spark, "positives")
    near.select("key", F.col("other").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(path)
    near = spark.read.parquet(path)
    goals = near.where("positive_score >= 0").groupBy("key").agg(F.collect_set("positive_score").alias("goals"))
    far = _best_in_cells(rows, anchors.join(goals, "key"), False, negatives, range_percent, cells)
    names = anchors.select("key", F.col("id").alias("anchor_id"))
    far = far.select("key", F.col("goal").alias("positive_score"), "rank", F.col("other").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["key", "positive_score"]).join(names, "key").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
