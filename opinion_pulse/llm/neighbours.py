"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a sample of the vectors is cut into parts of equal size
with few edges between them, so near vectors mostly share a part. A small
classifier learns the parts from the vectors. It puts every row into its most
probable part and sends a query to several; there the query is compared with
all rows. Nearness is the inner product in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinion_pulse.session import cut_lineage

#: Vectors that the parts and the classifier are learned from; every row is indexed.
TRAINING_VECTORS = 4_000
ROWS_PER_PART = 4_000
NEIGHBOURS = 10
#: Share of true neighbours that the parts tried for a query should hold, as measured on the sample.
AIM = 0.95
#: Rows and queries that one group compares with each other; larger parts are several groups.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000


@dataclass(frozen=True)
class Router:
    """Scores of the parts are ``x @ weights + bias``; a query goes to the best ``tries``."""

    weights: np.ndarray
    bias: np.ndarray
    tries: int

    def best(self, vectors: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")[:, :n]


def _halves(graph: np.ndarray) -> np.ndarray:
    """Two halves of a graph, of equal size, with few edges between them."""
    n = len(graph)
    degree = np.sqrt(graph.sum(1) + 1e-9)
    near = graph / degree[:, None] / degree[None]
    first = degree / np.linalg.norm(degree)
    x = np.cos(np.arange(n) * 2.4)
    for _ in range(60):
        x = x - first * (first @ x)
        x = near @ x + x
        x /= np.linalg.norm(x) + 1e-30
    side = np.zeros(n, bool)
    side[np.argsort(x / degree, kind="stable")[n // 2 :]] = True
    for _ in range(10):
        # What each would win by changing sides; the best pairs change places.
        gain = np.where(side, 1, -1) * (graph @ np.where(side, -1.0, 1.0))
        a, b = np.flatnonzero(side), np.flatnonzero(~side)
        a, b = a[np.argsort(-gain[a], kind="stable")], b[np.argsort(-gain[b], kind="stable")]
        m = min(len(a), len(b), max(1, n // 50))
        swap = gain[a[:m]] + gain[b[:m]] - 2 * graph[a[:m], b[:m]] > 1e-9
        if not swap.any():
            break
        side[a[:m][swap]], side[b[:m][swap]] = False, True
    return side


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """A part for each node, by halving until there are ``parts``, a power of two."""
    out = np.zeros(len(graph), np.int64)
    while parts > 1:
        halved = 2 * out
        for part in np.unique(out):
            own = np.flatnonzero(out == part)
            halved[own] += _halves(graph[np.ix_(own, own)])
        out, parts = halved, parts // 2
    return out


def fit_router(sample: np.ndarray, parts: int) -> Router:
    """Learn ``parts`` parts from sample vectors, and how many to try for a query."""
    if parts < 2:
        return Router(np.zeros((sample.shape[1] if sample.size else 0, 1)), np.zeros(1), 1)
    scores = sample @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argpartition(-scores, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
    graph = np.zeros(scores.shape, np.float32)
    np.put_along_axis(graph, near, 1.0, 1)
    part = balanced_parts(np.maximum(graph, graph.T), parts)
    scale = sample.std() + 1e-12
    x, truth = sample / scale, np.eye(parts)[part]
    weights, bias = np.zeros((x.shape[1], parts)), np.zeros(parts)
    for _ in range(300):
        odds = x @ weights + bias
        p = np.exp(odds - odds.max(1, keepdims=True))
        gap = (truth - p / p.sum(1, keepdims=True)) / len(x)
        weights += 1.0 * (x.T @ gap - 1e-4 * weights)
        bias += 1.0 * gap.sum(0)
    router = Router(weights / scale, bias, parts)
    order = router.best(sample, parts)
    place = np.argsort(order, axis=1)[np.arange(len(sample))[:, None], order[near, 0]]
    held = np.cumsum(np.bincount(place.ravel(), minlength=parts)) / place.size
    return Router(router.weights, router.bias, int(np.argmax(held >= AIM)) + 1)


def _usable(vector: Column) -> Column:
    """Whether a vector is there, is not zero, and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query row its ``k`` nearest others found: ``query_id``, ``rank`` from 1, the other's id and ``score``.

    The nearest come first, ties by the smaller id. Vectors that are null, zero
    or hold null or non-finite components take no part, nor do those of another
    length than most. All rows of a query's id are its own.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    rows = cut_lineage(rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n, length = (lengths["count"], lengths["n"]) if lengths else (0, 0)
    rows = rows.where(F.size("vector") == length)
    share = F.lit(min(1.0, TRAINING_VECTORS / max(n, 1)) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).orderBy("id").select("vector").toArrow()
    sample = _matrix(sample["vector"]) if len(sample) else np.zeros((0, 0))
    parts = min(1 << max(0, round(np.log2(max(n, 1) / ROWS_PER_PART))), 1 << max(0, int(np.log2(max(len(sample), 1) / 60))))
    router = fit_router(sample, parts)

    def parts_of(tries: int):
        @F.arrow_udf("array<int>")
        def route(column: pa.Array) -> pa.Array:
            best = router.best(_matrix(column), tries).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(best) + 1, dtype=np.int32) * best.shape[1]), pa.array(best.ravel()))

        return route

    # One part may hold a third of all rows, if they are alike; it is cut into blocks like any other.
    rows = cut_lineage(rows.withColumn("part", parts_of(1)("vector")[0]))
    queries = cut_lineage(rows.where("is_query").select("id", "vector", F.explode(parts_of(router.tries)("vector")).alias("part"))).toDF("id", "vector", "part")
    blocks = rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
    blocks = blocks.join(queries.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks")), "part")
    blocks = F.broadcast(cut_lineage(blocks))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Every row in one block of its own side, and once for each block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        side = side.join(blocks, "part").select("id", "vector", "part", block.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("o"))
        return side.withColumnRenamed("o", other)

    id_type = rows.schema["id"].dataType.simpleString()

    def compare(query: pa.Table, row: pa.Table) -> pa.Table:
        ids, found = row["id"].to_numpy(), []
        asked = query["id"].to_numpy()
        if len(ids) and len(asked):
            order = np.argsort(ids, kind="stable")
            ids, matrix = ids[order], _matrix(row["vector"])[order]
            asked_matrix = _matrix(query["vector"])
            for first in range(0, len(asked), 200):
                scores = asked_matrix[first : first + 200] @ matrix.T
                scores[asked[first : first + 200, None] == ids[None]] = -np.inf
                for q, own in zip(asked[first : first + 200], scores, strict=True):
                    least = np.partition(own, -k)[-k] if len(own) > k else -np.inf
                    at = np.flatnonzero(own >= least)
                    at = at[np.argsort(-own[at], kind="stable")][:k]
                    at = at[own[at] > -np.inf]
                    found.append((np.full(len(at), q), ids[at], own[at]))
        parts = [np.concatenate([f[c] for f in found]) if found else [] for c in range(3)]
        return pa.table({"query_id": pa.array(parts[0], query["id"].type), id_column: pa.array(parts[1], query["id"].type), "score": pa.array(parts[2], pa.float64())})

    keys = ("part", "row_blocks", "query_blocks")
    found = (
        dealt(queries, "query_blocks", "row_blocks").groupBy(*keys)
        .cogroup(dealt(rows, "row_blocks", "query_blocks").groupBy(*keys))
        .applyInArrow(compare, f"query_id {id_type}, {id_column} {id_type}, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
