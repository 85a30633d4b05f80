"""Roots of repost, quote and reply chains, by iterative pointer jumping.

Each round joins every unresolved post with the current state of its target,
so a chain of length L resolves in about log2(L) rounds. A post resolves when
its target is absent from the feed, has no parent, or is already resolved;
if a round resolves nothing while posts remain, those posts reach a cycle.

A round touches only what it needs: the distinct targets of the open posts
select their state from the resolved and open tables (a semi-join Spark can
broadcast when the open set is small), and only the posts resolved in the
round and those still open are written. Every round is checkpointed in the
shared folder, so an executor loss costs at most one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinion_pulse.session import cut_lineage

MAX_ROUNDS = 64


def resolve_roots(parents: DataFrame) -> DataFrame:
    """``(post_id, parent)`` with one row per post to ``(post_id, root_id, depth, root_in_feed)``.

    A chain that reaches a post twice gives NULL root and depth and
    ``root_in_feed`` false.
    """
    parents = cut_lineage(parents.select(F.col("post_id").alias("node"), "parent"))
    resolved = [
        parents.where(F.col("parent").isNull()).select(
            "node", F.col("node").alias("target"), F.lit(0).cast("bigint").alias("dist"), F.lit(True).alias("in_feed")
        )
    ]
    active = cut_lineage(
        parents.where(F.col("parent").isNotNull()).select(
            "node", F.col("parent").alias("target"), F.lit(1).cast("bigint").alias("dist")
        )
    )
    open_before = active.count()
    for _ in range(MAX_ROUNDS):
        if open_before == 0:
            break
        known = reduce(
            DataFrame.unionByName,
            [r.withColumn("done", F.lit(True)) for r in resolved]
            + [active.withColumn("in_feed", F.lit(None).cast("boolean")).withColumn("done", F.lit(False))],
        )
        wanted = active.select(F.col("target").alias("t_node")).distinct()
        look = known.join(wanted, known["node"] == wanted["t_node"], "left_semi").select(
            F.col("node").alias("t_node"),
            F.col("target").alias("t_target"),
            F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"),
            F.col("in_feed").alias("t_in_feed"),
        )
        hop = cut_lineage(active.join(look, active["target"] == look["t_node"], "left"))
        absent = F.col("t_node").isNull()
        resolved.append(
            hop.where(absent | F.col("t_done")).select(
                "node",
                F.when(absent, F.col("target")).otherwise(F.col("t_target")).alias("target"),
                F.when(absent, F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
                F.when(absent, False).otherwise(F.col("t_in_feed")).alias("in_feed"),
            )
        )
        still_open = hop.where(~absent & ~F.col("t_done")).select(
            "node", F.col("t_target").alias("target"), (F.col("dist") + F.col("t_dist")).alias("dist")
        )
        open_after = still_open.count()
        active = still_open
        if open_after == open_before:
            break
        open_before = open_after
    done = reduce(DataFrame.unionByName, resolved).select(
        F.col("node").alias("post_id"),
        F.col("target").alias("root_id"),
        F.col("dist").alias("depth"),
        F.col("in_feed").alias("root_in_feed"),
    )
    cycles = active.select(
        F.col("node").alias("post_id"),
        F.lit(None).cast("bigint").alias("root_id"),
        F.lit(None).cast("bigint").alias("depth"),
        F.lit(False).alias("root_in_feed"),
    )
    return done.unionByName(cycles)
