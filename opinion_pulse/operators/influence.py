"""Influence of accounts by the links that their posts receive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinion_pulse.session import cut_lineage

DAMPING = 0.85
#: Steps between two looks at how much the weights still change.
STEPS = 4


def page_rank(accounts: DataFrame, links: DataFrame, error: float = 1e-3) -> DataFrame:
    """Each account's long-run share of a random walk, within a relative ``error`` for every account.

    accounts: ``author_id``, each once. links: ``source``, ``target`` and their
    number ``n``, each pair once. From an account without links the walk goes
    anywhere, as it does now and then from all. Both add the same to every account, so
    the weights are summed up over longer and longer walks along links alone, and
    scaled to one in the end. They only grow; what is still to come is at most
    ``damping / (1 - damping)`` times the last growth once this shrinks evenly.
    """
    outgoing = links.groupBy("source").agg(F.sum("n").alias("all")).withColumnRenamed("source", "of")
    shares = links.join(outgoing, F.col("source") == F.col("of")).select("source", "target", (DAMPING * F.col("n") / F.col("all")).alias("share"))
    shares = cut_lineage(shares)
    # The weight, and the part of it that the longest walks have added.
    weights = cut_lineage(accounts.select("author_id", F.lit(1.0).alias("weight"), F.lit(1.0).alias("last")))
    while True:
        for _ in range(STEPS):
            passed = weights.where("last > 0").join(shares, F.col("author_id") == F.col("source")).groupBy("target").agg(F.sum(F.col("last") * F.col("share")).alias("new"))
            weights = weights.join(passed, F.col("author_id") == F.col("target"), "left").select(
                "author_id", (F.col("weight") + F.coalesce("new", F.lit(0.0))).alias("weight"), F.coalesce("new", F.lit(0.0)).alias("last")
            )
        weights = cut_lineage(weights)
        total, growth = weights.agg(F.sum("weight"), F.max(F.col("last") / F.col("weight"))).first()
        if total is None or growth * DAMPING / (1 - DAMPING) < error / 4:
            return weights.select("author_id", (F.col("weight") / F.lit(total)).alias("influence"))
