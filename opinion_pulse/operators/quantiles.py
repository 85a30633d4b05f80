"""Exact quantiles that never gather a whole column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. Here an approximate sketch first brackets each wanted
rank between two values; a second pass counts the values below the bracket
and ranks only the distinct values inside it, with their counts, whose number
is a small fraction of the column (about ``8 n / accuracy``). If a bracket
misses its rank, that quantile falls back to the whole column's distinct
values, which is still exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_ACCURACY = 100_000


def exact_quantiles(
    long: DataFrame, qs: Sequence[float], key: str = "column_name", value: str = "x", accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """``(key, q, n, value)``: the value at 0-based rank ``(n-1)q``, linearly interpolated.

    ``long`` holds one row per non-missing value. Keys without values are
    absent. The bracket tables broadcast to the value scan have one row per
    key and quantile, a size fixed by the request, not by the data.
    """
    delta = 4.0 / accuracy
    probes = sorted({min(max(p, 0.0), 1.0) for q in qs for p in (q - delta, q + delta)})
    stats = long.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("lo_all"),
        F.max(value).alias("hi_all"),
        F.percentile_approx(value, probes, accuracy).alias("probe"),
    )
    targets = []
    for q in qs:
        lo_i = probes.index(min(max(q - delta, 0.0), 1.0))
        hi_i = probes.index(min(max(q + delta, 0.0), 1.0))
        targets.append(
            F.struct(
                F.lit(q).alias("q"),
                F.col("probe")[lo_i].alias("lo"),
                F.col("probe")[hi_i].alias("hi"),
            )
        )
    pos = (F.col("n") - 1) * F.col("q")
    brackets = stats.select(key, "n", "lo_all", "hi_all", F.inline(F.array(*targets))).select(
        key, "n", "q", "lo", "hi", "lo_all", "hi_all",
        F.floor(pos).cast("bigint").alias("k_lo"), F.ceil(pos).cast("bigint").alias("k_hi"),
        (pos - F.floor(pos)).alias("frac"),
    )
    # Count the values strictly below each bracket and inside it.
    counted = (
        long.join(F.broadcast(brackets.select(key, "q", "lo", "hi")), key)
        .groupBy(key, "q")
        .agg(
            F.count_if(F.col(value) < F.col("lo")).alias("below"),
            F.count_if((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))).alias("inside"),
        )
    )
    checked = brackets.join(counted, [key, "q"]).select(
        key, "q", "n", "k_lo", "k_hi", "frac",
        F.when((F.col("below") <= F.col("k_lo")) & (F.col("below") + F.col("inside") > F.col("k_hi")), F.col("lo"))
        .otherwise(F.col("lo_all")).alias("lo"),
        F.when((F.col("below") <= F.col("k_lo")) & (F.col("below") + F.col("inside") > F.col("k_hi")), F.col("hi"))
        .otherwise(F.col("hi_all")).alias("hi"),
        F.when((F.col("below") <= F.col("k_lo")) & (F.col("below") + F.col("inside") > F.col("k_hi")), F.col("below"))
        .otherwise(F.lit(0).cast("bigint")).alias("offset"),
    )
    inside = long.join(F.broadcast(checked.select(key, "q", "lo", "hi", "offset")), key).where(
        (F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))
    )
    # Equal values collapse into one row with their count before ranking, so a
    # value repeated in a large share of the rows never reaches one task as rows.
    distinct = inside.groupBy(key, "q", "offset", F.col(value).alias("x")).agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy(key, "q").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct.select(
        key, "q", "x",
        (F.col("offset") + F.sum("c").over(upto) - F.col("c")).alias("first_rank"),
        (F.col("offset") + F.sum("c").over(upto) - 1).alias("last_rank"),
    )
    bounds = F.broadcast(checked.select(key, "q", "k_lo", "k_hi"))
    picked = ranked.join(bounds, [key, "q"])

    def covers(k: str):
        return (F.col("first_rank") <= F.col(k)) & (F.col(k) <= F.col("last_rank"))

    ends = picked.groupBy(key, "q").agg(
        F.max(F.when(covers("k_lo"), F.col("x"))).alias("x_lo"),
        F.max(F.when(covers("k_hi"), F.col("x"))).alias("x_hi"),
    )
    return checked.join(ends, [key, "q"]).select(
        key, "q", "n",
        F.when(F.col("k_lo") == F.col("k_hi"), F.col("x_lo"))
        .otherwise(F.col("x_lo") + (F.col("x_hi") - F.col("x_lo")) * F.col("frac"))
        .alias("value"),
    )

