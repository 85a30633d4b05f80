"""Descriptive statistics of any DataFrame, as long tables, for data-quality reports.

Every profile unpivots the columns it covers into ``(column_name, value)``
rows and aggregates per column with partial aggregation, so the work spreads
over all tasks however many rows a column has. Missing means NULL, or NaN for
floating-point columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from opinion_pulse.functions.text import is_blank
from opinion_pulse.operators.quantiles import exact_quantiles
from opinion_pulse.session import cut_lineage

_TYPE_NAMES = {T.StringType: "string", T.TimestampType: "timestamp", T.DoubleType: "double",
               T.LongType: "bigint", T.IntegerType: "int", T.DateType: "date", T.BooleanType: "boolean"}


def type_name(dtype: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dtype), dtype.simpleString())


def is_missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType | T.FloatType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_value(c: Column, dtype: T.DataType) -> Column:
    """Numbers as doubles; timestamps as epoch seconds with fraction."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c) / F.lit(1_000_000.0)
    return c.cast("double")


def _typed_value(c: Column, dtype: T.DataType) -> Column:
    """The value in a slot of its own kind, so distinct values compare by their type's equality.

    Floating values compare as doubles (NaN and -0.0 normalised by Spark);
    every other non-string, non-time type compares by its exact text.
    """
    floating = isinstance(dtype, T.DoubleType | T.FloatType)
    other = not isinstance(dtype, T.StringType | T.TimestampType) and not floating
    return F.struct(
        (c if isinstance(dtype, T.StringType) else F.lit(None).cast("string")).alias("s"),
        (c.cast("double") if floating else F.lit(None).cast("double")).alias("d"),
        (c if isinstance(dtype, T.TimestampType) else F.lit(None).cast("timestamp")).alias("t"),
        (c.cast("string") if other else F.lit(None).cast("string")).alias("o"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, non-missing count, missing share and distinct non-missing values."""
    fields = df.schema.fields
    items = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            is_missing(F.col(f.name), f.dataType).alias("missing"),
            _typed_value(F.col(f.name), f.dataType).alias("v"),
        )
        for f in fields
    ]
    per_value = (
        df.select(F.inline(F.array(*items)))
        .groupBy("column_name", "data_type", "missing", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    found = per_value.groupBy("column_name", "data_type").agg(
        F.sum(F.when(~F.col("missing"), F.col("c")).otherwise(0)).cast("bigint").alias("non_null"),
        (F.sum(F.when(F.col("missing"), F.col("c")).otherwise(0)) / F.sum("c")).alias("missing_share"),
        F.count_if(~F.col("missing")).alias("distinct_values"),
    )
    every = df.sparkSession.createDataFrame([(f.name, type_name(f.dataType)) for f in fields], "column_name string, data_type string")
    return _for_every(every, found, ("non_null", "distinct_values"))


def _for_every(every: DataFrame, found: DataFrame, counts: Sequence[str]) -> DataFrame:
    """The rows of ``found``, and for keys that an empty table leaves out a row with its counts 0."""
    joined = every.join(found, every.columns, "left")
    return joined.select(*(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c in counts else F.col(c) for c in found.columns))


def profile_table(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows, columns, missing cells, and rows equal to another on all but ``ignore`` columns."""
    fields = df.schema.fields
    # Columns are numbered, so that no name can clash with the counts.
    df = df.toDF(*(f"_{k}" for k in range(len(fields))))
    compared = [f"_{k}" for k, f in enumerate(fields) if f.name not in ignore]
    missing_in_row = sum(
        (F.when(is_missing(F.col(f"_{k}"), f.dataType), 1).otherwise(0) for k, f in enumerate(fields)), F.lit(0)
    )
    groups = df.groupBy(*compared).agg(F.count(F.lit(1)).alias("c"), F.sum(missing_in_row).alias("m"))
    return groups.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(len(fields)).cast("bigint").alias("column_count"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("missing_cells"),
        (F.coalesce(F.sum("c"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )


def numeric_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, x)`` for every non-missing value of the given numeric or time columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(~is_missing(F.col(c), types[c]), numeric_value(F.col(c), types[c])).alias("x"),
        )
        for c in columns
    ]
    return df.select(F.inline(F.array(*items))).where(F.col("x").isNotNull() & ~F.isnan("x"))


def _column_list(spark, columns: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in columns], "column_name string")


def profile_numeric(df: DataFrame, columns: Sequence[str], qs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per column: n, range, mean, sample deviation, exact quantiles, skewness, kurtosis, zeros.

    Skewness is ``m3 / m2^1.5`` and kurtosis ``m4 / m2^2 - 3`` with central
    moments ``mk``; both are NULL when ``m2`` is 0. A column without values
    gives NULL statistics and ``n`` 0.
    """
    # The exact quantiles pass over the values several times; the narrow
    # (column, value) table is checkpointed so the source is read once.
    long = cut_lineage(numeric_long(df, columns))
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.skewness("x").alias("skewness"),
        F.kurtosis("x").alias("kurtosis"),
        F.count_if(F.col("x") == 0).alias("zeros"),
    )
    quantiles = exact_quantiles(long, qs).groupBy("column_name").pivot("q", list(qs)).agg(F.first("value"))
    names = [f"p{int(round(q * 100))}" for q in qs]
    quantiles = quantiles.select("column_name", *[F.col(f"`{q}`").alias(n) for q, n in zip(qs, names)])
    base = _column_list(df.sparkSession, columns)
    out = base.join(moments, "column_name", "left").join(quantiles, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
        "min", "max", "mean", "stddev", *names, "skewness", "kurtosis",
        F.when(F.col("n") > 0, F.col("zeros")).alias("zeros"),
    )


def profile_numeric_approx(
    df: DataFrame, columns: Sequence[str], qs: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Per column and quantile: an approximate quantile (rank error below n/accuracy) and the exact n."""
    long = numeric_long(df, columns)
    approx = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("x", list(qs), accuracy).alias("v")
    )
    base = _column_list(df.sparkSession, columns).select(
        "column_name", F.explode(F.array(*[F.lit(q) for q in qs])).alias("q")
    )
    idx = F.array_position(F.array(*[F.lit(q) for q in qs]), F.col("q")).cast("int") - 1
    return base.join(approx, "column_name", "left").select(
        "column_name", "q", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), F.get(F.col("v"), idx).alias("value")
    )


def profile_histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins between each column's minimum and maximum, empty bins included.

    Bin ``i`` covers ``[a + i*w, a + (i+1)*w)`` with ``w = (b - a) / bins``;
    the last bin also holds ``b``. When ``a == b`` all values are in bin 0.
    """
    long = numeric_long(df, columns)
    ranges = long.groupBy("column_name").agg(F.min("x").alias("a"), F.max("x").alias("b")).withColumn(
        "w", (F.col("b") - F.col("a")) / F.lit(bins)
    )
    # One row per profiled column: a broadcast of known size.
    placed = long.join(F.broadcast(ranges), "column_name")
    raw = F.floor((F.col("x") - F.col("a")) / F.col("w")).cast("int")
    lower = F.col("a") + raw * F.col("w")
    upper = F.col("a") + (raw + 1) * F.col("w")
    exact = F.when(F.col("x") < lower, raw - 1).when(F.col("x") >= upper, raw + 1).otherwise(raw)
    bin_of = F.when(F.col("w") == 0, F.lit(0)).otherwise(F.least(F.greatest(exact, F.lit(0)), F.lit(bins - 1)))
    counts = placed.groupBy("column_name", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "a", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("a") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("a") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
    )


def profile_frequencies(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Per column: the ``k`` most frequent non-NULL values (ties by value), with count and share.

    The ranking is a row-number limit, which Spark evaluates as a partial
    top-k in each task before the shuffle.
    """
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    counts = (
        df.select(F.inline(F.array(*items)))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("total"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value")))
    ).where(F.col("rank") <= k)
    return ranked.join(totals, "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", "count", (F.col("count") / F.col("total")).alias("share")
    )


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: code-point length range and mean, empty, blank and NULL counts."""
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns]
    long = df.select(F.inline(F.array(*items)))
    length = F.length("v")
    found = long.groupBy("column_name").agg(
        F.min(length).cast("bigint").alias("min_length"),
        F.avg(length).alias("mean_length"),
        F.max(length).cast("bigint").alias("max_length"),
        F.count_if(F.col("v") == "").alias("empty"),
        F.count_if((F.col("v") != "") & is_blank(F.col("v"))).alias("blank"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
    )
    return _for_every(_column_list(df.sparkSession, columns), found, ("empty", "blank", "nulls"))


def profile_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation for each pair of columns over rows where both have values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    values = {
        c: F.when(~is_missing(F.col(c), types[c]), numeric_value(F.col(c), types[c])) for c in columns
    }
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            both = values[a].isNotNull() & values[b].isNotNull()
            pairs.append(
                F.struct(
                    F.lit(a).alias("column_a"),
                    F.lit(b).alias("column_b"),
                    F.when(both, values[a]).alias("x"),
                    F.when(both, values[b]).alias("y"),
                )
            )
    long = df.select(F.inline(F.array(*pairs)))
    found = long.groupBy("column_a", "column_b").agg(
        F.count("x").alias("n"),
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("correlation"),
    )
    names = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    every = df.sparkSession.createDataFrame(names, "column_a string, column_b string")
    return _for_every(every, found, ("n",))


def profile_distinct_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact row count and approximate distinct non-NULL values (HyperLogLog++)."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.approx_count_distinct(F.col(c), rsd).alias(f"d{i}") for i, c in enumerate(cols)],
    )
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("approx_distinct")) for i, c in enumerate(cols)]
    return agg.select("rows", F.inline(F.array(*items))).select("column_name", "rows", "approx_distinct")
