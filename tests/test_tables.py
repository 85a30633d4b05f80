"""Thread roots, the post archive merge, rerunnable daily views, quality statistics."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opinion_pulse.operators import quality as Q
from opinion_pulse.operators.quantiles import exact_quantiles
from opinion_pulse.operators.threads import resolve_roots
from opinion_pulse.plans import daily, feed
from opinion_pulse.sources import read_table
from opinion_pulse.streaming.archive import merge_post_batch, read_post_archive


def walk(parents: dict, p):
    seen, cur, depth = {p}, p, 0
    while cur in parents and parents[cur] is not None:
        cur = parents[cur]
        depth += 1
        if cur in seen:
            return (None, None, False)
        seen.add(cur)
    return (cur, depth, cur in parents)


def test_thread_roots_brute_force(spark):
    rng = random.Random(7)
    parents = {}
    for p in range(1, 400):
        r = rng.random()
        parents[p] = None if r < 0.3 else (rng.randint(1, 500) if r < 0.9 else p)  # self loops too
    parents.update({1000: 1001, 1001: 1002, 1002: 1000, 1003: 1000})  # a cycle and a post leading into it
    chain = {2000 + i: 2001 + i for i in range(70)}  # a long chain ending at an absent post
    parents.update(chain)
    df = spark.createDataFrame(list(parents.items()), "post_id bigint, parent bigint")
    got = {r.post_id: (r.root_id, r.depth, r.root_in_feed) for r in resolve_roots(df).collect()}
    assert got == {p: walk(parents, p) for p in parents}


def test_thread_roots_on_table(spark, tables_small):
    rows = feed.thread_roots(spark, tables_small).collect()
    assert len(rows) == read_table(spark, tables_small, "post_feed").select("post_id").distinct().count()


def test_archive_merge_idempotent_and_order_free(spark, tables_small, scratch):
    feed_rows = read_table(spark, tables_small, "post_feed")
    a = feed_rows.where(F.col("post_id") % 2 == 0)
    b = feed_rows.where(F.col("post_id") % 2 == 1).unionByName(feed_rows.limit(50))
    merge_post_batch(a, f"{scratch}/x", "a")
    merge_post_batch(b, f"{scratch}/x", "b")
    merge_post_batch(a, f"{scratch}/x", "a")  # a rerun changes nothing
    merge_post_batch(b, f"{scratch}/y", "b")
    merge_post_batch(a, f"{scratch}/y", "a")
    x, y = read_post_archive(spark, f"{scratch}/x"), read_post_archive(spark, f"{scratch}/y")
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    total = x.agg(F.sum("deliveries")).first()[0]
    assert total == a.count() + b.count()


def test_daily_view_rerun_keeps_one_row_per_day(spark, tables_small, scratch):
    out = f"{scratch}/view"
    daily.run_daily_view_job(spark, tables_small, out)
    again = daily.run_daily_view_job(spark, tables_small, out)
    assert again.count() == 18
    assert again.select("day_start").distinct().count() == 18


def test_exact_quantiles_against_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=3000), np.zeros(500), rng.integers(0, 5, 700).astype(float)])
    long = spark.createDataFrame([("c", float(v)) for v in values], "column_name string, x double")
    got = {r.q: r.value for r in exact_quantiles(long, [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0], accuracy=200).collect()}
    for q, v in got.items():
        assert v == pytest.approx(float(np.quantile(values, q)), abs=1e-12)


def test_profiles_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None), (1.0, float("nan"))], "a double, b double")
    corr = Q.profile_correlations(df, ["a", "b"]).first()
    assert corr.n == 2 and corr.correlation is None
    hist = {r["bin"]: r["count"] for r in Q.profile_histogram(df, ["a"]).collect()}
    assert hist[0] == 4 and sum(hist.values()) == 4 and len(hist) == 10
    num = {r.column_name: r for r in Q.profile_numeric(df, ["a", "b"]).collect()}
    assert num["a"].skewness is None and num["a"].stddev == 0 and num["b"].n == 2
    cols = {r.column_name: r for r in Q.profile_columns(df).collect()}
    assert cols["b"].non_null == 2 and cols["b"].missing_share == 0.5 and cols["b"].distinct_values == 2


def test_approx_profiles_within_error(spark, tables_mid):
    from opinion_pulse.plans import quality

    exact = {r.column_name: r for r in quality.profile_columns(spark, tables_mid).collect()}
    raw = read_table(spark, tables_mid, "stored_posts")
    for r in quality.profile_distinct_approx(spark, tables_mid).collect():
        truth = raw.select(r.column_name).where(F.col(r.column_name).isNotNull()).distinct().count()
        assert abs(r.approx_distinct - truth) <= 0.05 * truth
        assert r.rows == raw.count()
    assert exact
    posts = quality.profiled_posts(spark, tables_mid)
    for r in quality.profile_numeric_approx(spark, tables_mid).collect():
        vals = sorted(x[0] for x in posts.select(r.column_name).dropna().collect())
        n = len(vals)
        lo, hi = int(np.floor(r.q * n - 0.01 * n)), int(np.ceil(r.q * n + 0.01 * n))
        assert r.n == n and r.value in vals[max(lo - 1, 0):hi]


def test_archive_merge_finishes_after_a_crash(spark, tables_small, scratch):
    feed_rows = read_table(spark, tables_small, "post_feed")
    a = feed_rows.where(F.col("post_id") % 2 == 0)
    b = feed_rows.where(F.col("post_id") % 3 == 0)
    merge_post_batch(a, f"{scratch}/ok", 0)
    merge_post_batch(b, f"{scratch}/ok", 1)

    # The first batch got only half its rows out, the second was merged, then the first was done again.
    merge_post_batch(a.where(F.col("post_id") % 4 == 0), f"{scratch}/crash", 0)
    merge_post_batch(b, f"{scratch}/crash", 1)
    merge_post_batch(a, f"{scratch}/crash", 0)
    x, y = read_post_archive(spark, f"{scratch}/ok"), read_post_archive(spark, f"{scratch}/crash")
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    assert x.count() == a.unionByName(b).select("post_id").distinct().count()


def test_profile_columns_keeps_large_integers_apart(spark):
    big = 2**60
    df = spark.createDataFrame([(big,), (big + 1,), (None,)], "x bigint")
    row = Q.profile_columns(df).first()
    assert row.data_type == "bigint" and row.non_null == 2 and row.distinct_values == 2
