"""Values worked out by hand: number forms, epochs, time ranges and empty tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opinion_pulse.functions.epochs import lenient_epoch_to_timestamp, raw_epoch_between, strict_epoch_to_timestamp, wire_epoch_to_timestamp
from opinion_pulse.operators import quality
from opinion_pulse.operators.records import read_score
from opinion_pulse.plans import stored


def value(spark, expression, text):
    return spark.createDataFrame([(text,)], "x string").select(expression(F.col("x"))).first()[0]


@pytest.mark.parametrize("text", ["1704067260\r\n", "1704067260\n", "1704067260\u0085", "1704067260 ", " 1704067260", "170406726", "1704067260.1234567"])
def test_malformed_stored_epochs_are_null(spark, text):
    assert value(spark, lenient_epoch_to_timestamp, text) is None and value(spark, strict_epoch_to_timestamp, text) is None


@pytest.mark.parametrize(("text", "seconds"), [
    ("1704067260.9999999999999999999999", 1704067260), ("1704067260", 1704067260), ("-0.5", -1), ("-1.0", -1), ("-1.25", -2), ("1704067260123", 1704067260123),
    ("1704067260\n", None), ("1e9", None), ("", None), ("9" * 30, None),
])
def test_line_epochs_round_down(spark, text, seconds):
    assert value(spark, lambda x: F.unix_seconds(wire_epoch_to_timestamp(x)), text) == seconds


@pytest.mark.parametrize(("text", "score"), [("0.5", 0.5), ("3.2e-05", 3.2e-05), ("1", 1.0), ("0.5d", None), ("0.5f", None), ("0x1p3", None), ("", None), ("1,5", None)])
def test_scores_are_plain_numbers(spark, text, score):
    assert value(spark, read_score, text) == score


def test_time_range_is_half_open_and_reaches_the_scan(spark, scratch):
    rows = [(str(i), t, None, None, None) for i, t in enumerate(["1669849619.999999", "1669849620", "1671476399.999999", "1671476400", "gestern", None])]
    spark.createDataFrame(rows, "doc_id string, timestamp string, text string, sentiment string, sentiment_probabilities string").write.parquet(f"{scratch}/stored_posts.parquet")
    kept = stored.filter_time_range(spark, scratch, 1669849620, 1671476400)
    assert {r.doc_id for r in kept.collect()} == {"1", "2"}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp,1669849620)" in plan and "LessThan(timestamp,1671476400)" in plan
    assert spark.range(1).select(raw_epoch_between(F.lit("x"), 5, 10**12)).first()[0]


def test_profiles_of_an_empty_table_have_all_their_rows(spark):
    empty = spark.createDataFrame([], "c double, m double, s string")
    assert [tuple(r) for r in quality.profile_table(empty).collect()] == [(0, 3, 0, 0)]
    assert {(r.column_name, r.non_null, r.distinct_values) for r in quality.profile_columns(empty).collect()} == {("c", 0, 0), ("m", 0, 0), ("s", 0, 0)}
    assert [(r.column_name, r.empty, r.nulls) for r in quality.profile_text(empty, ["s"]).collect()] == [("s", 0, 0)]
    assert [(r.column_a, r.column_b, r.n) for r in quality.profile_correlations(empty, ["c", "m"]).collect()] == [("c", "m", 0)]
    some = spark.createDataFrame([(1.0, None, "a", dt.datetime(2024, 1, 1)), (1.0, None, "a", dt.datetime(2024, 1, 2))], "c double, m double, s string, t timestamp")
    assert [tuple(r) for r in quality.profile_table(some, ignore=["t"]).collect()] == [(2, 4, 2, 1)]
