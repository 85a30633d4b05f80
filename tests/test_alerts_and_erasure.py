"""Sentiment alerts, erased posts and recovered lines against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from opinion_pulse.functions.text import clean_text
from opinion_pulse.operators.erasure import erased_posts
from opinion_pulse.operators.recovery import recovered_posts, unrecovered_lines
from opinion_pulse.plans import lines, streams, upkeep
from opinion_pulse.schemas import FEED_LINES, SENTIMENT_WINDOWS
from opinion_pulse.session import prepare
from opinion_pulse.sources import read_table
from opinion_pulse.streaming.alerts import read_alerts, start_alerts
from opinion_pulse.streaming.archive import POST_ARCHIVE_COLUMNS, erase_posts, merge_post_batch, read_post_archive
from opinion_pulse.streaming.recovery import read_recovered, start_recovery

QUARTER = dt.timedelta(minutes=15)
DAY = dt.timedelta(days=1)


def spikes(windows):
    """(start, label, count) of alerts, by the definition of the deviation."""
    counts = {(r[0], r[2]): r[3] for r in windows}
    starts = {r[0] for r in windows}
    out = set()
    for (start, label), n in counts.items():
        base = [counts.get((start - k * QUARTER, label), 0) for k in range(1, 97)]
        mean = Fraction(sum(base), 96)
        variance = sum((x - mean) ** 2 for x in base) / 96
        if label in ("positive", "negative", "neutral") and n > mean and (n - mean) ** 2 > 9 * variance:
            if any(DAY < start - s <= 2 * DAY for s in starts):
                out.add((start, label, n))
    return out


def test_alerts_across_restarts(spark, scratch):
    first = dt.datetime(2022, 12, 1)
    # Counts made up for the test: a flat series, one with gaps, one with an unknown label, and spikes in each.
    rows = []
    for k in range(400):
        start = first + k * QUARTER
        rows.append((start, start + QUARTER, "neutral", 5 if k not in (50, 97, 200) else 6, 0.0, 0.0, 1.0))
        if k % 7 == 0:
            rows.append((start, start + QUARTER, "negative", 1 + k % 3 + 20 * (k == 301), 0.0, 1.0, 0.0))
        if k % 50 == 0:
            rows.append((start, start + QUARTER, "Neutral", k, 0.0, 0.0, 1.0))
    prepare(spark)
    for since, until in ((0, 150), (150, 250), (250, 900)):
        spark.createDataFrame(rows[since:until], SENTIMENT_WINDOWS).coalesce(1).write.mode("append").parquet(f"{scratch}/windows")
        start_alerts(spark, f"{scratch}/windows", f"{scratch}/alerts", f"{scratch}/checkpoint", None).awaitTermination()
    got = [tuple(r)[:3] for r in read_alerts(spark, f"{scratch}/alerts").collect()]
    assert Counter(got) == Counter(spikes(rows)) and len(got) > 2


def test_alerts_of_the_stream(spark, tables_mid):
    windows = [tuple(r) for r in streams.live_window_sentiment(spark, tables_mid).collect()]
    assert {tuple(r)[:3] for r in streams.alert_sentiment_spikes(spark, tables_mid).collect()} == spikes(windows)


def causes(posts, deleted, accounts):
    found = {p: "post" for p in deleted}
    for r in posts:
        if r.author_id in accounts:
            found.setdefault(r.post_id, "account")
    reposts = defaultdict(list)
    for r in posts:
        for ref in r.referenced or []:
            if ref and ref.kind == "retweeted":
                reposts[ref.ref_id].append(r.post_id)
    todo = list(found)
    while todo:
        for post in reposts[todo.pop()]:
            if post not in found:
                found[post] = "repost"
                todo.append(post)
    return {(r.post_id, found[r.post_id]) for r in posts if r.post_id in found}


SCHEMA = "post_id long, author_id long, lang string, text string, created_at timestamp, received_at timestamp, referenced array<struct<kind string, ref_id long>>"


def test_erasure_along_chains_and_circles(spark):
    now = dt.datetime(2022, 12, 1)
    # References made up for the test: 0 is deleted and reposted along a chain of 40; 100 to 104 repost in a circle.
    links = {k: [("retweeted", k - 1)] for k in range(1, 41)} | {100 + k: [("retweeted", 100 + (k + 1) % 5)] for k in range(5)}
    links |= {200: [("quoted", 5)], 201: None, 202: [("retweeted", None), None], 203: [("replied_to", 201), ("retweeted", 40)], 204: [("retweeted", 999)]}
    rows = [(p, 7 if p == 201 else 1, "de", "x", None, now, refs) for p, refs in links.items()]
    posts = prepare(spark).createDataFrame(rows, SCHEMA)
    ids, accounts = spark.createDataFrame([(0,), (999,), (3,)], "post_id long"), spark.createDataFrame([(7,)], "author_id long")
    got = {(r.post_id, r.cause) for r in erased_posts(posts, ids, accounts).collect()}
    assert got == causes(posts.collect(), {0, 999, 3}, {7})
    assert erased_posts(posts, ids.limit(0), accounts.limit(0)).collect() == []


@pytest.mark.parametrize("tables", ["tables_mid", "tables_odd"])
def test_erasure_from_the_archive(spark, request, tables, scratch):
    feed = read_table(prepare(spark), request.getfixturevalue(tables), "post_feed")
    for k in range(3):
        merge_post_batch(feed.where(F.pmod(F.hash("post_id", "received_at"), F.lit(3)) == k), f"{scratch}/posts", k)
    deleted = feed.select(F.explode("referenced.ref_id").alias("post_id")).where("post_id % 5 = 0")
    accounts = feed.where("author_id % 11 = 0").select("author_id")
    before = read_post_archive(spark, f"{scratch}/posts", (*POST_ARCHIVE_COLUMNS, "referenced")).collect()
    gone = erase_posts(spark, f"{scratch}/posts", f"{scratch}/kept", f"{scratch}/erased", deleted, accounts).collect()
    want = causes(before, {r.post_id for r in deleted.collect()}, {r.author_id for r in accounts.collect()})
    assert {(r.post_id, r.cause) for r in gone} == want and len(gone) == len(want)
    ids = {r.post_id for r in gone}
    after = read_post_archive(spark, f"{scratch}/kept", (*POST_ARCHIVE_COLUMNS, "referenced")).collect()
    assert sorted(map(repr, after)) == sorted(repr(r) for r in before if r.post_id not in ids)
    assert not erase_posts(spark, f"{scratch}/kept", f"{scratch}/kept_again", f"{scratch}/erased", deleted.limit(0), accounts).collect()


def test_redeliveries_stay_erased(spark, tables_small, scratch):
    from opinion_pulse.streaming.archive import start_feed_archive

    feed = read_table(prepare(spark), tables_small, "post_feed")
    feed.write.parquet(f"{scratch}/feed")
    feed.where("post_id % 2 = 0").select("post_id").write.parquet(f"{scratch}/erased")
    stream = spark.readStream.schema(feed.schema).parquet(f"{scratch}/feed")
    start_feed_archive(stream, f"{scratch}/posts", f"{scratch}/checkpoint", None, f"{scratch}/erased").awaitTermination()
    got = {r.post_id for r in read_post_archive(spark, f"{scratch}/posts").select("post_id").collect()}
    assert got == {r.post_id for r in feed.where("post_id % 2 <> 0").select("post_id").collect()}


LIST = "[[['positive', 0.1], ['negative', 0.2], ['neutral', 0.7]]]"
#: Lines made up for the test, with the text, second, label and layout that they hold, if any.
LINES = {
    "a;b;1670000000.9;neutral;0.1;0.2;0.7": ("a;b", 1670000000, "neutral", "six_field"),
    "a;2022-12-05 10:11:12+00:00;negative;0.1;2e-1;0.7;": ("a", 1670235072, "negative", "six_field"),
    f"a;;1670000000;['positive'];{LIST}": ("a;", 1670000000, "positive", "four_field"),
    "x;5;neutral;1;0;0;6;positive;0;1;0;y": ("x;5;neutral;1;0;0", 6, "positive", "six_field"),
    "@me;1670000000;neutral;0.1;0.2;0.7;z": None,
    "1670000000;neutral;0.1;0.2;0.7": None,
    "a;1670000000;Neutral;0.1;0.2;0.7": None,
    "a;1670000000;neutral;NaN;0.2;0.7": None,
    "a;1670000000;neutral;1e999;0.2;0.7": None,
    "a;2022-02-30 10:11:12+00:00;neutral;0.1;0.2;0.7": None,
    "a;1670000000;neutral;0.1;0.2": None,
    "": None,
    ";": None,
}


def test_recovered_lines(spark):
    table = prepare(spark).createDataFrame([(v, None) for v in LINES], FEED_LINES)
    got = recovered_posts(table).select("text", F.unix_seconds("event_time"), "sentiment", "layout", "p_negative").collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(x for x in LINES.values() if x)
    assert {r.value for r in unrecovered_lines(table).collect()} == {v for v, x in LINES.items() if x is None}


def test_recovery_takes_each_line_once(spark, tables_mid, scratch):
    bad = lines.quarantine_bad_lines(spark, tables_mid)
    half = F.col("arrived_at") < F.lit("2022-12-10").cast("timestamp")
    places = [f"{scratch}/{name}" for name in ("quarantine", "recovered", "left", "checkpoint")]
    for part in (bad.where(half), bad.where(~half), None):
        if part is not None:
            part.write.mode("append").parquet(places[0])
        start_recovery(spark, *places).awaitTermination()
    found = read_recovered(spark, places[1])
    left = spark.read.schema(FEED_LINES).parquet(places[2])
    assert found.count() + left.count() == bad.count() and found.count() and left.count()
    columns = found.drop("day").columns
    assert Counter(found.select(columns).collect()) == Counter(upkeep.recover_quarantined_lines(spark, tables_mid).select(columns).collect())
    assert found.where(clean_text(F.col("text")) != F.col("text")).where("text NOT LIKE '%@%' AND text NOT LIKE '%http%' AND text NOT LIKE '%RT:%'").isEmpty()
