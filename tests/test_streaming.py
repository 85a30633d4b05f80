"""Window streams: late data, restarts on one checkpoint, and agreement with batch."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from opinion_pulse.functions.text import clean_text
from opinion_pulse.operators import records
from opinion_pulse.operators.posts import event_time
from opinion_pulse.operators.windows import closed_windows, window_sentiment
from opinion_pulse.plans import lines as line_plans
from opinion_pulse.plans import streams
from opinion_pulse.streaming.windows import replay_in_chunks
from tests.sql_compare import assert_frames_close


def line(minute: int, arrived_hour: int) -> tuple:
    """A scored line made up for the test."""
    epoch = int(dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc).timestamp()) + minute * 60
    return (f"ok;{epoch};neutral;0.25;0.25;0.5", dt.datetime(2024, 1, 2, arrived_hour))


def test_three_runs_keep_open_windows_and_emit_once(spark, scratch):
    rows = [line(1, 1), line(14, 1), line(15, 1), line(40, 1),  # run 1
            line(2, 2), line(16, 2),  # run 2: 00:02 is late, 00:16 still counts
            line(90, 3)]  # run 3
    lines = spark.createDataFrame(rows, "value string, arrived_at timestamp")
    out = replay_in_chunks(spark, lines, ["2024-01-02 02:00:00", "2024-01-02 03:00:00"],
                           f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck")
    got = sorted((r.window_start.strftime("%H:%M"), r.sentiment_count) for r in out.collect())
    assert got == [("00:00", 2), ("00:15", 2), ("00:30", 1)]


def test_live_stream_equals_closed_batch_windows(spark, tables_small):
    live = streams.live_window_sentiment(spark, tables_small)
    kept = records.clean_lines(line_plans._lines(spark, tables_small))
    latest = kept.agg(F.max("event_time")).first()[0]
    closed = closed_windows(window_sentiment(kept), F.lit(latest), 900)
    assert assert_frames_close(live, closed) > 0


def test_post_stream_checks(spark, tables_small):
    from opinion_pulse.plans.feed import selected_posts

    out = streams.post_sentiment_stream(spark, tables_small).collect()
    assert out
    assert {r.sentiment for r in out} <= {"positive", "negative", "neutral"}
    for r in out:
        assert abs(r.avg_positive + r.avg_negative + r.avg_neutral - 1) < 1e-6
    start = F.window(F.date_trunc("second", event_time()), "15 minutes").getField("start")
    selected = selected_posts(spark, tables_small).where(clean_text(F.col("text")) != "")
    want = {r.start: r["count"] for r in selected.groupBy(start.alias("start")).count().collect()}
    got = Counter()
    for r in out:
        got[r.window_start] += r.sentiment_count
    assert got == {start: want[start] for start in got}
    assert all(start > max(got) for start in want.keys() - got.keys())  # only windows still open are missing


def test_archive_stream_equals_cleaning(spark, tables_small):
    archived = streams.archive_clean_posts(spark, tables_small)
    cleaned = line_plans.clean_wire_lines(spark, tables_small).withColumn("day", F.to_date("event_time"))
    assert archived.count() == cleaned.count()
    assert archived.exceptAll(cleaned).count() == 0


def test_relay_lines_clean_back(spark, tables_small):
    from opinion_pulse.plans.feed import relay_scored_lines, selected_posts

    relayed = relay_scored_lines(spark, tables_small)
    posts = selected_posts(spark, tables_small)
    assert relayed.count() == posts.count()
    cleaned = records.clean_lines(relayed.withColumn("arrived_at", F.current_timestamp()), keep=("post_id",))
    joined = cleaned.join(posts.select("post_id", "created_at", "received_at"), "post_id").collect()
    for r in joined:
        want = (r.created_at or r.received_at).replace(microsecond=0)
        assert r.event_time == want
        assert abs(r.p_positive + r.p_negative + r.p_neutral - 1) < 1e-9


def test_text_line_source_and_preview(spark, scratch):
    from opinion_pulse.sources import read_line_stream
    from opinion_pulse.streaming.runner import preview_stream
    from opinion_pulse.streaming.windows import window_stream

    # Lines made up for the test.
    with open(f"{scratch}/lines.txt", "w", encoding="utf-8") as f:
        f.write("gut;1704067260;positive;0.5;0.25;0.25\nschlecht;1704069060;negative;0.1;0.8;0.1\n")
    lines = read_line_stream(spark, scratch, format="text")
    query = preview_stream(window_stream(lines), trigger="1 second", sink="memory", name="preview_windows")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.table("preview_windows").collect()
    assert [(r.sentiment, r.sentiment_count) for r in rows] == [("positive", 1)]


def test_post_stream_restart_emits_each_window_once(spark, tables_small, scratch):
    from opinion_pulse.schemas import POST_FEED
    from opinion_pulse.sources import read_table
    from opinion_pulse.streaming.posts import post_sentiment_stream
    from opinion_pulse.streaming.runner import run_available
    from opinion_pulse.streaming.windows import read_windows

    feed = read_table(spark, tables_small, "post_feed")
    rules = read_table(spark, tables_small, "feed_rules")
    cut = feed.selectExpr("percentile_approx(unix_seconds(received_at), 0.5)").first()[0]
    for part in (feed.where(F.unix_seconds("received_at") < cut), feed.where(F.unix_seconds("received_at") >= cut)):
        part.write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(POST_FEED).parquet(f"{scratch}/landing")
        run_available(post_sentiment_stream(stream, rules), f"{scratch}/windows", f"{scratch}/ck")
    out = read_windows(spark, f"{scratch}/windows")
    assert out.count() > 0
    assert out.groupBy("window_start", "sentiment").count().where("count > 1").count() == 0


def test_post_without_creation_time_counts_once(spark, scratch):
    """A post (made up for the test) delivered again a day later, after its first window closed."""
    from opinion_pulse.schemas import POST_FEED
    from opinion_pulse.streaming.posts import start_post_sentiment
    from opinion_pulse.streaming.windows import read_windows

    rules = spark.createDataFrame([(1, "afd", "de")], "rule_id bigint, term string, lang string")
    day = dt.datetime(2022, 12, 1, 12, 0)
    for batch, posts in enumerate([["a", "b"], ["c"], ["a", "d"], ["e"]]):
        at = day + dt.timedelta(days=batch)
        rows = [{"post_id": ord(p), "lang": "de", "text": "afd gut", "received_at": at} for p in posts]
        spark.createDataFrame([tuple(r.get(f.name) for f in POST_FEED) for r in rows], POST_FEED).write.mode("append").parquet(f"{scratch}/landing")
        feed = spark.readStream.schema(POST_FEED).parquet(f"{scratch}/landing")
        start_post_sentiment(feed, rules, f"{scratch}/windows", f"{scratch}/ck", trigger=None).awaitTermination()
    got = {r.window_start: r.sentiment_count for r in read_windows(spark, f"{scratch}/windows").collect()}
    assert got == {day: 2, day + dt.timedelta(days=1): 1, day + dt.timedelta(days=2): 1}


def test_late_line_report_brute_force(spark):
    import random

    from opinion_pulse.operators.windows import late_line_report

    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(600):
        # Event times over five days with gaps, arrivals shuffled around them (made up for the test).
        day = rng.choice([0, 1, 3, 4])
        event = base + dt.timedelta(days=day, minutes=rng.randrange(0, 1440))
        arrived = event + dt.timedelta(minutes=rng.randrange(-30, 600))
        rows.append((event, arrived))
    rows.append((base + dt.timedelta(days=1, hours=23, minutes=50), base + dt.timedelta(days=2)))
    kept = spark.createDataFrame(rows, "event_time timestamp, arrived_at timestamp")
    want = {}
    for event, arrived in rows:
        before = [e for e, a in rows if a < arrived]
        if not before:
            continue
        watermark = max(before) - dt.timedelta(minutes=15)
        start = event.replace(minute=event.minute - event.minute % 15, second=0, microsecond=0)
        if start + dt.timedelta(minutes=15) <= watermark:
            n, lo, hi = want.get(start, (0, arrived, arrived))
            want[start] = (n + 1, min(lo, arrived), max(hi, arrived))
    got = {r.window_start: (r.late_lines, r.first_arrival, r.last_arrival) for r in late_line_report(kept).collect()}
    assert got == want and got


def test_window_lateness_profile_against_python(spark, tables_small):
    import math

    kept = records.clean_lines(line_plans._lines(spark, tables_small), keep=("arrived_at",)).collect()
    per_day = {}
    for r in kept:
        start = r.event_time.replace(minute=r.event_time.minute - r.event_time.minute % 15, second=0, microsecond=0)
        gap = (r.arrived_at - (start + dt.timedelta(minutes=15))).total_seconds()
        per_day.setdefault(r.event_time.date(), []).append(gap)
    got = {r.day: r for r in line_plans.window_lateness_profile(spark, tables_small).collect()}
    assert got.keys() == per_day.keys()
    for day, gaps in per_day.items():
        gaps.sort()
        n = len(gaps)
        r = got[day]
        assert r.lines == n and r.within_bound == sum(g <= 900 for g in gaps)
        assert abs(r.max_gap_s - gaps[-1]) < 1e-6
        for q, v in ((0.5, r.p50_gap_s), (0.99, r.p99_gap_s)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            assert any(lo <= i + 1 <= hi for i, g in enumerate(gaps) if abs(g - v) < 1e-6)


def test_long_running_window_job_matches_available_now(spark, tables_small, scratch):
    import time

    from opinion_pulse.sources import stream_table
    from opinion_pulse.streaming.windows import read_windows, start_window_job

    want = streams.live_window_sentiment(spark, tables_small)
    expected = want.count()
    query = start_window_job(stream_table(spark, tables_small, "feed_lines"), f"{scratch}/w", f"{scratch}/ck",
                             trigger="1 second")
    try:
        # Closed windows are written by the trigger after the one that moved the watermark.
        deadline = time.time() + 60
        while time.time() < deadline and read_windows(spark, f"{scratch}/w").count() < expected:
            query.processAllAvailable()
            time.sleep(1)
    finally:
        query.stop()
    assert assert_frames_close(read_windows(spark, f"{scratch}/w"), want) == expected > 0
