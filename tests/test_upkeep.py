"""The headline store, file compaction, the refreshed daily view and the consolidated archive."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from opinion_pulse.operators import headlines as H
from opinion_pulse.operators.stored import normalize_titles
from opinion_pulse.plans import headlines, streams, upkeep
from opinion_pulse.schemas import SCORED_POSTS
from opinion_pulse.session import prepare
from opinion_pulse.sources import read_table, stream_table
from opinion_pulse.streaming import headline_store as store
from opinion_pulse.streaming.compaction import compacted_files, read_compacted, start_compaction
from opinion_pulse.streaming.view_refresh import refresh_view
from tests.sql_compare import assert_frames_close, assert_same, duck


@pytest.mark.parametrize("tables", ["tables_mid", "tables_odd"])
def test_store_after_three_runs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = Counter(map(tuple, headlines.maintain_headline_store(spark, folder).collect()))
    stored = [(r.doc_id, r.day, r.title) for r in normalize_titles(read_table(spark, folder, "stored_titles")).collect()]
    want, held = Counter((*row, "stored") for row in stored), {row[1:] for row in stored if row[1]}
    pages = read_table(spark, folder, "archive_pages")
    found = H.keyword_candidates(pages).collect()
    last = {}
    for r in pages.where("status = 200 AND html IS NOT NULL").select("outlet", "fetched_at", "snapshot_id").collect():
        key = r.outlet, r.fetched_at.date()
        last[key] = max(last.get(key, (r.fetched_at, 0)), (r.fetched_at, r.snapshot_id))
    early = [r for r in found if r.fetched_at < dt.datetime(2022, 12, 10)]
    final = [r for r in found if last[r.outlet, r.day] == (r.fetched_at, r.snapshot_id)]
    for origin, rows in (("ingest", early), ("backfill", final), ("ingest", found)):
        new = {(r.day, r.title) for r in rows} - held
        held |= new
        want.update((None, day, title, origin) for day, title in new)
    assert got == want


def test_repeated_and_simultaneous_additions_count_once(spark, tables_small, scratch):
    prepare(spark)
    titles, pages = read_table(spark, tables_small, "stored_titles"), read_table(spark, tables_small, "archive_pages")
    store.create_store(titles, f"{scratch}/store")
    store.backfill_store(pages, f"{scratch}/store")
    rows = store.read_store(spark, f"{scratch}/store").count()
    store.backfill_store(pages, f"{scratch}/store")
    store.create_store(titles, f"{scratch}/store")
    assert store.read_store(spark, f"{scratch}/store").count() == rows > titles.count()
    # Another job that had not seen these headlines yet adds them too.
    added = spark.read.parquet(f"{scratch}/store").where("origin = 'backfill'").drop("origin")
    added.write.parquet(f"{scratch}/store/origin=ingest")
    assert store.read_store(spark, f"{scratch}/store").count() == rows


def _posts(spark, rows):
    return spark.createDataFrame([(t, dt.datetime(2022, 12, d, 3), "neutral", 0.1, 0.2, 0.7, dt.date(2022, 12, d)) for t, d in rows], SCORED_POSTS)


def test_compaction_keeps_rows_while_the_archive_grows(spark, scratch):
    """Texts are made up; the second run joins one day again, a third without news writes nothing."""
    prepare(spark)
    archive, joined = f"{scratch}/posts", f"{scratch}/joined"

    def run(*rows):
        if rows:
            _posts(spark, rows).repartition(4).write.mode("append").partitionBy("day").parquet(archive)
        start_compaction(spark, archive, joined, f"{scratch}/checkpoint").awaitTermination()
        now = {r.day.day: (r.rows, r.files) for r in compacted_files(spark, joined).collect()}
        assert read_compacted(spark, joined).exceptAll(spark.read.schema(SCORED_POSTS).parquet(archive)).isEmpty()
        return now

    assert run(*[("a", 1)] * 5, *[("b", 2)] * 7) == {1: (5, 1), 2: (7, 1)}
    assert run(("c", 2), ("d", 3)) == {1: (5, 1), 2: (8, 1), 3: (1, 1)}
    assert run() == {1: (5, 1), 2: (8, 1), 3: (1, 1)}
    # A run that was cut off has left files without finishing; readers do not see them.
    _posts(spark, [("half", 1)]).write.partitionBy("day").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{joined}/run=2")
    assert read_compacted(spark, joined).count() == 14
    assert run(("e", 1)) == {1: (6, 1), 2: (8, 1), 3: (1, 1)}


def test_large_days_are_several_files(spark, scratch):
    prepare(spark)
    _posts(spark, [(f"text {i}", 1) for i in range(400)]).repartition(8).write.partitionBy("day").parquet(f"{scratch}/posts")
    size = sum(r[0] for r in spark.read.parquet(f"{scratch}/posts").select("_metadata.file_size", "_metadata.file_path").distinct().collect())
    start_compaction(spark, f"{scratch}/posts", f"{scratch}/joined", f"{scratch}/c", file_bytes=size // 3 + 1).awaitTermination()
    row = compacted_files(spark, f"{scratch}/joined").first()
    assert row.rows == 400 and row.files == 3


def test_archive_of_daily_batches_is_joined(spark, tables_small):
    days = upkeep.compact_post_archive(spark, tables_small).collect()
    whole = {r.day: r.n for r in streams.archive_clean_posts(spark, tables_small).groupBy("day").agg(F.count("*").alias("n")).collect()}
    assert {r.day: r.rows for r in days} == whole
    assert all(r.files_after == 1 <= r.files_before for r in days) and any(r.files_before > 1 for r in days)


def test_refreshed_view_equals_the_whole_one(spark, tables_mid):
    changed = upkeep.refresh_daily_view(spark, tables_mid)
    days = [r.day_start for r in changed.select("day_start").collect()]
    whole = streams.daily_view_from_archive(spark, tables_mid)
    assert assert_frames_close(changed.drop("new_posts", "new_headlines"), whole.where(F.col("day_start").isin(days))) > 0
    late = read_table(spark, tables_mid, "feed_lines").where("arrived_at >= '2022-12-12'")
    from opinion_pulse.operators import daily, records

    new = {r.day_start: r[1] for r in daily.assign_days(records.clean_lines(late), daily.DayRange()).groupBy("day_start").count().collect()}
    assert {r.day_start: r.new_posts for r in changed.collect() if r.new_posts} == new


def test_refresh_without_news_writes_nothing(spark, tables_small, scratch):
    prepare(spark)
    from opinion_pulse.streaming.archive import start_post_archive

    start_post_archive(stream_table(spark, tables_small, "feed_lines"), f"{scratch}/posts", f"{scratch}/a", None).awaitTermination()
    store.create_store(read_table(spark, tables_small, "stored_titles"), f"{scratch}/store")
    places = (f"{scratch}/posts", f"{scratch}/store", f"{scratch}/view", f"{scratch}/changes", f"{scratch}/v")
    first = refresh_view(spark, *places)
    again = refresh_view(spark, *places)
    assert first.count() > 0 and again.count() == 0 and again.columns == first.columns
    assert spark.read.parquet(f"{scratch}/view").count() == first.count()


@pytest.mark.parametrize("tables", ["tables_mid", "tables_odd"])
def test_consolidated_archive(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(upkeep.consolidate_post_archive(spark, folder), duck(folder), upkeep.CONSOLIDATE_POST_ARCHIVE_SQL) > 0
