"""Headline extraction on hand-built pages, and the ingest and replay laws on the tables."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from opinion_pulse.functions.html import list_items, page_text
from opinion_pulse.operators import headlines as H
from opinion_pulse.plans import headlines as plans
from opinion_pulse.plans import streams
from opinion_pulse.session import WORKER_BATCH_BYTES, prepare
from opinion_pulse.sources import read_table

PAGE_SCHEMA = "snapshot_id bigint, outlet string, layout string, url string, fetched_at timestamp, status int, html string"


def test_list_items_rules():
    # Pages made up for the test, with decoy markup inside a script.
    page = ('<script>var t=\'<div class="txt"><ul><li>Decoy</li></ul></div>\';</script>'
            '<div class="txt-neu"><ul><li>Wrong</li></ul></div>'
            '<div class="a txt"> <h2>Archiv</h2> <ul><li><a>A &amp; <b>B</b></a></li> <li> </li><!--c--><li>Wetter</li></ul></div>')
    assert list_items(page) == [(0, "A & B"), (4, "Wetter")]
    assert list_items("<p>no container</p>") == []
    assert list_items('<div class="txt"><h2>x</h2><ul></ul></div>') == []
    assert list_items('<div class="txt"> <h2>x</h2> text</div>') == []  # fourth child node is text
    assert list_items(None) == []


def test_page_text_excludes_scripts():
    assert page_text("<p>a&amp;b</p><script>x</script><style>y</style><p>c</p>") == "a&bc"


def test_delimited_cut(spark):
    # A page made up for the test.
    html = ("<p>Menü</p><p>Alle Texte von heute|Ressort:<b>Weidel spricht</b> 01.01.2024|"
            "kurz|Ressort:Wetter 01.01.2024</p>")
    pages = spark.createDataFrame(
        [(1, "o", "delimited", "u", dt.datetime(2024, 1, 1), 200, html),
         (2, "o", "delimited", "u", dt.datetime(2024, 1, 1), 200, "<p>ohne Anker|Ressort:x 01.01.2024</p>")],
        PAGE_SCHEMA,
    )
    got = [(r.snapshot_id, r.position, r.title) for r in H.delimited_headlines(pages).orderBy("position").collect()]
    assert got == [(1, 0, "xt"), (1, 1, "Weidel spricht"), (1, 3, "Wetter")]


def test_both_layouts_give_one_table(spark):
    # Pages made up for the test; the titles are written out by hand from the layouts' description.
    listed = '<div class="txt"> <h2>Archiv</h2> <ul><li>Neues vom <b>Hafen</b></li><li>Wetter &amp; Wind</li></ul></div>'
    cut = "<p>Start</p><p>Alle Texte von gestern|Ressort:Ukraine hofft 02.01.2024|Ressort:Schnee im Harz 02.01.2024</p>"
    at = dt.datetime(2024, 1, 2)
    rows = [(1, "a", "list", "u", at, 200, listed), (2, "b", "delimited", "u", at, 200, cut), (3, "a", "list", "u", at, 200, "<p>leer</p>")]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    got = {(r.snapshot_id, r.title) for r in H.all_headlines(pages).collect()}
    assert got >= {(1, "Neues vom Hafen"), (1, "Wetter & Wind"), (2, "Ukraine hofft"), (2, "Schnee im Harz")}
    assert not any(r[0] == 3 for r in got)


def test_replay_law(spark, tables_small):
    cands = H.keyword_candidates(read_table(spark, tables_small, "archive_pages")).collect()
    stored = {(r.day, r.title) for r in H.stored_days(read_table(spark, tables_small, "stored_titles")).collect()}
    store = set(stored)
    want = []
    for snap in sorted({(r.fetched_at, r.snapshot_id) for r in cands}):
        rows = [r for r in cands if r.snapshot_id == snap[1]]
        new = [r for r in rows if (r.day, r.title) not in store]
        want += [(r.snapshot_id, r.position) for r in new]
        store |= {(r.day, r.title) for r in new}
    got = [(r.snapshot_id, r.position) for r in plans.replay_headline_ingest(spark, tables_small).collect()]
    assert sorted(got) == sorted(want)


def test_ingest_once_per_day_and_title(spark, tables_mid):
    ingested = streams.ingest_headlines(spark, tables_mid)
    keys = ingested.groupBy("day", "title").count()
    assert keys.where("count > 1").count() == 0
    replayed = plans.replay_headline_ingest(spark, tables_mid).select("day", "title").distinct()
    assert ingested.select("day", "title").exceptAll(replayed).count() == 0
    assert replayed.exceptAll(ingested.select("day", "title")).count() == 0


def test_second_ingest_appends_nothing(spark, tables_small, scratch):
    from opinion_pulse.operators.headlines import stored_days
    from opinion_pulse.sources import stream_table
    from opinion_pulse.streaming.headlines import read_ingested, start_ingest

    known = stored_days(read_table(spark, tables_small, "stored_titles"))
    for _ in range(2):
        start_ingest(spark, stream_table(spark, tables_small, "archive_pages"), known,
                     f"{scratch}/store", f"{scratch}/ck", None).awaitTermination()
    first = read_ingested(spark, f"{scratch}/store").count()
    # A new checkpoint (all dedup state lost) over the same store still adds nothing.
    from opinion_pulse.streaming.headlines import known_headlines

    again = known_headlines(spark, read_table(spark, tables_small, "stored_titles"), f"{scratch}/store")
    start_ingest(spark, stream_table(spark, tables_small, "archive_pages"), again,
                 f"{scratch}/store", f"{scratch}/ck-new", None).awaitTermination()
    assert first == read_ingested(spark, f"{scratch}/store").count() > 0


def test_backfill_uses_last_snapshot(spark, tables_small):
    rows = plans.backfill_headlines(spark, tables_small).collect()
    pages = read_table(spark, tables_small, "archive_pages").where("status = 200 AND html IS NOT NULL")
    last = {}
    for p in pages.collect():
        key = (p.outlet, p.fetched_at.date())
        if key not in last or (p.fetched_at, p.snapshot_id) > last[key]:
            last[key] = (p.fetched_at, p.snapshot_id)
    chosen = {v[1] for v in last.values()}
    assert all(r.snapshot_id in chosen for r in rows)


def test_poll_gaps_match_a_sort(spark, tables_small):
    pages = read_table(spark, tables_small, "archive_pages").select("outlet", "fetched_at").collect()
    want = set()
    for outlet in {p.outlet for p in pages}:
        ts = sorted(p.fetched_at for p in pages if p.outlet == outlet)
        want |= {(outlet, a, b) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 600}
    got = {(r.outlet, r.gap_start, r.gap_end) for r in plans.archive_poll_gaps(spark, tables_small).collect()}
    assert got == want


def test_sightings_count_snapshots(spark, tables_small):
    rows = plans.headline_sightings(spark, tables_small).collect()
    assert rows and all(r.snapshots >= 1 and r.max_listed >= 1 and r.first_seen <= r.last_seen for r in rows)
    total = plans.extract_all_headlines(spark, tables_small).count()
    assert sum(r.max_listed for r in rows) <= total


def test_outlet_keyword_share_brute_force(spark, tables_small):
    from opinion_pulse.config import DELIMITED_PAGE_KEYWORDS, LIST_PAGE_KEYWORDS

    titles = {}
    for r in plans.extract_all_headlines(spark, tables_small).collect():
        titles.setdefault((r.outlet, r.day), set()).add(r.title)
    layouts = {r.outlet: r.layout for r in read_table(spark, tables_small, "archive_pages").collect()}
    want = {}
    for (outlet, day), ts in titles.items():
        kws = LIST_PAGE_KEYWORDS if layouts[outlet] == "list" else DELIMITED_PAGE_KEYWORDS
        hits = sum(1 for t in ts if any(k in t for k in kws))
        want[(outlet, day)] = (len(ts), hits)
    got = {(r.outlet, r.day): (r.listed_titles, r.keyword_titles) for r in plans.outlet_keyword_share(spark, tables_small).collect()}
    assert got == want and got


def _layout_keep(layout, title):
    from opinion_pulse.config import DELIMITED_PAGE_KEYWORDS, LIST_PAGE_KEYWORDS

    kws = LIST_PAGE_KEYWORDS if layout == "list" else DELIMITED_PAGE_KEYWORDS
    return any(k in title for k in kws)


def test_backfill_brute_force(spark, tables_mid):
    pages = read_table(spark, tables_mid, "archive_pages").collect()
    layouts = {p.outlet: p.layout for p in pages}
    last = {}
    for p in pages:
        if p.status == 200 and p.html is not None:
            key = (p.outlet, p.fetched_at.date())
            if key not in last or (p.fetched_at, p.snapshot_id) > last[key]:
                last[key] = (p.fetched_at, p.snapshot_id)
    chosen = {v[1] for v in last.values()}
    stored = {(r.day, r.title) for r in H.stored_days(read_table(spark, tables_mid, "stored_titles")).collect()}
    want = sorted(
        (r.outlet, r.day, r.snapshot_id, r.position, r.title)
        for r in plans.extract_all_headlines(spark, tables_mid).collect()
        if r.snapshot_id in chosen and _layout_keep(layouts[r.outlet], r.title) and (r.day, r.title) not in stored
    )
    got = sorted(tuple(r) for r in plans.backfill_headlines(spark, tables_mid).collect())
    assert got == want and got


def test_sightings_brute_force(spark, tables_mid):
    per = {}
    for r in plans.extract_all_headlines(spark, tables_mid).collect():
        per.setdefault((r.outlet, r.day, r.title), []).append((r.snapshot_id, r.fetched_at))
    want = {}
    for key, rows in per.items():
        counts = {}
        for s, _ in rows:
            counts[s] = counts.get(s, 0) + 1
        times = [t for _, t in rows]
        want[key] = (min(times), max(times), len(counts), max(counts.values()))
    got = {(r.outlet, r.day, r.title): (r.first_seen, r.last_seen, r.snapshots, r.max_listed)
           for r in plans.headline_sightings(spark, tables_mid).collect()}
    assert got == want


def test_workers_get_pages_in_small_batches(spark):
    """32 MB of pages made up for the test, all in one task."""
    prepare(spark)

    @F.arrow_udf("long")
    def batch_bytes(html: pa.Array) -> pa.Array:
        return pa.array([html.nbytes] * len(html), pa.int64())

    pages = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("<p>x</p>"), 1000).alias("html"))
    assert pages.select(batch_bytes("html").alias("n")).agg(F.max("n")).first()[0] <= 2 * WORKER_BATCH_BYTES
