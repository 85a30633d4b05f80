"""Feed jobs without reference SQL, checked against exact Python computations."""

import math

from opinion_pulse.functions.sentiment import LexiconModel
from opinion_pulse.plans import feed, lines, streams
from opinion_pulse.sources import read_table


def _first_landings(rows):
    first = {}
    for r in rows:
        if r.created_at is None:
            continue
        cur = first.get(r.post_id)
        if cur is None or r.received_at < cur[1]:
            first[r.post_id] = (r.created_at, r.received_at)
    return first


def test_delay_quantiles_within_error(spark, tables_mid):
    rows = read_table(spark, tables_mid, "post_feed").collect()
    per_day = {}
    for created, received in _first_landings(rows).values():
        per_day.setdefault(created.date(), []).append((received - created).total_seconds())
    got = {r.day: r for r in feed.feed_delay_quantiles_approx(spark, tables_mid).collect()}
    assert got.keys() == per_day.keys()
    for day, delays in per_day.items():
        delays.sort()
        n = len(delays)
        assert got[day].n == n
        for q, v in ((0.5, got[day].p50), (0.99, got[day].p99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, d in enumerate(delays) if abs(d - v) < 1e-6]
            assert any(lo <= k <= hi for k in ranks), (day, q, v)


def test_distinct_authors_within_error(spark, tables_mid):
    posts, authors = {}, {}
    for r in read_table(spark, tables_mid, "post_feed").collect():
        day = (r.created_at or r.received_at).date()
        posts.setdefault(day, set()).add(r.post_id)
        authors.setdefault(day, set()).add(r.author_id)
    got = {r.day: r for r in feed.daily_distinct_authors_approx(spark, tables_mid).collect()}
    assert got.keys() == posts.keys()
    for day in posts:
        assert got[day].posts == len(posts[day])
        assert abs(got[day].approx_authors - len(authors[day])) <= 0.05 * len(authors[day])


def test_scores_match_python_lexicon(spark, tables_small):
    latest = {}
    for r in read_table(spark, tables_small, "post_feed").collect():
        if r.post_id not in latest or r.received_at > latest[r.post_id].received_at:
            latest[r.post_id] = r
    want = {p: r.text for p, r in latest.items() if r.text}
    got = {r.post_id: r for r in feed.score_post_sentiment(spark, tables_small).collect()}
    assert got.keys() == want.keys()
    model = LexiconModel()
    for p, text in want.items():
        pp, pn, pu = model.predict_proba([text])[0]
        r = got[p]
        assert abs(r.p_positive - pp) < 1e-12 and abs(r.p_negative - pn) < 1e-12 and abs(r.p_neutral - pu) < 1e-12
        # The first class with the largest probability (the lexicon never ties).
        assert r.sentiment == max(zip((pp, pn, pu), ("positive", "negative", "neutral")), key=lambda x: x[0])[1]


def test_daily_view_from_archive_counts_clean_lines(spark, tables_mid):
    view = {r.day_start: r for r in streams.daily_view_from_archive(spark, tables_mid).collect()}
    assert len(view) == 18
    start = 1669849620
    counts = {}
    for r in lines.clean_wire_lines(spark, tables_mid).collect():
        k = (int(r.event_time.timestamp()) - start) // 86400
        if 0 <= k < 18:
            counts[k] = counts.get(k, 0) + 1
    for day_start, r in view.items():
        k = (int(day_start.timestamp()) - start) // 86400
        assert r.post_count == counts.get(k, 0)
        assert r.n_positive + r.n_negative + r.n_neutral <= r.post_count


def test_label_agreement_against_python(spark, tables_mid):
    from opinion_pulse.operators.stored import normalize_posts
    from opinion_pulse.plans import daily

    posts = normalize_posts(read_table(spark, tables_mid, "stored_posts"), keep=("doc_id", "text")).collect()
    model = LexiconModel()
    start = 1669849620
    want = {}
    for r in posts:
        if r.sentiment is None or not r.text or r.event_time is None:
            continue
        k = (int(r.event_time.timestamp() // 1) - start) // 86400
        if not 0 <= k < 18:
            continue
        pp, pn, pu = model.predict_proba([r.text])[0]
        now = "positive" if pp >= pn and pp >= pu else ("negative" if pn >= pu else "neutral")
        n, a = want.get(k, (0, 0))
        want[k] = (n + 1, a + (now == r.sentiment))
    got = {(int(r.day_start.timestamp()) - start) // 86400: (r.posts, r.agreeing)
           for r in daily.label_agreement_by_day(spark, tables_mid).collect()}
    assert got == want and got


def test_json_posts_read_with_declared_schema(spark, tables_small, scratch):
    from opinion_pulse.sources import read_posts

    feed = read_table(spark, tables_small, "post_feed")
    # Spark's JSON writer keeps milliseconds by default; land the posts with microseconds.
    feed.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{scratch}/landed")
    back = read_posts(spark, f"{scratch}/landed")
    assert back.schema == feed.schema
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0
    streamed = read_posts(spark, f"{scratch}/landed", streaming=True)
    assert streamed.isStreaming and streamed.schema == feed.schema
