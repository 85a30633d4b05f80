"""Influence, rising terms, copied wording and headline response against plain Python on the tables."""

import datetime as dt
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import regex

from opinion_pulse.config import DAILY_KEYWORDS
from opinion_pulse.operators.influence import page_rank
from opinion_pulse.plans import daily, debate, feed, headlines, lines, live, streams
from opinion_pulse.session import prepare
from opinion_pulse.sources import read_table


def latest(spark, folder):
    newest = {}
    for r in read_table(prepare(spark), folder, "post_feed").collect():
        if r.post_id not in newest or r.received_at > newest[r.post_id].received_at:
            newest[r.post_id] = r
    return newest


def said(text):
    return re.sub("@[A-Za-z0-9_]+", "", re.sub(r"http[^ \t\n\x0b\f\r]+", "", text)).replace("RT:", "")


def walk_shares(names, links):
    """PageRank by its definition, iterated on a full matrix."""
    at = {name: i for i, name in enumerate(names)}
    steps = np.zeros((len(at), len(at)))
    for (source, target), n in links.items():
        steps[at[target], at[source]] = n
    out = steps.sum(0)
    steps = np.where(out > 0, steps / np.where(out > 0, out, 1), 1 / len(at))
    share = np.full(len(at), 1 / len(at))
    for _ in range(300):
        share = 0.15 / len(at) + 0.85 * steps @ share
    return dict(zip(names, share, strict=True))


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_influence_of_accounts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    posts = latest(spark, folder)
    links = Counter()
    for r in posts.values():
        for ref in r.referenced or []:
            if ref and ref.ref_id in posts and posts[ref.ref_id].author_id != r.author_id:
                links[r.author_id, posts[ref.ref_id].author_id] += 1
    expected = walk_shares(sorted({r.author_id for r in posts.values()}), links)
    got = {r.author_id: r for r in debate.account_influence(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for author, share in expected.items():
        assert got[author].influence == pytest.approx(share, rel=1e-3)
        assert got[author].links_in == sum(n for (_, target), n in links.items() if target == author)


def test_influence_along_a_long_circle(spark):
    """Weights settle slowest where the walk can hardly leave."""
    links = {(i, (i + 1) % 12): 1 for i in range(12)} | {(20, 0): 3, (20, 5): 1}
    table = prepare(spark).createDataFrame([(a, b, n) for (a, b), n in links.items()], "source long, target long, n long")
    names = [*range(12), 20, 21]
    got = page_rank(spark.createDataFrame([(i,) for i in names], "author_id long"), table)
    assert {r.author_id: r.influence for r in got.collect()} == pytest.approx(walk_shares(names, links), rel=1e-3)


def test_rising_terms(spark, tables_mid):
    matched = {(r.post_id, r.text) for r in feed.match_feed_rules(spark, tables_mid).collect()}
    posts, terms = Counter(), defaultdict(Counter)
    for r in latest(spark, tables_mid).values():
        if r.text is not None and not r.referenced and (r.post_id, r.text) in matched:
            day = (r.created_at or r.received_at).date()
            posts[day] += 1
            terms[day].update(set(regex.findall(r"#?[\p{L}\p{M}\p{Nd}]+", said(r.text).lower())))
    expected = []
    for day in posts:
        week = [day - dt.timedelta(days=i) for i in range(1, 8)]
        base = sum(posts[d] for d in week)
        if base:
            rise = {t: Fraction(n, posts[day]) - Fraction(sum(terms[d][t] for d in week if d in terms), base) for t, n in terms[day].items()}
            best = sorted((-x, t.encode(), t) for t, x in rise.items() if x > 0)[:20]
            expected += [(day, rank, t, terms[day][t]) for rank, (_, _, t) in enumerate(best, 1)]
    got = debate.trending_terms(spark, tables_mid).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(expected) and got


def test_copied_wording(spark, tables_mid):
    found = defaultdict(list)
    for r in latest(spark, tables_mid).values():
        if r.text is not None and not r.referenced:
            wording = regex.sub(r"[\p{White_Space}\u200B]+", " ", said(r.text).lower()).strip(" ")
            found[wording].append((r.author_id, r.created_at or r.received_at))
    expected = {(w, len(x), len({a for a, _ in x}), min(t for _, t in x), max(t for _, t in x)) for w, x in found.items() if w and len({a for a, _ in x}) > 1}
    assert {tuple(r) for r in debate.copied_post_texts(spark, tables_mid).collect()} == expected


def test_copied_wording_of_odd_posts(spark, scratch):
    """Posts made up for the test; only those whose wording occurs again are moved to be compared."""
    at, hour = dt.datetime(2022, 12, 5), dt.timedelta(hours=1)
    repost = [("retweeted", 1)]
    rows = [
        (1, 1, "Gleicher  TEXT", at, at, None), (2, 2, "gleicher text http://x", None, at + hour, []), (2, 2, "gleicher text http://x", None, at + hour, []),
        (3, 3, "gleicher text", at, at, repost), (4, 4, "gleicher text", at, at, None), (4, 4, "doch anders", at, at + hour, None),
        (5, 5, "gleicher text", at, at, None), (5, 5, None, at, at + hour, None), (6, 6, "gleicher text", at, at, None), (6, 6, "x", at, at + hour, repost),
        (7, 7, "nur ein Konto", at, at, None), (8, 7, "nur ein Konto", at, at, None), (9, 9, "einmalig", at, at, None), (10, 1, "", at, at, None), (11, 2, " @a ", at, at, None),
    ]
    schema = "post_id long, author_id long, text string, created_at timestamp, received_at timestamp, referenced array<struct<kind string, ref_id long>>"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/post_feed.parquet")
    copied = debate.copied_post_texts(spark, scratch)
    plan = copied._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("max_by") < plan.index("Join LeftSemi")
    assert [tuple(r) for r in copied.collect()] == [("gleicher text", 2, 2, at, at + hour)]


def test_response_to_headlines(spark, tables_small):
    posts = lines.clean_wire_lines(spark, tables_small).collect()
    pairs, totals = defaultdict(list), Counter()
    for r in headlines.headline_sightings(spark, tables_small).collect():
        for keyword in DAILY_KEYWORDS:
            if keyword in r.title:
                totals[keyword] += 1
                for p in posts:
                    hour = (p.event_time - r.first_seen) // dt.timedelta(hours=1)
                    if -6 <= hour < 6:
                        pairs[keyword, hour].append(p)
    got = {(r.keyword, r.hour): r for r in debate.headline_sentiment_response(spark, tables_small).collect()}
    assert got.keys() == {(k, h) for k in totals for h in range(-6, 6)}
    for key, r in got.items():
        own = pairs[key]
        assert (r.headlines, r.posts) == (totals[key[0]], len(own))
        assert r.avg_neutral == (pytest.approx(np.mean([p.p_neutral for p in own])) if own else None)


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_repeated_headlines(spark, request, tables):
    folder = request.getfixturevalue(tables)

    def words(text):
        return " ".join(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text.lower()))

    wordings = defaultdict(list)
    for r in headlines.headline_sightings(spark, folder).collect():
        if words(r.title).count(" ") >= 3:
            wordings[words(r.title)].append(r)
    posts = [(r, r.created_at or r.received_at, f" {words(said(r.text))} ") for r in latest(spark, folder).values() if r.text is not None]
    expected = set()
    for wording, seen in wordings.items():
        first = min(r.first_seen for r in seen)
        own = [(r.author_id, at) for r, at, text in posts if f" {wording} " in text and at >= first]
        if own:
            expected.add((wording, len({r.outlet for r in seen}), first, len(own), len({a for a, _ in own}), min(at for _, at in own)))
    assert {tuple(r) for r in debate.trace_headline_echo(spark, folder).collect()} == expected


def test_repeated_headline_in_made_up_posts(spark, scratch, monkeypatch):
    """Headlines and posts made up for the test: one opening for all headlines, one of which is part of another."""
    at = dt.datetime(2022, 12, 5)
    titles = ["Die Partei gewinnt heute viel", "Die Partei gewinnt heute viel Zuspruch!", "die partei gewinnt heute nicht", "Nur drei Worte"]
    seen = prepare(spark).createDataFrame([(f"o{i}", t, at) for i, t in enumerate(titles)], "outlet string, title string, first_seen timestamp")
    texts = ["RT: DIE Partei - gewinnt heute viel zuspruch", "Die Partei gewinnt heute vieles", "Die Partei gewinnt heute http://x viel", None, "", "nur drei worte"]
    rows = [(i, i % 2, "de", t, at - dt.timedelta(days=i == 2), at, None) for i, t in enumerate(texts)]
    schema = "post_id long, author_id long, lang string, text string, created_at timestamp, received_at timestamp, referenced array<struct<kind string, ref_id long>>"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/post_feed.parquet")
    monkeypatch.setattr(debate, "headline_sightings", lambda *_: seen)
    got = {(r.wording, r.posts, r.accounts) for r in debate.trace_headline_echo(spark, scratch).collect()}
    assert got == {("die partei gewinnt heute viel", 1, 1), ("die partei gewinnt heute viel zuspruch", 1, 1)}


def test_repeated_headline_in_redelivered_posts(spark, scratch, monkeypatch):
    """Posts made up for the test: only a post's latest delivery counts, once, and its words move only once."""
    at, title = dt.datetime(2022, 12, 5), "Die Partei gewinnt heute"
    hour = dt.timedelta(hours=1)
    seen = prepare(spark).createDataFrame([("o", title, at)], "outlet string, title string, first_seen timestamp")
    rows = [
        (1, 1, title, at, at), (1, 1, title, at, at), (1, 1, title + "!", at, at + hour),
        (2, 2, title, at, at), (2, 2, "Zurückgenommen", at, at + hour),
        (3, 3, "Noch nichts", at, at), (3, 3, title, None, at + hour),
        (4, 4, title, at, at), (4, 4, title, at - hour, at + hour),
        (5, 5, title, at, at), (5, 5, None, at, at + hour),
    ]
    table = spark.createDataFrame(rows, "post_id long, author_id long, text string, created_at timestamp, received_at timestamp")
    table.write.parquet(f"{scratch}/post_feed.parquet")
    monkeypatch.setattr(debate, "headline_sightings", lambda *_: seen)
    echo = debate.trace_headline_echo(spark, scratch)
    plan = echo._jdf.queryExecution().executedPlan().toString()
    assert "max_by" in plan and plan.count("Exchange hashpartitioning(post_id") == 2
    assert [tuple(r) for r in echo.collect()] == [(title.lower(), 1, at, 2, 2, at)]


def test_press_beside_posts(spark, tables_small):
    score = live.trained_scorer(prepare(spark), tables_small)
    sums = defaultdict(lambda: ([], []))
    titles = headlines.headline_sightings(spark, tables_small).withColumnRenamed("title", "text")
    for kind, rows in enumerate((score(titles).collect(), live.run_live_sentiment(spark, tables_small, score).collect())):
        for r in rows:
            for keyword in DAILY_KEYWORDS:
                if keyword in r.text:
                    sums[r.day, keyword][kind].append(r.p_negative)
    got = {(r.day, r.keyword): r for r in debate.compare_press_and_posts(spark, tables_small, score).collect()}
    assert got.keys() == sums.keys()
    for key, (press, posts) in sums.items():
        r = got[key]
        assert (r.headlines, r.posts) == (len(press), len(posts))
        assert r.press_negative == (pytest.approx(np.mean(press)) if press else None)
        assert r.post_negative == (pytest.approx(np.mean(posts)) if posts else None)


def test_windows_against_the_archive(spark, tables_small):
    rows = debate.daily_view_window_consistency(spark, tables_small).collect()
    assert sum(r.archived_posts for r in rows) == lines.clean_wire_lines(spark, tables_small).count()
    assert sum(r.window_posts for r in rows) == sum(r.sentiment_count for r in streams.resume_window_stream(spark, tables_small).collect())
    assert all(r.lost_posts >= 0 and r.consistent == (r.lost_posts == 0) for r in rows)


def test_correlation_has_a_row_for_every_keyword(spark, tables_small, scratch):
    """Without scored posts there is nothing to correlate, but each keyword keeps its row."""
    for name in ("stored_titles", "stored_posts"):
        table = read_table(prepare(spark), tables_small, name)
        (table if name == "stored_titles" else table.where("false")).write.parquet(f"{scratch}/{name}.parquet")
    rows = daily.keyword_sentiment_correlation(spark, scratch).collect()
    assert len(rows) == 6 and all(r.days == 0 and r.corr_positive is None for r in rows)
