"""The live sentiment flow, and the model behind it. All posts written here are made up."""

import datetime as dt

import pytest
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import functions as F

from opinion_pulse.functions.sentiment import score_sentiment
from opinion_pulse.operators.sentiment_model import confusion, load_scorer, model_scorer, train_model, with_full_weights
from opinion_pulse.operators.windows import closed_windows, window_sentiment
from opinion_pulse.plans import live as plans
from opinion_pulse.schemas import POST_FEED
from opinion_pulse.session import prepare
from opinion_pulse.sources import read_table, stream_table
from opinion_pulse.streaming.live import read_scored_posts, start_live_archive, start_live_windows
from opinion_pulse.streaming.windows import read_windows
from tests.sql_compare import assert_frames_close, assert_same, duck


@pytest.mark.parametrize("tables", ["tables_mid", "tables_odd"])
def test_archived_posts_are_those_of_the_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    archived = plans.run_live_sentiment(spark, folder)
    assert assert_same(archived.select("post_id", "event_time", "text", "day"), duck(folder), plans.ARCHIVED_TOPIC_POSTS_SQL) > 0
    odds = F.col("p_positive") + F.col("p_negative") + F.col("p_neutral")
    largest = F.greatest("p_positive", "p_negative", "p_neutral")
    chosen = F.when(F.col("sentiment") == "positive", F.col("p_positive")).when(F.col("sentiment") == "negative", F.col("p_negative")).when(F.col("sentiment") == "neutral", F.col("p_neutral"))
    assert archived.where((F.abs(odds - 1) > 1e-6) | (largest > 1) | chosen.isNull() | (chosen < largest)).isEmpty()


def test_windows_count_the_archive(spark, tables_small, scratch):
    prepare(spark)
    rules, archive = read_table(spark, tables_small, "feed_rules"), f"{scratch}/posts"
    start_live_archive(stream_table(spark, tables_small, "post_feed"), rules, archive, f"{scratch}/a", None).awaitTermination()
    start_live_windows(spark, archive, f"{scratch}/windows", f"{scratch}/w", None).awaitTermination()
    posts = read_scored_posts(spark, archive)
    expected = closed_windows(window_sentiment(posts), F.lit(posts.agg(F.max("event_time")).first()[0]), 900)
    assert assert_frames_close(read_windows(spark, f"{scratch}/windows"), expected) > 0


def test_earliest_delivery_counts_across_restarts(spark, scratch):
    """Three runs on one checkpoint; each scores only posts that no earlier run has."""
    prepare(spark)
    rules = spark.createDataFrame([(1, "#afd", "de")], "rule_id long, term string, lang string")
    at = dt.datetime(2022, 12, 5, 12)
    scored = []

    def deliver(*posts):
        rows = [(i, 1, "de", text, None, at + dt.timedelta(days=day), None) for i, text, day in posts]
        spark.createDataFrame(rows, POST_FEED).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")

        def score(df):
            scored.extend(r.post_id for r in df.select("post_id").collect())
            return score_sentiment(df)

        feed = spark.readStream.schema(POST_FEED).parquet(f"{scratch}/feed")
        start_live_archive(feed, rules, f"{scratch}/posts", f"{scratch}/checkpoint", None, score).awaitTermination()

    deliver((1, "#afd eins", 0), (1, "#afd später", 1), (2, "@x_1 https://x.example", 0))
    deliver((1, "#afd wieder", 3), (3, "Neues von #AfD", 3))
    deliver((3, "#afd", 9), (0, "#afd alt", 9))
    got = {r.post_id: (r.text, str(r.day)) for r in read_scored_posts(spark, f"{scratch}/posts").collect()}
    assert got == {1: ("#afd eins", "2022-12-05"), 3: ("Neues von #AfD", "2022-12-08"), 0: ("#afd alt", "2022-12-14")}
    assert sorted(scored) == [0, 1, 3]


def _marked_posts(spark, n):
    words = {"positive": "prächtig", "negative": "Grauenhaft", "neutral": "🙂"}
    rows = [(f"{'der die das'.split()[i % 3]} {word} wort{i % 17}", label) for i in range(n) for label, word in words.items()]
    return spark.createDataFrame(rows, "text string, sentiment string")


def test_model_learns_words_that_mark_a_label(spark, scratch):
    prepare(spark)
    train_model(_marked_posts(spark, 100)).save(f"{scratch}/model")
    score = load_scorer(f"{scratch}/model")
    table = {(r.actual, r.predicted): (r.posts, r.actual_posts) for r in confusion(_marked_posts(spark, 40), score).collect()}
    assert len(table) == 9 and all(n == (40 if a == p else 0) and total == 40 for (a, p), (n, total) in table.items())
    rows = score(spark.createDataFrame([(1, None), (2, ""), (3, "")], "_odds int, text string")).collect()
    assert rows[0].sentiment is None and rows[0].p_neutral is None and rows[1][2:] == rows[2][2:]


def test_model_of_one_label_and_missing_models(spark, scratch):
    prepare(spark)
    one = train_model(spark.createDataFrame([("gut", "positive"), ("?", "other")], "text string, sentiment string"))
    assert model_scorer(one)(spark.createDataFrame([("gut",)], "text string")).first().sentiment == "positive"
    with pytest.raises(Exception):
        load_scorer(f"{scratch}/nothing")


def test_training_counts_every_later_post(spark, tables_mid):
    rows = plans.train_sentiment_model(spark, tables_mid).collect()
    con = duck(tables_mid)
    from opinion_pulse.plans.stored import NORMALIZED_POSTS_SQL

    later = dict(con.execute(NORMALIZED_POSTS_SQL + "SELECT sentiment, count(*) FROM normalized WHERE event_time >= '2022-12-14' AND text <> '' AND sentiment IS NOT NULL GROUP BY 1").fetchall())
    assert len(rows) == 9 and {r.actual: r.actual_posts for r in rows} == later
    for label, n in later.items():
        assert sum(r.posts for r in rows if r.actual == label) == n


def test_accounts_weigh_the_same(spark, tables_small):
    authors = {r.post_id: r.author_id for r in read_table(prepare(spark), tables_small, "post_feed").collect()}
    days = {}
    for r in plans.run_live_sentiment(spark, tables_small, score_sentiment).collect():
        days.setdefault(r.day, {}).setdefault(authors[r.post_id], []).append(r.p_negative)
    rows = plans.account_balanced_sentiment(spark, tables_small, score_sentiment).collect()
    assert {r.day for r in rows} == days.keys()
    for r in rows:
        own = list(days[r.day].values())
        assert (r.posts, r.accounts) == (sum(map(len, own)), len(own))
        assert r.avg_negative == pytest.approx(sum(sum(x) / len(x) for x in own) / len(own))
        assert r.post_negative == pytest.approx(sum(map(sum, own)) / r.posts)


def test_scoring_looks_up_only_the_words_of_a_text(spark):
    posts = spark.createDataFrame([("gut", "positive"), ("mies", "negative"), ("da", "neutral")], "text string, sentiment string")
    learned = train_model(posts).stages[-1]
    full = with_full_weights(learned)
    assert isinstance(full.coefficientMatrix, DenseMatrix)
    assert (full.coefficientMatrix.toArray() == learned.coefficientMatrix.toArray()).all()
    assert full.getProbabilityCol() == learned.getProbabilityCol()
