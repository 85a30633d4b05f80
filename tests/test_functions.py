"""Hand-worked cases for the column functions and line operators."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from opinion_pulse.functions import days, epochs, labels, text
from opinion_pulse.functions.sentiment import LexiconModel, lexicon_scores, model_scores
from opinion_pulse.operators import records
from opinion_pulse.operators.posts import match_rules


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_clean_text_cases(spark):
    df = one_col(spark, ["RT: @a hi https://x.y #t", "RT @a: x", "@jürgen", "a@b.de", None])
    got = [r[0] for r in df.select(text.clean_text(F.col("v"))).collect()]
    assert got == ["  hi  #t", "RT : x", "ürgen", "a.de", None]


def lines_df(spark, values):
    return spark.createDataFrame([(v, dt.datetime(2024, 1, 1)) for v in values], "value string, arrived_at timestamp")


def test_cleaning_keeps_and_drops(spark):
    # Lines made up for the test, several deliberately malformed.
    values = [
        "https://example.org/x;1704067260;neutral;0.25;0.25;0.5",  # text is only a URL
        "@a @b;1704067260;neutral;0.25;0.25;0.5",  # only mentions: one space stays
        "ok;1704067260;neutral;0.25;0.25;0.5;",  # trailing separator
        "ok;1704067260;other;0.25;0.25;0.5",  # label not checked
        "ok;1704067260;['neutral'];[[['positive', 0.25], ['negative', 0.25], ['neutral', 0.5]]]",
        "a;b;1704067260;neutral;0.25;0.25;0.5",  # separator inside the text
        "ok;1704067260;neutral;NaN;0.25;0.5",
        "",
    ]
    kept = records.clean_lines(lines_df(spark, values)).collect()
    assert [r.text for r in kept] == [" ", "ok", "ok"]
    assert [r.sentiment for r in kept] == ["neutral", "neutral", "other"]
    dropped = records.quarantine_lines(lines_df(spark, values)).count()
    assert dropped == len(values) - 3


def test_wire_epochs(spark):
    df = one_col(spark, ["1704067260.999999", "gestern", "1e30", "1704067260", "-1", "1704067260.5.5", ""])
    got = [r[0] for r in df.select(epochs.wire_epoch_to_timestamp(F.col("v"))).collect()]
    assert got == [
        dt.datetime(2024, 1, 1, 0, 1), None, None, dt.datetime(2024, 1, 1, 0, 1),
        dt.datetime(1969, 12, 31, 23, 59, 59), None, None,
    ]


def test_stored_epochs(spark):
    df = one_col(spark, ["1704067260.65432", "1704067260.654321", " 1704067260.654321", "1704067260", "1e30"])
    rows = df.select(
        epochs.lenient_epoch_to_timestamp(F.col("v")), epochs.strict_epoch_to_timestamp(F.col("v"))
    ).collect()
    assert rows[0][0] == dt.datetime(2024, 1, 1, 0, 1, 0, 654320) and rows[0][1] is None
    assert rows[1][0] == rows[1][1] == dt.datetime(2024, 1, 1, 0, 1, 0, 654321)
    assert rows[2][0] is None and rows[2][1] is None
    assert rows[3][0] == dt.datetime(2024, 1, 1, 0, 1) and rows[3][1] is None
    assert rows[4][0] is None


def test_labels(spark):
    df = one_col(spark, ["['negative']", "negative", "['other']", '["neutral"]', None])
    assert [r[0] for r in df.select(labels.unwrap_label(F.col("v"))).collect()] == ["negative", None, None, None, None]


def test_scores(spark):
    # Score lists made up for the test, some deliberately cut off or reordered.
    df = one_col(spark, [
        "[[['positive', 0.9761], ['negative', 1.0], ['neutral', 3.2e-05]]]",
        "[[['positive', 0.817854104], ['negative', 0.13107",
        "[[['negative', 0.1], ['positive', 0.2], ['neutral', 0.7]]]",
        '[[["positive", 0.1], ["negative", 0.2], ["neutral", 0.7]]]',
        "[[['positive', 0.1], ['neutral', 0.2], ['negative', 0.7]]]",
        "[[['positive', '0.1'], ['negative', 0.2], ['neutral', 0.7]]]",
        "",
        None,
    ])
    rows = [tuple(r[0]) for r in df.select(labels.parse_scores(F.col("v"))).collect()]
    assert rows[0] == (0.9761, 1.0, 3.2e-05)
    assert rows[1] == rows[2] == rows[3] == (None, None, None)
    assert rows[4] == (0.1, 0.2, 0.7)  # read by position
    assert rows[5] == rows[6] == rows[7] == (None, None, None)


def test_day_spine_labels(spark):
    spine = days.day_spine(spark, 1669849620, 1671476400, zone="Europe/Berlin").orderBy("day_index").collect()
    assert len(spine) == 18
    assert spine[0].date_label == "01.12.2022" and spine[-1].date_label == "18.12.2022"
    assert spine[0].day_start == dt.datetime(2022, 11, 30, 23, 7)


def test_keyword_hits(spark):
    df = one_col(spark, ["Putin, Putin und Flüchtlinge afd", "Putin spricht", "FLÜCHTLING ukraine"])
    hits = [r[0] for r in df.select(text.keyword_hits(F.col("v"), ["Flüchtling", "Weidel", "Ukraine", "AfD", "Putin"])).collect()]
    assert hits == [["Flüchtling", "Putin"], ["Putin"], []]
    kept = df.where(text.contains_any(F.col("v"), ["Flüchtling", "Weidel", "Wagenknecht", "Ukraine"])).count()
    assert kept == 1


def test_feed_rules(spark):
    rules = spark.createDataFrame([(1001, "#afd", "de"), (1002, "#noafd", "de"), (1003, "afd", "de")],
                                  "rule_id bigint, term string, lang string")
    posts = spark.createDataFrame(
        [(1, "de", "Nein #NoAfD"), (2, "de", "AfD-Chef spricht"), (3, "de", "Schlafdecke"), (4, "en", "#afd"),
         (5, "de", "#AfDler"), (6, "de", "Af D"), (7, "de", "AFD"), (8, None, "afd"), (9, "de", None)],
        "post_id bigint, lang string, text string",
    )
    got = {r.post_id: r.rule_ids for r in match_rules(posts, rules).collect()}
    assert got == {1: [1002], 2: [1003], 7: [1003]}


def test_many_feed_rules_with_signs_and_phrases(spark):
    """Five thousand rules made up for the test, some of several words or of signs only."""
    odd = [(1, "olaf scholz", "de"), (2, "👍", "de"), (3, "C++", "de"), (4, "scholz", "en"), (5, None, "de"), (6, "ÄRGER", "de"), (7, "->x", "de")]
    rules = spark.createDataFrame(odd + [(k, f"term{k}", "de") for k in range(5000, 0, -1) if k > 7], "rule_id bigint, term string, lang string")
    posts = spark.createDataFrame(
        [(1, "de", "Olaf Scholz, term4000 und term12"), (2, "de", "Olaf. Scholz"), (3, "de", "gut👍"), (4, "de", "gut 👍"), (5, "de", "c++ ärger"),
         (6, "de", "c+ term50001"), (7, "de", "a ->x"), (8, "de", ""), (9, "de", "term9 term9 TERM9")],
        "post_id bigint, lang string, text string",
    )
    got = {r.post_id: r.rule_ids for r in match_rules(posts, rules).collect()}
    assert got == {1: [1, 12, 4000], 4: [2], 5: [3, 6], 7: [7], 9: [9]}
    assert match_rules(posts, rules.limit(0)).count() == 0


def test_lexicon_scores(spark):
    df = one_col(spark, ["gut", "gut aber schlecht", "nichts", "Gut! Super 👍 gut", None])
    rows = df.select(lexicon_scores(F.col("v")).alias("s")).select("s.*").collect()
    assert [r.sentiment for r in rows[:3]] == ["positive", "neutral", "neutral"]
    assert rows[4].sentiment is None
    model = LexiconModel()
    for r, t in zip(rows[:4], ["gut", "gut aber schlecht", "nichts", "Gut! Super 👍 gut"]):
        assert abs(r.p_positive + r.p_negative + r.p_neutral - 1) < 1e-12
        assert model.predict_proba([t])[0] == pytest.approx((r.p_positive, r.p_negative, r.p_neutral))


def test_encode_then_clean_round_trip(spark):
    rows = [("a;b\nc", dt.datetime(2024, 1, 1, 0, 1, 0, 654321), "positive", 0.9761, 3.2e-05, 0.0238679)]
    df = spark.createDataFrame(rows, "text string, event_time timestamp, sentiment string, p_positive double, "
                                     "p_negative double, p_neutral double")
    exact = df.select(records.encode_lines(df, score_format=None).alias("value"))
    rounded = df.select(records.encode_lines(df).alias("value"))
    assert rounded.first().value == "a b c;1704067260.654321;positive;0.9761000000;0.0000320000;0.0238679000"
    for lines in (exact, rounded):
        back = records.clean_lines(lines.withColumn("arrived_at", F.current_timestamp())).first()
        assert back.event_time == dt.datetime(2024, 1, 1, 0, 1)
        assert (back.p_positive, back.p_negative, back.p_neutral) == pytest.approx((0.9761, 3.2e-05, 0.0238679), abs=1e-10)
    assert records.clean_lines(exact.withColumn("arrived_at", F.current_timestamp())).first().p_negative == 3.2e-05


def test_four_field_lines_type_like_stored_posts(spark, tables_small):
    from opinion_pulse.operators.stored import normalize_posts
    from opinion_pulse.sources import read_table

    four = records.parse_four_field_lines(read_table(spark, tables_small, "feed_lines"))
    typed = normalize_posts(four.withColumn("doc_id", F.monotonically_increasing_id().cast("string")))
    rows = typed.collect()
    assert rows
    labelled = [r for r in rows if r.sentiment is not None]
    assert labelled and {r.sentiment for r in labelled} <= {"positive", "negative", "neutral"}
    scored = [r for r in rows if r.p_positive is not None]
    assert scored and all(abs(r.p_positive + r.p_negative + r.p_neutral - 1) < 1e-3 for r in scored)


def test_generic_helpers(spark):
    from opinion_pulse.functions.sentiment import score_sentiment
    from opinion_pulse.operators.headlines import not_yet_stored, union_outlets
    from opinion_pulse.operators.stored import normalize_posts

    df = spark.createDataFrame([("", " ", 1.0), ("a", None, float("nan")), ("b", "c", 2.0)], "x string, y string, z double")
    blanked = records.blank_to_null(df).collect()
    assert blanked[0].x is None and blanked[0].y == " "
    assert records.drop_incomplete(df).count() == 2
    assert records.drop_incomplete(df, ["y", "z"]).count() == 2
    scored = score_sentiment(spark.createDataFrame([("gut",)], "text string")).first()
    assert scored.sentiment == "positive"
    rows = [(dt.date(2024, 1, 1), "t", 1), (dt.date(2024, 1, 1), "t", 2), (dt.date(2024, 1, 2), "t", 3)]
    cands = spark.createDataFrame(rows, "day date, title string, position int")
    stored = spark.createDataFrame([(dt.date(2024, 1, 2), "t")], "day date, title string")
    assert not_yet_stored(cands, stored).count() == 2
    assert not_yet_stored(cands, stored, dedupe=True).count() == 1
    assert union_outlets(cands, cands).count() == 6
    posts = spark.createDataFrame([("d", "1704067260.65432", "['positive']", None)],
                                  "doc_id string, timestamp string, sentiment string, sentiment_probabilities string")
    assert normalize_posts(posts).first().event_time is not None
    assert normalize_posts(posts, strict=True).first().event_time is None


def test_legacy_encoding_parses_back(spark):
    from opinion_pulse.operators.stored import normalize_posts

    rows = [("a;b", dt.datetime(2024, 1, 1, 0, 1, 0, 654321), "negative", 0.1, 0.8, 0.1)]
    df = spark.createDataFrame(rows, "text string, event_time timestamp, sentiment string, p_positive double, "
                                     "p_negative double, p_neutral double")
    lines = df.select(records.encode_legacy_lines(df).alias("value"), F.current_timestamp().alias("arrived_at"))
    four = records.parse_four_field_lines(lines).withColumn("doc_id", F.lit("x"))
    back = normalize_posts(four).first()
    assert back.sentiment == "negative" and (back.p_positive, back.p_negative, back.p_neutral) == (0.1, 0.8, 0.1)
    assert back.event_time == dt.datetime(2024, 1, 1, 0, 1, 0, 654321)
    tail = df.select(records.join_scores(F.col("p_positive"), F.col("p_negative"), F.col("p_neutral"))).first()[0]
    assert tail.endswith(";") and [float(x) for x in tail.split(";")[:3]] == [0.1, 0.8, 0.1]


def test_list_container_rule_on_generic_pages(spark, tables_small):
    from opinion_pulse.functions.html import list_items, list_items_udf_for
    pages = spark.read.parquet(f"{tables_small}/pages.parquet").select("page_id", "html")
    udf = list_items_udf_for("nav", None, 0)
    got = {(r.page_id, x.position, x.title) for r in pages.select("page_id", udf(F.col("html")).alias("i")).collect() for x in r.i}
    want = {(r.page_id, p, t) for r in pages.collect() for p, t in list_items(r.html, "nav", None, 0)}
    assert got == want


def test_pages_are_handed_on_a_few_at_a_time():
    import pyarrow as pa
    from opinion_pulse.functions.html import PAGES_AT_ONCE, page_text, parse_pages
    pages = [f"<p>Seite {i}</p>" if i % 9 else None for i in range(1000)]
    read = []
    parts = parse_pages(iter([pa.array(pages)]), lambda page: read.append(page) or page_text(page), pa.string())
    first = next(parts)
    assert len(first) == len(read) == PAGES_AT_ONCE < len(pages)
    assert pa.concat_arrays([first, *parts]).to_pylist() == [page_text(page) for page in pages]


def _broken_loader():
    raise RuntimeError("model files missing")


def test_model_scorer_agrees_with_native_and_fails_loudly(spark, tables_small):
    from pyspark.errors import PythonException

    from opinion_pulse.sources import read_table

    texts = read_table(spark, tables_small, "post_feed").where("text IS NOT NULL").select("post_id", "text")
    native = texts.select("post_id", lexicon_scores(F.col("text")).alias("s")).select("post_id", "s.*")
    udf = texts.select("post_id", model_scores(LexiconModel)(F.col("text")).alias("s")).select("post_id", "s.*")
    a = {r.post_id: r for r in native.collect()}
    b = {r.post_id: r for r in udf.collect()}
    assert a.keys() == b.keys() and a
    for k, r in a.items():
        assert r.sentiment == b[k].sentiment
        assert (r.p_positive, r.p_negative, r.p_neutral) == pytest.approx((b[k].p_positive, b[k].p_negative, b[k].p_neutral))
    with pytest.raises((PythonException, Exception)):
        texts.select(model_scores(_broken_loader)(F.col("text")).alias("s")).collect()


def test_model_loads_once_per_worker(spark, scratch):
    def load():
        import os
        import uuid

        from opinion_pulse.functions.sentiment import LexiconModel

        open(f"{scratch}/{os.getpid()}-{uuid.uuid4().hex}", "w").close()
        return LexiconModel()

    for _ in range(3):
        texts = spark.range(64).repartition(32).select(F.lit("gut").alias("text"))
        assert texts.select(model_scores(load)(F.col("text")).alias("s")).where("s.sentiment = 'positive'").count() == 64
    loads = [name.split("-")[0] for name in os.listdir(scratch)]
    assert loads and len(loads) == len(set(loads))


def test_encoding_keeps_every_field(spark):
    rows = [(None, None, "neutral", 12345.5, None, float("nan"))]
    df = spark.createDataFrame(rows, "text string, event_time timestamp, sentiment string, p_positive double, "
                                     "p_negative double, p_neutral double")
    value = df.select(records.encode_lines(df, score_format=None).alias("v")).first().v
    fields = value.split(";")
    assert len(fields) == 6 and fields[0] == "" and fields[1] == "" and fields[2] == "neutral"
    assert float(fields[3]) == 12345.5 and fields[4] == ""
