"""Quality, toxicity, near copies and benchmark passages on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from opinion_pulse.llm import stages
from opinion_pulse.llm.decontamination import find_passages, hit_words, remove_passages
from opinion_pulse.llm.ngram_join import near_copies
from opinion_pulse.llm.quality import fit_quality, score_quality, tree_paths, with_statistics
from opinion_pulse.llm.toxicity import fit_toxicity, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def sentence(i, n=30):
    return " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(n))


def spread(text):
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_groups(texts, words, percent):
    sets = []
    for text in texts:
        w = spread(text)
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (4, 85), (1, 50)])
def test_near_copies_equal_brute_force(spark, words, percent):
    texts = [sentence(i) for i in range(20)]
    for i in range(12):  # changed copies, some of them linked only over others
        changed = sentence(i % 3, 60).split()
        changed[i * 4 % 60] = f"new{i}"
        texts.append(" ".join(changed[: 60 - i % 4]))
    texts += [sentence(1), sentence(1).upper(), "", None, " \t ", "one", "One", "two words", "É a b c d", "é a b c d", "long " * 5000]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs(spark, texts), words=words, percent=percent).collect()}
    assert got == brute_groups(texts, words, percent)


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_near_copies_in_a_family_of_changed_texts(spark, words, percent):
    """Made-up texts that replace, drop, add or cut words of one text, many just above or below the bound."""
    pick = random.Random(7)
    base = [f"w{k}" for k in range(90)]
    texts = [" ".join(base)]
    for _ in range(160):
        text = list(pick.choice([base, base, texts[-1].split()]))
        for _ in range(pick.randrange(7)):
            at = pick.randrange(len(text))
            text[at : at + pick.randrange(2)] = [f"x{pick.randrange(40)}"] * pick.randrange(2)
        texts.append(" ".join(text[pick.choice([0, 0, 3, 8]) : len(text) - pick.choice([0, 0, 4, 9])]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs(spark, texts), words=words, percent=percent).collect()}
    assert got == brute_groups(texts, words, percent)


def test_one_row_of_each_group_stays_whatever_the_ids(spark, tables_small):
    """Ids made up to be repeated within a group, shared by different texts, and missing."""
    a, b, c, d = (sentence(i, 60) for i in range(4))
    made = [(1, a), (1, a), (None, a), (2, b), (3, b + " more"), (3, c), (None, d), (None, d), (4, ""), (4, ""), (None, None)]
    table = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in made], DOCS)
    kept = stages.keep_one_of_near_copies(spark, table, tables_small)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (2, b), (3, c), (None, d), (4, ""), (4, ""), (None, None)])


def test_near_copies_of_an_empty_table(spark):
    assert near_copies(docs(spark, []).limit(0)).collect() == []


ITEMS = [(1, "The Quick brown fox jumps over the lazy dog and runs away from it"), (2, "tiny item"), (3, None), (10, "..."), (11, "tiny item")]


def brute_hits(text, items):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, other in items:
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (other or "").lower())
        size = min(10, len(own))
        for a in range(len(own) - size + 1 if own else 0):
            for b in range(len(words) - size + 1):
                if words[b : b + size] == own[a : a + size]:
                    hit |= set(range(b, b + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


TEXTS = [
    "say: the quick, BROWN fox jumps over the lazy dog -- and more",
    "brown fox jumps over the lazy dog and runs away from it the quick brown fox jumps over the lazy dog and runs",
    "the quick brown fox jumps over the lazy cat", "x tiny-item y", "tiny item tiny item", "tiny", "", None, "?!", "ÉTÉ tiny item été",
]


@pytest.mark.parametrize("items", [ITEMS, ITEMS[:1], []])
def test_passages_equal_brute_force(spark, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(docs(spark, TEXTS), benchmark).select("*", hit_words(F.col("spans")).alias("n_hit"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: brute_hits(t, items) for i, t in enumerate(TEXTS)}


def test_removed_passages_leave_the_rest_as_it_was(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = {r.doc_id: (r.text, r.n_chars) for r in remove_passages(docs(spark, TEXTS), benchmark).collect()}
    assert kept[0] == ("say: more", 9)
    assert kept[2][0] == TEXTS[2] and kept[3] == ("x y", 3) and kept[9][0] == "ÉTÉ été"
    assert 4 not in kept and kept[6][0] == "" and kept[7][0] is None
    whole = remove_passages(docs(spark, TEXTS), benchmark, whole_documents=True)
    assert {r.doc_id for r in whole.collect()} == {2, 5, 6, 7, 8}


def test_passages_are_removed_row_by_row_whatever_the_ids(spark):
    """Ids made up to be missing or shared by different texts."""
    benchmark = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    clean = "one two three four five six seven eight nine ten eleven twelve"
    made = [(None, TEXTS[0]), (1, TEXTS[0]), (1, clean), (None, clean)]
    table = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in made], DOCS)
    kept = Counter((r.doc_id, r.text) for r in remove_passages(table, benchmark).collect())
    assert kept == Counter([(None, "say: more"), (1, "say: more"), (1, clean), (None, clean)])
    whole = remove_passages(table, benchmark, whole_documents=True)
    assert Counter((r.doc_id, r.text) for r in whole.collect()) == Counter([(1, clean), (None, clean)])


def labelled_docs(spark):
    good = [f"This is text number {i}, and it reads well enough. {sentence(i)}." for i in range(120)]
    bad = [f"BUY NOW!!! {i} CHEAP!!! " * 10 for i in range(60)]
    # An insult made up for the test; nothing else tells these from the good ones.
    rude = [f"This is text number {i}, and it reads well enough, zounder{i % 7}. {sentence(i)}." for i in range(60)]
    labels = [(i, int(not 120 <= i < 180), int(i >= 180)) for i in range(240)]
    return docs(spark, good + bad + rude), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_is_learned_and_holds_on_odd_texts(spark):
    documents, labels = labelled_docs(spark)
    model = fit_quality(documents, labels.where("doc_id % 3 <> 0"))
    scored = score_quality(documents, model).join(labels, "doc_id").where("doc_id % 3 = 0")
    assert scored.where("(quality_score >= 0.5) <> (quality = 1)").count() == 0
    odd = score_quality(docs(spark, ["", None, "x" * 300_000]).withColumn("label", F.lit(1)), model)
    assert odd.where("quality_score BETWEEN 0 AND 1").count() == 3
    assert fit_quality(documents, labels.limit(0)).rules == ()


def test_statistics_by_their_definition(spark):
    """Odd texts made up for the test. Each is split only once into words and once into lines."""
    texts = [None, "", " ", "\n\n", "a a a", " b  b c ", "ÉTÉ ǅ ʰ Ω 中文 ١٢ Ⅷ ½!?", "😀😀 𝔸b\u200b\xa0\x85d", "it's \"q\" (x)-y.,;:\r\nB\nB\n", "x" * 9000]
    found = with_statistics(docs(spark, texts), "found")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2
    for row in found.collect():
        text = (row.text or "") + " "
        words, lines = re.split("[ \t\n\x0b\f\r]+", text), text.split("\n")
        shares = [r"\p{Lu}", r"\p{N}", "[!?]", r"[^\p{L}\p{N} \t\n\x0b\f\r.,;:!?'\"()-]", "[.,;:]"]
        expected = [1 - len(regex.sub(p, "", text)) / len(text) for p in shares]
        expected += [len(text) / len(words), len(set(words)) / len(words), sum(a == b for a, b in zip(words, words[1:], strict=False)) / len(words)]
        assert list(row.found)[1:] == [*expected, len(set(lines)) / len(lines)]


def test_tree_paths_keep_the_tightest_thresholds():
    tree = "  If (feature 0 <= 2.5)\n   If (feature 0 <= 1.5)\n    Predict: 0.0\n   Else (feature 0 > 1.5)\n    Predict: 1.0\n"
    assert tree_paths(tree) == {
        (("length", True, 2.5),), (("length", True, 1.5),), (("length", False, 1.5), ("length", True, 2.5)),
    }


def test_toxic_spans_are_character_positions(spark):
    documents, labels = labelled_docs(spark)
    model = fit_toxicity(documents, labels.where("doc_id % 5 <> 0"))
    texts = ["é zounder9 there", "all is well", "", None, "zounder3 " * 3000]
    got = [r.t for r in docs(spark, texts).orderBy("doc_id").select(toxicity("text", model).alias("t")).collect()]
    assert [round(t.score) for t in got] == [1, 0, 0, 0, 1]
    assert [(s.start, s.end) for s in got[0].spans] == [(2, 10)] and len(got[4].spans) == 3000
    held_out = documents.select("doc_id", toxicity("text", model).alias("t")).join(labels, "doc_id").where("doc_id % 5 = 0")
    assert held_out.where("(t.score >= 0.5) <> (toxic = 1)").count() == 0


def test_stages_keep_columns_and_clean_documents(spark, tables_small):
    documents = spark.read.parquet(f"{tables_small}/documents.parquet")
    for stage in (stages.keep_good_quality, stages.drop_toxic, stages.keep_one_of_near_copies, stages.remove_benchmark_passages):
        kept = stage(spark, documents, tables_small)
        assert kept.schema == documents.schema
        assert 0 < kept.count() <= documents.count()


def test_contamination_digest_without_items_is_that_of_nothing(spark):
    digest = docs(spark, ["a"]).select(F.sha2(F.array_join(F.array().cast("array<string>"), ","), 256)).first()[0]
    assert digest == hashlib.sha256(b"").hexdigest()


def test_items_without_ids_and_short_ones_among_long(spark):
    texts = [sentence(1, 40), f"so {sentence(2, 12)} it is", "only here", "nothing"]
    items = spark.createDataFrame([(None, sentence(2, 12)), ("short", "here"), ("long", sentence(1, 15))], "item_id string, text string")
    found = find_passages(docs(spark, texts), items).select("doc_id", hit_words(F.col("spans")), "items").collect()
    assert sorted(map(tuple, found)) == [(0, 15, ["long"]), (1, 12, []), (2, 1, ["short"]), (3, 0, [])]


def test_stages_keep_columns_with_names_of_their_own(spark, tables_small):
    """The extra columns bear names that the stages use for themselves."""
    names = ["_row", "_score", "_toxicity", "_text", "_spans", "_hit_id"]
    given = docs(spark, [sentence(i, 60) for i in range(5)]).select("*", *(F.lit(c).alias(c) for c in names))
    for stage in (stages.keep_good_quality, stages.drop_toxic, stages.keep_one_of_near_copies, stages.remove_benchmark_passages):
        kept = stage(spark, given, tables_small)
        assert kept.columns == given.columns and all(r[c] == c for r in kept.collect() for c in names)
