"""Tokenizing, page text, neighbours, language model and tool calls on small rows made up for the tests."""

import json
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from opinion_pulse.llm.chains import forward_backward
from opinion_pulse.llm.neighbours import balanced_parts, nearest
from opinion_pulse.llm.page_text import _number, blocks_of, features_of, fit_page_reader, main_text
from opinion_pulse.llm.pieces import ROWS_AT_ONCE, _slices, decode_pieces, encode_pieces, read_model
from opinion_pulse.llm.token_files import SEPARATOR, TokenCoder, read_tokenizer, token_index, write_token_files
from opinion_pulse.llm.tool_calls import link_tool_calls

ODD_TEXTS = ["", None, " ", "  a  b\n\n c ", "don't STOP!! 12345", "日本語 テキスト😀", "tab\tb\r\nq", "x" * 5000, "ab " * 20_000, "a b 　 c​", "\x1ca \x00 b", "<s> </s>", "ends <|endoftext|> here"]


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_pieces_are_those_of_the_library(spark):
    model = read_model()
    library = SentencePieceProcessor(model_proto=model)
    encoded = rows(spark, ODD_TEXTS).select("doc_id", "text", encode_pieces("text", model).alias("ids"))
    for r in encoded.select("*", decode_pieces("ids", model).alias("back")).collect():
        assert r.ids == library.encode(r.text or "") and r.back == (r.text or "")


def test_token_files_hold_all_ids_in_order(spark, scratch):
    write_token_files(rows(spark, ODD_TEXTS).orderBy(F.rand(1)), f"{scratch}/ids", read_tokenizer())
    tokenizer, start = Tokenizer.from_str(read_tokenizer()), 0
    for r in sorted(token_index(spark, f"{scratch}/ids").collect()):
        ids = np.array([*tokenizer.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(r) == (r.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_are_cut_only_where_tokens_end():
    """Random texts made up of what borders could go wrong at, against the tokenizer on whole texts."""
    bits = ["a", "é", "日", "x1", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u3000", "\x85", "\u201c", ",", "--", "'s", "don't", "😀", "<|endoftext|>", SEPARATOR]
    chance = random.Random(1)
    texts = [None, *("".join(chance.choices(bits, k=chance.randint(0, 12))) for _ in range(5000))]
    coder, tokenizer = TokenCoder(read_tokenizer()), Tokenizer.from_str(read_tokenizer())
    got = [ids[a:b].tolist() for ids, at in coder.encode(pa.array(texts), 7) for a, b in zip(at[:-1], at[1:], strict=True)]
    assert got == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 7] for text in texts]


def test_new_words_are_encoded_together_without_marks_between_them():
    words = [" Größere", " Wörter", "\nneue ", " Zeilen", " 日本", " und", " 1"]
    coder, tokenizer = TokenCoder(read_tokenizer()), Tokenizer.from_str(read_tokenizer())
    apart = []
    coder._learn_separated = apart.extend
    found = coder._ids_of(words)
    assert not apart
    assert [np.frombuffer(ids, "<i4").tolist() for ids in found] == [tokenizer.encode(word, add_special_tokens=False).ids for word in words]


def test_words_encoded_together_have_the_ids_of_their_texts():
    """Random texts without special tokens, so that all words may be encoded together."""
    bits = ["a", "É", "日", "x1", "7", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u3000", "\u200b", "\x85", "\x1c", "\u0301", "\u201c", ",", "--", "'s", "'", "ll", "😀"]
    chance = random.Random(2)
    texts = ["".join(chance.choices(bits, k=chance.randint(0, 12))) for _ in range(5000)]
    coder, tokenizer = TokenCoder(read_tokenizer()), Tokenizer.from_str(read_tokenizer())
    got = [ids[a:b].tolist() for ids, at in coder.encode(pa.array(texts), 7) for a, b in zip(at[:-1], at[1:], strict=True)]
    assert got == [[*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts]


def test_each_distinct_word_is_encoded_once_whatever_mark_follows():
    coder = TokenCoder(read_tokenizer())
    list(coder.encode(pa.array(["so much", "so much, so much. so much!"]), 0))
    assert set(coder.known) == {"so", " much", " so", ",", ".", "!"}


def test_pieces_are_handed_on_a_few_rows_at_a_time():
    parts = list(_slices(iter([pa.array(range(2 * ROWS_AT_ONCE + 1)), pa.array([], pa.int64())])))
    assert [len(part) for part in parts] == [ROWS_AT_ONCE, ROWS_AT_ONCE, 1]


def test_page_text_of_a_layout_without_an_article_element(spark):
    page = (
        '<html><body><div id="nav"><a>Home</a></div><div class="text"><h1>A &amp; B</h1><p>First  long\nparagraph of it, with many words.<p>And the '
        'second one, which <b>goes</b> on for a while.</div><div class="comments"><p>I do not agree.</p></div><footer>Imprint</footer><script>if (a<b) x()</script>'
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div cla")], "page_id long, html string")
    got = {r.page_id: r.t for r in pages.select("page_id", main_text("html", fit_page_reader(pages)).alias("t")).collect()}
    assert got == {1: "A & B\nFirst long paragraph of it, with many words.\nAnd the second one, which goes on for a while.", 2: "", 3: "", 4: ""}


def test_page_text_sees_surroundings_behind_many_classes_and_long_attributes(spark):
    """Two pages made up for the test, whose menus and comments are marked only far outside or after a long attribute."""
    classes = " ".join(f"u{a}{b}" for a in "abcdef" for b in "ghijkl")
    text = "The first paragraph of a text, which has many words and ends with a full stop."
    far = f'<nav><div class="{classes}"><p>{text}</p></div></nav>'
    late = f'<div data-x="{"y" * 3000} id=text" class="comments"><p>{text}</p></div>'
    assert blocks_of(far)[0].around[0] == "nav" and _number("nav") in features_of(blocks_of(far)[0])
    assert blocks_of(late)[0].around == ("div", ".comments", "p")
    article = f'<main><div class="text"><p>{text} One.</p><p>{text} Two.</p></div></main>'
    pages = spark.createDataFrame([(1, f"<body>{far}{article}</body>"), (2, f"<body>{article}{late}</body>")], "page_id long, html string")
    got = [r.t for r in pages.select(main_text("html", fit_page_reader(pages)).alias("t")).collect()]
    assert got == [f"{text} One.\n{text} Two."] * 2


def test_marginals_equal_a_sum_over_all_labellings():
    scores, first, pairs = np.array([[0.5, -1.0, 2.0, 0.1]]), np.array([0.2, -0.3]), np.array([[0.4, -0.6], [-0.2, 0.9]])
    weight = {}
    for k in range(16):
        y = [(k >> t) & 1 for t in range(4)]
        weight[tuple(y)] = math.exp(first[y[0]] + sum(s * a for s, a in zip(scores[0], y, strict=True)) + sum(pairs[a, b] for a, b in zip(y, y[1:], strict=False)))
    want = [sum(w for y, w in weight.items() if y[t]) / sum(weight.values()) for t in range(4)]
    got, _ = forward_backward(scores, np.array([4]), first, np.exp(pairs)[None])
    assert np.allclose(got[0], want)


def test_neighbours_equal_brute_force_on_few_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=6).tolist() for i in range(300)} | {i: [1.0, 2.0, 0.0, 0.0, 0.0, 1.0] for i in range(300, 340)}
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] * 6), (904, [float("inf")] * 6), (905, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    got: dict = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 340, 20):
        score = {i: float(np.dot(vectors[q], v)) for i, v in vectors.items() if i != q}
        assert got.pop(q) == sorted(score, key=lambda i: (-round(score[i], 9), i))[:20]
    assert not got and nearest(table.limit(0), F.lit(True)).collect() == []


def test_parts_are_balanced_and_follow_the_graph():
    graph = np.kron(np.eye(4), np.ones((25, 25)))
    parts = balanced_parts(graph, 4)
    assert sorted(Counter(parts.tolist()).values()) == [25] * 4 and all(len(set(parts[k : k + 25])) == 1 for k in range(0, 100, 25))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, 0, "b", "sum", '{"y": "$call:a", "x": 1}'), (1, 0, "a", "sum", '{"x":2,"z":{"q":1,"p":[true]}}'), (1, 2, "c", "sum", '{"x":"two"}'),
        (1, 2, "d", "none", "[1]"), (1, 3, "e", "sum", '{"x":1,"y":"$call:f"}'), (1, 3, "f", "sum", '{"x":1,"y":"$call:e"}'), (1, 4, "a", "sum", "{}"), (None, 0, "a", "sum", "{}"),
    ]
    results = [(1, 1, "a", "two"), (1, 1, "b", None), (1, 1, "c", "early"), (1, 5, "zz", "lost"), (1, 5, "e", "1"), (1, 5, "f", "1")]
    tools = [("sum", "x", "integer", True), ("sum", "y", "string", False), ("sum", "z", "object", None)]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame(tools, "name string, parameter string, kind string, required boolean"),
    )
    rows = {(r.conv_id, r.turn, r.call_id): r for r in linked.collect()}
    assert len(rows) == 9
    assert rows.pop((1, 4, "a")).problems == ["no result", "repeated id", "missing: x"]
    assert rows.pop((None, 0, "a")).problems == ["no result", "no id", "missing: x"]
    got = {r.call_id: r for r in rows.values()}
    assert {k: r.step for k, r in got.items()} == {"a": 0, "b": 1, "c": 0, "d": 0, "e": None, "f": None, "zz": 0}
    assert got["a"].valid and got["b"].valid
    assert got["a"].record == '{"arguments":{"x":2,"z":{"p":[true],"q":1}},"id":"a","name":"sum","result":"two"}'
    assert got["c"].problems == ["result before call", "wrong kind: x"]
    assert got["d"].problems == ["no result", "unknown tool", "not an object"]
    assert got["e"].problems == ["circular"] and got["zz"].problems == ["no call"]
    assert json.loads(got["zz"].record) == {"id": "zz", "result": "lost"}


def test_tool_calls_that_are_numbered_afresh_in_each_turn(spark):
    """Calls and results made up for the test; results are named after the calls they answer."""
    calls = [(1, t, f"call_{k}", "go", json.dumps({"x": f"$call:call_{k - 1}" if k else f"{t}"})) for t in (0, 2, 4) for k in (0, 1)]
    calls += [(1, 6, "call_0", "go", '{"x":"$call:call_0"}'), (1, 6, None, "go", '{"x":"$call:call_1"}'), (2, 0, "p", "go", '{"x":"1"}'), (2, 0, "p", "go", '{"x":"2"}')]
    # The first call_0 and the last have no result, and the third call_1 has two.
    results = [(1, t + 1, f"call_{k}", f"{t} {k}") for t in (0, 2, 4) for k in (0, 1) if (t, k) != (0, 0)]
    results += [(1, 5, "call_1", "5 more"), (1, 5, None, "whose"), (2, 1, "p", "1"), (2, 2, "p", "2"), (2, 3, "q", "none")]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("go", "x", "string", True)], "name string, parameter string, kind string, required boolean"),
    )
    got = sorted((r.conv_id, r.turn, r.call_id or "", r.step, json.loads(r.record).get("result", ""), *r.problems) for r in linked.collect())
    assert got == [
        (1, 0, "call_0", 0, "", "no result", "repeated id"), (1, 0, "call_1", 1, "0 1"), (1, 2, "call_0", 0, "2 0"), (1, 2, "call_1", 1, "2 1"),
        (1, 4, "call_0", 0, "4 0"), (1, 4, "call_1", 1, "4 1"), (1, 5, "", 0, "whose", "no id"), (1, 5, "call_1", 0, "5 more", "repeated id"),
        (1, 6, "", 0, "", "no result", "no id"), (1, 6, "call_0", 0, "", "no result", "repeated id"),
        (2, 0, "p", 0, "1"), (2, 0, "p", 0, "2"), (2, 3, "q", 0, "none", "no call"),
    ]


def test_tool_arguments_with_any_names_and_broken_ones(spark):
    """Made-up calls: a parameter named with quotes, arguments that are no JSON, and a key given twice."""
    calls = [(1, 0, "a", "f", '{"a\\"b[0]": 1}'), (1, 0, "b", "f", "{x"), (1, 0, "c", "f", '{"k":1,"k":2}')]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame([(1, 1, i, "ok") for i in "abc"], "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("f", 'a"b[0]', "string", True)], "name string, parameter string, kind string, required boolean"),
    )
    got = {r.call_id: (r.problems, json.loads(r.record)["arguments"]) for r in linked.collect()}
    assert got["a"] == (['wrong kind: a"b[0]'], {'a"b[0]': 1})
    assert got["b"] == (["not an object"], "{x") and got["c"] == (["not an object"], '{"k":1,"k":2}')
