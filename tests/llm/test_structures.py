"""Chat repair, packing and hard negatives against plain versions on small rows. All texts and chats are made up."""

import functools
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opinion_pulse.llm import conversation_repair, hard_negatives
from opinion_pulse.llm.conversation_repair import repair, repair_report
from opinion_pulse.llm.hard_negatives import mine
from opinion_pulse.llm.packing import pack, plan_sequences, sequences
from opinion_pulse.llm.token_files import read_tokenizer
from opinion_pulse.session import prepare

CHAT = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\x0b\x0c\r"


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        spoken = text.strip(WHITE)
        out.append("blank" if not spoken else "duplicate" if (role, text) in seen else "truncated" if spoken[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, letters and messages of the best repair, by trying every edit; at most three inserts in a row."""
    faults = faults_of(rows)
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(i, state, inserts):
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []

        def then(cost, letter, said, *after):
            rest = best(*after)
            if rest:
                ways.append((cost + rest[0], letter + rest[1], said + rest[2]))

        if i < len(rows):
            _, role, text = rows[i]
            then(2, "D", (), i + 1, state, 0)
            if faults[i] not in ("blank", "duplicate"):
                late = 5 * (faults[i] == "truncated")
                if role and role[0] in allowed[state]:
                    then(late, "K", ((role, text),), i + 1, role[0], 0)
                for other in ("user", "assistant"):
                    if other[0] in allowed[state]:
                        then(1 + late, "R", ((other, text),), i + 1, other[0], 0)
        if inserts < 3:
            for other in ("user", "assistant"):
                if other[0] in allowed[state]:
                    then(5, "I", ((other, ""),), i, other[0], inserts + 1)
        return min(ways, default=None)

    return best(0, "", 0)


def expected_report(rows):
    rows = sorted(((t, r or (" " if r is None else ""), " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, (cost, letters, said) = faults_of(rows), cheapest(rows)
    turns = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        letters,
        hashlib.sha256("\n".join(f"{r}:{x}" for r, x in said).encode()).hexdigest(),
    )


def random_chats(seed, chats, longest):
    rng = random.Random(seed)
    roles, texts = ("user", "assistant", "system", "tool", "", None), ("Yes.", "No!", "Why?", "and then", "", " \t", None, "Ünsinn? \n")
    return {
        i: [(rng.choice([None, *range(9)]), rng.choices(roles, (6, 6, 2, 1, 1, 1))[0], rng.choice(texts) if rng.random() < 0.5 else f"Part {rng.random()}.") for _ in range(rng.randint(1, longest))]
        for i in range(chats)
    }


def reported(spark, chats):
    rows = [(i, *row) for i, own in chats.items() for row in own]
    return {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, CHAT)).collect()}


def test_repair_finds_the_cheapest_edits(spark):
    chats = random_chats(1, 300, 12)
    assert reported(prepare(spark), chats) == {i: expected_report(rows) for i, rows in chats.items()}


def test_repair_over_the_pieces_of_a_long_chat(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", 3)
    chats = random_chats(2, 12, 120)
    assert reported(prepare(spark), chats) == {i: expected_report(rows) for i, rows in chats.items()}


def test_repair_gives_the_messages_themselves(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 2, "user", "Hi."), (None, 1, "user", "Anyone?")]
    chats = prepare(spark).createDataFrame(rows, CHAT).withColumns({"at": F.lit("x"), "edit": F.lit(0)})
    got = [tuple(r) for r in repair(chats).orderBy(F.asc_nulls_last("conv_id"), "at", "step").select("conv_id", "edit", "role", "text").collect()]
    assert got == [(1, "R", "user", "Hello."), (1, "R", "assistant", "Hi."), (None, "D", None, None)]


def test_repair_of_no_messages(spark):
    assert repair_report(prepare(spark).createDataFrame([], CHAT)).count() == 0


def fewest(counts):
    """Sequences that any packing needs: pieces over half a sequence never share one, and leave only so much for the others."""
    size, of = len(counts) - 1, np.arange(len(counts))
    need = 0
    for small in range(size // 2 + 1):
        alone, large, rest = counts[size - small + 1 :].sum(), slice(size // 2 + 1, size - small + 1), slice(small, size // 2 + 1)
        free = counts[large].sum() * size - (counts * of)[large].sum()
        need = max(need, alone + counts[large].sum() + max(0, -(-((counts * of)[rest].sum() - free) // size)))
    return need


@pytest.mark.parametrize("seed", range(4))
def test_plans_use_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(rng.integers(1, 65, 500 * 10**seed), minlength=65)
    counts[0] = 0
    used, n = np.zeros(65, int), 0
    for lengths, times in plan_sequences(counts):
        assert sum(lengths) <= 64
        np.add.at(used, list(lengths), times)
        n += times
    assert (used == counts).all()
    assert n <= 1.01 * fewest(counts) + 1


def test_plan_takes_exact_triples():
    counts = np.zeros(101, int)
    counts[[60, 25, 10, 5]] = 7
    assert sum(n for _, n in plan_sequences(counts)) == 7


def test_packed_pieces_hold_the_documents(spark):
    texts = ["", None, "one two", "one two", "word " * 50, "ends here <|endoftext|> or not", "längere Wörter, и ещё. " * 9, "x" * 400]
    documents = prepare(spark).createDataFrame([(i % 7, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = pack(documents.repartition(3), read_tokenizer(), capacity=16, end_id=2).cache()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = sorted((i % 7, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in enumerate(texts))
    rows = packed.collect()
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in whole)
    for r in rows:
        assert any(r.doc_id == i and ids[r.start : r.start + r.length] == r.ids for i, ids in whole)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert r.length == 16 or r.piece == 0
    for made in sequences(packed).collect():
        own = sorted((r for r in rows if r.sequence_id == made.sequence_id), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(made.lengths[:i]) for i in range(len(own))]
        assert made.ids == [x for r in own for x in r.ids] and len(made.ids) <= 16


def test_packing_no_documents(spark):
    assert pack(prepare(spark).createDataFrame([], "doc_id long, text string"), read_tokenizer()).count() == 0


def plain_negatives(rows, is_anchor):
    """Every anchor compared with every row."""
    usable = [(i, label, np.floor(np.array(v, float) * 256)) for i, label, v in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for at, (anchor, label, vector) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        near = sorted((-int(vector @ v), i, other) for k, (i, other, v) in enumerate(usable) if k != at and len(v) == len(vector))
        for goal, positive, _ in [x for x in near if x[2] == label][:5]:
            fits = [x for x in near if x[2] != label and -30 * goal <= -100 * x[0] <= -90 * goal][:10]
            out += [(anchor, positive, rank, i, -goal, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [(32_768, 65_536), (70, 9)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, cells):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", cells[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_CELL", cells[1])
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=8) * rng.choice([0.1, 1])).tolist()) for i in range(400)]
    rows += [(400 + i, 1, rows[10][2]) for i in range(30)]  # many equal vectors
    rows += [(500, None, rows[0][2]), (501, 1, None), (502, 1, []), (503, 1, [None] * 8), (510, 1, [float("nan")] * 8), (520, 2, [0.0] * 8), (530, 0, [1.0, 2.0])]
    table = prepare(spark).createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("key", F.lit("x"))
    got = sorted(map(tuple, mine(table, F.col("vec_id") % 10 == 0).collect()))
    assert got == plain_negatives(rows, lambda i: i % 10 == 0) and got


def test_buckets_leave_out_only_rows_below_the_bound():
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(3000, 6)) * 100)
    buckets = hard_negatives.make_buckets(vectors, 500)
    for anchor in vectors[:40]:
        scores = vectors @ anchor
        least = np.sort(scores)[-20]
        kept = []
        for bucket in buckets:
            near = hard_negatives.feasible(bucket, anchor, float(np.linalg.norm(anchor)), float(least))
            if near is None:
                break
            kept.append(bucket.rows[near])
        kept = np.concatenate(kept)
        assert set(np.flatnonzero(scores >= least)) <= set(kept) and len(kept) < 1500
