"""Repair the structure of chats at the least cost: one optional system turn, then user and assistant in turns.

Every message is kept, given another role, or deleted, and empty messages may be
inserted. The cheapest way is a walk through four states (nothing said yet, or the
role that spoke last), with one cost for each state after every message. Only a few
such cost vectors exist once their least entry is taken off. So what a block of four
messages does to a vector is looked up in a table made beforehand, and a chat of n
messages takes n / 4 steps. Costs are those of the messages still to come, so a block
is worked out from its end, and its edits are then read off forwards; among equally
cheap edits the first in the alphabet is taken.

A chat may hold any share of all messages. Messages are sorted over all tasks and cut
into pieces; a piece's table of vectors and states says what it does for any piece
after or before it, and only these tables are brought together for one chat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinion_pulse.session import new_work_dir

KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Messages of a block, and of a piece (2 to the power of this) that one task works on at a time.
BLOCK = 4
PIECE_BITS = 12
#: Characters of a text that order messages of one turn and role; beyond them a hash does.
ORDERED_CHARACTERS = 64

WHITE = " \t\n\x0b\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after each initial, by the state before it.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The one state that an inserted or renamed message can lead to.
NEXT_SPEAKER = (USER, USER, ASSISTANT, USER)
#: Codes of messages: twice the place of the initial here, one more if truncated; the last must be deleted.
INITIALS = ("s", "u", "a", "")
MUST_GO = 2 * len(INITIALS)


class Tables(NamedTuple):
    """Transitions of single messages (``step``) and blocks, by code and by the cost vector after them.

    ``edits`` holds, for each code, vector and state before, the edits of one
    message as letters: D, K, I and R, the last two in lower case if the
    assistant is to speak.
    """

    step_before: list[list[int]]
    step_state: np.ndarray
    edits: list[list[list[str]]]
    block_before: list[list[int]]
    block_state: np.ndarray


def _with_inserts(costs: list[float]) -> tuple[int, ...]:
    """Costs when messages may also be inserted first, without their least entry."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT_SPEAKER[s]]) for s, c in enumerate(costs)]
    return tuple(int(c - min(costs)) for c in costs)


def _choices(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one message in a state, in alphabetical order: letter, cost and state after it."""
    yield "D", DELETE, state
    if code != MUST_GO:
        late = TRUNCATED * (code % 2)
        kept = AFTER.get(INITIALS[code // 2], {}).get(state)
        if kept is not None:
            yield "K", KEEP + late, kept
        yield "R", RENAME + late, NEXT_SPEAKER[state]


def _spoken(letter: str, state: int) -> str:
    return letter.lower() if NEXT_SPEAKER[state] == ASSISTANT else letter


@lru_cache(1)
def tables() -> Tables:
    """All cost vectors that can occur, starting from the end of a chat, and what blocks do to them."""
    endless = float("inf")
    vectors = [_with_inserts([0, endless, endless, 0])]
    before: list[list[int]] = [[] for _ in range(MUST_GO + 1)]
    states: list[list[list[int]]] = [[] for _ in before]
    edits: list[list[list[str]]] = [[] for _ in before]
    for vector in vectors:  # grows while new vectors are found
        for code in range(MUST_GO + 1):
            plain = [min(cost + vector[after] for _, cost, after in _choices(code, state)) for state in range(4)]
            full = plain
            for _ in range(2):
                full = [min(c, INSERT + full[NEXT_SPEAKER[s]]) for s, c in enumerate(full)]
            known = _with_inserts(plain)
            if known not in vectors:
                vectors.append(known)
            before[code].append(vectors.index(known))
            ways, ends = [], []
            for state in range(4):
                way = ""
                while True:
                    fits = {x: after for x, cost, after in _choices(code, state) if cost + vector[after] == full[state]}
                    if "D" not in fits and INSERT + full[NEXT_SPEAKER[state]] == full[state]:
                        way, state = way + _spoken("I", state), NEXT_SPEAKER[state]
                        continue
                    letter = min(fits)
                    ways.append(way + (_spoken("R", state) if letter == "R" else letter))
                    ends.append(fits[letter])
                    break
            edits[code].append(ways)
            states[code].append(ends)
    step_before, step_state = np.array(before), np.array(states)
    block_before, block_state = step_before, step_state
    for _ in range(BLOCK - 1):
        # One more message in front of each block.
        at = step_before[:, block_before]
        first = step_state[:, block_before]
        rest = np.arange(len(block_before))[None, :, None, None]
        vector = np.arange(len(vectors))[None, None, :, None]
        block_state = block_state[rest, vector, first].reshape(-1, len(vectors), 4)
        block_before = at.reshape(-1, len(vectors))
    return Tables(before, step_state, edits, block_before.tolist(), block_state)


def _cut(codes: list[int]) -> tuple[list[int], list[int]]:
    """The messages before the first whole block, and the numbers of the blocks."""
    head = len(codes) % BLOCK
    numbers = []
    for i in range(head, len(codes), BLOCK):
        number = 0
        for code in codes[i : i + BLOCK]:
            number = number * (MUST_GO + 1) + code
        numbers.append(number)
    return codes[:head], numbers


@lru_cache(1 << 18)
def _expand(codes: tuple[int, ...], vector: int, state: int) -> tuple[tuple[str, ...], int]:
    """Each message's edits in a block that ``vector`` follows, and the state after it."""
    table = tables()
    vectors = [vector]
    for code in reversed(codes[1:]):
        vectors.append(table.step_before[code][vectors[-1]])
    found = []
    for code, after in zip(codes, reversed(vectors), strict=True):
        found.append(table.edits[code][after][state])
        state = int(table.step_state[code, after, state])
    return tuple(found), state


def edit_piece(codes: list[int], vector: int = 0, state: int = START, last: bool = True) -> list[str]:
    """The cheapest edits of each message, given the vector after the piece and the state before it."""
    table = tables()
    head, blocks = _cut(codes)
    vectors = [vector]
    for block in reversed(blocks):
        vectors.append(table.block_before[block][vectors[-1]])
    found: list[str] = []
    if head:
        edits, state = _expand(tuple(head), vectors[-1], state)
        found += edits
    for i, after in zip(range(len(head), len(codes), BLOCK), reversed(vectors[:-1]), strict=True):
        edits, state = _expand(tuple(codes[i : i + BLOCK]), after, state)
        found += edits
    while last and state in (SYSTEM, USER):
        found[-1] += _spoken("I", state)
        state = NEXT_SPEAKER[state]
    return found


def piece_table(codes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector after a piece the one before it, and for each state before it the one after it."""
    table = tables()
    head, blocks = _cut(codes)
    steps = [(np.array(table.step_before[code]), table.step_state[code]) for code in head]
    steps += [(np.array(table.block_before[block]), table.block_state[block]) for block in blocks]
    at = np.arange(len(table.step_before[0]))
    vectors = [at]
    for before, _ in reversed(steps):
        vectors.append(before[vectors[-1]])
    states = np.tile(np.arange(4), (len(at), 1))
    for (_, after), vector in zip(steps, reversed(vectors[:-1]), strict=True):
        states = np.take_along_axis(after[vector], states, 1)
    return vectors[-1], states


def _sorted_messages(messages: DataFrame) -> DataFrame:
    """Messages with their place ``at`` among all, those of a chat side by side, and two hashes of role and text."""
    spark = messages.sparkSession
    rows = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    rows = rows.withColumns({"one": F.xxhash64("role", "text"), "two": F.xxhash64(F.lit(1), "text", "role")})
    # The last key spreads equal messages, whose order does not matter, over tasks.
    rows = rows.withColumns({"start": F.substring("text", 1, ORDERED_CHARACTERS), "salt": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "start", "one", "salt"]
    path = new_work_dir(spark, "sorted_messages")
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("start", "salt")
    placed.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _with_faults(rows: DataFrame) -> DataFrame:
    """Each message's first fault and its code."""
    spoken = F.rtrim("text", F.lit(WHITE))
    firsts = rows.groupBy("conv_id", "one", "two").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    looks = rows.select(
        "conv_id",
        "at",
        (spoken == "").alias("blank"),
        (~F.right(spoken, F.lit(1)).isin(".", "!", "?")).alias("open"),
        F.array_position(F.array(*map(F.lit, INITIALS[:3])), F.left("role", F.lit(1))).alias("initial"),
    )
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated")
    place = F.when(F.col("initial") > 0, F.col("initial") - 1).otherwise(len(INITIALS) - 1)
    code = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(2 * place + F.col("fault").isNotNull().cast("int"))
    return looks.join(firsts, "at", "left").withColumn("fault", fault).select("conv_id", "at", "fault", code.cast("int").alias("code"))


def _joints(pieces: DataFrame) -> DataFrame:
    """For the pieces of chats that have several: the vector after each, the state before it, and whether it is the last."""
    several = pieces.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("of"))
    parts = pieces.join(several, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi")
    kind = pieces.schema["conv_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [piece_table(codes) for codes in batch["codes"].to_pylist()]
            packed = [np.column_stack(own).astype(np.int16).tobytes() for own in found]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["first"], pa.array(packed, pa.binary())], ["conv_id", "first", "does"])

    def connect(chat: pa.Table) -> pa.Table:
        chat = chat.sort_by("first")
        does = [np.frombuffer(cell, np.int16).reshape(-1, 5) for cell in chat["does"].to_pylist()]
        vectors = [0]
        for own in reversed(does[1:]):
            vectors.append(int(own[vectors[-1], 0]))
        vectors.reverse()
        states = [START]
        for own, vector in zip(does[:-1], vectors, strict=False):
            states.append(int(own[vector, 1 + states[-1]]))
        last = [False] * (len(does) - 1) + [True]
        return pa.table({"first": chat["first"], "vector": pa.array(vectors, pa.int32()), "state": pa.array(states, pa.int32()), "last": last})

    described = parts.mapInArrow(describe, f"conv_id {kind}, first long, does binary")
    return described.groupBy("conv_id").applyInArrow(connect, "first long, vector int, state int, last boolean")


def repair(messages: DataFrame) -> DataFrame:
    """The cheapest edits that give every chat the roles ``(system? (user assistant)+)?``, one row for each.

    messages: ``conv_id``, ``turn``, ``role``, ``text``; other columns are left
    out. Messages follow each other by turn, nulls first, and within a turn by
    role and text. A null role or text counts as one space. Messages without a
    ``conv_id`` make up one chat. Roles are told apart by their first letter.

    Returns ``conv_id``, ``at`` and ``step`` (which order a chat's rows), ``turn``,
    ``fault`` (blank, duplicate of an earlier message, truncated, or null),
    ``edit``, ``old_role``, and the repaired ``role`` and ``text``. Edits are K
    (keep, free), R (rename to user or assistant, 1), D (delete, 2; blank and
    duplicate messages must go) and I (insert an empty message, 5). A truncated
    message that stays costs 5 more.
    """
    rows = _sorted_messages(messages)
    coded = _with_faults(rows)
    pieces = coded.groupBy("conv_id", F.shiftright("at", PIECE_BITS).alias("piece")).agg(
        F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", "code", "fault"))).alias("found")
    )
    path = new_work_dir(messages.sparkSession, "chat_pieces")
    pieces.select("conv_id", "first", F.col("found.code").alias("codes"), F.col("found.fault").alias("faults")).write.parquet(path)
    pieces = messages.sparkSession.read.parquet(path)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, states, lasts = (batch[c].to_pylist() for c in ("vector", "state", "last"))
            edits = [edit_piece(*own) for own in zip(batch["codes"].to_pylist(), vectors, states, lasts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["first"], batch["faults"], pa.array(edits, pa.list_(pa.string()))], ["first", "faults", "edits"])

    placed = pieces.join(_joints(pieces), "first", "left").select(
        "first", "codes", "faults", F.coalesce("vector", F.lit(0)).alias("vector"), F.coalesce("state", F.lit(START)).alias("state"), F.coalesce("last", F.lit(True)).alias("last")
    )
    edited = placed.mapInArrow(edit, "first long, faults array<string>, edits array<string>")
    each = edited.select("first", F.posexplode(F.arrays_zip("faults", "edits")).alias("nth", "of"))
    each = each.select((F.col("first") + F.col("nth")).alias("at"), "of.faults", "of.edits")
    both = rows.select("conv_id", "at", "turn", "role", "text").join(each, "at")
    steps = both.select("*", F.posexplode(F.split("edits", "")).alias("step", "letter"))
    inserted = F.upper("letter") == "I"
    speaker = F.when(F.col("letter").isin("I", "R"), "user").when(F.col("letter").isin("i", "r"), "assistant").when(F.col("letter") == "K", F.col("role"))
    return steps.select(
        "conv_id",
        "at",
        "step",
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(~inserted, F.col("faults")).alias("fault"),
        F.upper("letter").alias("edit"),
        F.when(~inserted, F.col("role")).alias("old_role"),
        speaker.alias("role"),
        F.when(inserted, "").when(F.col("letter") != "D", F.col("text")).alias("text"),
    )


class _Chat:
    """Running figures of one chat, whose rows come in order."""

    def __init__(self) -> None:
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.initial = None
        self.edits: list[str] = []
        self.text = hashlib.sha256()
        self.started = False

    def add(self, turn, fault, edit, old_role, role, text) -> None:
        self.edits.append(edit)
        self.cost += {"K": KEEP, "R": RENAME, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            initial = old_role.decode("utf-8", "replace")[:1]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
        if fault:
            self.counts[fault] += 1
            self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.text.update((b"\n" if self.started else b"") + role + b":" + text)
            self.started = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.edits), self.text.hexdigest()


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def repair_report(messages: DataFrame) -> DataFrame:
    """One row for each chat: its faults, the cost and letters of its repair, and a checksum of the repaired text.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring messages whose
    roles do not follow each other. ``repaired_sha256`` is that of the repaired
    messages as ``role:text``, one a line. A checksum needs its text in order, so a
    chat's rows pass through one task, one after the other and none kept.
    """
    kind = messages.schema["conv_id"].dataType.simpleString()
    columns = ("turn", "fault", "edit", "old_role", "role", "text")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = current = None

        def out(done: list) -> pa.RecordBatch:
            values = list(zip(*done, strict=True))
            kinds = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds, strict=True)], ["conv_id", *REPORT])

        for batch in batches:
            id_type, done = batch["conv_id"].type, []
            for own, *values in zip(*(batch[c].to_pylist() for c in ("conv_id", *columns)), strict=True):
                if chat is None or own != current:
                    if chat is not None:
                        done.append((current, *chat.row()))
                    chat, current = _Chat(), own
                chat.add(*values)
            if done:
                yield out(done)
        if chat is not None:
            yield out([(current, *chat.row())])

    edits = repair(messages).withColumns({c: F.col(c).cast("binary") for c in ("old_role", "role", "text")})
    in_order = edits.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").select("conv_id", *columns)
    numbers = ", ".join(f"{c} long" for c in REPORT[:6])
    return in_order.mapInArrow(report, f"conv_id {kind}, {numbers}, audit string, repaired_sha256 string")
