"""Pack documents into as few training sequences of one length as possible, by exact complements.

What fits together depends on lengths alone, and there are no more lengths than a
sequence has tokens. So the plan is made from a count of each length: starting with
the longest, a sequence is opened and its gap looked up among the lengths left, then
among the sums of two and of three of them. A combination that fills the gap exactly is
used as often as its lengths last. A gap without one takes the longest length that
fits, and is looked up again. Documents then find their places by their number among
those of equal length, which needs no document to meet another.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinion_pulse.llm.token_files import shared_coder
from opinion_pulse.session import new_work_dir

CAPACITY = 1024
END_ID = 2
#: Tokens that a plan may leave free rather than fill with two or three short pieces.
SLACKS = (0, 1, 2, 4, 8, 16, 32)


class Stock:
    """How many pieces of each length are left, with an index of the sums of two of them."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.astype(np.int64)
        self._pairs: np.ndarray | None = None

    def take(self, length: int, times: int = 1) -> None:
        self.left[length] -= times
        if not self.left[length]:
            self._pairs = None

    def has(self, lengths: Sequence[int]) -> bool:
        return all(self.left[x] >= n for x, n in Counter(lengths).items())

    def pair_sums(self) -> np.ndarray:
        """For each sum whether two lengths at hand make it; one piece may still be counted twice."""
        if self._pairs is None:
            there = (self.left > 0).astype(np.float32)
            self._pairs = np.convolve(there, there)[: len(there)] > 0.5
        return self._pairs

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that add up to ``gap``, the longest first; None if there are none."""
        if self.left[gap]:
            return (gap,)
        return self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> tuple[int, int] | None:
        if not self.pair_sums()[gap]:
            return None
        there = self.left[1:gap] > 0
        for x in np.flatnonzero(there & there[::-1])[::-1] + 1:
            if self.has((x, gap - x)):
                return int(x), int(gap - x)
        return None

    def _triple(self, gap: int) -> tuple[int, int, int] | None:
        there, sums = self.left[1:gap] > 0, self.pair_sums()[1:gap]
        for x in np.flatnonzero(there & sums[::-1])[::-1] + 1:
            rest = self._pair(gap - int(x))
            if rest and self.has((x, *rest)):
                return int(x), *rest
        return None

    def longest(self, most: int) -> int:
        """The longest length at hand up to ``most``, 0 if there is none."""
        found = np.flatnonzero(self.left[: most + 1])
        return int(found[-1]) if len(found) else 0


def _plan(counts: np.ndarray, slack: int) -> list[tuple[tuple[int, ...], int]]:
    stock, plan = Stock(counts), []
    while length := stock.longest(len(counts) - 1):
        chosen, gap = [length], len(counts) - 1 - length
        stock.take(length)
        while gap and (one := stock.longest(gap)):
            more = (one,) if gap - one <= slack else stock.exact(gap) or (one,)
            for x in more:
                stock.take(x)
            chosen += more
            gap -= sum(more)
        again = int(min(stock.left[x] // n for x, n in Counter(chosen).items()))
        if again:
            for x in chosen:
                stock.take(x, again)
        plan.append((tuple(chosen), again + 1))
    return plan


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences each makes up, using every piece once.

    ``counts[n]`` is the number of pieces of length n; the last entry is for
    pieces that fill a sequence. Each combination uses up at least one length or
    leaves too few of it for another, so there are few combinations whatever the
    counts. Exact fillings with several short pieces can leave too few of those for
    later gaps, so plans that rather leave up to ``slack`` tokens free are tried too,
    until one needs no more sequences than the tokens alone would.
    """
    least = -(-int((counts * np.arange(len(counts))).sum()) // (len(counts) - 1))
    best: list[tuple[tuple[int, ...], int]] = []
    for slack in SLACKS:
        plan = _plan(counts, slack)
        if not best or sum(n for _, n in plan) < sum(n for _, n in best):
            best = plan
        if sum(n for _, n in best) <= least:
            break
    return best


def places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """The plan by length: ``length``, first and last + 1 number of its pieces, the first one's sequence, and the offset."""
    used: Counter[int] = Counter()
    out, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            out.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return out


def _write_pieces(documents: DataFrame, path: str, tokenizer: str, capacity: int, end_id: int) -> None:
    """Encode documents and cut long ones; ``nth`` numbers the pieces of one length within each task."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task, seen = shared_coder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            before = 0
            for ids, offsets in coder.encode(batch["text"], end_id):
                rows: list[list] = [[] for _ in names[1:5]]
                of, nth = [], []
                for i, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), before):
                    start = 0
                    for piece, stop in enumerate(range((high - low - 1) % capacity + 1, high - low + 1, capacity)):
                        length = stop - start
                        of.append(i)
                        for column, value in zip(rows, (piece, start, length, zlib.crc32(ids[low + start : low + stop])), strict=True):
                            column.append(value)
                        nth.append(int(seen[length]))
                        seen[length] += 1
                        start = stop
                before += len(offsets) - 1
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                arrays = [pa.array(column, kind) for column, kind in zip(rows, kinds, strict=True)]
                parts = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *rows[2]]).astype(np.int32)), pa.array(ids))
                tasks = pa.array(np.full(len(of), task, np.int32))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(of, pa.int64())), *arrays, parts, tasks, pa.array(nth, pa.int64())], names)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>, task int, nth long"
    documents.select("doc_id", "text").mapInArrow(cut, schema).write.parquet(path)


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its token ids and its place, ``sequence_id`` and ``offset``.

    documents: ``doc_id`` and ``text``; other columns are left out, repeated rows
    are packed each. A null or empty text is its end id alone. Only documents of
    more than ``capacity`` tokens are cut: from the end into full sequences, so
    that the first piece may be shorter. ``start`` is the number of the
    document's ids before the piece, ``ids_crc32`` the checksum of its ids as
    little-endian 32-bit integers. Sequences are filled from offset 0 without gaps.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "packed_pieces")
    _write_pieces(documents, path, tokenizer, capacity, end_id)
    pieces = spark.read.parquet(path)
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    # At most one row for each length up to the capacity.
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    slots = places(plan_sequences(counts))
    plan = spark.createDataFrame(slots, "of long, low long, high long, sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("before") + F.col("nth"))
    # The plan's size depends on the capacity alone.
    fits = (F.col("length") == F.col("of")) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    return numbered.join(F.broadcast(plan), fits).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("number") - F.col("low")).alias("sequence_id"), "offset", "ids"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, and the lengths of the pieces in it, for masks between documents."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.length").alias("lengths"))
