"""Documents as token ids in ORC files, in ascending order of their ids.

ORC stores whole numbers by run-length encoding and keeps, for every stripe and
every few thousand rows, the range of each column and a Bloom filter of document
ids. A reader of one document or a range of them skips the rest, and the stripes
of a large file are read side by side.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opinion_pulse.llm.gather import stored
from opinion_pulse.llm.words import Texts, blocks, byte_set, texts_of

END_ID = 0
#: Words with their ids that each Python worker keeps; beyond that only those of the latest texts stay.
REMEMBERED = 1_000_000
#: Bytes of texts whose words are looked up at a time, and texts whose ids are then handed on together.
BLOCK_BYTES = 16 << 20
TEXTS_AT_ONCE = 512
STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 5_000
#: What words begin with, unless they begin a text.
BORDER = byte_set((0x0A, 0x0A), (0x20, 0x20))
#: First bytes of characters that are no white space. Those that some white space begins with are left out.
NO_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20), (0x80, 0xC2), (0xE1, 0xE3))
LETTER_OR_DIGIT = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
#: Marks that no token joins to a letter before them; an apostrophe may belong to the word.
MARK = byte_set((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: New words that are encoded together.
WORDS_AT_ONCE = 1_000
#: Put between words that would join to one another.
SEPARATOR = "\ue000|\ue001"


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default of ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class TokenCoder:
    """Encodes texts as the tokenizer does, each distinct word once.

    For byte-level tokenizers that cut texts at white space first. Texts that
    hold the string of a special token are left to the tokenizer as a whole.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        cut = self.tokenizer.pre_tokenizer
        self.cuts_at_marks = cut is not None and len(cut.pre_tokenize_str("a,")) == 2
        self.joined = Tokenizer.from_str(tokenizer)
        self.joined.add_special_tokens([SEPARATOR])
        # A byte-level token has a character for each of its bytes.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = np.zeros(1 + max(self.tokenizer.get_vocab().values(), default=0), np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time all their ids, with ``end_id`` after each text, and where each text starts in them."""
        for _, texts in blocks(texts_of(column), BLOCK_BYTES):
            starts = self._word_starts(texts)
            words = _strings(texts.data, np.append(starts, texts.offsets[-1])).dictionary_encode()
            found = [*self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist()), np.array([end_id], "<i4").tobytes()]
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            first_ids, flat, numbers = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(found), "<i4"), words.indices.to_numpy()
            bounds = np.searchsorted(starts, texts.offsets)
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                own = bounds[first : first + TEXTS_AT_ONCE + 1]
                # The end id follows the last word of each text as a word of its own.
                last = own[1:] - own[0]
                order = np.insert(numbers[own[0] : own[-1]], last, len(found) - 1)
                each = sizes[order]
                ends = np.cumsum(each)
                at = np.repeat(first_ids[order] - ends + each, each) + np.arange(ends[-1])
                yield flat[at], np.append(0, ends[last + np.arange(len(last))])

    def _word_starts(self, texts: Texts) -> np.ndarray:
        """Where words start: at the one space or line break right before them. No token reaches over these borders."""
        low, high = int(texts.offsets[0]), int(texts.offsets[-1])
        data, edges = texts.data[low:high], texts.offsets - low
        there = edges[1:] > edges[:-1]
        starts, behind = np.zeros(len(data), bool), NO_SPACE[data[1:]]
        starts[:-1] = BORDER[data[:-1]] & behind
        starts[edges[1:][there] - 1] = False
        if self.cuts_at_marks:
            starts[1:] |= LETTER_OR_DIGIT[data[:-1]] & MARK[data[1:]]
        for token in self.special:
            for i in np.flatnonzero(pc.match_substring(_strings(texts.data, texts.offsets), token).to_numpy(zero_copy_only=False)):
                starts[edges[i] : edges[i + 1]] = False
        starts[edges[:-1][there]] = True
        return np.flatnonzero(starts) + low

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words as 32-bit integers."""
        new = [word for word in words if word not in self.known]
        # Words that begin with one space or line break stay apart in a text without anything between them.
        apart = [word for word in new if word[:1] in " \n" and word[1:2].strip()]
        for first in range(0, len(apart), WORDS_AT_ONCE):
            self._learn_as_text(apart[first : first + WORDS_AT_ONCE])
        rest = [word for word in new if word not in self.known]
        for first in range(0, len(rest), WORDS_AT_ONCE):
            self._learn_separated(rest[first : first + WORDS_AT_ONCE])
        ids = [self.known[word] for word in words]
        if len(self.known) > REMEMBERED:
            self.known = dict(zip(words, ids, strict=True))
        return ids

    def _learn_as_text(self, words: list[str]) -> None:
        """Encode words as one text and cut its ids by their bytes; words that this does not suit stay unknown."""
        text = "".join(words)
        if any(token in text for token in self.special):
            return
        found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4")
        reach, stops = np.cumsum(self.token_bytes[found]), np.cumsum([len(word.encode()) for word in words])
        ends = np.searchsorted(reach, stops)
        if len(reach) and reach[-1] == stops[-1] and (reach[ends] == stops).all():
            self._remember(words, found, np.append(0, ends[:-1] + 1), ends + 1)

    def _learn_separated(self, words: list[str]) -> None:
        """Encode words with a mark of their own between them, or one by one if they hold that mark."""
        text = SEPARATOR.join(words)
        if text.count(SEPARATOR) == len(words) - 1:
            found = np.array(self.joined.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4")
            marks = np.flatnonzero(found == self.joined.token_to_id(SEPARATOR))
            self._remember(words, found, np.append(0, marks + 1), np.append(marks, len(found)))
        else:
            self.known.update((word, np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<i4").tobytes()) for word in words)

    def _remember(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = ids.tobytes()
        self.known.update(zip(words, (data[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist(), strict=True)), strict=True))


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The parts of UTF-8 bytes between one offset and the next, without a copy."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)])


@lru_cache(1)
def shared_coder(tokenizer: str) -> TokenCoder:
    """One coder for each Python worker, whatever number of tasks it runs."""
    return TokenCoder(tokenizer)


def encode_tokens(text: str | Column, tokenizer: str, end_id: int = END_ID) -> Column:
    """Token ids of whole texts with ``end_id`` after each; that alone for null and empty texts."""

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for ids, offsets in shared_coder(tokenizer).encode(column, end_id):
                yield pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))

    return encode.asNondeterministic()(text)


def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Write ``doc_id`` and ``ids`` of all documents to a new folder, sorted by document id over all files.

    Texts are sorted before they are encoded, as they are smaller to move than
    their ids. Null document ids come first.
    """
    texts = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    writer = texts.select("doc_id", encode_tokens("text", tokenizer).alias("ids")).write
    writer.options(
        **{
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": "0.01",
            "orc.row.index.stride": str(ROWS_PER_INDEX),
            "orc.stripe.size": str(STRIPE_BYTES),
            "compression": "zstd",
        }
    ).orc(path)


def ids_crc32(ids: str | Column) -> Column:
    """CRC-32 of each array's ids as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(column: pa.Array) -> pa.Array:
        values, offsets = np.ascontiguousarray(column.values.to_numpy(zero_copy_only=False), "<i4"), column.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b].data) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())

    return checksum(ids)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """For each document in the files its ``start``, the number of ids before it, ``n_tokens`` and ``ids_crc32``.

    Each file's documents are counted on their own; a small table with a row for
    each file says how many ids come before it. The files are decoded once.
    """
    rows = spark.read.schema("doc_id long, ids array<int>").orc(path)
    rows = rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"), F.col("_metadata.file_name").alias("file"))
    rows = stored(rows)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    before = Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy(F.asc_nulls_first("doc_id")).rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return counted.join(files.select("file", "before"), "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
