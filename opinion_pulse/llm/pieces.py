"""SentencePiece encoding and decoding that does the work of each word, and of each shared beginning, once.

A text is cut into marked words: a word with the space marks before it. No
piece reaches over such a border, so words encode on their own. The distinct new
words of a batch are sorted, which lines them up as in a trie; walking it depth
first, the forward states of a beginning serve all words that share it.

The forward state of a beginning is its last piece. Pieces of a byte-pair model
do not follow the best sum of scores: a split is the model's own exactly when
each pair of neighbouring pieces stays apart when joined and encoded. So a piece
extends a beginning if it and the last piece before it are such a pair.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
#: Words kept with their ids in each Python worker; beyond that only those met lately stay.
REMEMBERED = 250_000
#: Characters of a text that are cut into words at a time.
STRETCH = 1 << 20
#: Rows that are encoded or decoded before their results are handed on.
ROWS_AT_ONCE = 256
SPELLED, NOWHERE = -1, -2


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default of ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class PieceCoder:
    """Encodes and decodes like the model's own library, for byte-pair models with byte fallback."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.library.vocab_size()
        plain = [i for i in range(n) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in self.ids):
            raise ValueError("the model has pieces that reach over the end of a word or line")
        # The pieces as a trie of their characters; the id of one that ends at a node stands under "".
        self.trie: dict = {}
        for piece, i in self.ids.items():
            node = self.trie
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = i
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = [b""] * n
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether the model splits the two pieces, joined, into just these two."""
        joined = self.library.id_to_piece(left) + self.library.id_to_piece(right)
        # A line break keeps the mark that the library puts first away from the pieces.
        return self.library.encode("\n" + joined)[-3:] == [self.bytes[10], left, right]

    def learn(self, words: Iterable[str]) -> None:
        """Encode new marked words, sharing the forward states of common beginnings."""
        trie, apart, before = self.trie, self.apart, ""
        # For each beginning of the current word its last piece, and where that starts; SPELLED for
        # a character without a piece, and NOWHERE if no split of the model's ends there. And the
        # nodes that longer pieces can still come from, with their starts, the earliest first.
        last, starts, nodes = [SPELLED], [0], [[(0, trie)]]
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :], starts[shared + 1 :], nodes[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                found, begins, alive = NOWHERE, end - 1, []
                character = word[end - 1]
                for start, node in nodes[end - 1]:
                    node = node.get(character)
                    if node is None:
                        continue
                    alive.append((start, node))
                    if found == NOWHERE and (piece := node.get("")) is not None:
                        left = last[start]
                        if left != SPELLED and (fits := apart.get((left, piece))) is None:
                            fits = apart[left, piece] = self.stays_apart(left, piece)
                        if left == SPELLED or fits:
                            found, begins = piece, start
                if found == NOWHERE and character not in self.ids:
                    found = SPELLED
                last.append(found)
                starts.append(begins)
                if found != NOWHERE:
                    alive.append((end, trie))
                nodes.append(alive)
            ids: list[int] = []
            end = len(word)
            while end:
                piece, start = last[end], starts[end]
                ids.extend([piece] if piece >= 0 else [self.bytes[b] for b in reversed(word[start:end].encode())])
                end = start
            ids.reverse()
            self.known[word] = array("i", ids).tobytes()
            before = word

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The piece ids of each text."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        cut = [[word for part in stretches(text) for word in marked_words(part)] for text in texts]
        new = set().union(*cut).difference(self.known)
        again = new.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again), strict=True))
        self.learn(new.difference(again))
        for words in cut:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


def stretches(text: str) -> Iterator[str]:
    """A text with its marks, in parts that end where a marked word does."""
    marked = MARK + text.replace(" ", MARK) if text else ""
    at = 0
    while at < len(marked):
        end = at + STRETCH
        if end < len(marked):
            end = marked.rfind("\n", at, end) if "\n" in marked[at + 1 : end] else marked.find("\n", end)
        end = len(marked) if end <= at else end
        yield marked[at:end]
        at = end


marked_words = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n").findall


@lru_cache(1)
def _coder(model: bytes) -> PieceCoder:
    """One coder for each Python worker, whatever number of tasks it runs."""
    return PieceCoder(model)


def _slices(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows a few at a time, so that a worker never holds the results of a whole batch."""
    for column in columns:
        for first in range(0, len(column), ROWS_AT_ONCE):
            yield column.slice(first, ROWS_AT_ONCE)


def encode_pieces(text: str | Column, model: bytes) -> Column:
    """Piece ids of whole texts as an array; empty for null and empty texts."""

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(model)
        for texts in _slices(columns):
            out = list(coder.encode(text or "" for text in texts.to_pylist()))
            offsets = np.cumsum([0, *map(len, out)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(out)))

    return encode.asNondeterministic()(text)


def decode_pieces(ids: str | Column, model: bytes) -> Column:
    """The texts of arrays of piece ids; empty for null."""

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(model)
        for cells in _slices(columns):
            yield pa.array([coder.decode(cell.values.to_numpy(zero_copy_only=False)) if cell.is_valid else "" for cell in cells], pa.string())

    return decode.asNondeterministic()(ids)
