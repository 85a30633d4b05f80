"""Main text of web pages from a linear-chain conditional random field over their blocks.

A page is read as its sequence of text blocks, each with the tags, classes and
roles of the elements around it. The field labels the sequence, so a block's
neighbours count as well as its own surroundings, length and links. It learns
from labelled example layouts and from pages of the table that mark up their
article; those are shown once with that mark and once without, so that it can
also tell the text of pages that have none.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinion_pulse.llm.chains import Chain, fit, viterbi
from opinion_pulse.llm.page_examples import LAYOUTS, SENTENCES

TRAINING_PAGES = 150
EXAMPLE_ROUNDS = 24
MOST_TRAINING_BLOCKS = 200
WEIGHTS = 1 << 14
PAGES_AT_ONCE = 64
BLOCKS_AT_ONCE = 1000
#: Attributes up to this length are kept with the names found in them.
SHORT_ATTRIBUTES = 2000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|title|textarea|select)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<[a-z/!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
#: Each attribute with its value, so that nothing within a value is taken for an attribute.
ATTRIBUTE = re.compile(r"([^\s\"'>/=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++)))?+")
NAMING = frozenset(("class", "id", "role"))
#: Elements whose borders leave the text around them in one block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements around all of a page tell nothing about a block.
WHOLE_PAGE = frozenset(("html", "body"))
#: Elements without an end.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where the next of their kind starts.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "dt": {"dl"}, "dd": {"dl"}}


class Block(NamedTuple):
    """Text with single spaces; names of the surroundings, outermost first; characters within links; a label, if any."""

    text: str
    around: tuple[str, ...]
    linked: int
    main: bool


@lru_cache(10_000)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's tag and the words of its class, id and role."""
    named = (m for m in ATTRIBUTE.finditer(attributes) if m[1].lower() in NAMING)
    words = [w for m in named for w in re.findall(r"[a-z]+", (m[2] or m[3] or m[4] or "").lower())]
    return () if tag in WHOLE_PAGE else (tag, *(f".{w}" for w in dict.fromkeys(words)))


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order, without those of white space alone."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append(Block(text, tuple(n for _, names, _ in stack for n in names), linked, any(m for *_, m in stack)))
            parts.clear()
        linked = 0

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if m[2]:
            if any(t == tag for t, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in EMPTY:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in CLOSED_BY_NEXT.get(tag, ()):
                    del stack[k:]
                    break
                if stack[k][0] in SCOPES.get(tag, ()) or tag == "p" and stack[k][0] not in ("p", "span"):
                    break
            names = _names if len(m[4]) <= SHORT_ATTRIBUTES else _names.__wrapped__
            stack.append((tag, names(tag, m[4]), bool(re.search(r"\smain\b", m[4]))))
    if at < len(page):
        parts.append(page[at:])
    close()
    return out


@lru_cache(100_000)
def _number(name: str) -> int:
    return 1 + zlib.crc32(name.encode()) % (WEIGHTS - 1)


def features_of(block: Block, without: str = "") -> list[int]:
    """Numbers of the block's features: its own and all its surroundings."""
    own = [
        f"size {min(len(block.text), 4000).bit_length()}",
        f"links {4 * block.linked // max(len(block.text), 1)}",
        f"ends {block.text[-1] in '.!?:;\"”»'}",
        f"parent {next((n for n in reversed(block.around) if n[0] != '.'), '')}",
        "any",
    ]
    around = [n for n in dict.fromkeys(reversed(block.around)) if n != without]
    return [_number(n) for n in (*own, *around)]


def scores_of(blocks: list[Block], chain: Chain) -> np.ndarray:
    """How much each block looks like main text: the sum of its features' weights, however many it has."""
    out = [np.zeros(0)]
    for first in range(0, len(blocks), BLOCKS_AT_ONCE):
        found = [features_of(b) for b in blocks[first : first + BLOCKS_AT_ONCE]]
        starts = np.cumsum([0, *(len(f) for f in found[:-1])])
        out.append(np.add.reduceat(chain.weights[np.concatenate(found)], starts))
    return np.concatenate(out)


def example_pages() -> Iterable[list[Block]]:
    """The example layouts, each with several texts."""
    for k in range(EXAMPLE_ROUNDS):
        for layout in LAYOUTS:
            count = iter(range(k, 10_000))

            def text(m: re.Match, count=count) -> str:
                i = next(count)
                sentence = SENTENCES[i % len(SENTENCES)]
                if m[0] == "SHORT":
                    return " ".join(sentence.split()[: 1 + i % 5])
                return " ".join(SENTENCES[(i + j) % len(SENTENCES)] for j in range(1 + i % 2 if m[0] == "TEXT" else 3 + i % 9))

            yield blocks_of(re.sub("LONG|TEXT|SHORT", text, layout))


#: Surroundings within an article that are not part of its text.
APART = frozenset("nav aside footer form .comment .comments .ad .ads .share .related .sidebar".split())


def fit_page_reader(pages: DataFrame, limit: int = TRAINING_PAGES) -> Chain:
    """Learn from the example layouts and at most ``limit`` pages that mark up their article.

    The pages are those with the smallest hashes. At most 200 blocks of each are
    used for training; reading a page has no such bound.
    """
    marked = pages.where(F.col("html").contains("<article")).select("html", F.xxhash64("html").alias("order"))
    found = marked.where(F.char_length("html") < 100_000).orderBy("order").limit(limit).collect()
    # Every feature of an example is left out in some rounds, so that each learns to tell on its own.
    sequences = [
        ([[f for f in features_of(b) if (f * 31 + k // len(LAYOUTS) * 17) % 3] for b in page], [b.main for b in page])
        for k, page in enumerate(example_pages())
    ]
    for k, row in enumerate(found):
        page = blocks_of(row["html"])[:MOST_TRAINING_BLOCKS]
        labels = ["article" in b.around and not APART & set(b.around) for b in page]
        sequences.append(([features_of(b, "article" if k % 2 else "") for b in page], labels))
    sequences = [s for s in sequences if s[0]]
    sizes = np.array([len(own) for _, own in sequences])
    labels = np.zeros((len(sequences), sizes.max()), np.int64)
    for i, (_, own) in enumerate(sequences):
        labels[i, : len(own)] = own
    places = [i * labels.shape[1] + t for i, (blocks, _) in enumerate(sequences) for t, found in enumerate(blocks) for _ in found]
    features = [f for blocks, _ in sequences for found in blocks for f in found]
    return fit(np.array(features), labels, sizes, WEIGHTS, rounds=250, items=np.array(places))


def read_pages(pages: list[str], chain: Chain) -> list[str]:
    """The main text of each page, a line for each block."""
    found = [blocks_of(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((i for i, blocks in enumerate(found) if blocks), key=lambda i: len(found[i]))
    while order:
        # Pages of like length go together, fewer of them the longer they are.
        n = max(1, min(PAGES_AT_ONCE, 20_000 // len(found[order[-1]])))
        some, order = order[-n:], order[:-n]
        sizes = np.array([len(found[i]) for i in some])
        scores = np.zeros((len(some), sizes.max()))
        for row, i in zip(scores, some, strict=True):
            row[: len(found[i])] = scores_of(found[i], chain)
        for i, main in zip(some, viterbi(chain, scores, sizes), strict=True):
            out[i] = "\n".join(b.text for b, is_main in zip(found[i], main, strict=False) if is_main)
    return out


def main_text(page: str | Column, chain: Chain) -> Column:
    """The main text of whole pages; empty for null pages and those without an article."""

    @F.arrow_udf("string")
    def read(column: pa.Array) -> pa.Array:
        out = []
        for first in range(0, len(column), 4 * PAGES_AT_ONCE):
            out += read_pages([page or "" for page in column.slice(first, 4 * PAGES_AT_ONCE).to_pylist()], chain)
        return pa.array(out, pa.string())

    return read.asNondeterministic()(page)
