"""Toxic spans in texts from a linear-chain conditional random field, and document scores from its marginals.

Labels are known for documents, not for words. A word counts as labelled toxic
when it stands in a toxic document and it, or its beginning, is far more common
in toxic documents than in others; word beginnings cover inflected forms. The
field learns from such words and their neighbours. On a new text,
forward-backward gives every word a probability of being toxic; their sum and
maximum make the document's score, and the probable ones are the spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinion_pulse.llm.chains import Chain, fit, forward_backward
from opinion_pulse.llm.samples import labelled
from opinion_pulse.llm.words import LETTER_OR_DIGIT, Texts, Words, blocks, find_words, hash_spans, mix, texts_of
from opinion_pulse.session import cut_lineage

TRAINING_DOCUMENTS = 20_000
MOST_FEATURES = 20_000
#: A word's features: itself and its first so many bytes.
BEGINNINGS = (4, 5, 6)
#: Words on either side of a suspicious one that are treated one by one.
AROUND = 3
#: After so many plain words, what came before has no influence.
FAR = 64
SEGMENTS = 8
RESULT = "struct<score double, spans array<struct<start int, end int, probability double>>>"


@dataclass(frozen=True)
class Lexicon:
    """Hashes of telling words and beginnings, in ascending order; feature i + 1 is that of hashes[i]."""

    hashes: np.ndarray
    maybe: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Lexicon:
        maybe = np.zeros(1 << 20, bool)
        maybe[hashes & np.uint64(len(maybe) - 1)] = True
        return cls(np.sort(hashes), maybe)

    def features(self, found: np.ndarray) -> np.ndarray:
        """The feature numbers of hashes, 0 for unknown ones."""
        out = np.zeros(found.shape, np.int64)
        if len(self.hashes):
            at = np.nonzero(self.maybe[found & np.uint64(len(self.maybe) - 1)])
            near = np.minimum(np.searchsorted(self.hashes, found[at]), len(self.hashes) - 1)
            out[at] = np.where(self.hashes[near] == found[at], near + 1, 0)
        return out


@dataclass(frozen=True)
class ToxicityModel:
    """calibration: intercept, then weights of the largest and of the summed probabilities."""

    lexicon: Lexicon
    chain: Chain
    calibration: tuple[float, float, float]

    def score(self, largest: np.ndarray, total: np.ndarray) -> np.ndarray:
        a, b, c = self.calibration
        return 1 / (1 + np.exp(-(a + b * largest + c * np.log1p(total))))


def word_hashes(texts: Texts) -> tuple[Words, np.ndarray]:
    """Words of letters and digits, and for each its hash and those of its beginnings."""
    words = find_words(texts, LETTER_OR_DIGIT)
    hashes = hash_spans(texts.data, words.starts, words.ends, *BEGINNINGS)
    return words, mix(hashes + np.arange(1, len(hashes) + 1, dtype=np.uint64)[:, None]).T


def telling_words(sample: DataFrame, limit: int = MOST_FEATURES) -> np.ndarray:
    """Hashes of words and beginnings that are far more common in toxic texts, the ``limit`` most telling ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["label"].to_numpy() == 1
            for first, texts in blocks(texts_of(batch["text"])):
                words, hashes = word_hashes(texts)
                for toxic in (False, True):
                    own = [np.unique(hashes[a:b]) for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)) if label[first + i] == toxic]
                    found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]), return_counts=True)
                    none = np.zeros_like(n)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n if toxic else none), pa.array(none if toxic else n)], ["word", "toxic", "clean"])

    n_toxic, n = sample.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    odds = F.log((F.col("toxic") / F.lit(n_toxic + 1)) / ((F.col("clean") + 0.5) / F.lit(n - n_toxic + 1)))
    telling = (
        sample.mapInArrow(count, "word long, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 3) & (odds >= 2) & (F.col("toxic") * odds >= 20))
        .orderBy(F.desc(F.col("toxic") * odds), "word")
        .limit(limit)
    )
    return np.array([r.word for r in telling.select("word").collect()], np.int64).view(np.uint64)


def segments_of(features: np.ndarray, label: int) -> list[np.ndarray]:
    """Stretches of words to learn from: around some of the suspicious ones, or from the middle."""
    hit = np.flatnonzero(features.any(-1))
    middle = hit[:: max(1, len(hit) // SEGMENTS)][:SEGMENTS] if len(hit) else [len(features) // 2]
    width = 2 * AROUND + 1
    out = []
    for at in middle:
        part = features[max(0, at - AROUND) : at + AROUND + 1]
        out.append(np.concatenate([np.pad(part, ((0, width - len(part)), (0, 0))).ravel(), [len(part), label]]))
    return out


def fit_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn ``labels.toxic`` from about ``limit`` labelled documents.

    Without toxic examples, or without others, every text gets a score near
    the only label seen, or 0 without labels.
    """
    sample = cut_lineage(labelled(documents, labels, "toxic", limit).repartition(8))
    lexicon = Lexicon.of(telling_words(sample))
    width = (2 * AROUND + 1) * (1 + len(BEGINNINGS)) + 2

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["label"].to_numpy()
            for first, texts in blocks(texts_of(batch["text"])):
                words, hashes = word_hashes(texts)
                found = lexicon.features(hashes)
                out = [s for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)) if b > a for s in segments_of(found[a:b], int(label[first + i]))]
                yield pa.RecordBatch.from_arrays([pa.array([s.astype(np.int32).tobytes() for s in out], pa.binary())], ["segment"])

    rows = [r.segment for r in sample.mapInArrow(segments, "segment binary").collect()]
    if not len(lexicon.hashes) or not rows:
        good = sample.agg(F.avg("label")).first()[0]
        return ToxicityModel(lexicon, Chain(np.zeros(1), np.zeros((2, 2)), np.zeros(2)), (5.0 if good and good > 0.5 else -5.0, 0.0, 0.0))
    rows = np.frombuffer(b"".join(rows), np.int32).reshape(-1, width).astype(np.int64)
    features = rows[:, :-2].reshape(len(rows), 2 * AROUND + 1, -1)
    chain = fit(features, (features.any(-1) & (rows[:, -1:] == 1)).astype(np.int64), rows[:, -2], len(lexicon.hashes) + 1, penalty=1e-5, rounds=300)
    model = ToxicityModel(lexicon, chain, (0.0, 0.0, 0.0))
    seen = sample.select("label", _summary(model)("text").alias("of")).select("label", "of.*").toPandas().to_numpy(float)
    return ToxicityModel(lexicon, chain, _calibrate(seen[:, 1], np.log1p(seen[:, 2]), seen[:, 0]))


def _calibrate(largest: np.ndarray, total: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's steps, slightly penalised."""
    x, w = np.stack([np.ones_like(total), largest, total], 1), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (label - p) - 0.1 * w)
    return tuple(map(float, w))


def word_probabilities(features: np.ndarray, chain: Chain) -> tuple[np.ndarray, np.ndarray]:
    """The words of one text that are suspicious or near such words, and their probabilities of being toxic.

    Stretches of plain words in between all have the same factors, so a power
    of one matrix stands for each.
    """
    hit = np.flatnonzero(features.any(-1))
    near = np.unique(np.clip((hit[:, None] + np.arange(-AROUND, AROUND + 1)).ravel(), 0, len(features) - 1))
    pairs = np.exp(chain.pairs)
    steps = [pairs]
    for _ in range(FAR):
        now = steps[-1] @ pairs
        steps.append(now / now.sum())
    skipped = np.minimum(np.diff(near, prepend=near[0] - 1) - 1, FAR)
    first = chain.first if not near[0] else np.log(np.exp(chain.first) @ steps[min(near[0] - 1, FAR)])
    ones, _ = forward_backward(chain.scores(features[near])[None], np.array([len(near)]), first, np.stack(steps), skipped[None])
    return near, ones[0]


def _tagged(column: pa.Array, model: ToxicityModel) -> Iterator[tuple[float, float, list[tuple[int, int, float]]]]:
    """For each text: the largest and the summed probability, and the spans that are probably toxic."""
    for _, texts in blocks(texts_of(column)):
        words, hashes = word_hashes(texts)
        found = model.lexicon.features(hashes)
        hits = np.searchsorted(np.flatnonzero(found.any(-1)), words.bounds)
        for i in range(len(texts)):
            if hits[i] == hits[i + 1]:
                yield 0.0, 0.0, []
                continue
            a, b = words.bounds[i], words.bounds[i + 1]
            near, p = word_probabilities(found[a:b], model.chain)
            text = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
            at = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
            near, likely = near[p >= 0.5] + a, p[p >= 0.5]
            starts, ends = at[words.starts[near] - texts.offsets[i]], at[words.ends[near] - texts.offsets[i]]
            yield float(p.max()), float(p.sum()), list(zip(starts.tolist(), ends.tolist(), likely.tolist(), strict=True))


def _summary(model: ToxicityModel):
    @F.arrow_udf("struct<largest double, total double>")
    def summary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = [x[:2] for x in _tagged(column, model)]
            yield pa.StructArray.from_arrays([pa.array([x[k] for x in out], pa.float64()) for k in (0, 1)], ["largest", "total"])

    return summary


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """A struct of the text's toxicity ``score`` and its toxic ``spans``.

    Spans are character positions, the end exclusive. A null, empty or wordless
    text has none, and a low score.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    @F.arrow_udf(RESULT)
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = list(_tagged(column, model))
            score = model.score(np.array([x[0] for x in out]), np.array([x[1] for x in out]))
            spans = pa.array([[dict(zip(("start", "end", "probability"), s, strict=True)) for s in x[2]] for x in out], pa.list_(span))
            yield pa.StructArray.from_arrays([pa.array(score, pa.float64()), spans], ["score", "spans"])

    return tag.asNondeterministic()(text)
