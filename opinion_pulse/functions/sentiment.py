"""Three-class sentiment scoring of post text.

The default scorer is a German lexicon evaluated with native expressions, so
it stays inside whole-stage code generation. With ``a`` positive and ``b``
negative word hits, the class weights are ``(2a, 2b, 1 + 2*min(a, b))``,
normalised to probabilities; the largest is never tied, and the label is its
class. The same text always gets the same scores.

A pretrained model can be plugged in instead through :func:`model_scores`,
an iterator pandas UDF that loads the model once per Python worker and scores
Arrow batches. A model that fails to load fails the job; a text whose scoring
raises gets NULL scores.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# German words that mark a positive post (matched as whole lower-cased tokens).
POSITIVE_WORDS = (
    "gut", "super", "toll", "klasse", "prima", "stark", "starke", "großartig", "endlich",
    "danke", "freut", "freude", "schön", "schöner", "hervorragend", "genial", "bravo",
    "richtig", "gelungen", "hoffnung", "lob", "zustimmung",
)
# German words that mark a negative post.
NEGATIVE_WORDS = (
    "schlecht", "peinlich", "chaos", "unfassbar", "skandal", "furchtbar", "daneben",
    "schrecklich", "katastrophe", "enttäuschend", "wütend", "mies", "traurig", "falsch",
    "schande", "lüge", "versagen", "dumm",
)
# Emoji counted wherever they occur: positive, then negative.
POSITIVE_EMOJI = ("👍", "😀", "🙂", "❤")
NEGATIVE_EMOJI = ("👎", "😡", "😠")

# Tokens are maximal runs of Unicode letters and digits.
TOKEN_SEPARATOR = r"[^\p{L}\p{Nd}]+"

SCORES = T.StructType(
    [
        T.StructField("sentiment", T.StringType()),
        T.StructField("p_positive", T.DoubleType()),
        T.StructField("p_negative", T.DoubleType()),
        T.StructField("p_neutral", T.DoubleType()),
    ]
)

def largest_class(positive: Column, negative: Column, neutral: Column) -> Column:
    """The label of the largest probability; of equal ones the first in this order."""
    first = (positive >= negative) & (positive >= neutral)
    return F.when(first, "positive").when(negative >= neutral, "negative").otherwise("neutral")


def _scores_from_hits(a: Column, b: Column) -> Column:
    wp = a * 2
    wn = b * 2
    wu = F.least(a, b) * 2 + 1
    total = (wp + wn + wu).cast("double")
    pp, pn, pu = wp / total, wn / total, wu / total
    return F.struct(
        largest_class(pp, pn, pu).alias("sentiment"),
        pp.alias("p_positive"),
        pn.alias("p_negative"),
        pu.alias("p_neutral"),
    )


def _token_hits(tokens: Column, words: Sequence[str]) -> Column:
    return F.size(F.filter(tokens, lambda t: t.isin(*words)))


def _emoji_hits(text: Column, emoji: Sequence[str]) -> Column:
    total = F.lit(0)
    for e in emoji:
        total = total + (F.length(text) - F.length(F.replace(text, F.lit(e), F.lit("")))) / F.lit(len(e))
    return total.cast("int")


def lexicon_scores(text: Column) -> Column:
    """Native lexicon scorer: struct ``(sentiment, p_positive, p_negative, p_neutral)``.

    The lower-cased text is split into letter-and-digit tokens once; each
    token is looked up in the word sets (hashed membership), and emoji are
    counted by plain string replacement. The cost is linear in the text.
    """
    tokens = F.split(F.lower(text), TOKEN_SEPARATOR)
    a = _token_hits(tokens, POSITIVE_WORDS) + _emoji_hits(text, POSITIVE_EMOJI)
    b = _token_hits(tokens, NEGATIVE_WORDS) + _emoji_hits(text, NEGATIVE_EMOJI)
    # The counts feed every probability and the label; binding them once in a
    # one-element transform keeps the optimizer from copying the token work
    # into each of those expressions.
    hits = F.array(F.struct(a.alias("a"), b.alias("b")))
    return F.when(text.isNotNull(), F.get(F.transform(hits, lambda h: _scores_from_hits(h["a"], h["b"])), 0))


def score_sentiment(df: DataFrame, col: str = "text", scorer: Callable[[Column], Column] = None) -> DataFrame:
    """Add ``sentiment, p_positive, p_negative, p_neutral`` scored from ``col`` (lexicon by default)."""
    scorer = scorer or lexicon_scores
    return df.withColumn("_scores", scorer(F.col(col))).select("*", "_scores.*").drop("_scores")


class LexiconModel:
    """The lexicon scorer as a Python model, with the interface :func:`model_scores` expects."""

    def __init__(self) -> None:
        import regex

        self._split = regex.compile(TOKEN_SEPARATOR)
        self._pos, self._neg = set(POSITIVE_WORDS), set(NEGATIVE_WORDS)

    def predict_proba(self, texts: Sequence[str]) -> list[tuple[float, float, float]]:
        out = []
        for t in texts:
            tokens = self._split.split(t.lower())
            a = sum(tok in self._pos for tok in tokens) + sum(t.count(e) for e in POSITIVE_EMOJI)
            b = sum(tok in self._neg for tok in tokens) + sum(t.count(e) for e in NEGATIVE_EMOJI)
            wp, wn, wu = 2 * a, 2 * b, 1 + 2 * min(a, b)
            total = float(wp + wn + wu)
            out.append((wp / total, wn / total, wu / total))
        return out


_MODELS: dict[str, object] = {}


def _model(key: str, loader: Callable[[], object]) -> object:
    """The worker's model. Tasks find this function by its module, so they share what it keeps."""
    if key not in _MODELS:
        _MODELS[key] = loader()
    return _MODELS[key]


def model_scores(loader: Callable[[], object], batch_size: int = 256) -> Callable[[Column], Column]:
    """Build a scorer Column function backed by a pretrained model.

    ``loader()`` returns an object with ``predict_proba(list[str])`` giving one
    ``(positive, negative, neutral)`` probability triple per text. It runs once
    per Python worker; an exception there fails the task and so the job.
    """
    key = hashlib.sha256(cloudpickle.dumps(loader)).hexdigest()

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(key, loader)
        for texts in batches:
            rows = []
            values = texts.tolist()
            for i in range(0, len(values), batch_size):
                chunk = values[i : i + batch_size]
                try:
                    probs = model.predict_proba([v if v is not None else "" for v in chunk])
                    rows.extend(_label_row(p, v) for p, v in zip(probs, chunk))
                except Exception:
                    for v in chunk:
                        try:
                            rows.append(_label_row(model.predict_proba([v])[0], v))
                        except Exception:
                            rows.append((None, None, None, None))
            yield pd.DataFrame(rows, columns=["sentiment", "p_positive", "p_negative", "p_neutral"])

    udf = F.pandas_udf(scores, SCORES).asNondeterministic()
    return lambda text: udf(text)


def _label_row(p, text) -> tuple:
    if text is None:
        return (None, None, None, None)
    pp, pn, pu = (float(x) for x in p)
    if pp >= pn and pp >= pu:
        label = "positive"
    elif pn >= pu:
        label = "negative"
    else:
        label = "neutral"
    return (label, pp, pn, pu)
