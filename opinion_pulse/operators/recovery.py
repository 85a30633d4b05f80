"""Posts in quarantined lines: text that holds separators, times written as dates, and the older layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinion_pulse.config import SENTIMENT_CLASSES
from opinion_pulse.functions.epochs import wire_epoch_to_timestamp
from opinion_pulse.functions.labels import parse_scores, unwrap_label
from opinion_pulse.functions.text import clean_text
from opinion_pulse.operators.records import CLEAN_COLUMNS, SEPARATOR, read_score, split_fields

UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\+00:00\z"
SCORES = tuple(f"p_{c}" for c in SENTIMENT_CLASSES)


def _time(piece: Column) -> Column:
    """Epoch seconds or a UTC time with its offset, down to the second."""
    written = F.concat(F.substring(piece, 1, 19), F.lit("Z")).try_cast("timestamp")
    return F.when(piece.rlike(UTC_TIME), written).otherwise(wire_epoch_to_timestamp(piece))


def _reading(pieces: Column, at: Column) -> Column:
    """The pieces from ``at`` on as time, label and scores of either layout; what they are not is NULL."""
    label = F.get(pieces, at + 1)
    six = F.coalesce(label.isin(*SENTIMENT_CLASSES), F.lit(False))
    three = F.struct(*(read_score(F.get(pieces, at + 2 + k)).alias(c) for k, c in enumerate(SCORES)))
    scores = F.when(six, three).otherwise(parse_scores(F.get(pieces, at + 2)))
    return F.struct(
        at.alias("at"),
        _time(F.get(pieces, at)).alias("event_time"),
        F.when(six, label).otherwise(unwrap_label(label)).alias("sentiment"),
        scores.alias("scores"),
        F.when(six, "six_field").otherwise("four_field").alias("layout"),
    )


def _fits(reading: Column) -> Column:
    ok = reading["event_time"].isNotNull() & reading["sentiment"].isNotNull()
    for c in SCORES:
        ok = ok & F.coalesce(F.abs(reading["scores"][c]) < float("inf"), F.lit(False))
    return ok


def with_recovery(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``recovered``: the post that a line holds, in an array of one, or an empty array.

    The last place of a line that reads as time, label and scores counts. All
    before it is the text, separators included; all behind the scores is ignored.
    A line whose text is empty once cleaned holds no post, nor does a NULL line.
    """
    pieces = F.col("_pieces")
    # Few pieces read as a time, so only these are tried further.
    places = F.filter(F.sequence(F.lit(0), F.size(pieces) - 1), lambda i: (i > 0) & _time(F.get(pieces, i)).isNotNull())
    last = F.slice(F.filter(F.transform(places, lambda i: _reading(pieces, i)), _fits), -1, 1)
    posts = F.transform(
        last,
        lambda r: F.struct(
            clean_text(F.array_join(F.slice(pieces, 1, r["at"]), SEPARATOR)).alias("text"),
            r["event_time"].alias("event_time"),
            r["sentiment"].alias("sentiment"),
            *(r["scores"][c].alias(c) for c in SCORES),
            r["layout"].alias("layout"),
        ),
    )
    split = lines.withColumn("_pieces", split_fields(F.coalesce(F.col(value), F.lit(""))))
    return split.withColumn("recovered", F.filter(posts, lambda p: p["text"] != "")).drop("_pieces")


def recovered_posts(lines: DataFrame) -> DataFrame:
    """The posts of all lines that hold one, with the ``layout`` it was written in."""
    return with_recovery(lines).select(F.inline("recovered")).select(*CLEAN_COLUMNS, "layout")


def unrecovered_lines(lines: DataFrame) -> DataFrame:
    """The lines that hold no post, unchanged."""
    return with_recovery(lines).where(F.size("recovered") == 0).select(*lines.columns)
