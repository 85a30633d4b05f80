"""Scored text lines: split, parse both layouts, clean, quarantine and encode.

The current layout has six ';'-separated fields,
``text;epoch;label;positive;negative;neutral``; the older one has four,
``text;epoch;['label'];[[['positive', p], ['negative', n], ['neutral', u]]]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinion_pulse.functions.epochs import epoch_with_micros, wire_epoch_to_timestamp
from opinion_pulse.functions.text import clean_text, escape_separators

SEPARATOR = ";"
SIX_FIELDS = ("text", "epoch", "label", "positive", "negative", "neutral")
FOUR_FIELDS = ("text", "timestamp", "sentiment", "sentiment_probabilities")
SCORE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
CLEAN_COLUMNS = ("text", "event_time", "sentiment", "p_positive", "p_negative", "p_neutral")


def split_fields(value: Column) -> Column:
    """Every piece of the line, trailing empty pieces kept."""
    return F.split(value, SEPARATOR, -1)


def parse_six_field_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The six positional fields as strings; missing ones NULL, extra ones ignored."""
    parts = split_fields(F.col(value))
    return lines.select(*[F.get(parts, i).alias(name) for i, name in enumerate(SIX_FIELDS)])


def parse_four_field_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines of exactly four pieces as stored-post records, unchanged, with ``arrived_at``."""
    parts = split_fields(F.col(value))
    return lines.where(F.size(parts) == 4).select(
        *[F.get(parts, i).alias(name) for i, name in enumerate(FOUR_FIELDS)], "arrived_at"
    )


def read_score(c: Column) -> Column:
    """A decimal number, with an exponent or not, as a double; NULL when malformed.

    A cast alone would also read ``0.5d``, ``0.5f`` and ``0x1p3``.
    """
    return F.when(c.rlike(SCORE), c.try_cast("double"))


def _cleaned(value: Column) -> Column:
    """Struct of the cleaned, typed fields of one line (empty strings already NULL)."""
    parts = split_fields(value)
    text = clean_text(F.get(parts, 0))
    label = F.get(parts, 2)
    return F.struct(
        F.when(text != "", text).alias("text"),
        wire_epoch_to_timestamp(F.get(parts, 1)).alias("event_time"),
        F.when(label != "", label).alias("sentiment"),
        read_score(F.get(parts, 3)).alias("p_positive"),
        read_score(F.get(parts, 4)).alias("p_negative"),
        read_score(F.get(parts, 5)).alias("p_neutral"),
    )


def _complete(row: Column) -> Column:
    """No cleaned field is missing, and no score is NaN."""
    ok = F.lit(True)
    for c in CLEAN_COLUMNS:
        ok = ok & row[c].isNotNull()
    for c in ("p_positive", "p_negative", "p_neutral"):
        ok = ok & ~F.isnan(row[c])
    return ok


def with_cleaning(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the cleaned, typed fields of each line and a ``kept`` flag.

    Text loses URLs, mentions and the repost marker; the epoch becomes a
    whole-second timestamp; scores become doubles. Empty strings count as
    missing, and a line is kept only when no cleaned field is missing or NaN.
    Labels and score ranges are not checked.
    """
    if "text" in lines.columns:
        raise ValueError("line input must not already have a 'text' column")
    return (
        lines.withColumn("_clean", _cleaned(F.col(value)))
        .select("*", "_clean.*")
        .withColumn("kept", _complete(F.col("_clean")))
        .drop("_clean")
    )


def clean_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept lines as ``text, event_time, sentiment, p_positive, p_negative, p_neutral``.

    The test runs inside a generator over the cleaned row, so each line is
    cleaned once; a plain filter would be rewritten by the optimizer to clean
    every line twice, once for the test and once for the output.
    """
    kept = F.filter(F.array(_cleaned(F.col(value))), _complete)
    return lines.select(*keep, F.inline(kept)).select(*CLEAN_COLUMNS, *keep)


def quarantine_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines the cleaning drops, unchanged."""
    return with_cleaning(lines, value).where(~F.col("kept")).select(*lines.columns)


def plain_decimal(c: Column, scale: int = 37) -> Column:
    """A double in plain decimal notation that reads back to the same double.

    Values too large for that notation keep Spark's own exact text (which may
    use an exponent), so a field is never lost.
    """
    text = c.cast("string")
    return F.coalesce(text.try_cast(f"decimal(38,{scale})").cast("string"), text)


def encode_lines(
    df: DataFrame,
    score_format: str | None = "%.10f",
    text: str = "text",
    event_time: str = "event_time",
    sentiment: str = "sentiment",
    scores: tuple[str, str, str] = ("p_positive", "p_negative", "p_neutral"),
) -> Column:
    """Six-field line: escaped text, epoch with six decimals, label, three scores.

    ``score_format`` is a printf pattern (default: half-up to ten decimals);
    ``None`` writes each score exactly, in plain notation.
    """
    if score_format is None:
        rendered = [plain_decimal(F.col(s)) for s in scores]
    else:
        rendered = [F.format_string(score_format, F.col(s)) for s in scores]
    fields = [
        F.coalesce(escape_separators(F.col(text)), F.lit("")),
        epoch_with_micros(F.col(event_time)),
        F.col(sentiment),
        *rendered,
    ]
    # concat_ws would skip a NULL field and shift the ones after it.
    return F.concat_ws(SEPARATOR, *[F.coalesce(f, F.lit("")) for f in fields])


def encode_legacy_lines(
    df: DataFrame,
    text: str = "text",
    event_time: str = "event_time",
    sentiment: str = "sentiment",
    scores: tuple[str, str, str] = ("p_positive", "p_negative", "p_neutral"),
) -> Column:
    """Four-field line of the older layout: text, epoch, ``['label']`` and the nested score list."""
    pp, pn, pu = (plain_decimal(F.col(s)) for s in scores)
    score_list = F.concat(
        F.lit("[[['positive', "), pp, F.lit("], ['negative', "), pn, F.lit("], ['neutral', "), pu, F.lit("]]]")
    )
    return F.concat_ws(
        SEPARATOR,
        F.coalesce(escape_separators(F.col(text)), F.lit("")),
        epoch_with_micros(F.col(event_time)),
        F.concat(F.lit("['"), F.col(sentiment), F.lit("']")),
        score_list,
    )


def join_scores(pos: Column, neg: Column, neu: Column) -> Column:
    """``p;n;u;``: the three scores with a trailing separator, the tail of a six-field line."""
    return F.concat(*[F.concat(plain_decimal(c), F.lit(SEPARATOR)) for c in (pos, neg, neu)])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Exactly-empty strings become NULL in every string column; white space stays."""
    return df.select(
        *[
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a floating column, among ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=subset)


def layout_of(value: Column) -> Column:
    """``six_field`` for six or more pieces, ``four_field`` for exactly four, else ``other``."""
    n = F.size(split_fields(value))
    return F.when(n >= 6, "six_field").when(n == 4, "four_field").otherwise("other")
