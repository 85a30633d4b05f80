"""Stored posts and stored headlines, validated and typed into one schema each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinion_pulse.functions.days import date_from_label
from opinion_pulse.functions.epochs import lenient_epoch_to_timestamp, strict_epoch_to_timestamp
from opinion_pulse.functions.labels import parse_scores, unwrap_label


def normalize_posts(stored: DataFrame, keep: tuple[str, ...] = ("doc_id",), strict: bool = False) -> DataFrame:
    """Type every stored post; a bad field becomes NULL and the row is kept.

    ``event_time`` from a ten-digit epoch with up to six decimals, ``sentiment``
    from the three wrapped label forms, and the three scores by position from
    the nested score list. Nothing is trimmed. ``strict`` accepts only
    epochs with exactly six decimals, as an older validation did.
    """
    to_time = strict_epoch_to_timestamp if strict else lenient_epoch_to_timestamp
    scores = parse_scores(F.col("sentiment_probabilities")).alias("s")
    return stored.select(
        *keep,
        to_time(F.col("timestamp")).alias("event_time"),
        unwrap_label(F.col("sentiment")).alias("sentiment"),
        scores,
    ).select(*keep, "event_time", "sentiment", "s.p_positive", "s.p_negative", "s.p_neutral")


def validate_epochs(stored: DataFrame) -> DataFrame:
    """Each stored timestamp under the lenient and the old strict format."""
    ts = F.col("timestamp")
    return stored.select(
        "doc_id",
        lenient_epoch_to_timestamp(ts).alias("lenient"),
        strict_epoch_to_timestamp(ts).alias("strict"),
    )


def normalize_titles(stored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Title with a UTC day and, where known, a sighting time; no row is dropped.

    The day comes from ``epoch_s`` when set, else from ``date`` read strictly
    as dd.MM.yyyy; ``yyyy-mm-dd`` and other forms give NULL.
    """
    seen_at = F.timestamp_seconds(F.col("epoch_s"))
    return stored.select(
        "doc_id",
        "title",
        F.when(F.col("epoch_s").isNotNull(), F.to_date(seen_at))
        .otherwise(date_from_label(F.col("date")))
        .alias("day"),
        seen_at.alias("seen_at"),
        *keep,
    )
