"""Epoch strings to timestamps, and timestamps back to epoch strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java, "$" also matches before a final line break; only "\z" is the very end.
# A plain decimal number of seconds: optional minus, digits, optional fraction, no exponent.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Stored epochs: ten digits, optionally '.' and one to six digits.
LENIENT_EPOCH = r"^[0-9]{10}(\.[0-9]{1,6})?\z"
# The old strict test: ten digits, '.', six digits.
STRICT_EPOCH = r"^[0-9]{10}\.[0-9]{6}\z"

# The seconds that a timestamp of whole microseconds can hold.
_MOST_SECONDS = 9_223_372_036_854


def wire_epoch_to_timestamp(c: Column) -> Column:
    """Plain decimal epoch seconds, rounded down to the second; NULL for anything else.

    The digits before the point are read on their own, so no fraction, however
    long, rounds up. Numbers beyond what a timestamp can hold are NULL.
    """
    whole = F.regexp_extract(c, r"^-?[0-9]+", 0).try_cast("bigint")
    below = c.rlike(r"^-[0-9]+\.[0-9]*[1-9]")
    seconds = F.when(below, whole - 1).otherwise(whole)
    return F.when(
        c.rlike(PLAIN_DECIMAL) & whole.between(1 - _MOST_SECONDS, _MOST_SECONDS),
        F.timestamp_seconds(seconds),
    )


def _epoch_micros(c: Column) -> Column:
    return F.timestamp_micros((c.try_cast("decimal(16,6)") * F.lit(1000000)).cast("bigint"))


def lenient_epoch_to_timestamp(c: Column) -> Column:
    """Ten digits with up to six decimals, to the microsecond; NULL otherwise (no trimming)."""
    return F.when(c.rlike(LENIENT_EPOCH), _epoch_micros(c))


def raw_epoch_between(c: Column, start: int, end: int) -> Column:
    """Whether a stored epoch string can lie in ``[start, end)``; true for all that do.

    Valid strings have ten digits before the point, so they sort like their
    numbers. Compared as they are stored, they let a scan skip what is outside.
    """
    inside = F.lit(True)
    if 10**9 <= start < 10**10:
        inside = inside & (c >= str(start))
    if 10**9 <= end < 10**10:
        inside = inside & (c < str(end))
    return inside


def strict_epoch_to_timestamp(c: Column) -> Column:
    """Only ten digits, '.', six digits, to the microsecond; NULL otherwise."""
    return F.when(c.rlike(STRICT_EPOCH), _epoch_micros(c))


def epoch_with_micros(ts: Column) -> Column:
    """Epoch seconds with exactly six decimals, e.g. ``1704067260.654321``."""
    us = F.unix_micros(ts)
    mag = F.abs(us)
    frac = F.pmod(mag, F.lit(1000000))
    secs = ((mag - frac) / F.lit(1000000)).cast("bigint")
    body = F.format_string("%d.%06d", secs, frac)
    return F.when(us < 0, F.concat(F.lit("-"), body)).when(us.isNotNull(), body)


def epoch_seconds_fraction(ts: Column) -> Column:
    """Timestamp as epoch seconds with fraction (double)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
