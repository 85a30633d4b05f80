"""Post text cleaning and keyword matching as native Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'http' and the run of non-space characters after it.
URL_PATTERN = r"http\S+"
# '@' and the run of ASCII letters, digits or underscores after it (Java's \w is ASCII).
MENTION_PATTERN = r"@\w+"
# The repost marker, removed wherever it occurs.
REPOST_MARKER = "RT:"


def strip_urls(c: Column) -> Column:
    return F.regexp_replace(c, URL_PATTERN, "")


def strip_mentions(c: Column) -> Column:
    return F.regexp_replace(c, MENTION_PATTERN, "")


def strip_repost_marker(c: Column) -> Column:
    return F.replace(c, F.lit(REPOST_MARKER), F.lit(""))


def clean_text(c: Column) -> Column:
    """URLs, then mentions, then the repost marker are deleted; nothing is trimmed."""
    return strip_repost_marker(strip_mentions(strip_urls(c)))


def escape_separators(c: Column) -> Column:
    """Replace each ';', CR and LF with one space, so text fits in one line field."""
    return F.regexp_replace(c, "[;\r\n]", " ")


def contains_any(c: Column, keywords: Sequence[str]) -> Column:
    """True when ``c`` contains any keyword as a case-sensitive substring."""
    if not keywords:
        return F.lit(False)
    cond = c.contains(keywords[0])
    for k in keywords[1:]:
        cond = cond | c.contains(k)
    return cond


def keyword_hits(c: Column, keywords: Sequence[str]) -> Column:
    """Array of the keywords ``c`` contains, each once, in the given order."""
    return F.array_compact(F.array(*[F.when(c.contains(k), F.lit(k)) for k in keywords]))


# Unicode white space: tab, LF, VT, FF, CR, NEL and the separator categories.
WHITE_SPACE_ONLY = r"^[\t\n\x0B\f\r\x{85}\p{Z}]+$"


def is_blank(c: Column) -> Column:
    """True for a non-empty value made only of white space."""
    return c.rlike(WHITE_SPACE_ONLY)
