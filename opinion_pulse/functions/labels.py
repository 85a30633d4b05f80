"""Stored sentiment labels and score lists, validated and typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored label is one of these three wrapped forms, exactly.
WRAPPED_LABELS = {"['positive']": "positive", "['negative']": "negative", "['neutral']": "neutral"}

# Number and name literals of a stored score list.
_NUM = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
_NAME = r"'[^'\\]*'"
_S = r"\s*"
_PAIR = rf"\[{_S}{_NAME}{_S},{_S}{_NUM}{_S},?{_S}\]"
# One list holding three [name, number] pairs, the first named 'positive':
# [[['positive', p], ['negative', n], ['neutral', u]]]
SCORE_LIST = (
    rf"^\[\[\['positive',{_S}{_NUM}{_S},?{_S}\]{_S},{_S}{_PAIR}{_S},{_S}{_PAIR}{_S},?{_S}\]{_S},?{_S}\]{_S}$"
)


def unwrap_label(c: Column) -> Column:
    """``['neutral']`` to ``neutral``; any other form is NULL."""
    expr = F.lit(None).cast("string")
    for wrapped, label in WRAPPED_LABELS.items():
        expr = F.when(c == wrapped, F.lit(label)).otherwise(expr)
    return expr


def parse_scores(c: Column) -> Column:
    """Struct ``(p_positive, p_negative, p_neutral)`` read by position from a score list.

    All three are NULL unless the whole string is one list of three pairs that
    starts with the 'positive' pair. Numbers keep full double precision.
    """
    ok = c.rlike(SCORE_LIST)
    fields = []
    for i, name in enumerate(("p_positive", "p_negative", "p_neutral"), start=1):
        value = F.regexp_extract(c, SCORE_LIST, i).try_cast("double")
        fields.append(F.when(ok, value).alias(name))
    return F.struct(*fields)
