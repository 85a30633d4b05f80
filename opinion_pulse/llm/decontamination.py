"""Find and remove passages of benchmark items in training documents.

An item's windows are its runs of ten words; a document word inside any
occurrence of one is hit. A window of ten words always holds a whole group of
five that starts at a multiple of five, wherever it stands in the document. So
only every fifth group of a document is hashed and looked up among all groups of
the items; the windows around a hit are then compared word by word.

All of it is Spark's own functions. The hashes of the items go to every task as
long as there are at most ``BROADCAST_GROUPS``; more are joined by a shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinion_pulse.session import with_row_keys

#: What stands between words, once A-Z are a-z.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: The places before a word, in text with capitals.
BEFORE_WORD = r"(?<=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"
BROADCAST_GROUPS = 1_000_000


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, other letters untouched; a text of ASCII alone takes the faster function."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), f"{BETWEEN}+"), "")


def _groups(words: Column, size: int, step: int) -> Column:
    """Hashes of the runs of ``size`` words that start at every ``step``-th word, with their starts."""
    last = F.size(words) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, F.lit(size))).alias("hash")))


def find_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", window: int = 10) -> DataFrame:
    """For each document id: ``n_words``, ``spans`` of hit words and the ``items`` they come from.

    benchmark: ``item_id`` and ``text``. An item of fewer words than a window,
    but not none, is one window. Spans are word positions from 0, the end
    exclusive, sorted; they may overlap. Documents without words have no spans.
    Items without an id count for the spans, but are not among the ``items``.
    Rows of one id count as one document, with the words of the longest.
    """
    items = benchmark.select("item_id", F.explode(F.array(words_of(F.col("text")))).alias("item_words")).where(F.size("item_words") > 0)
    words = documents.select(F.col(id_column).alias("id"), F.explode(F.array(words_of(F.col("text")))).alias("words"))
    hits = _hits(words, items.where(F.size("item_words") >= window), (window + 1) // 2, window, True)
    # Short items need shorter groups. They are looked up on their own, so that long ones do not meet at single words.
    short = items.where(F.size("item_words") < window)
    shortest = short.agg(F.min(F.size("item_words"))).first()[0]
    if shortest:
        hits = hits.unionByName(_hits(words, short, (shortest + 1) // 2, window, False))
    return hits.groupBy("id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    ).withColumnRenamed("id", id_column)


def _hits(words: DataFrame, items: DataFrame, size: int, window: int, keep_all: bool) -> DataFrame:
    """Passages that documents share with items, found by groups of ``size`` words; with ``keep_all`` a row for every document too."""
    groups = items.select("item_id", "item_words", F.explode(_groups(F.col("item_words"), size, 1)).alias("g"))
    # Words around the group are all that a window holding it can reach.
    context = F.greatest(F.col("g.at") - window + size, F.lit(0))
    groups = groups.select(
        "item_id",
        F.col("g.hash").alias("hash"),
        (F.col("g.at") - context).alias("item_at"),
        F.least(F.size("item_words"), F.lit(window)).alias("length"),
        F.slice("item_words", context + 1, F.lit(2 * window - size)).alias("near"),
    )
    few = groups.count() <= BROADCAST_GROUPS

    found_at = _groups(F.col("words"), size, size)
    if keep_all:
        found_at = F.concat(F.array(F.struct(F.lit(-1).alias("at"), F.lit(None).cast("long").alias("hash"))), found_at)
    rows = words.select("id", "words", F.explode(found_at).alias("g"))
    rows = rows.select("id", "words", F.col("g.at").alias("at"), F.col("g.hash").alias("hash"))
    hits = rows.join(F.broadcast(groups) if few else groups, "hash", "left" if keep_all else "inner").where("at = -1 OR near IS NOT NULL")
    shift = F.col("at") - F.col("item_at")
    first = F.greatest(F.col("item_at") + size - F.col("length"), -shift, F.lit(0))
    last = F.least(F.col("item_at"), F.size("near") - F.col("length"), F.size("words") - F.col("length") - shift)
    starts = F.when((F.col("at") >= 0) & (last >= first), F.sequence(first, F.greatest(first, last)))
    same = F.filter(
        starts, lambda s: F.slice("near", s + 1, F.col("length")) == F.slice("words", s + shift + 1, F.col("length"))
    )
    found = F.transform(same, lambda s: F.struct((s + shift).alias("start"), (s + shift + F.col("length")).alias("end")))
    # A generator, so that words are compared after the join's own filter and not for every group.
    hits = hits.select("id", F.size("words").alias("n_words"), "at", "item_id", F.explode(F.array(found)).alias("found"))
    return hits.where("at = -1 OR size(found) > 0").drop("at")


def merged(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap made one."""
    kind = "array<struct<start:int,end:int>>"

    def add(done: Column, x: Column) -> Column:
        before = F.element_at(done, -1)
        grown = F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1),
            F.array(F.struct(before["start"].alias("start"), F.greatest(before["end"], x["end"]).alias("end"))),
        )
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"]), grown).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(spans, F.array().cast(kind), add)


def hit_words(spans: Column) -> Column:
    """How many words sorted spans cover."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(done: Column, x: Column) -> Column:
        more = F.greatest(x["end"] - F.greatest(x["start"], done["reach"]), F.lit(0))
        return F.struct((done["n"] + more).alias("n"), F.greatest(done["reach"], x["end"]).alias("reach"))

    return F.aggregate(spans, start, add, lambda done: done["n"]).cast("long")


def remove_passages(documents: DataFrame, benchmark: DataFrame, whole_documents: bool = False, window: int = 10) -> DataFrame:
    """``documents`` without the words that benchmark items share with them, or without the documents that hold any.

    A removed word takes what follows it up to the next word along. A document
    with nothing but such words is dropped; all others stay, with ``text`` and,
    where there is one, ``n_chars`` brought up to date. Each row is treated by
    its own text, also where ids are repeated or null.
    """
    keyed = with_row_keys(documents)
    found = find_passages(keyed, benchmark, id_column="_row", window=window).where(F.size("spans") > 0)
    if whole_documents:
        return keyed.join(found.select("_row"), "_row", "left_anti").select(documents.columns)
    spans = found.select(F.col("_row").alias("_hit_id"), merged(F.col("spans")).alias("_spans"))
    rows = keyed.join(spans, F.col("_row") == F.col("_hit_id"), "left")
    # Null for the many documents without hits, so that nothing is cut up for them.
    pieces = F.split(F.when(F.col("_hit_id").isNotNull(), F.col("text")), BEFORE_WORD)
    # What stands before the first word is a piece of its own.
    head = F.when(F.substring("text", 1, 1).rlike(r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), 1).otherwise(0)
    kept = F.filter(pieces, lambda _, i: ~F.exists("_spans", lambda s: (i - head >= s["start"]) & (i - head < s["end"])))
    text = F.when(F.col("_hit_id").isNull(), F.col("text")).when(F.size(kept) > head, F.array_join(kept, ""))
    rows = rows.withColumn("_text", F.explode(F.array(text))).where("_hit_id IS NULL OR _text IS NOT NULL")
    new = {"text": F.col("_text")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(F.col("_hit_id").isNull(), F.col("n_chars")).otherwise(F.char_length("_text")).cast(documents.schema["n_chars"].dataType)
    return rows.select(*(new.get(c, F.col(f"`{c}`")).alias(c) for c in documents.columns))
