"""Groups of near copies: an exact similarity join on word n-grams with adaptive prefixes.

Two texts are linked when the Jaccard similarity of their sets of n-grams
reaches a bound. If all sets list their n-grams in one order, a linked pair
shares at least ``k`` of the first ``n - bound * n + k``. A longer text meets
more others by chance in these prefixes, so ``k`` and the prefix grow with its
expected number of chance hits. The steps are:

1. Texts with equal sets are one item, so copies cost nothing further.
2. N-grams are ordered by a coarse count over the corpus, then by hash, so that
   widely repeated passages come last and hardly reach a prefix.
3. The prefixes are counted exactly. A text that shares fewer than ``k`` of its
   prefix with any other text is done; of the rest, the ``k - 1`` most common
   ones can be left out without losing a link.
4. Candidates share one of the remaining n-grams, and ``k`` of their prefixes;
   then their whole sets are compared. Each text is first compared with two
   others per n-gram, one of them the most central: of many changed copies of
   one text, each is closest to that text. This joins large groups in a few
   comparisons a text.
5. Of the pairs still in different groups, those around one central text are
   found by what each changed in it, the others by their shared n-grams.

Nothing is sampled and no group is cut off, so every link counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinion_pulse.llm.gather import connected_components, stored, sum_arrays
from opinion_pulse.llm.words import blocks, shingle_sets, texts_of

#: Counters for the coarse order; each holds all n-grams of one hash remainder.
COUNTERS = 1 << 18
#: One more shared n-gram is asked for with so many n-grams in the prefix.
CHANCE_HITS = 3


def prefix_size(n: int | np.ndarray | Column, percent: int):
    """N-grams of a set of ``n`` that must hold one of those it shares with any linked set."""
    return n - (percent * n + 99 - (percent * n + 99) % 100) / 100 + 1


def matches_needed(n, percent: int):
    """Shared n-grams asked for in the prefixes of sets of ``n`` or more."""
    p = prefix_size(n, percent)
    return (p - p % CHANCE_HITS) / CHANCE_HITS + 1


def _profile(texts: DataFrame, words: int) -> DataFrame:
    """For each text its set's size and two hashes of the whole set; and from each task the counters."""
    kind = texts.schema["id"].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int64)
        id_type = pa.null()
        for batch in batches:
            n, one, two = [], [], []
            id_type = batch["id"].type
            for found in shingle_sets(texts_of(batch["text"]), words):
                np.add.at(counters, (found & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
                n.append(len(found))
                one.append(int(found.sum(dtype=np.uint64).view(np.int64)) if len(found) else 0)
                two.append(int((found * found ^ (found >> np.uint64(29))).sum(dtype=np.uint64).view(np.int64)) if len(found) else 0)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.nulls(len(n), pa.binary())],
                ["id", "n", "one", "two", "counters"],
            )
        if counters.any():
            empty = [pa.nulls(1, pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([pa.nulls(1, id_type), *empty, pa.array([counters.tobytes()], pa.binary())], ["id", "n", "one", "two", "counters"])

    return texts.mapInArrow(profile, f"id {kind}, n long, one long, two long, counters binary")


def _prefixes(texts: DataFrame, words: int, percent: int, level: np.ndarray) -> DataFrame:
    """For each text its set's size and the first n-grams of the common order."""
    kind = texts.schema["id"].dataType.simpleString()

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, out = [], []
            for found in shingle_sets(texts_of(batch["text"]), words):
                n.append(len(found))
                size = int(prefix_size(len(found), percent) + matches_needed(len(found), percent)) - 1 if len(found) else 0
                levels = level[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]
                out.append((found[np.argsort(levels, kind="stable")[:size]] if levels.any() else found[:size]).view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in out])]).astype(np.int32)
            grams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *out])))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n, pa.int64()), grams], ["id", "n", "grams"])

    return texts.mapInArrow(prefix, f"id {kind}, n long, grams array<long>")


def _whole_sets(texts: DataFrame, words: int) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in blocks(texts_of(batch["text"])):
                found = [x.tobytes() for x in shingle_sets(part, words)]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(found)), pa.array(found, pa.binary())], ["id", "grams"])

    return texts.mapInArrow(whole, f"id {kind}, grams binary")


def _linked(percent: int):
    """Whether two sets, given as the bytes of their sorted hashes, are similar enough."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return linked


def _verified(pairs: DataFrame, suspects: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The linked ones among distinct pairs ``a`` and ``b``.

    First the shared n-grams of the prefixes must be as many as the smaller
    set's prefix asks for; only then are whole sets fetched and compared.
    """
    for side in ("a", "b"):
        pairs = pairs.join(suspects.select(F.col("id").alias(side), F.struct("n", "grams").alias(f"of_{side}")), side)
    needed = matches_needed(F.least("of_a.n", "of_b.n"), percent)
    pairs = stored(pairs.where(F.size(F.array_intersect("of_a.grams", "of_b.grams")) >= needed).select("a", "b"))
    found = pairs
    for side in ("a", "b"):
        found = found.join(sets.select(F.col("id").alias(side), F.col("grams").alias(f"set_{side}")), side)
    return found.where(_linked(percent)("set_a", "set_b")).select("a", "b")


def _fits(one: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    small, large = F.least(one, other), F.greatest(one, other)
    return 100 * small >= percent * large


def _alike_changes(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of one home, but different parts, that may be linked.

    members: ``id``, ``n``, ``home`` (a text that each member was compared with)
    and ``part``. Take each set's difference from the home's set, both ways. Two
    linked sets, of which one is not linked with the home, must share more than
    ``(q * d - r * (n - h)) / 2q`` of the ``d`` differences of either, with set
    sizes ``n`` and ``h`` and bounds ``q = 100 + percent``, ``r = 100 - percent``.
    So they meet in the first of their differences, whatever the order. Those
    that the fewest members of the home share come first: a difference of many
    copies, such as a passage that only the home lacks, then hardly forms pairs.
    """
    kind = members.schema["id"].dataType.simpleString()
    q, r = 100 + percent, 100 - percent

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, early, late, changes = [], [], [], []
            for own, home in zip(batch["own"], batch["center"], strict=True):
                own, home = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(home.as_py(), np.uint64)
                change = np.setxor1d(own, home, True)
                excess = q * len(change) - r * len(own)
                near.append(excess <= r * len(home))
                early.append(len(change) - (excess + r * len(home)) // (2 * q))
                late.append(0 if near[-1] else len(change) - (excess - r * len(home)) // (2 * q))
                changes.append(change.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("id", "n", "home", "part")), pa.array(near, pa.bool_()), pa.array(early, pa.int32()), pa.array(late, pa.int32()), pa.array(changes, pa.list_(pa.int64()))],
                ["id", "n", "home", "part", "near", "early", "late", "changes"],
            )

    members = members.where("id <> home")
    split = members.groupBy("home").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("home")
    pairs = members.join(split, "home").join(sets.select("id", F.col("grams").alias("own")), "id")
    pairs = pairs.join(sets.select(F.col("id").alias("home"), F.col("grams").alias("center")), "home").select("id", "n", "home", "part", "own", "center")
    found = stored(pairs.mapInArrow(differ, f"id {kind}, n long, home {kind}, part {kind}, near boolean, early int, late int, changes array<long>"))

    changes = found.select("home", "id", F.explode("changes").alias("change"))
    met = changes.groupBy("home", "change").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = changes.join(met, ["home", "change"]).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("texts", "change"))).alias("met"))
    # Differences of one member alone come before all others and meet nothing.
    alone = F.size("changes") - F.size("met")
    found = found.join(ordered, "id").select(
        "id", "n", "home", "part", "near", (F.col("early") - alone).alias("early"), (F.col("late") - alone).alias("late"), F.col("met.change").alias("changes")
    )
    found = stored(found.where("early > 0 OR late > 0"))

    def first(rows: DataFrame, size: str, side: str, *more: str) -> DataFrame:
        own = [F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "part")]
        return rows.where(f"{size} > 0").select("home", *own, *more, F.posexplode(F.slice("changes", 1, F.col(size))).alias(f"at_{side}", "change"))

    both = first(found, "early", "a", "near").join(first(found.where("NOT near"), "late", "b", "early"), ["home", "change"])
    both = both.where((F.col("part_a") != F.col("part_b")) & F.expr("near OR at_b < early AND id_a < id_b") & _fits("n_a", "n_b", percent))
    return both.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))


def near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's id, set size ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Two documents are linked when ``100 * shared >= percent * all`` for their
    sets of runs of ``words`` words; words end at white space and A-Z count as
    a-z. A document of fewer words has its whole sequence as its one run. One
    without words, or null, is linked with nothing. Repeated rows stay repeated.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    profile = stored(_profile(texts, words))
    counters = sum_arrays(profile.where("counters IS NOT NULL"), "counters", "int64")
    profile = profile.where("counters IS NULL").drop("counters")
    classes = profile.where("n > 0 AND id IS NOT NULL").groupBy("one", "two").agg(F.min("id").alias("first"))
    classes = stored(classes)
    level = np.zeros(COUNTERS, np.int8)
    if counters is not None:
        usual = counters.mean() + 4 * np.sqrt(counters.mean()) + 4
        level = np.ceil(np.log2(np.maximum(counters / usual, 1))).astype(np.int8)

    firsts = classes.select(F.col("first").alias("id"))
    grams = _prefixes(texts, words, percent, level).join(firsts, "id", "left_semi").select("id", "n", F.explode("grams").alias("gram"))
    grams = stored(grams)
    common = grams.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = grams.join(common, "gram").groupBy("id").agg(F.first("n").alias("n"), F.array_sort(F.collect_set(F.struct("texts", "gram"))).alias("found"))
    # A linked text may be smaller, and so ask for fewer matches.
    smallest = F.ceil(F.col("n") * percent / 100)
    suspects = stored(
        shared.withColumn("needed", matches_needed(smallest, percent).cast("int"))
        .where(F.size("found") >= F.col("needed"))
        .withColumn("central", F.aggregate("found.texts", F.lit(0).cast("long"), lambda total, x: total + x) / F.col("n"))
        .select("id", "n", "central", F.col("found.gram").alias("grams"), F.expr("slice(found.gram, 1, size(found) - needed + 1)").alias("rare"))
    )
    sets = stored(_whole_sets(texts.join(suspects.select("id"), "id", "left_semi"), words))
    keys = suspects.select("id", "n", "central", F.explode("rare").alias("gram"))

    pivots = keys.groupBy("gram").agg(F.min(F.struct("id", "n")).alias("first"), F.max(F.struct("central", "id", "n")).alias("middle"))
    pivots = stored(pivots)
    around = pivots.select("gram", F.explode(F.array_distinct(F.array("first", F.struct("middle.id", "middle.n")))).alias("pivot"))
    stars = keys.join(around, "gram").where((F.col("id") != F.col("pivot.id")) & _fits("n", "pivot.n", percent))
    links = stored(_verified(stars.select(F.col("pivot.id").alias("a"), F.col("id").alias("b")).distinct(), suspects, sets, percent))
    groups = connected_components(links)

    # The most central text that each text meets, as its own pivot or another's.
    homes = keys.join(pivots, "gram").groupBy("id").agg(F.max("middle").alias("home")).select("id", F.col("home.id").alias("home"))
    placed = homes.join(groups, F.col("id") == F.col("node"), "left").select("id", "home", F.coalesce("component", "id").alias("part"))
    keys = keys.select("gram", "id", "n").join(placed, "id")
    open_grams = keys.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("gram")
    keys = stored(keys.join(open_grams, "gram"))

    other_homes = keys.select("gram", F.col("home").alias("other")).distinct()
    left = keys.join(other_homes, "gram").where("home < other").select("gram", "other", *(F.col(c).alias(f"{c}_a") for c in ("id", "n", "part")))
    right = keys.select("gram", F.col("home").alias("other"), *(F.col(c).alias(f"{c}_b") for c in ("id", "n", "part")))
    across = left.join(right, ["gram", "other"]).where((F.col("part_a") != F.col("part_b")) & _fits("n_a", "n_b", percent))
    across = across.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
    within = _alike_changes(keys.select("id", "n", "home", "part").distinct(), sets, percent)
    more = stored(_verified(across.unionByName(within).distinct(), suspects, sets, percent))
    groups = connected_components(links.unionByName(more)) if not more.isEmpty() else groups

    classes = classes.join(groups, F.col("first") == F.col("node"), "left").select("one", "two", F.coalesce("component", "first").alias("component"))
    return profile.join(classes, ["one", "two"], "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )
