"""Text quality from a sparse ensemble of rules over simple statistics.

A forest of shallow trees proposes rules: every path from a root is a
conjunction of thresholds on statistics of the text. A logistic model with a
lasso penalty keeps the few rules that matter. What is left is a sum of
weighted conditions, which compiles to one Spark column expression, so scoring
a corpus runs no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinion_pulse.llm.samples import labelled
from opinion_pulse.session import cut_lineage

TRAINING_DOCUMENTS = 20_000


@dataclass(frozen=True)
class Rule:
    """A weight for the texts that meet all conditions: (statistic, whether at most, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, statistics: Column) -> Column:
        met = F.lit(True)
        for name, at_most, threshold in self.conditions:
            value = statistics[name]
            met = met & ((value <= threshold) if at_most else (value > threshold))
        return met


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of good quality, from a struct of ``text_statistics``."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(statistics), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def text_parts(text: Column) -> Column:
    """A struct of what several statistics are taken from; an empty or null text counts as one space.

    ``marks`` is the text without white space and letters other than capitals,
    which no share counts. It is short, so looking it through again costs little.
    """
    text = F.concat(F.coalesce(text, F.lit("")), F.lit(" "))
    return F.struct(
        F.char_length(text).alias("size"),
        F.split(text, r"\s+").alias("words"),
        F.split(text, "\n").alias("lines"),
        F.regexp_replace(text, r"[\p{Ll}\s\p{Lt}\p{Lm}\p{Lo}]+", "").alias("marks"),
    )


def text_statistics(parts: Column) -> Column:
    """A struct of statistics of the whole text, from a struct of its ``text_parts``.

    Shares are of characters, but for ``new_words`` and ``repeats``, which are of
    words, and ``new_lines``, which is of lines.
    """
    size, words, lines, marks = (parts[c] for c in ("size", "words", "lines", "marks"))
    n_words = F.size(words)

    def share(pattern: str) -> Column:
        found = F.char_length(marks) - F.char_length(F.regexp_replace(marks, f"{pattern}+", ""))
        return 1 - (size - found) / size

    return F.struct(
        F.log1p(size).alias("length"),
        share(r"\p{Lu}").alias("capitals"),
        share(r"[\p{N}]").alias("digits"),
        share(r"[!?]").alias("calls"),
        share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]").alias("symbols"),
        share(r"[.,;:]").alias("stops"),
        (size / n_words).alias("word_length"),
        (F.size(F.array_distinct(words)) / n_words).alias("new_words"),
        (F.size(F.filter(words, lambda word, i: word == F.get(words, i + 1))) / n_words).alias("repeats"),
        (F.size(F.array_distinct(lines)) / F.size(lines)).alias("new_lines"),
    )


STATISTICS = ("length", "capitals", "digits", "calls", "symbols", "stops", "word_length", "new_words", "repeats", "new_lines")


def with_statistics(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` with the struct in column ``name``.

    Generators make it and the parts it is taken from, which keeps the optimizer
    from splitting the text again for every statistic that reads its words, and
    from computing a statistic again for every rule that reads it.
    """
    parts = documents.select("*", F.explode(F.array(text_parts(F.col("text")))).alias(name))
    return parts.withColumn(name, F.explode(F.array(text_statistics(F.col(name)))))


def tree_paths(description: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """The conditions on the way to every node of the trees that Spark describes in words."""
    paths, above = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            above = [x for x in above if x[0] < depth] + [(depth, (STATISTICS[int(m[3])], m[4] == "<=", float(m[5])))]
            tightest = {(name, at_most): (name, at_most, value) for _, (name, at_most, value) in above}
            paths.add(tuple(sorted(tightest.values())))
    return paths


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS, trees: int = 20, depth: int = 3, lasso: float = 1e-3) -> RuleEnsemble:
    """Learn ``labels.quality`` from about ``limit`` labelled documents.

    With labels of one kind only, or none, there are no rules and every text
    scores the share of good labels, or 0.5 without labels.
    """
    rows = with_statistics(labelled(documents, labels, "quality", limit), "found").select("label", "found.*")
    rows = cut_lineage(rows.repartition(8))
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleEnsemble((), 0.0 if not n else 5.0 if good else -5.0)
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird").fit(rows)
    rules = [Rule(path) for path in sorted(tree_paths(forest.toDebugString))]
    read = F.struct(*STATISTICS)
    met = rows.select("label", F.array(*(rule.holds(read).cast("double") for rule in rules)).alias("met"))
    met = met.select("label", array_to_vector("met").alias("features")).cache()
    model = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=lasso, maxIter=60, standardization=False).fit(met)
    met.unpersist()
    kept = tuple(Rule(rule.conditions, float(w)) for rule, w in zip(rules, model.coefficients.toArray(), strict=True) if w)
    return RuleEnsemble(kept, float(model.intercept))


def score_quality(documents: DataFrame, model: RuleEnsemble, name: str = "quality_score") -> DataFrame:
    """``documents`` with the probability of good quality in column ``name``.

    Every row is kept, repeated ones too. Null texts score as empty ones.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns if c != name]
    return with_statistics(documents, "_statistics").select(*columns, model.score(F.col("_statistics")).alias(name))
