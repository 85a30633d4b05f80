"""The steps of preparing a corpus, each from documents to the documents that it keeps.

A step takes the session, the documents and the folder of landed tables, where
it finds the labels and benchmark items that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.llm.decontamination import remove_passages
from opinion_pulse.llm.ngram_join import near_copies
from opinion_pulse.llm.pieces import encode_pieces, read_model
from opinion_pulse.llm.quality import fit_quality, score_quality
from opinion_pulse.llm.samples import apart_from_own_names, fold
from opinion_pulse.llm.toxicity import fit_toxicity, toxicity
from opinion_pulse.session import prepare, with_row_keys


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely of good quality than not; learned from two thirds of the labels."""
    labels = _table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    model = fit_quality(_table(spark, tables_dir, "documents"), labels)
    return apart_from_own_names(docs, lambda rows: score_quality(rows, model, "_score").where("_score >= 0.5").drop("_score"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic; learned from four fifths of the labels."""
    labels = _table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    model = fit_toxicity(_table(spark, tables_dir, "documents"), labels)
    return apart_from_own_names(docs, lambda rows: rows.withColumn("_toxicity", toxicity("text", model)).where("_toxicity.score < 0.5").drop("_toxicity"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies one row, that with the smallest id; documents without words all stay.

    Near copies have 80 % of their runs of five words in common, directly or
    over others. Ids may be repeated or null: rows are told apart by a key of
    their own, and a row without an id is kept only if its whole group has none.
    """
    prepare(spark)

    def keep(docs: DataFrame) -> DataFrame:
        rows = with_row_keys(docs)
        groups = near_copies(rows, id_column="_row").join(rows.select("_row", "doc_id"), "_row")
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
        kept = groups.groupBy("component_id").agg(first).select("first._row")
        return rows.join(kept, "_row", "left_semi").drop("_row")

    return apart_from_own_names(docs, keep)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    benchmark = _table(spark, tables_dir, "benchmark")
    return apart_from_own_names(docs, lambda rows: remove_passages(rows, benchmark))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's id, source, language, piece ids and their number."""
    prepare(spark)
    encoded = docs.select("doc_id", "source", "lang", encode_pieces("text", read_model()).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))
