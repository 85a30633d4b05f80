"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate and encode.

Run it as ``run(spark, tables_dir)``. Every stage reads what the one before it
wrote, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinion_pulse.llm import stages
from opinion_pulse.session import new_work_dir, prepare

STAGES = [
    ("quality classifier", stages.keep_good_quality),
    ("toxicity", stages.drop_toxic),
    ("n-gram Jaccard join", stages.keep_one_of_near_copies),
    ("benchmark decontamination", stages.remove_benchmark_passages),
    ("SentencePiece encoding and decoding", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents that all stages keep."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus_stage_{k + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
