"""The jobs of this package on landed tables, each taking the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.llm.decontamination import find_passages, hit_words
from opinion_pulse.llm.neighbours import nearest
from opinion_pulse.llm.ngram_join import near_copies
from opinion_pulse.llm.packing import pack
from opinion_pulse.llm.page_text import fit_page_reader, main_text
from opinion_pulse.llm.pieces import decode_pieces, encode_pieces, read_model
from opinion_pulse.llm.quality import fit_quality, score_quality
from opinion_pulse.llm.samples import fold
from opinion_pulse.llm.token_files import read_tokenizer, token_index, write_token_files
from opinion_pulse.llm.toxicity import fit_toxicity, toxicity
from opinion_pulse.session import new_work_dir, prepare


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of good quality; a third of the labels is held out to test it."""
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    scored = score_quality(documents.select("doc_id", "text"), fit_quality(documents, labels), "score")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and toxic spans; a fifth of the labels is held out to test it."""
    documents = table(spark, tables_dir, "documents")
    model = fit_toxicity(documents, table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0))
    scored = documents.select("doc_id", toxicity("text", model).alias("of")).select("doc_id", "of.*")
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: 85 % of their runs of four words in common, directly or over others."""
    return near_copies(table(spark, tables_dir, "documents"), words=4, percent=85)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words belong to passages of benchmark items, and of which items."""
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, their number, and whether decoding them gives its text again."""
    model = read_model()
    encoded = table(spark, tables_dir, "documents").select("doc_id", F.col("text"), encode_pieces("text", model).alias("ids"))
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (decode_pieces("ids", model) == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and read back where each stands, its length and its checksum."""
    documents = table(spark, tables_dir, "documents")
    path = new_work_dir(spark, "token_files")
    write_token_files(documents, path, read_tokenizer())
    return token_index(spark, path)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 1,024 tokens."""
    return pack(table(spark, tables_dir, "documents"), read_tokenizer()).drop("ids")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html", fit_page_reader(pages)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, searched among all."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
