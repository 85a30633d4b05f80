"""One headline store for all jobs: titles stored before, and what ingest and backfill have added.

The store is a Parquet table partitioned by ``origin``. A job that adds headlines
looks the store up as it is at that moment. Two jobs that add the same headline at the
same moment both write it; readers take the earlier sighting, so it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinion_pulse.operators import headlines as H
from opinion_pulse.operators.stored import normalize_titles
from opinion_pulse.schemas import HEADLINE_STORE
from opinion_pulse.sources.files import exists

STORED, INGEST, BACKFILL = "stored", "ingest", "backfill"


def create_store(stored_titles: DataFrame, store: str) -> None:
    """Begin a store with all stored titles, repeats included; one that exists stays as it is."""
    spark = stored_titles.sparkSession
    if exists(spark, f"{store}/origin={STORED}/_SUCCESS"):
        return
    rows = normalize_titles(stored_titles, keep=("date", "epoch_s")).withColumn("outlet", F.lit(None).cast("string"))
    rows.select(*[c for c in HEADLINE_STORE.names if c != "origin"]).write.mode("overwrite").parquet(f"{store}/origin={STORED}")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Every stored title, and each added ``(day, title)`` once."""
    rows = spark.read.schema(HEADLINE_STORE).parquet(store)
    first = F.min_by(F.struct(*[c for c in HEADLINE_STORE.names if c not in ("day", "title")]), F.struct("seen_at", "origin", "outlet"))
    added = rows.where(F.col("origin") != STORED).groupBy("day", "title").agg(first.alias("of")).select("day", "title", "of.*")
    return rows.where(F.col("origin") == STORED).unionByName(added)


def add_headlines(candidates: DataFrame, store: str, origin: str) -> None:
    """Append each distinct ``(day, title)`` among the candidates that the store does not hold; repeating it adds nothing.

    candidates: ``day``, ``title``, ``outlet`` and ``fetched_at``. Titles compare exactly, whichever outlet listed them.
    """
    held = candidates.sparkSession.read.schema(HEADLINE_STORE).parquet(store).select("day", "title")
    first = F.min(F.struct("fetched_at", "outlet")).alias("first")
    new = candidates.groupBy("day", "title").agg(first).join(held, ["day", "title"], "left_anti")
    rows = new.select(
        F.lit(None).cast("string").alias("doc_id"),
        F.date_format("day", "dd.MM.yyyy").alias("date"),
        "title",
        F.lit(None).cast("long").alias("epoch_s"),
        "day",
        "first.outlet",
        F.col("first.fetched_at").alias("seen_at"),
        F.lit(origin).alias("origin"),
    )
    rows.hint("rebalance").write.mode("append").partitionBy("origin").parquet(store)


def start_store_ingest(pages: DataFrame, store: str, checkpoint: str, trigger: str | None = "5 minutes") -> StreamingQuery:
    """Keep adding the keyword headlines of landing snapshots; without a trigger, of those landed so far."""
    writer = H.keyword_candidates(pages).writeStream.foreachBatch(lambda batch, _: add_headlines(batch, store, INGEST))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def backfill_store(pages: DataFrame, store: str) -> None:
    """Add the keyword headlines of each outlet's last good snapshot of each day."""
    add_headlines(H.keyword_candidates(H.latest_good_snapshots(pages)), store, BACKFILL)
