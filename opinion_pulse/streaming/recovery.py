"""Recover posts from the quarantine, each line once.

The job follows the quarantine as a stream, so its checkpoint knows the lines it has
seen. Each run adds the posts it finds to the recovered part of the post archive, and
all other lines to what stays in quarantine. A run that was cut off writes its own
folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from opinion_pulse.operators.recovery import recovered_posts, unrecovered_lines
from opinion_pulse.schemas import FEED_LINES, SCORED_POSTS

RECOVERED_POSTS = T.StructType([*SCORED_POSTS.fields, T.StructField("layout", T.StringType())])


def recover_batch(lines: DataFrame, run: int, recovered: str, left: str) -> None:
    posts = recovered_posts(lines).withColumn("day", F.to_date("event_time"))
    posts.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{recovered}/run={run}")
    unrecovered_lines(lines).write.mode("overwrite").parquet(f"{left}/run={run}")


def start_recovery(spark: SparkSession, quarantine: str, recovered: str, left: str, checkpoint: str) -> StreamingQuery:
    """Go through the lines quarantined since the last run, and stop."""
    lines = spark.readStream.schema(FEED_LINES).parquet(quarantine)
    writer = lines.writeStream.foreachBatch(lambda batch, run: recover_batch(batch, run, recovered, left))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_recovered(spark: SparkSession, recovered: str) -> DataFrame:
    """The recovered posts, with the columns of the post archive and their ``layout``."""
    return spark.read.schema(RECOVERED_POSTS).parquet(recovered).select(*RECOVERED_POSTS.names)
