"""The live sentiment flow and its model, run over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinion_pulse.config import SENTIMENT_CLASSES
from opinion_pulse.functions.sentiment import score_sentiment
from opinion_pulse.operators.sentiment_model import Scorer, confusion, labelled_posts, load_scorer, train_model
from opinion_pulse.plans.feed import KEEP_ORIGINAL_POSTS_SQL, RULE_HITS_SQL
from opinion_pulse.session import new_work_dir, prepare
from opinion_pulse.sources import read_table, stream_table, table_path
from opinion_pulse.sources.files import exists
from opinion_pulse.streaming.live import read_scored_posts, start_live_archive, start_live_windows, topic_posts

#: Stored posts before this time train the model, later ones test it.
TEST_FROM = "2022-12-14 00:00:00"


def trained_scorer(spark: SparkSession, tables_dir: str, path: str | None = None) -> Scorer:
    """The model saved at ``path``; if there is none, one is learned from all stored posts and saved there.

    Without labelled posts to learn from, posts are scored by the word list.
    """
    if path is None or not exists(spark, path):
        posts = labelled_posts(read_table(spark, tables_dir, "stored_posts")) if exists(spark, table_path(tables_dir, "stored_posts")) else None
        if posts is None or posts.isEmpty():
            return score_sentiment
        path = path or new_work_dir(spark, "sentiment_model")
        train_model(posts).save(path)
    return load_scorer(path)


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn sentiment from earlier stored posts, save the model, and count what it makes of the later ones."""
    prepare(spark)
    posts = labelled_posts(read_table(spark, tables_dir, "stored_posts"))
    split = F.lit(TEST_FROM).cast("timestamp")
    earlier, later = posts.where(F.col("event_time") < split), posts.where(F.col("event_time") >= split)
    if earlier.isEmpty():
        return confusion(later, score_sentiment)
    path = new_work_dir(spark, "sentiment_model")
    train_model(earlier).save(path)
    return confusion(later, load_scorer(path))


def run_live_sentiment(spark: SparkSession, tables_dir: str, score: Scorer | None = None) -> DataFrame:
    """Scored topic posts as the live flow archives them; it also appends the closed windows of what it archived.

    ``score`` adds a label and three probabilities to posts; by default a model learned from the stored posts.
    """
    prepare(spark)
    work = new_work_dir(spark, "live_sentiment")
    feed, rules = stream_table(spark, tables_dir, "post_feed"), read_table(spark, tables_dir, "feed_rules")
    archive = f"{work}/posts"
    score = score or trained_scorer(spark, tables_dir)
    start_live_archive(feed, rules, archive, f"{work}/posts_checkpoint", None, score).awaitTermination()
    start_live_windows(spark, archive, f"{work}/windows", f"{work}/windows_checkpoint", None).awaitTermination()
    return read_scored_posts(spark, archive)


def account_balanced_sentiment(spark: SparkSession, tables_dir: str, score: Scorer | None = None) -> DataFrame:
    """Per day the mean scores of topic posts with every account weighing the same, beside the plain means."""
    scored = run_live_sentiment(spark, tables_dir, score)
    deliveries = topic_posts(read_table(spark, tables_dir, "post_feed"), read_table(spark, tables_dir, "feed_rules"))
    authors = deliveries.groupBy("post_id").agg(F.min_by("author_id", "received_at").alias("author_id"))
    names = [f"p_{c}" for c in SENTIMENT_CLASSES]
    accounts = scored.join(authors, "post_id").groupBy("day", "author_id").agg(
        F.count("*").alias("posts"), *(F.avg(c).alias(f"avg_{c}") for c in names), *(F.sum(c).alias(f"sum_{c}") for c in names)
    )
    return accounts.groupBy("day").agg(
        F.sum("posts").alias("posts"),
        F.count("*").alias("accounts"),
        *(F.avg(f"avg_p_{c}").alias(f"avg_{c}") for c in SENTIMENT_CLASSES),
        *((F.sum(f"sum_p_{c}") / F.sum("posts")).alias(f"post_{c}") for c in SENTIMENT_CLASSES),
    )


# What the live flow archives, whatever the model says about it.
ARCHIVED_TOPIC_POSTS_SQL = r"""
WITH hits AS (
  SELECT DISTINCT post_id, created_at, received_at,
         replace(regexp_replace(regexp_replace(text, 'http[^ \t\n\x0B\f\r]+', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), 'RT:', '') AS text
  FROM (""" + RULE_HITS_SQL + r""")
  WHERE (post_id, received_at) IN (SELECT (post_id, received_at) FROM (""" + KEEP_ORIGINAL_POSTS_SQL + r"""))
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS n FROM hits WHERE text <> ''
)
SELECT post_id, date_trunc('second', coalesce(created_at, received_at)) AS event_time, text,
       CAST(coalesce(created_at, received_at) AS DATE) AS day
FROM firsts WHERE n = 1
"""
