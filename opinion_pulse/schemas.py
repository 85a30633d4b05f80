"""Declared schemas of the tracker's tables. Readers never infer a schema."""

from __future__ import annotations

from pyspark.sql import types as T

REFERENCE = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("ref_id", T.LongType())]
)

POST_FEED = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("referenced", T.ArrayType(REFERENCE)),
    ]
)

FEED_LINES = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("arrived_at", T.TimestampType())]
)

STORED_POSTS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("sentiment_probabilities", T.StringType()),
    ]
)

ARCHIVE_PAGES = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("outlet", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

STORED_TITLES = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

FEED_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

SAMPLE_CORPUS = T.StructType([T.StructField("content", T.StringType())])

TABLES = {
    "post_feed": POST_FEED,
    "feed_lines": FEED_LINES,
    "stored_posts": STORED_POSTS,
    "archive_pages": ARCHIVE_PAGES,
    "stored_titles": STORED_TITLES,
    "feed_rules": FEED_RULES,
}

# Headlines appended by the ingest jobs.
INGESTED_HEADLINES = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("title", T.StringType()),
        T.StructField("outlet", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)

SENTIMENT_WINDOWS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("sentiment_count", T.LongType()),
        T.StructField("avg_positive", T.DoubleType()),
        T.StructField("avg_negative", T.DoubleType()),
        T.StructField("avg_neutral", T.DoubleType()),
    ]
)

SCORED_POSTS = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("p_positive", T.DoubleType()),
        T.StructField("p_negative", T.DoubleType()),
        T.StructField("p_neutral", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)

# Scored topic posts, one row per post id, partitioned by day.
SCORED_POST_ARCHIVE = T.StructType([T.StructField("post_id", T.LongType()), *SCORED_POSTS.fields])

# The headline store: titles as they were first stored, and those that jobs have added.
HEADLINE_STORE = T.StructType(
    [
        *STORED_TITLES.fields,
        T.StructField("day", T.DateType()),
        T.StructField("outlet", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
        T.StructField("origin", T.StringType()),
    ]
)
