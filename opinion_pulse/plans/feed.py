"""Jobs over the landed feed posts (``post_feed``) and the topic rules (``feed_rules``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opinion_pulse.config import DAY_LABEL_ZONE
from opinion_pulse.functions.days import format_day
from opinion_pulse.functions.rules import rule_ids
from opinion_pulse.functions.sentiment import lexicon_scores
from opinion_pulse.functions.text import clean_text
from opinion_pulse.operators import posts as P
from opinion_pulse.operators.threads import resolve_roots
from opinion_pulse.session import new_work_dir, prepare, spread
from opinion_pulse.sources import read_table, stream_table
from opinion_pulse.streaming.archive import read_post_archive, start_feed_archive


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "post_feed")


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_rules")


def load_post_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed delivery with the id and kind of the first post it refers to."""
    return P.with_reference(_feed(spark, tables_dir)).select(
        *P.FEED_COLUMNS, "referenced_id", "referenced_kind"
    )


def match_feed_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries matching a topic rule (language and whole-token term), with the rule ids."""
    feed = spread(_feed(spark, tables_dir).select("post_id", "lang", "text"))
    return P.match_rules(feed, _rules(spark, tables_dir)).select("post_id", "lang", "text", "rule_ids")


def keep_original_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that have text and do not repost, quote or reply."""
    return P.keep_originals(_feed(spark, tables_dir)).select(*P.FEED_COLUMNS)


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without URLs, mentions and the repost marker, untrimmed."""
    return _feed(spark, tables_dir).select("post_id", clean_text(F.col("text")).alias("clean_text"))


def resolve_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's event time: creation time when sent, else landing time."""
    return _feed(spark, tables_dir).select(
        "post_id", P.event_time().alias("event_time"), F.col("created_at").isNotNull().alias("from_creation")
    )


def local_day_labels(spark: SparkSession, tables_dir: str, zone: str = DAY_LABEL_ZONE) -> DataFrame:
    """Each delivery's calendar day in ``zone`` as dd.MM.yyyy and its two-digit axis label."""
    feed = _feed(spark, tables_dir).select("post_id", P.event_time().alias("event_time"))
    label = format_day(F.col("event_time"), zone)
    return feed.select("post_id", "event_time", label.alias("day_label"), F.substring(label, 1, 2).alias("axis_label"))


def upsert_post_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed feed into a fresh post archive keyed by post id and read it back."""
    prepare(spark)
    work = new_work_dir(spark, "post_archive")
    feed = stream_table(spark, tables_dir, "post_feed")
    start_feed_archive(feed, f"{work}/posts", f"{work}/checkpoint", None).awaitTermination()
    return read_post_archive(spark, f"{work}/posts")


def score_post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment label and class probabilities of each post's raw text, once per post."""
    latest = P.latest_delivery(_feed(spark, tables_dir).select("post_id", "text", "received_at"))
    texts = latest.where(F.col("text").isNotNull() & (F.col("text") != ""))
    return texts.select("post_id", lexicon_scores(F.col("text")).alias("s")).select(
        "post_id", "s.sentiment", "s.p_positive", "s.p_negative", "s.p_neutral"
    )


def rule_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and topic rule: distinct posts matching it."""
    feed = spread(_feed(spark, tables_dir).select("post_id", "lang", "text", "created_at", "received_at"))
    rules = _rules(spark, tables_dir)
    ids = rule_ids(rules, F.col("text"), F.col("lang"))
    hits = feed.select("post_id", P.post_day(feed).alias("day"), F.explode(ids).alias("rule_id"))
    out = hits.groupBy("day", "rule_id").agg(F.count_distinct("post_id").alias("posts"))
    terms = rules.groupBy("rule_id").agg(F.min("term").alias("term"))
    return out.join(terms, "rule_id").select("day", "rule_id", "term", "posts")


def reference_kinds_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: distinct posts that are originals, reposts, quotes or replies."""
    latest = P.latest_delivery(_feed(spark, tables_dir).select("post_id", "created_at", "received_at", "referenced"))
    kind = F.when(P.is_original(), F.lit("original")).otherwise(F.get(F.col("referenced"), 0).getField("kind"))
    return latest.groupBy(P.post_day(latest).alias("day"), kind.alias("kind")).agg(F.count(F.lit(1)).alias("posts"))


def top_posting_accounts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` accounts with most distinct posts and their share of the day.

    The per-account counts are ranked with a row-number limit, which Spark
    splits into a partial top-k before the shuffle, so a day with many
    accounts or one very active account never sends more than ``k`` rows per
    day from a task.
    """
    feed = _feed(spark, tables_dir)
    posts = feed.select(P.post_day(feed).alias("day"), "author_id", "post_id").distinct()
    per_author = posts.groupBy("day", "author_id").agg(F.count(F.lit(1)).alias("posts"))
    per_day = posts.groupBy("day").agg(F.count(F.lit(1)).alias("day_posts"))
    ranked = per_author.withColumn(
        "rank", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("posts"), F.asc("author_id")))
    ).where(F.col("rank") <= k)
    return ranked.join(per_day, "day").select(
        "day", F.col("rank").cast("int"), "author_id", "posts", (F.col("posts") / F.col("day_posts")).alias("share")
    )


def _first_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir).where(F.col("created_at").isNotNull())
    first = feed.groupBy("post_id").agg(
        F.min_by("created_at", "received_at").alias("created_at"), F.min("received_at").alias("received_at")
    )
    delay_us = F.unix_micros("received_at") - F.unix_micros("created_at")
    return first.select(F.to_date("created_at").alias("day"), delay_us.alias("delay_us"))


def feed_lateness_by_day(spark: SparkSession, tables_dir: str, bound_seconds: int = 900) -> DataFrame:
    """Per creation day: posts, those landing over the lateness bound late, the largest delay."""
    first = _first_landing(spark, tables_dir)
    return first.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("delay_us") > bound_seconds * 1_000_000).alias("late_posts"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def feed_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation day: approximate median and 99th percentile of the landing delay."""
    first = _first_landing(spark, tables_dir).withColumn("delay", F.col("delay_us") / F.lit(1_000_000.0))
    q = F.percentile_approx("delay", [0.5, 0.99], 10000)
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")
    )


def daily_distinct_authors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact distinct posts and an approximate distinct author count."""
    feed = _feed(spark, tables_dir)
    feed = feed.select(P.post_day(feed).alias("day"), "post_id", "author_id")
    # Two aggregates: in one, the exact count would carry an author sketch for every post.
    posts = feed.groupBy("day").agg(F.count_distinct("post_id").alias("posts"))
    authors = feed.groupBy("day").agg(F.approx_count_distinct("author_id", 0.01).alias("approx_authors"))
    both = posts.join(authors.withColumnRenamed("day", "author_day"), F.col("day").eqNullSafe(F.col("author_day")))
    return both.select("day", "posts", "approx_authors")


def thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with the root of its reference chain, the chain depth and whether the root landed."""
    latest = P.latest_delivery(P.with_reference(_feed(spark, tables_dir)).select(
        "post_id", "received_at", "referenced_id"
    ))
    return resolve_roots(latest.select("post_id", F.col("referenced_id").alias("parent")))


def selected_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original topic posts, one per post id (its latest delivery)."""
    feed = spread(P.keep_originals(_feed(spark, tables_dir)))
    chosen = P.match_rules(feed, _rules(spark, tables_dir)).drop("rule_ids")
    return P.latest_delivery(chosen)


def relay_scored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score selected posts and land them as six-field lines for the line stream."""
    from opinion_pulse.streaming.relay import land_scored_lines

    lines = land_scored_lines(spark, selected_posts(spark, tables_dir), new_work_dir(spark, "line_landing"))
    return lines.select("post_id", "value")


# Feed queries in DuckDB SQL (RE2 has no look-behind, so token boundaries are
# written as consuming alternatives).
_UTC_FEED = r"""
  SELECT post_id, author_id, lang, text, timezone('UTC', created_at) AS created_at,
         timezone('UTC', received_at) AS received_at, referenced
  FROM post_feed
"""

LOAD_POST_FEED_SQL = r"""
SELECT post_id, author_id, lang, text, created_at, received_at,
       referenced[1].ref_id AS referenced_id, referenced[1].kind AS referenced_kind
FROM (""" + _UTC_FEED + ")"

RULE_HITS_SQL = r"""
  SELECT rn, post_id, lang, text, created_at, received_at, rule_id, term
  FROM (
    SELECT f.rn, f.post_id, f.lang, f.text, f.created_at, f.received_at, r.rule_id, r.term,
           string_split(lower(f.text), lower(r.term)) AS pieces
    FROM (SELECT *, row_number() OVER () AS rn FROM (""" + _UTC_FEED + r""")) f
    JOIN feed_rules r ON f.lang = r.lang AND contains(lower(f.text), lower(r.term))
  )
  -- the term occurs between pieces i and i+1; it is a token when piece i does not
  -- end and piece i+1 does not start with a letter or digit
  WHERE len(list_filter(range(1, len(pieces)), lambda i:
          NOT regexp_matches(pieces[i], '[\p{L}\p{Nd}]$')
          AND NOT regexp_matches(pieces[i + 1], '^[\p{L}\p{Nd}]'))) > 0
"""

MATCH_FEED_RULES_SQL = r"""
SELECT post_id, lang, text, list_sort(list(rule_id)) AS rule_ids
FROM (""" + RULE_HITS_SQL + r""") GROUP BY rn, post_id, lang, text
"""

KEEP_ORIGINAL_POSTS_SQL = r"""
SELECT post_id, author_id, lang, text, created_at, received_at
FROM (""" + _UTC_FEED + r""") WHERE text IS NOT NULL AND (referenced IS NULL OR len(referenced) = 0)
"""

CLEAN_POST_TEXT_SQL = r"""
SELECT post_id, replace(regexp_replace(regexp_replace(text, 'http[^ \t\n\x0B\f\r]+', '', 'g'),
                                       '@[A-Za-z0-9_]+', '', 'g'), 'RT:', '') AS clean_text
FROM post_feed
"""

RESOLVE_EVENT_TIME_SQL = r"""
SELECT post_id, coalesce(created_at, received_at) AS event_time, created_at IS NOT NULL AS from_creation
FROM (""" + _UTC_FEED + ")"

LOCAL_DAY_LABELS_SQL = r"""
SELECT post_id, timezone('UTC', coalesce(created_at, received_at)) AS event_time,
       strftime(timezone('Europe/Berlin', coalesce(created_at, received_at)), '%d.%m.%Y') AS day_label,
       substr(strftime(timezone('Europe/Berlin', coalesce(created_at, received_at)), '%d.%m.%Y'), 1, 2) AS axis_label
FROM post_feed
"""

_LATEST = r"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC) AS rn,
              count(*) OVER (PARTITION BY post_id) AS deliveries
    FROM (""" + _UTC_FEED + r""")) WHERE rn = 1
"""

UPSERT_POST_ARCHIVE_SQL = r"""
SELECT post_id, author_id, lang, text, created_at, received_at, referenced[1].ref_id AS referenced_id,
       CAST(deliveries AS BIGINT) AS deliveries
FROM (""" + _LATEST + ")"

RULE_VOLUME_BY_DAY_SQL = r"""
SELECT CAST(coalesce(created_at, received_at) AS DATE) AS day, rule_id, term,
       CAST(count(DISTINCT post_id) AS BIGINT) AS posts
FROM (""" + RULE_HITS_SQL + r""") GROUP BY ALL
"""

REFERENCE_KINDS_BY_DAY_SQL = r"""
SELECT CAST(coalesce(created_at, received_at) AS DATE) AS day,
       CASE WHEN referenced IS NULL OR len(referenced) = 0 THEN 'original' ELSE referenced[1].kind END AS kind,
       CAST(count(*) AS BIGINT) AS posts
FROM (""" + _LATEST + r""") GROUP BY ALL
"""

TOP_POSTING_ACCOUNTS_SQL = r"""
WITH p AS (
  SELECT DISTINCT CAST(coalesce(created_at, received_at) AS DATE) AS day, author_id, post_id
  FROM (""" + _UTC_FEED + r""")
), a AS (SELECT day, author_id, count(*) AS posts FROM p GROUP BY ALL),
d AS (SELECT day, count(*) AS n FROM p GROUP BY day),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, author_id) AS rank FROM a)
SELECT r.day, CAST(r.rank AS INTEGER) AS rank, r.author_id, CAST(r.posts AS BIGINT) AS posts, r.posts / d.n AS share
FROM r JOIN d USING (day) WHERE r.rank <= 10
"""

FEED_LATENESS_BY_DAY_SQL = r"""
WITH f AS (
  SELECT post_id, arg_min(created_at, received_at) AS created_at, min(received_at) AS received_at
  FROM (""" + _UTC_FEED + r""") WHERE created_at IS NOT NULL GROUP BY post_id
)
SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 900000000) AS BIGINT) AS late_posts,
       CAST(floor(max(epoch_us(received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS max_delay_s
FROM f GROUP BY 1
"""

THREAD_ROOTS_SQL = r"""
WITH RECURSIVE latest AS (
  SELECT post_id, referenced[1].ref_id AS parent FROM (""" + _LATEST + r""")
), walk(post_id, cur, depth, path, cyc) AS (
  SELECT post_id, post_id, 0, [post_id], false FROM latest
  UNION ALL
  SELECT w.post_id, l.parent, w.depth + 1, list_append(w.path, l.parent), list_contains(w.path, l.parent)
  FROM walk w JOIN latest l ON l.post_id = w.cur
  WHERE l.parent IS NOT NULL AND NOT w.cyc
), ends AS (
  SELECT post_id, bool_or(cyc) AS cyc, arg_max(cur, depth) AS root_id, max(depth) AS depth
  FROM walk GROUP BY post_id
)
SELECT e.post_id,
       CASE WHEN e.cyc THEN NULL ELSE e.root_id END AS root_id,
       CASE WHEN e.cyc THEN NULL ELSE CAST(e.depth AS BIGINT) END AS depth,
       CASE WHEN e.cyc THEN false ELSE e.root_id IN (SELECT post_id FROM latest) END AS root_in_feed
FROM ends e
"""
