"""Post sentiment from landed feed posts: select, score once, aggregate closed windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinion_pulse.config import ALLOWED_LATENESS, WINDOW_LENGTH, WINDOW_TRIGGER
from opinion_pulse.functions.sentiment import lexicon_scores
from opinion_pulse.functions.text import clean_text
from opinion_pulse.operators import posts as P
from opinion_pulse.operators.windows import shifted_window_sentiment, watermark_shifted
from opinion_pulse.streaming.runner import start_to_table


def post_sentiment_stream(
    feed: DataFrame,
    rules: DataFrame,
    scorer: Callable[[Column], Column] = lexicon_scores,
    size: str = WINDOW_LENGTH,
    delay: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Original German topic posts, one per id, scored on raw text, per label and window.

    Selection and deduplication come before scoring, so each selected post is
    scored once; posts whose cleaned text is empty are dropped before scoring.
    """
    chosen = P.match_rules(P.keep_originals(feed), rules)
    if not feed.isStreaming:
        # A batch keeps each post's latest delivery, so reruns pick the same one.
        chosen = P.latest_delivery(chosen.select("post_id", "text", "created_at", "received_at"))
    chosen = chosen.select("post_id", "text", F.date_trunc("second", P.event_time()).alias("event_time"))
    watermarked = watermark_shifted(chosen, size, delay)
    # Ids are kept for good: a post without a creation time can come again at any later time.
    unique = watermarked.dropDuplicates(["post_id"]) if feed.isStreaming else watermarked
    speaking = unique.where(clean_text(F.col("text")) != "")
    scored = speaking.select("_shifted_time", scorer(F.col("text")).alias("s")).select("_shifted_time", "s.*")
    return shifted_window_sentiment(scored, size)


def start_post_sentiment(
    feed: DataFrame,
    rules: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = WINDOW_TRIGGER,
    scorer: Callable[[Column], Column] = lexicon_scores,
) -> StreamingQuery:
    """Keep appending closed windows of post sentiment to the table at ``path``."""
    return start_to_table(post_sentiment_stream(feed, rules, scorer), path, checkpoint, trigger, "post_sentiment")
