"""Headlines from archive snapshots: extraction by layout, keyword filters, store checks.

Only the HTML parsing runs in Python (Arrow-batched UDFs); the delimited
layout's splitting and cutting, all filters and all joins are native.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinion_pulse.config import (
    DELIMITED_ANCHOR,
    DELIMITED_MARKER,
    DELIMITED_PAGE_KEYWORDS,
    DELIMITED_SEPARATOR,
    DELIMITED_TAIL,
    LIST_PAGE_KEYWORDS,
)
from opinion_pulse.functions.html import list_items_udf, page_parts_udf, page_text_udf
from opinion_pulse.functions.text import contains_any
from opinion_pulse.operators.stored import normalize_titles

HEADLINE_COLUMNS = ("snapshot_id", "outlet", "day", "fetched_at", "position", "title")


def good_pages(pages: DataFrame) -> DataFrame:
    """Snapshots that can be parsed: status 200 with a page body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def with_day(pages: DataFrame) -> DataFrame:
    return pages.withColumn("day", F.to_date("fetched_at"))


def list_headlines(pages: DataFrame, udf=list_items_udf) -> DataFrame:
    """Items of list-layout pages: children of the container's fourth child node.

    ``udf`` (from :func:`list_items_udf_for`) changes the container rule.
    """
    items = pages.where(F.col("layout") == "list").select(
        "snapshot_id", "outlet", "fetched_at", udf(F.col("html")).alias("items")
    )
    return items.select("snapshot_id", "outlet", "fetched_at", F.inline("items"))


def cut_piece(p: Column, marker: str = DELIMITED_MARKER, tail: int = DELIMITED_TAIL) -> Column:
    """Text after the first ``marker`` (or from the eighth character without one), minus ``tail`` characters."""
    at = F.instr(p, marker)
    start = F.when(at > 0, at - 1 + len(marker)).otherwise(len(marker) - 1)
    end = F.greatest(F.length(p) - tail, F.lit(0))
    return F.when(end > start, F.substring(p, start + 1, end - start)).otherwise(F.lit(""))


def delimited_headlines(
    pages: DataFrame,
    anchor: str = DELIMITED_ANCHOR,
    separator: str = DELIMITED_SEPARATOR,
    marker: str = DELIMITED_MARKER,
    tail: int = DELIMITED_TAIL,
) -> DataFrame:
    """Pieces of delimited-layout pages after the anchor phrase, cut to the headline."""
    texts = pages.where(F.col("layout") == "delimited").select(
        "snapshot_id", "outlet", "fetched_at", page_text_udf(F.col("html")).alias("page")
    )
    at = F.instr(F.col("page"), anchor)
    anchored = texts.where(at > 0).select(
        "snapshot_id", "outlet", "fetched_at", F.expr(f"substring(page, instr(page, '{anchor}'))").alias("rest")
    )
    pieces = anchored.select(
        "snapshot_id", "outlet", "fetched_at",
        F.posexplode(F.split(F.col("rest"), re.escape(separator), -1)),
    )
    return pieces.select(
        "snapshot_id", "outlet", "fetched_at", F.col("pos").cast("int").alias("position"),
        cut_piece(F.col("col"), marker, tail).alias("title"),
    ).where(F.col("title") != "")


def _by_layout(pages: DataFrame) -> DataFrame:
    """Headlines of parseable snapshots with their layout, from one scan and one parse of each page."""
    parsed = good_pages(pages).select("snapshot_id", "outlet", "fetched_at", "layout", page_parts_udf(F.struct("html", "layout")).alias("of"))
    rest = F.expr(f"substring(of.text, instr(of.text, '{DELIMITED_ANCHOR}'))")
    pieces = F.transform(
        F.split(rest, re.escape(DELIMITED_SEPARATOR), -1),
        lambda piece, i: F.struct(i.cast("int").alias("position"), cut_piece(piece).alias("title")),
    )
    anchored = F.instr("of.text", DELIMITED_ANCHOR) > 0
    found = F.when(F.col("layout") == "list", F.col("of.items")).when(anchored, F.filter(pieces, lambda h: h["title"] != ""))
    return with_day(parsed.select("snapshot_id", "outlet", "fetched_at", "layout", F.inline(found)))


def all_headlines(pages: DataFrame) -> DataFrame:
    """Headlines of every parseable snapshot by its layout, with the snapshot's UTC day."""
    return _by_layout(pages).select(*HEADLINE_COLUMNS)


def layout_keyword_hit(
    layout: Column,
    title: Column,
    list_keywords: Sequence[str] = LIST_PAGE_KEYWORDS,
    delimited_keywords: Sequence[str] = DELIMITED_PAGE_KEYWORDS,
) -> Column:
    return (
        F.when(layout == "list", contains_any(title, list_keywords))
        .when(layout == "delimited", contains_any(title, delimited_keywords))
        .otherwise(F.lit(False))
    )


def keyword_candidates(pages: DataFrame) -> DataFrame:
    """Headlines of parseable snapshots kept by their layout's keywords."""
    return _by_layout(pages).where(layout_keyword_hit(F.col("layout"), F.col("title"))).select(*HEADLINE_COLUMNS)


def stored_days(stored_titles: DataFrame) -> DataFrame:
    """``(day, title)`` of every stored headline with a known UTC day."""
    return normalize_titles(stored_titles).where(F.col("day").isNotNull()).select("day", "title")


def not_yet_stored(candidates: DataFrame, stored: DataFrame, dedupe: bool = False) -> DataFrame:
    """Candidates whose exact title is not stored for their day.

    Repeats of a title on one page are kept, as the scrapers stored them,
    unless ``dedupe`` keeps one row per ``(day, title)``.
    """
    fresh = candidates.join(stored, ["day", "title"], "left_anti")
    return fresh.dropDuplicates(["day", "title"]) if dedupe else fresh


def union_outlets(*headlines: DataFrame) -> DataFrame:
    """Headlines of several outlets as one table (union all, by column name)."""
    out = headlines[0]
    for h in headlines[1:]:
        out = out.unionByName(h)
    return out


def latest_good_snapshots(pages: DataFrame) -> DataFrame:
    """Per outlet and UTC day, the parseable snapshot fetched last (ties: larger id).

    The choice is made on the snapshot metadata alone, before any page is parsed.
    """
    meta = with_day(good_pages(pages).select("snapshot_id", "outlet", "fetched_at"))
    last = meta.groupBy("outlet", "day").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("m"))
    chosen = last.select(F.col("m.snapshot_id").alias("snapshot_id"))
    return pages.join(chosen, "snapshot_id", "left_semi")


def first_listing(fresh: DataFrame) -> DataFrame:
    """Rows of the first snapshot (by fetch time, then id) that listed each ``(day, title)``.

    The first snapshot is found by aggregation and joined back on
    ``(day, title, snapshot_id)``, so a headline listed by many snapshots is
    spread over them rather than gathered in one task.
    """
    first = fresh.groupBy("day", "title").agg(F.min(F.struct("fetched_at", "snapshot_id")).alias("f")).select(
        "day", "title", F.col("f.snapshot_id").alias("snapshot_id")
    )
    return fresh.join(first, ["day", "title", "snapshot_id"])


def sightings(headlines: DataFrame) -> DataFrame:
    """Per outlet, day and exact title: first and last sighting, snapshots, most listings in one."""
    per_snapshot = headlines.groupBy("outlet", "day", "title", "snapshot_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("listed")
    )
    return per_snapshot.groupBy("outlet", "day", "title").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("listed").alias("max_listed"),
    )
