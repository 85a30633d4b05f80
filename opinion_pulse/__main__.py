"""Command-line entry for the long-running and scheduled jobs.

Run with ``spark-submit`` (or ``python -m opinion_pulse``)::

    python -m opinion_pulse window-stream --tables /data/landed --out /data/windows --checkpoint /ck/windows
    python -m opinion_pulse post-sentiment --tables /data/landed --out /data/post_windows --checkpoint /ck/post_windows
    python -m opinion_pulse live-sentiment --tables /data/landed --out /data/live --checkpoint /ck/live --model /data/model
    python -m opinion_pulse post-archive  --tables /data/landed --out /data/posts   --checkpoint /ck/posts
    python -m opinion_pulse compact-archive --archive /data/posts --out /data/posts_joined --checkpoint /ck/join
    python -m opinion_pulse ingest        --tables /data/landed --out /data/headlines --checkpoint /ck/ingest
    python -m opinion_pulse backfill      --tables /data/landed --out /data/headlines
    python -m opinion_pulse daily-view    --tables /data/landed --out /data/daily --store /data/headlines
    python -m opinion_pulse refresh-view  --archive /data/posts --store /data/headlines --out /data/daily --checkpoint /ck/view
    python -m opinion_pulse quality-report --tables /data/landed --out /data/quality

Streams run until stopped, with their own checkpoint; a restart resumes from it.
``compact-archive`` and ``refresh-view`` do what is new since their last run, and end.
``ingest`` and ``backfill`` add to one headline store, which the daily view reads.
``live-sentiment`` trains its model from the stored posts if there is none at ``--model``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from opinion_pulse.config import (
    DAILY_END_EPOCH,
    DAILY_KEYWORD_COLUMNS,
    DAILY_KEYWORDS,
    DAILY_START_EPOCH,
    DAY_LABEL_ZONE,
    POST_ARCHIVE_TRIGGER,
    WINDOW_TRIGGER,
)
from opinion_pulse.session import prepare, tune_for_input
from opinion_pulse.sources import read_table, stream_table, write_table


STREAMS = ("window-stream", "post-sentiment", "live-sentiment", "post-archive", "ingest")
#: Jobs that read a folder which another job writes.
FOLLOWERS = ("compact-archive", "refresh-view", "sentiment-alerts")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="opinion_pulse")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in STREAMS:
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--trigger", default=None)
        if name == "live-sentiment":
            p.add_argument("--model", required=True)
    p = sub.add_parser("backfill")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    for name in FOLLOWERS:
        p = sub.add_parser(name)
        p.add_argument("--windows" if name == "sentiment-alerts" else "--archive", dest="archive", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        if name == "refresh-view":
            p.add_argument("--store", required=True)
        if name == "sentiment-alerts":
            p.add_argument("--trigger", default=WINDOW_TRIGGER)
    p = sub.add_parser("daily-view")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--start", type=int, default=DAILY_START_EPOCH)
    p.add_argument("--end", type=int, default=DAILY_END_EPOCH)
    p.add_argument("--zone", default=DAY_LABEL_ZONE)
    p.add_argument("--store", default=None)
    p.add_argument("--keywords", nargs="*", default=list(DAILY_KEYWORDS))
    p = sub.add_parser("quality-report")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = prepare(SparkSession.builder.appName(f"opinion_pulse {args.job}").getOrCreate())
    tune_for_input(spark, args.archive if args.job in FOLLOWERS else args.tables, streaming=args.job in STREAMS)
    if args.job == "window-stream":
        from opinion_pulse.streaming.windows import start_window_job

        lines = stream_table(spark, args.tables, "feed_lines")
        start_window_job(lines, args.out, args.checkpoint, args.trigger or WINDOW_TRIGGER).awaitTermination()
    elif args.job == "post-sentiment":
        from opinion_pulse.streaming.posts import start_post_sentiment

        feed, rules = stream_table(spark, args.tables, "post_feed"), read_table(spark, args.tables, "feed_rules")
        start_post_sentiment(feed, rules, args.out, args.checkpoint, args.trigger or WINDOW_TRIGGER).awaitTermination()
    elif args.job == "post-archive":
        from opinion_pulse.streaming.archive import start_post_archive

        lines = stream_table(spark, args.tables, "feed_lines")
        start_post_archive(lines, args.out, args.checkpoint, args.trigger or POST_ARCHIVE_TRIGGER).awaitTermination()
    elif args.job == "live-sentiment":
        from opinion_pulse.plans.live import trained_scorer
        from opinion_pulse.streaming.live import start_live_archive, start_live_windows

        feed, rules = stream_table(spark, args.tables, "post_feed"), read_table(spark, args.tables, "feed_rules")
        score = trained_scorer(spark, args.tables, args.model)
        archive = f"{args.out}/posts"
        start_live_archive(feed, rules, archive, f"{args.checkpoint}/posts", args.trigger or POST_ARCHIVE_TRIGGER, score)
        start_live_windows(spark, archive, f"{args.out}/windows", f"{args.checkpoint}/windows", args.trigger or WINDOW_TRIGGER)
        spark.streams.awaitAnyTermination()
    elif args.job in ("ingest", "backfill"):
        from opinion_pulse.streaming.headline_store import backfill_store, create_store, start_store_ingest

        create_store(read_table(spark, args.tables, "stored_titles"), args.out)
        if args.job == "backfill":
            backfill_store(read_table(spark, args.tables, "archive_pages"), args.out)
        else:
            pages = stream_table(spark, args.tables, "archive_pages")
            start_store_ingest(pages, args.out, args.checkpoint, args.trigger or "5 minutes").awaitTermination()
    elif args.job == "compact-archive":
        from opinion_pulse.streaming.compaction import start_compaction

        start_compaction(spark, args.archive, args.out, args.checkpoint).awaitTermination()
    elif args.job == "sentiment-alerts":
        from opinion_pulse.streaming.alerts import start_alerts

        start_alerts(spark, args.archive, args.out, args.checkpoint, args.trigger).awaitTermination()
    elif args.job == "refresh-view":
        from opinion_pulse.streaming.view_refresh import refresh_view

        refresh_view(spark, args.archive, args.store, args.out, f"{args.out}_changes", args.checkpoint)
    elif args.job == "daily-view":
        from opinion_pulse.plans.daily import run_daily_view_job

        columns = [f"kw_{k.lower()}" for k in args.keywords]
        if list(args.keywords) == list(DAILY_KEYWORDS):
            columns = list(DAILY_KEYWORD_COLUMNS)
        run_daily_view_job(spark, args.tables, args.out, args.start, args.end, args.keywords, columns, args.zone, args.store)
    elif args.job == "quality-report":
        from opinion_pulse.plans.quality import quality_report

        write_table(quality_report(spark, args.tables), args.out)


if __name__ == "__main__":
    main()
