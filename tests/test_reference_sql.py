"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from opinion_pulse.plans import daily, feed, headlines, lines, quality, stored, streams
from tests.sql_compare import assert_same, duck

PAIRS = [
    (lines, "parse_six_field_lines"), (lines, "parse_four_field_lines"), (lines, "clean_wire_lines"),
    (lines, "quarantine_bad_lines"), (lines, "window_sentiment_batch"), (lines, "late_line_report"),
    (lines, "line_layout_mix"),
    (stored, "normalize_stored_posts"), (stored, "validate_epoch_strict"), (stored, "filter_time_range"),
    (stored, "assign_days"), (stored, "encode_stored_posts_as_lines"), (stored, "label_score_consistency"),
    (stored, "normalize_stored_titles"), (stored, "filter_headline_keywords"),
    (stored, "match_headline_keywords"), (stored, "duplicate_stored_titles"),
    (daily, "daily_keyword_counts"), (daily, "daily_keyword_columns"), (daily, "daily_headline_count"),
    (daily, "daily_post_count"), (daily, "daily_label_counts"), (daily, "daily_score_means"),
    (daily, "build_daily_view"), (daily, "dashboard_series"), (daily, "keyword_post_sentiment"),
    (daily, "keyword_sentiment_correlation"), (daily, "headline_keyword_cooccurrence"),
    (daily, "daily_sentiment_trend"),
    (feed, "load_post_feed"), (feed, "match_feed_rules"), (feed, "keep_original_posts"),
    (feed, "clean_post_text"), (feed, "resolve_event_time"), (feed, "local_day_labels"),
    (feed, "upsert_post_archive"), (feed, "rule_volume_by_day"), (feed, "reference_kinds_by_day"),
    (feed, "top_posting_accounts"), (feed, "feed_lateness_by_day"), (feed, "thread_roots"),
    (headlines, "load_archive_pages"), (headlines, "archive_backfill_urls"),
    (headlines, "missing_archive_days"), (headlines, "archive_poll_gaps"),
    (streams, "read_line_stream"), (streams, "live_window_sentiment"), (streams, "resume_window_stream"),
    (streams, "archive_clean_posts"),
    (quality, "profile_columns"), (quality, "profile_table"), (quality, "profile_numeric"),
    (quality, "profile_histogram"), (quality, "profile_frequencies"), (quality, "profile_text"),
    (quality, "profile_correlations"),
]

@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_matches_sql_small(spark, tables_small, module, name):
    n = assert_same(getattr(module, name)(spark, tables_small), duck(tables_small), getattr(module, name.upper() + "_SQL"))
    assert n >= 0


@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_matches_sql_odd(spark, tables_odd, module, name):
    assert_same(getattr(module, name)(spark, tables_odd), duck(tables_odd), getattr(module, name.upper() + "_SQL"))
