"""Every job returns exactly the columns and types it documents."""

import pytest

from opinion_pulse.plans import daily, feed, headlines, lines, quality, stored, streams

SCHEMAS = [
    (lines, "parse_six_field_lines", "text string, epoch string, label string, positive string, negative string, neutral string"),
    (lines, "parse_four_field_lines", "text string, timestamp string, sentiment string, sentiment_probabilities string, arrived_at timestamp"),
    (lines, "clean_wire_lines", "text string, event_time timestamp, sentiment string, p_positive double, p_negative double, p_neutral double"),
    (lines, "quarantine_bad_lines", "value string, arrived_at timestamp"),
    (lines, "window_sentiment_batch", "window_start timestamp, window_end timestamp, sentiment string, sentiment_count bigint, avg_positive double, avg_negative double, avg_neutral double"),
    (lines, "late_line_report", "window_start timestamp, window_end timestamp, late_lines bigint, first_arrival timestamp, last_arrival timestamp"),
    (lines, "window_lateness_profile", "day date, lines bigint, within_bound bigint, max_gap_s double, p50_gap_s double, p99_gap_s double"),
    (lines, "line_layout_mix", "day date, layout string, lines bigint, kept bigint"),
    (stored, "normalize_stored_posts", "doc_id string, event_time timestamp, sentiment string, p_positive double, p_negative double, p_neutral double"),
    (stored, "validate_epoch_strict", "doc_id string, lenient timestamp, strict timestamp"),
    (stored, "filter_time_range", "doc_id string, event_time timestamp"),
    (stored, "assign_days", "doc_id string, event_time timestamp, day_start timestamp"),
    (stored, "encode_stored_posts_as_lines", "doc_id string, value string"),
    (stored, "label_score_consistency", "doc_id string, sentiment string, top_class string, score_sum double, label_mismatch boolean, sum_off boolean, out_of_range boolean"),
    (stored, "normalize_stored_titles", "doc_id string, title string, day date, seen_at timestamp"),
    (stored, "filter_headline_keywords", "doc_id string, date string, title string, epoch_s bigint"),
    (stored, "match_headline_keywords", "doc_id string, keyword string"),
    (stored, "duplicate_stored_titles", "day date, title string, copies bigint, doc_ids array<string>"),
    (daily, "daily_keyword_counts", "day_start timestamp, keyword string, headlines bigint"),
    (daily, "daily_keyword_columns", "day_start timestamp, kw_fluechtling bigint, kw_weidel bigint, kw_wagenknecht bigint, kw_ukraine bigint, kw_afd bigint, kw_putin bigint"),
    (daily, "daily_headline_count", "day_start timestamp, headline_count bigint"),
    (daily, "daily_post_count", "day_start timestamp, post_count bigint"),
    (daily, "daily_label_counts", "day_start timestamp, n_positive bigint, n_negative bigint, n_neutral bigint"),
    (daily, "daily_score_means", "day_start timestamp, scored_posts bigint, avg_positive double, avg_negative double, avg_neutral double"),
    (daily, "build_daily_view", "day_start timestamp, date_label string, headline_count bigint, kw_fluechtling bigint, kw_weidel bigint, kw_wagenknecht bigint, kw_ukraine bigint, kw_afd bigint, kw_putin bigint, post_count bigint, n_positive bigint, n_negative bigint, n_neutral bigint, avg_positive double, avg_negative double, avg_neutral double"),
    (daily, "dashboard_series", "day_start timestamp, day_label string, panel string, metric string, value double"),
    (daily, "keyword_post_sentiment", "day_start timestamp, keyword string, posts bigint, avg_positive double, avg_negative double, avg_neutral double"),
    (daily, "keyword_sentiment_correlation", "keyword_column string, days bigint, corr_positive double, corr_negative double"),
    (daily, "headline_keyword_cooccurrence", "day_start timestamp, keyword_a string, keyword_b string, headlines bigint"),
    (feed, "load_post_feed", "post_id bigint, author_id bigint, lang string, text string, created_at timestamp, received_at timestamp, referenced_id bigint, referenced_kind string"),
    (feed, "match_feed_rules", "post_id bigint, lang string, text string, rule_ids array<bigint>"),
    (feed, "keep_original_posts", "post_id bigint, author_id bigint, lang string, text string, created_at timestamp, received_at timestamp"),
    (feed, "clean_post_text", "post_id bigint, clean_text string"),
    (feed, "resolve_event_time", "post_id bigint, event_time timestamp, from_creation boolean"),
    (feed, "local_day_labels", "post_id bigint, event_time timestamp, day_label string, axis_label string"),
    (feed, "upsert_post_archive", "post_id bigint, author_id bigint, lang string, text string, created_at timestamp, received_at timestamp, referenced_id bigint, deliveries bigint"),
    (feed, "score_post_sentiment", "post_id bigint, sentiment string, p_positive double, p_negative double, p_neutral double"),
    (feed, "rule_volume_by_day", "day date, rule_id bigint, term string, posts bigint"),
    (feed, "reference_kinds_by_day", "day date, kind string, posts bigint"),
    (feed, "top_posting_accounts", "day date, rank int, author_id bigint, posts bigint, share double"),
    (feed, "feed_lateness_by_day", "day date, posts bigint, late_posts bigint, max_delay_s bigint"),
    (feed, "feed_delay_quantiles_approx", "day date, n bigint, p50 double, p99 double"),
    (feed, "daily_distinct_authors_approx", "day date, posts bigint, approx_authors bigint"),
    (feed, "thread_roots", "post_id bigint, root_id bigint, depth bigint, root_in_feed boolean"),
    (feed, "relay_scored_lines", "post_id bigint, value string"),
    (headlines, "load_archive_pages", "snapshot_id bigint, outlet string, url string, fetched_at timestamp, day date, html string"),
    (headlines, "extract_list_headlines", "snapshot_id bigint, fetched_at timestamp, position int, title string"),
    (headlines, "extract_delimited_headlines", "snapshot_id bigint, fetched_at timestamp, position int, title string"),
    (headlines, "extract_all_headlines", "snapshot_id bigint, outlet string, day date, fetched_at timestamp, position int, title string"),
    (headlines, "headline_sightings", "outlet string, day date, title string, first_seen timestamp, last_seen timestamp, snapshots bigint, max_listed bigint"),
    (headlines, "backfill_headlines", "outlet string, day date, snapshot_id bigint, position int, title string"),
    (headlines, "replay_headline_ingest", "snapshot_id bigint, outlet string, day date, position int, title string"),
    (headlines, "archive_backfill_urls", "outlet string, day date, url string"),
    (headlines, "missing_archive_days", "outlet string, day date, url string, failed_fetches bigint"),
    (headlines, "archive_poll_gaps", "outlet string, gap_start timestamp, gap_end timestamp, gap_seconds bigint"),
    (streams, "read_line_stream", "value string, arrived_at timestamp"),
    (streams, "live_window_sentiment", "window_start timestamp, window_end timestamp, sentiment string, sentiment_count bigint, avg_positive double, avg_negative double, avg_neutral double"),
    (streams, "resume_window_stream", "window_start timestamp, window_end timestamp, sentiment string, sentiment_count bigint, avg_positive double, avg_negative double, avg_neutral double"),
    (streams, "post_sentiment_stream", "window_start timestamp, window_end timestamp, sentiment string, sentiment_count bigint, avg_positive double, avg_negative double, avg_neutral double"),
    (streams, "archive_clean_posts", "text string, event_time timestamp, sentiment string, p_positive double, p_negative double, p_neutral double, day date"),
    (streams, "ingest_headlines", "day date, title string, outlet string, seen_at timestamp"),
    (streams, "daily_view_from_archive", "day_start timestamp, date_label string, headline_count bigint, kw_fluechtling bigint, kw_weidel bigint, kw_wagenknecht bigint, kw_ukraine bigint, kw_afd bigint, kw_putin bigint, post_count bigint, n_positive bigint, n_negative bigint, n_neutral bigint, avg_positive double, avg_negative double, avg_neutral double"),
    (quality, "profile_columns", "column_name string, data_type string, non_null bigint, missing_share double, distinct_values bigint"),
    (quality, "profile_table", "row_count bigint, column_count bigint, missing_cells bigint, duplicate_rows bigint"),
    (quality, "profile_numeric", "column_name string, n bigint, min double, max double, mean double, stddev double, p25 double, p50 double, p75 double, skewness double, kurtosis double, zeros bigint"),
    (quality, "profile_numeric_approx", "column_name string, q double, n bigint, value double"),
    (quality, "profile_histogram", "column_name string, bin int, lower double, upper double, count bigint"),
    (quality, "profile_frequencies", "column_name string, rank int, value string, count bigint, share double"),
    (quality, "profile_text", "column_name string, min_length bigint, mean_length double, max_length bigint, empty bigint, blank bigint, nulls bigint"),
    (quality, "profile_correlations", "column_a string, column_b string, n bigint, correlation double"),
    (quality, "profile_distinct_approx", "column_name string, rows bigint, approx_distinct bigint"),
    (quality, "post_quality_report", "section string, column_name string, metric string, item string, value double"),
    (headlines, "outlet_keyword_share", "outlet string, day date, listed_titles bigint, keyword_titles bigint, keyword_share double"),
    (daily, "label_agreement_by_day", "day_start timestamp, posts bigint, agreeing bigint, agreement double"),
    (daily, "daily_sentiment_trend", "day_start timestamp, date_label string, window_posts bigint, trend_positive double, trend_negative double, trend_neutral double"),
]


@pytest.mark.parametrize("module,name,columns", SCHEMAS, ids=[s[1] for s in SCHEMAS])
def test_schema(spark, tables_small, module, name, columns):
    df = getattr(module, name)(spark, tables_small)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields) == columns
