"""Jobs compared with their reference SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from eventloom.plans import events, feed, landing, readings, reference_sql as ref, tags, words, topics
from tests.multiset import diff, rows_of_spark, rows_of_sql

CASES = [
    ("line_tokens", words.line_tokens, ref.LINE_TOKENS_SQL, ["text_lines"]),
    ("word_totals", words.word_totals, ref.WORD_TOTALS_SQL, ["text_lines"]),
    ("word_totals_print", words.word_totals_print, ref.WORD_TOTALS_PRINT_SQL, ["text_lines"]),
    ("document_word_totals", words.document_word_totals, ref.DOCUMENT_WORD_TOTALS_SQL, ["documents"]),
    ("running_word_count", words.running_word_count, ref.RUNNING_WORD_COUNT_SQL, ["text_lines"]),
    ("count_window_word_count", words.count_window_word_count, ref.COUNT_WINDOW_WORD_COUNT_SQL, ["text_lines"]),
    ("word_count_changelog", words.word_count_changelog, ref.WORD_COUNT_CHANGELOG_SQL, ["text_lines"]),
    ("word_totals_upsert", words.word_totals_upsert, ref.WORD_TOTALS_SQL, ["text_lines"]),
    ("document_running_word_count", words.document_running_word_count, ref.DOCUMENT_RUNNING_WORD_COUNT_SQL, ["documents"]),
    ("document_count_window_word_count", words.document_count_window_word_count,
     ref.DOCUMENT_COUNT_WINDOW_WORD_COUNT_SQL, ["documents"]),
    ("running_value_sum", readings.running_value_sum, ref.RUNNING_VALUE_SUM_SQL, ["keyed_readings"]),
    ("count_window_value_sum", readings.count_window_value_sum, ref.COUNT_WINDOW_VALUE_SUM_SQL, ["keyed_readings"]),
    ("count_window_value_sum_5_3", readings.count_window_value_sum_5_3, ref.COUNT_WINDOW_VALUE_SUM_5_3_SQL,
     ["keyed_readings"]),
    ("running_value_changelog", readings.running_value_changelog, ref.RUNNING_VALUE_CHANGELOG_SQL, ["keyed_readings"]),
    ("reading_totals_upsert", readings.reading_totals_upsert, ref.READING_TOTALS_SQL, ["keyed_readings"]),
    ("session_sums_all_rows", readings.session_sums_all_rows, ref.SESSION_SUMS_ALL_ROWS_SQL, ["keyed_readings"]),
    ("session_distinct_all_rows", tags.session_distinct_all_rows, ref.SESSION_DISTINCT_ALL_ROWS_SQL, ["tagged_rows"]),
    ("distinct_b_per_tag", tags.distinct_b_per_tag, ref.DISTINCT_B_PER_TAG_SQL, ["tagged_rows"]),
    ("events_running_sum", events.events_running_sum, ref.EVENTS_RUNNING_SUM_SQL, ["events"]),
    ("events_count_window_sum", events.events_count_window_sum, ref.EVENTS_COUNT_WINDOW_SUM_SQL, ["events"]),
    ("events_count_changelog", events.events_count_changelog, ref.EVENTS_COUNT_CHANGELOG_SQL, ["events"]),
    ("events_user_session_distinct", events.events_user_session_distinct, ref.EVENTS_USER_SESSION_DISTINCT_SQL,
     ["events"]),
    ("events_user_session_sums", events.events_user_session_sums, ref.EVENTS_USER_SESSION_SUMS_SQL, ["events"]),
    ("events_topic_text_roundtrip", events.events_topic_text_roundtrip, ref.EVENTS_TOPIC_TEXT_ROUNDTRIP_SQL, ["events"]),
    ("messages_per_key", topics.messages_per_key, ref.MESSAGES_PER_KEY_SQL, ["raw_messages"]),
    ("raw_message_dedup", topics.raw_message_dedup, ref.RAW_MESSAGE_DEDUP_SQL, ["raw_messages"]),
    ("print_records", feed.print_records, ref.PRINT_RECORDS_SQL, ["int_feed"]),
    ("publish_integers", feed.publish_integers, ref.PUBLISH_INTEGERS_SQL, ["int_feed"]),
    ("filter_to_csv", feed.filter_to_csv, ref.FILTER_TO_CSV_SQL, ["int_feed"]),
    ("filter_store_count", feed.filter_store_count, ref.FILTER_STORE_COUNT_SQL, ["int_feed"]),
    ("lineitem_filter_store_count", feed.lineitem_filter_store_count, ref.LINEITEM_FILTER_STORE_COUNT_SQL, ["lineitem"]),
    ("csv_landing_load", landing.csv_landing_load, ref.CSV_LANDING_LOAD_SQL, ["csv_landing"]),
    ("csv_landing_rejects", landing.csv_landing_rejects, ref.CSV_LANDING_REJECTS_SQL, ["csv_landing"]),
    ("csv_landing_count", landing.csv_landing_count, ref.CSV_LANDING_COUNT_SQL, ["csv_landing"]),
    ("csv_landing_count_changelog", landing.csv_landing_count_changelog, ref.CSV_LANDING_COUNT_CHANGELOG_SQL,
     ["csv_landing"]),
]

FOLDERS = os.environ.get("REFERENCE_SQL_FOLDERS", "sf0.01,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql, tables):
    data_dir = os.path.join(data_root, folder)
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_sql(sql, data_dir, tables)
    assert got == want, f"{name} on {folder}:\n{diff(got, want)}"
