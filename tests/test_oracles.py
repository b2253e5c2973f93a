"""Every job with a fixed result, compared with DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows
from quarry.plans import daily, eventlog, gateway, listing, mart, staff, tables, usage, words
from quarry.streaming import stages as stream_stages
from quarry.streaming import words as stream_words

CASES = [
    (words.word_frequency, words.WORD_FREQUENCY_SQL),
    (words.corpus_word_frequency, words.CORPUS_WORD_FREQUENCY_SQL),
    (words.split_tokens, words.SPLIT_TOKENS_SQL),
    (words.explode_tokens, words.EXPLODE_TOKENS_SQL),
    (words.extract_word, words.EXTRACT_WORD_SQL),
    (words.project_alias, words.PROJECT_ALIAS_SQL),
    (words.group_count, words.GROUP_COUNT_SQL),
    (words.group_avg, words.GROUP_AVG_SQL),
    (words.top_k_books, words.TOP_K_BOOKS_SQL),
    (words.line_length_stats, words.LINE_LENGTH_STATS_SQL),
    (words.duplicate_lines, words.DUPLICATE_LINES_SQL),
    (words.word_frequency_by_book, words.WORD_FREQUENCY_BY_BOOK_SQL),
    (words.book_vocabulary_size, words.BOOK_VOCABULARY_SIZE_SQL),
    (words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    (words.bigram_frequency, words.BIGRAM_FREQUENCY_SQL),
    (words.words_per_language, words.WORDS_PER_LANGUAGE_SQL),
    (staff.filter_rows, staff.FILTER_ROWS_SQL),
    (staff.union_records, staff.UNION_RECORDS_SQL),
    (staff.delete_old, staff.DELETE_OLD_SQL),
    (staff.update_old, staff.UPDATE_OLD_SQL),
    (staff.merge_first_batch, staff.MERGE_FIRST_BATCH_SQL),
    (staff.staff_latest_snapshot, staff.STAFF_LATEST_SNAPSHOT_SQL),
    (staff.staff_change_quarantine, staff.STAFF_CHANGE_QUARANTINE_SQL),
    (staff.staff_scd2_history, staff.STAFF_SCD2_HISTORY_SQL),
    (staff.staff_asof_state, staff.STAFF_ASOF_STATE_SQL),
    (staff.department_age_stats, staff.DEPARTMENT_AGE_STATS_SQL),
    (staff.department_rollup, staff.DEPARTMENT_ROLLUP_SQL),
    (staff.staff_department_enrich, staff.STAFF_DEPARTMENT_ENRICH_SQL),
    (staff.unknown_departments, staff.UNKNOWN_DEPARTMENTS_SQL),
    (staff.oldest_per_department, staff.OLDEST_PER_DEPARTMENT_SQL),
    (staff.average_export, staff.AVERAGE_EXPORT_SQL),
    (tables.multi_format_union, tables.MULTI_FORMAT_UNION_SQL),
    (tables.region_union_distinct, tables.REGION_UNION_DISTINCT_SQL),
    (tables.region_format_except, tables.REGION_FORMAT_EXCEPT_SQL),
    (tables.version_read, tables.VERSION_READ_SQL),
    (tables.region_load_dedup, tables.REGION_LOAD_DEDUP_SQL),
    (tables.delimited_lossy_rows, tables.DELIMITED_LOSSY_ROWS_SQL),
    (tables.delimited_table, tables.DELIMITED_TABLE_SQL),
    (tables.literal_rows, tables.LITERAL_ROWS_SQL),
    (tables.insert_append, tables.INSERT_APPEND_SQL),
    (tables.parquet_table, tables.STAFF_TABLE_SQL),
    (tables.versioned_table, tables.STAFF_TABLE_SQL),
    (tables.table_reload, tables.STAFF_TABLE_SQL),
    (tables.parquet_overwrite, tables.PARQUET_OVERWRITE_SQL),
    (tables.staff_change_apply, tables.STAFF_CHANGE_APPLY_SQL),
    (tables.staff_version_diff, tables.STAFF_VERSION_DIFF_SQL),
    (tables.ansi_sql, tables.ANSI_SQL_SQL),
    (tables.department_headcount_by_batch, tables.DEPARTMENT_HEADCOUNT_BY_BATCH_SQL),
    (tables.department_average_upkeep, tables.DEPARTMENT_AVERAGE_UPKEEP_SQL),
    (tables.region_master_build, tables.REGION_MASTER_BUILD_SQL),
    (tables.faulty_batch_withdrawal, tables.FAULTY_BATCH_WITHDRAWAL_SQL),
    (eventlog.eventlog_stage_summary, eventlog.EVENTLOG_STAGE_SUMMARY_SQL),
    (eventlog.eventlog_parse_quarantine, eventlog.EVENTLOG_PARSE_QUARANTINE_SQL),
    (eventlog.eventlog_task_table, eventlog.EVENTLOG_TASK_TABLE_SQL),
    (eventlog.eventlog_app_summary, eventlog.EVENTLOG_APP_SUMMARY_SQL),
    (eventlog.eventlog_executor_summary, eventlog.EVENTLOG_EXECUTOR_SUMMARY_SQL),
    (eventlog.eventlog_failure_reasons, eventlog.EVENTLOG_FAILURE_REASONS_SQL),
    (eventlog.eventlog_job_summary, eventlog.EVENTLOG_JOB_SUMMARY_SQL),
    (eventlog.eventlog_stage_skew, eventlog.EVENTLOG_STAGE_SKEW_SQL),
    (eventlog.eventlog_top_spill_stages, eventlog.EVENTLOG_TOP_SPILL_STAGES_SQL),
    (eventlog.eventlog_max_concurrency, eventlog.EVENTLOG_MAX_CONCURRENCY_SQL),
    (listing.file_inventory, listing.FILE_INVENTORY_SQL),
    (listing.directory_rollup, listing.DIRECTORY_ROLLUP_SQL),
    (listing.small_file_report, listing.SMALL_FILE_REPORT_SQL),
    (listing.listing_diff, listing.LISTING_DIFF_SQL),
    (listing.replication_audit, listing.REPLICATION_AUDIT_SQL),
    (listing.file_size_histogram, listing.FILE_SIZE_HISTOGRAM_SQL),
    (listing.owner_usage, listing.OWNER_USAGE_SQL),
    (listing.largest_files, listing.LARGEST_FILES_SQL),
    (listing.storage_growth, listing.STORAGE_GROWTH_SQL),
    (listing.listing_stale_files, listing.LISTING_STALE_FILES_SQL),
    (gateway.eventlog_executor_timeline, gateway.EVENTLOG_EXECUTOR_TIMELINE_SQL),
    (gateway.executor_idle_time, gateway.EXECUTOR_IDLE_TIME_SQL),
    (gateway.scheduler_pool_wait, gateway.SCHEDULER_POOL_WAIT_SQL),
    (gateway.sql_statement_report, gateway.SQL_STATEMENT_REPORT_SQL),
    (usage.cluster_hourly_usage, usage.CLUSTER_HOURLY_USAGE_SQL),
    (usage.table_usage_report, usage.TABLE_USAGE_REPORT_SQL),
    (daily.daily_change_table, daily.DAILY_CHANGE_TABLE_SQL),
    (mart.staff_mart_build, mart.STAFF_MART_BUILD_SQL),
    (stream_words.streaming_word_count, stream_words.WORD_COUNTS_SQL),
    (stream_stages.streaming_stage_summary, eventlog.EVENTLOG_STAGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


ODD = [
    (daily.daily_change_table, daily.DAILY_CHANGE_TABLE_SQL),
    (words.word_frequency, words.WORD_FREQUENCY_SQL),
    (words.duplicate_lines, words.DUPLICATE_LINES_SQL),
    (staff.merge_first_batch, staff.MERGE_FIRST_BATCH_SQL),
    (staff.staff_scd2_history, staff.STAFF_SCD2_HISTORY_SQL),
    (tables.multi_format_union, tables.MULTI_FORMAT_UNION_SQL),
    (eventlog.eventlog_app_summary, eventlog.EVENTLOG_APP_SUMMARY_SQL),
    (listing.listing_diff, listing.LISTING_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_odd_rows(spark, data_root, job, sql):
    """Nulls, repeated rows and repeated keys."""
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd-row tables")
    assert_same_rows(job(spark, data_dir), data_dir, sql)
