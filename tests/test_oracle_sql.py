"""Jobs against the SQL that states their result, run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from sluice.jobs import landing, ledger, messages, requests
from tests.conftest import data_dir, same_rows

TABLES = ("landing_files", "file_requests", "target_catalog", "intake_ledger", "message_log")

CASES = {
    "file_manifest": (landing.file_manifest, landing.CURRENT_CSV_FILES_SQL),
    "split_paths": (landing.split_paths, landing.SPLIT_PATHS_SQL),
    "normalize_names": (landing.normalize_names, landing.DATASET_NAMES_SQL),
    "plan_targets": (landing.plan_targets, landing.TARGET_PATHS_SQL),
    "oldest_first": (landing.oldest_first, landing.OLDEST_CSV_FILE_SQL),
    "largest_files": (landing.largest_files, landing.LARGEST_CSV_FILES_SQL),
    "ignored_landing_entries": (landing.ignored_landing_entries, landing.SKIPPED_ENTRIES_SQL),
    "landing_folder_summary": (landing.landing_folder_summary, landing.FOLDER_SUMMARY_SQL),
    "arrival_versions": (landing.arrival_versions, landing.UPLOAD_HISTORY_SQL),
    "dataset_catalog": (landing.dataset_catalog, landing.CATALOG_STEMS_SQL),
    "dedupe_captures": (landing.dedupe_captures, landing.CAPTURE_COPIES_SQL),
    "dataset_history": (landing.dataset_history, landing.DATASET_VERSIONS_SQL),
    "duplicate_content_files": (landing.duplicate_content_files, landing.SHARED_CONTENT_SQL),
    "flag_overwrites": (landing.flag_overwrites, landing.CATALOG_HITS_SQL),
    "resolve_name_collisions": (landing.resolve_name_collisions, landing.COLLISION_ROUNDS_SQL),
    "retry_failed": (ledger.retry_failed, ledger.FAILED_ONLY_SQL),
    "stale_catalog_datasets": (landing.stale_catalog_datasets, landing.STALE_CURATED_SQL),
    "pending_backlog_age": (ledger.pending_backlog_age, ledger.BACKLOG_AGE_SQL),
    "check_requests": (requests.check_requests, requests.REQUESTS_WITH_PATH_SQL),
    "check_exists": (requests.check_exists, requests.REQUESTS_NOT_FOUND_SQL),
    "duplicate_requests": (requests.duplicate_requests, requests.REPEATED_REQUEST_PATHS_SQL),
    "pending_files": (ledger.pending_files, ledger.UNHANDLED_CSV_FILES_SQL),
    "ledger_latest": (ledger.ledger_latest, ledger.LATEST_LEDGER_RECORDS_SQL),
    "intake_outcome_daily": (ledger.intake_outcome_daily, ledger.DAILY_OUTCOMES_SQL),
    "partition_load": (messages.partition_load, messages.PARTITION_LOAD_SQL),
    "partition_offset_gaps": (messages.partition_offset_gaps, messages.OFFSET_GAPS_SQL),
    "duplicate_messages": (messages.duplicate_messages, messages.REPEATED_VALUES_SQL),
    "late_messages": (messages.late_messages, messages.LATE_MESSAGES_SQL),
}


def run_sql(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, tables):
    job, sql = CASES[name]
    d = data_dir(tables)
    same_rows(job(spark, d), run_sql(d, sql))
