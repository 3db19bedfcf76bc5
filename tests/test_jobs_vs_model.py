"""Every table job against the plain-Python model, on two table sets."""

from __future__ import annotations

import pytest

from sluice.jobs import files, landing, ledger, messages, requests
from tests import brute
from tests.conftest import data_dir, same_rows

CASES = {
    "file_manifest": (landing.file_manifest, brute.file_manifest),
    "split_paths": (landing.split_paths, brute.split_paths),
    "normalize_names": (landing.normalize_names, brute.normalize_names),
    "dataset_catalog": (landing.dataset_catalog, brute.dataset_catalog),
    "flag_overwrites": (landing.flag_overwrites, brute.flag_overwrites),
    "ignored_landing_entries": (landing.ignored_landing_entries, brute.ignored_landing_entries),
    "landing_folder_summary": (landing.landing_folder_summary, brute.landing_folder_summary),
    "arrival_versions": (landing.arrival_versions, brute.arrival_versions),
    "dedupe_captures": (landing.dedupe_captures, brute.dedupe_captures),
    "dataset_history": (landing.dataset_history, brute.dataset_history),
    "duplicate_content_files": (landing.duplicate_content_files, brute.duplicate_content_files),
    "header_drift": (landing.header_drift, brute.header_drift),
    "check_nonempty": (files.check_nonempty, brute.check_nonempty),
    "check_required_columns": (files.check_required_columns, brute.check_required_columns),
    "file_verdicts": (files.file_verdicts, brute.file_verdicts),
    "sanitize_columns": (files.sanitize_columns, brute.sanitize_columns),
    "column_name_collisions": (files.column_name_collisions, brute.column_name_collisions),
    "file_text_flags": (files.file_text_flags, brute.file_text_flags),
    "header_groups": (files.header_groups, brute.header_groups),
    "csv_scan": (files.csv_scan, brute.csv_scan),
    "file_preview": (files.file_preview, brute.file_preview),
    "ragged_rows": (files.ragged_rows, brute.ragged_rows),
    "repeated_header_rows": (files.repeated_header_rows, brute.repeated_header_rows),
    "check_exists": (requests.check_exists, brute.check_exists),
    "duplicate_requests": (requests.duplicate_requests, brute.duplicate_requests),
    "validate_files": (requests.validate_files, brute.validate_files),
    "pending_files": (ledger.pending_files, brute.pending_files),
    "ledger_latest": (ledger.ledger_latest, brute.ledger_latest),
    "retry_failed": (ledger.retry_failed, brute.retry_failed),
    "intake_outcome_daily": (ledger.intake_outcome_daily, brute.intake_outcome_daily),
    "partition_load": (messages.partition_load, brute.partition_load),
    "partition_offset_gaps": (messages.partition_offset_gaps, brute.partition_offset_gaps),
    "duplicate_messages": (messages.duplicate_messages, brute.duplicate_messages),
    "late_messages": (messages.late_messages, brute.late_messages),
    "message_decode_errors": (messages.message_decode_errors, brute.message_decode_errors),
}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_model(spark, name, tables):
    job, model = CASES[name]
    d = data_dir(tables)
    same_rows(job(spark, d), model(d))
