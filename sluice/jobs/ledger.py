"""Jobs over the intake ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.landing import CURRENT_CSV_FILES_CTE
from sluice.operators import ledger as L
from sluice.operators import manifest as M
from sluice.sources import tables as T


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.file_manifest(T.landing_files(spark, tables_dir))


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current CSV files no intake run has finished."""
    return L.pending_files(_manifest(spark, tables_dir), T.intake_ledger(spark, tables_dir)).select(
        "path", "modified_at", "size"
    )


def ledger_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ledger record per file version."""
    return L.ledger_latest(T.intake_ledger(spark, tables_dir))


def retry_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current file versions recorded only as failures."""
    return L.retry_failed(_manifest(spark, tables_dir), T.intake_ledger(spark, tables_dir))


def pending_backlog_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours each pending file has waited."""
    return L.pending_backlog_age(pending_files(spark, tables_dir))


def intake_outcome_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handled files and bytes per UTC day and outcome."""
    return L.intake_outcome_daily(T.intake_ledger(spark, tables_dir))


# SQL over the same tables (DuckDB dialect), stating what the jobs above return.

UNHANDLED_CSV_FILES_SQL = f"""
WITH {CURRENT_CSV_FILES_CTE}
SELECT c.path, c.modified_at, c.size FROM current_csv c
WHERE NOT EXISTS (
  SELECT 1 FROM intake_ledger l
  WHERE l.path = c.path AND l.modified_at = c.modified_at AND l.size = c.size AND l.outcome <> 'failed')
"""

LATEST_LEDGER_RECORDS_SQL = """
SELECT path, modified_at, size, outcome, error, run_id, recorded_at, writes FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY path, modified_at, size) AS writes
  FROM intake_ledger
  WINDOW w AS (PARTITION BY path, modified_at, size ORDER BY recorded_at DESC, run_id DESC, outcome DESC)
) WHERE rn = 1
"""

DAILY_OUTCOMES_SQL = """
SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, outcome, count(*) AS files, sum(size) AS bytes
FROM (SELECT DISTINCT * FROM intake_ledger) GROUP BY 1, 2
"""

FAILED_ONLY_SQL = f"""
WITH {CURRENT_CSV_FILES_CTE},
rec AS (
  SELECT l.* FROM intake_ledger l JOIN current_csv c
    ON l.path = c.path AND l.modified_at = c.modified_at AND l.size = c.size
)
SELECT path, modified_at, size, count(DISTINCT run_id) AS attempts,
       arg_max(error, (recorded_at, run_id)) AS last_error
FROM rec GROUP BY path, modified_at, size
HAVING count(*) FILTER (WHERE outcome <> 'failed') = 0
"""

BACKLOG_AGE_SQL = f"""
WITH pending AS ({UNHANDLED_CSV_FILES_SQL})
SELECT path, modified_at,
       (epoch_us(TIMESTAMPTZ '2026-04-05 00:00:00+00') - epoch_us(modified_at)) / 3600000000.0 AS age_hours
FROM pending
"""
