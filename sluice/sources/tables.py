"""Readers for the intake's tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a tables
folder (any Hadoop URI). Reading is lazy: Catalyst prunes columns and pushes
filters into the Parquet scan of whatever query consumes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_FILES = "landing_files"
LANDING_CAPTURES = "landing_captures"
FILE_REQUESTS = "file_requests"
TARGET_CATALOG = "target_catalog"
INTAKE_LEDGER = "intake_ledger"
MESSAGE_LOG = "message_log"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The same table as a stream of its files."""
    schema = read_table(spark, tables_dir, name).schema
    # A pattern, unlike a plain path, may also name a table that is a single file.
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured landing folder: path, modified_at, size, content; one row per capture."""
    return read_table(spark, tables_dir, LANDING_FILES)


def landing_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each landing file was captured: capture_id, path, modified_at, size, captured_at."""
    return read_table(spark, tables_dir, LANDING_CAPTURES)


def file_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation requests: request_id, path, requested_at, requested_by."""
    return read_table(spark, tables_dir, FILE_REQUESTS)


def target_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-level listing of the curated folder: name, type, size, modified_at."""
    return read_table(spark, tables_dir, TARGET_CATALOG)


def intake_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What earlier intake runs recorded per file version."""
    return read_table(spark, tables_dir, INTAKE_LEDGER)


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status message log in the column layout of a Kafka source."""
    return read_table(spark, tables_dir, MESSAGE_LOG)
