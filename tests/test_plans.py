"""Physical plans: pruning, pushdown, no Python in the hot path, no needless shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.jobs import files, landing, ledger, messages
from sluice.operators import convert as C
from sluice.plans.materialize import materialize
from sluice.sources import tables as T
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_manifest_never_reads_file_bytes(spark):
    plan = plan_of(landing.file_manifest(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scans and all("content" not in line for line in scans)


@pytest.mark.parametrize(
    "job", [files.file_verdicts, files.csv_scan, files.check_required_columns, files.sanitize_columns]
)
def test_no_python_in_file_checks(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_current_version_aggregates_partially_before_the_shuffle(spark):
    plan = plan_of(files.check_nonempty(spark, data_dir("sf0.01")))
    assert "partial_max" in plan and "partial_first" in plan


def test_staging_rows_does_not_shuffle(spark):
    landing_df = T.landing_files(spark, data_dir("sf0.01")).withColumn("dataset", F.col("path"))
    plan = plan_of(C.parsed_rows(landing_df, keep=("dataset",)))
    assert "Exchange" not in plan


def test_ledger_filter_reaches_the_scan(spark):
    plan = plan_of(ledger.pending_files(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "intake_ledger" in line]
    assert any("Not(EqualTo(outcome,failed))" in s for s in scans)


def test_message_order_checks_window_by_bucket(spark):
    plan = plan_of(messages.partition_offset_gaps(spark, data_dir("sf0.01")))
    window_specs = [line for line in plan.splitlines() if "Window [" in line]
    assert any("_b" in line for line in window_specs)


def test_small_materialized_tables_have_few_partitions(spark):
    counts = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert counts.count() == 7 and counts.rdd.getNumPartitions() == 1
