"""Jobs that bring datasets back from past uploads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import restore as R
from sluice.operators.datasets import staging_dir
from sluice.sources import tables as T
from sluice.sources.folders import list_folder


def restore_lost_datasets(spark: SparkSession, tables_dir: str, curated_dir: str | None = None) -> DataFrame:
    """Rebuild datasets that the ledger records as converted but that the curated folder has lost.

    Datasets that the catalog or ``curated_dir`` holds are left alone, so a second
    run with the same folder restores nothing.
    """
    curated_dir = curated_dir or staging_dir(spark, "restored")
    present = T.target_catalog(spark, tables_dir).select("name").unionByName(list_folder(spark, curated_dir).select("name"))
    lost = R.lost_versions(T.intake_ledger(spark, tables_dir), present)
    return R.restore_lost(T.landing_files(spark, tables_dir), lost, curated_dir)


def restore_as_of(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
    restored_dir: str | None = None,
) -> DataFrame:
    """Rebuild every dataset as it stood at ``as_of``, in a folder apart from the present ones."""
    landing, captures = T.landing_files(spark, tables_dir), T.landing_captures(spark, tables_dir)
    return R.restore_as_of(landing, captures, as_of, restored_dir or staging_dir(spark, "as-of"))
