"""The curated folder as a catalog of dataset stems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import names as N


def dataset_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct stems of the curated folder's entries, any type or extension."""
    return catalog.select(N.stem_of("name").alias("dataset")).distinct()


def flag_overwrites(files: DataFrame, stems: DataFrame) -> DataFrame:
    """``files`` (with ``dataset``) plus ``overwrites``: the dataset is already a curated stem."""
    hits = stems.select("dataset").distinct().withColumn("_hit", F.lit(True))
    return (
        files.join(hits, "dataset", "left")
        .withColumn("overwrites", F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_hit")
    )


def stale_catalog_datasets(catalog: DataFrame, datasets: DataFrame) -> DataFrame:
    """Curated ``<stem>.parquet`` folders whose stem no current CSV file cleans to."""
    entries = catalog.where(
        (F.col("type") == "DIRECTORY")
        & (N.extension_of("name") == ".parquet")
    ).select("name", N.stem_of("name").alias("dataset"), "modified_at")
    return entries.join(datasets.select("dataset").distinct(), "dataset", "left_anti").select(
        "name", "dataset", "modified_at"
    )


def catalog_refresh(stems: DataFrame, written: DataFrame) -> DataFrame:
    """Per dataset in the catalog or written now: ``added``, ``replaced`` or ``kept``."""
    before = stems.select("dataset").distinct().withColumn("_before", F.lit(True))
    now = written.select("dataset").distinct().withColumn("_written", F.lit(True))
    both = before.join(now, "dataset", "full")
    status = (
        F.when(F.col("_written") & F.col("_before"), F.lit("replaced"))
        .when(F.col("_written"), F.lit("added"))
        .otherwise(F.lit("kept"))
    )
    return both.select("dataset", status.alias("status"))
