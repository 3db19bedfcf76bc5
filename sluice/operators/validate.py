"""Validation of requests and files: presence, rows, required columns, verdicts.

File checks come from one pass over each file's bytes (the facts of
:mod:`sluice.plans.versions`); request checks are joins of the request table
with the per-file verdicts, so any number of requests costs one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.functions import text as X

#: Verdicts in the order the checks run; the first that applies wins.
VERDICTS = ("missing_path", "not_found", "empty", "invalid", "ok")


def check_requests(requests: DataFrame) -> DataFrame:
    """Per request: whether it carries a path. Only null is no path."""
    return requests.select("request_id", F.col("path").isNotNull().alias("has_path"))


def check_exists(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Requests with a path that names no CSV file, compared exactly."""
    return (
        requests.where(F.col("path").isNotNull())
        .select("request_id", "path")
        .join(manifest.select("path"), "path", "left_anti")
        .select("request_id", "path")
    )


def check_nonempty(files: DataFrame) -> DataFrame:
    """Per file (with ``n_rows``): data rows and whether there are none."""
    return files.select("path", "n_rows", (F.col("n_rows") == 0).alias("is_empty"))


def with_missing(files: DataFrame, required: Sequence[str] = N.REQUIRED_COLUMNS) -> DataFrame:
    """Add ``missing``: the required names the file's ``header`` lacks."""
    return files.withColumn("missing", X.missing_names("header", required))


def check_required_columns(
    files: DataFrame, required: Sequence[str] = N.REQUIRED_COLUMNS
) -> DataFrame:
    """Per file: its header as read and the required names it lacks."""
    return with_missing(files, required).select("path", "header", "missing")


def verdict_of(n_rows: str = "n_rows", missing: str = "missing") -> F.Column:
    return (
        F.when(F.col(n_rows) == 0, F.lit("empty"))
        .when(F.size(F.col(missing)) > 0, F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )


def file_verdicts(files: DataFrame, required: Sequence[str] = N.REQUIRED_COLUMNS) -> DataFrame:
    """Per CSV file: dataset, rows, missing names and verdict, from one pass over its bytes."""
    return with_missing(files, required).select(
        "path", "dataset", "n_rows", "missing", verdict_of().alias("verdict")
    )


def validate_files(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The verdict of each request: the first failed check, or ``ok``."""
    found = verdicts.select("path", "n_rows", "missing", F.col("verdict").alias("_file_verdict"))
    joined = requests.select("request_id", "path").join(found, "path", "left")
    verdict = (
        F.when(F.col("path").isNull(), F.lit("missing_path"))
        .when(F.col("_file_verdict").isNull(), F.lit("not_found"))
        .otherwise(F.col("_file_verdict"))
    )
    return joined.select("request_id", "path", "n_rows", "missing", verdict.alias("verdict"))


def passed_requests(validated: DataFrame) -> DataFrame:
    """Only the requests whose file may go on to conversion."""
    return validated.where(F.col("verdict") == "ok")


def request_verdict_summary(validated: DataFrame) -> DataFrame:
    """Requests and distinct paths per verdict."""
    return validated.groupBy("verdict").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("distinct_paths"),
    )


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Paths requested more than once, with the first request and the last time."""
    return (
        requests.where(F.col("path").isNotNull())
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min(F.struct("requested_at", "request_id")).alias("_first"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .where(F.col("requests") >= 2)
        .select("path", "requests", F.col("_first.request_id").alias("first_request_id"), "last_requested_at")
    )


def quarantine_rejected(files: DataFrame, required: Sequence[str] = N.REQUIRED_COLUMNS) -> DataFrame:
    """Rejected CSV files (``empty`` or ``invalid``) with reason, missing names and size."""
    return (
        with_missing(files, required)
        .withColumn("verdict", verdict_of())
        .where(F.col("verdict") != "ok")
        .select("path", "dataset", "verdict", "missing", "size")
    )


def unconverted_raw_datasets(verdicts: DataFrame, stems: DataFrame) -> DataFrame:
    """Datasets with no valid file that are not in the curated folder either."""
    per_dataset = verdicts.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("verdict") == "ok").alias("_valid"),
        F.sort_array(F.collect_set("verdict")).alias("verdicts"),
    )
    return (
        per_dataset.where(F.col("_valid") == 0)
        .join(stems.select("dataset").distinct(), "dataset", "left_anti")
        .select("dataset", "files", "verdicts")
    )
