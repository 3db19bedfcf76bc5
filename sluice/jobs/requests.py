"""Jobs over validation requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.landing import CURRENT_CSV_FILES_CTE
from sluice.operators import catalog as CAT
from sluice.operators import datasets as D
from sluice.operators import events as EV
from sluice.operators import manifest as M
from sluice.operators import validate as Q
from sluice.operators.intake import publish
from sluice.operators.requests import serve_requests
from sluice.plans import versions as V
from sluice.plans.materialize import broadcast_if_small, materialize
from sluice.sources import tables as T


def check_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each validation request carries a path."""
    return Q.check_requests(T.file_requests(spark, tables_dir))


def check_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose path names no CSV file."""
    manifest = M.file_manifest(T.landing_files(spark, tables_dir))
    return Q.check_exists(T.file_requests(spark, tables_dir), manifest)


def duplicate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths requested more than once."""
    return Q.duplicate_requests(T.file_requests(spark, tables_dir))


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Only requested files are read and parsed: the landing scan is cut to the
    # requested paths (broadcast when their count is small) before any work.
    requests_df = T.file_requests(spark, tables_dir)
    wanted = materialize(requests_df.where(F.col("path").isNotNull()).select("path").distinct())
    landing = T.landing_files(spark, tables_dir).join(broadcast_if_small(wanted), "path", "left_semi")
    verdicts = Q.file_verdicts(V.current_csv_files(landing, ["n_rows", "header"]))
    return Q.validate_files(requests_df, verdicts)


def validate_files(
    spark: SparkSession,
    tables_dir: str,
    passed_dir: str | None = None,
    sink: str | Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Verdict of each validation request: its first failed check, or ok.

    Announces every verdict and writes the requests that passed to ``passed_dir``, for
    conversion to take up. :func:`run_requests` does both steps at once.
    """
    validated = materialize(_validated(spark, tables_dir))
    events = EV.validation_events(validated).join(validated.select("request_id", "path"), "request_id")
    publish(events, sink or D.staging_dir(spark, "validation-log"))
    Q.passed_requests(validated).write.mode("overwrite").parquet(passed_dir or D.staging_dir(spark, "passed"))
    return validated


def validation_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validation event per request."""
    return EV.validation_events(_validated(spark, tables_dir))


def request_verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct paths per verdict."""
    return Q.request_verdict_summary(_validated(spark, tables_dir))


def run_requests(
    spark: SparkSession,
    tables_dir: str,
    curated_dir: str | None = None,
    sink: str | Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Serve all requests: validate each file, convert the good ones, announce every result."""
    requested, landing = T.file_requests(spark, tables_dir), T.landing_files(spark, tables_dir)
    wanted = materialize(requested.where(F.col("path").isNotNull()).select("path").distinct())
    landing = landing.join(broadcast_if_small(wanted), "path", "left_semi")
    files = materialize(V.current_csv_files(landing, ["n_rows", "header"]))

    curated_dir = curated_dir or D.staging_dir(spark, "curated")

    def write(chosen: DataFrame) -> dict[str, str]:
        content = V.attach_content(chosen.select(*V.VERSION_KEY, "dataset"), landing)
        return D.write_files(content.repartition("dataset"), chosen, curated_dir)

    stems = CAT.dataset_catalog(T.target_catalog(spark, tables_dir))
    return serve_requests(
        requested,
        files,
        stems,
        write,
        sink or D.staging_dir(spark, "requests-log"),
    )


# SQL over the same tables (DuckDB dialect), stating what the jobs above return.

REQUESTS_WITH_PATH_SQL = "SELECT request_id, path IS NOT NULL AS has_path FROM file_requests"

REQUESTS_NOT_FOUND_SQL = f"""
WITH {CURRENT_CSV_FILES_CTE}
SELECT request_id, path FROM file_requests r
WHERE path IS NOT NULL AND NOT EXISTS (SELECT 1 FROM current_csv c WHERE c.path = r.path)
"""

REPEATED_REQUEST_PATHS_SQL = """
SELECT path, count(*) AS requests,
       arg_min(request_id, (requested_at, request_id)) AS first_request_id,
       max(requested_at) AS last_requested_at
FROM file_requests WHERE path IS NOT NULL GROUP BY path HAVING count(*) >= 2
"""
