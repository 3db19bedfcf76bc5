"""Jobs over every upload of the landing files, current or not."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import uploads as U
from sluice.operators.convert import staging_dir
from sluice.sources import tables as T
from sluice.streaming import settled as S


def upload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each re-upload changed against the version it replaced."""
    return U.upload_changes(T.landing_files(spark, tables_dir))


def measurement_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All uploads merged into one series of readings per dataset, stored under ``root``.

    A later call with the same ``root`` adds new uploads to that series.
    """
    root = (root or staging_dir(spark, "readings")).rstrip("/")
    U.add_readings(T.landing_files(spark, tables_dir), f"{root}/series", f"{root}/unreadable")
    return U.read_series(spark, f"{root}/series")


def hourly_readings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Readings of :func:`measurement_history` summarised per dataset, column and hour."""
    return U.hourly_readings(measurement_history(spark, tables_dir, root))


def recording_sessions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """When each dataset's source ran without a pause of over a minute, from :func:`measurement_history`."""
    return U.recording_sessions(measurement_history(spark, tables_dir, root))


def landing_capture_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 99th percentile and greatest capture lag per folder, to size a stream's watermark."""
    return U.capture_lag(T.landing_captures(spark, tables_dir))


def settled_uploads(
    spark: SparkSession, tables_dir: str, quiet: dt.timedelta = S.QUIET, root: str | None = None
) -> DataFrame:
    """Pass on each landing file version once it has stayed unchanged for ``quiet``.

    The captures are read as a stream. A later call with the same ``root`` goes on
    where the last one stopped.
    """
    root = (root or staging_dir(spark, "settled")).rstrip("/")
    S.log_captures(T.stream_table(spark, tables_dir, T.LANDING_CAPTURES), f"{root}/log", f"{root}/checkpoint").awaitTermination()
    S.release(spark.read.schema(S.LOG_SCHEMA).parquet(f"{root}/log"), f"{root}/settled", quiet)
    return spark.read.parquet(f"{root}/settled")
