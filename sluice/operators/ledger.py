"""The intake ledger: which file versions earlier runs handled, and how.

A file version is (path, modified_at, size). Every operator here is a join
or aggregate over those light keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.archive import folder_exists
from sluice.plans.materialize import materialize

VERSION = ["path", "modified_at", "size"]
#: Outcomes a run records per handled file version.
OUTCOMES = ("converted", "overwritten", "empty", "invalid", "failed")
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def handled_versions(ledger: DataFrame) -> DataFrame:
    """Versions some run finished: any outcome but ``failed``.

    A ledger that runs write also has the column ``final``, true for a failure
    that no retry can mend, such as clashing column names.
    """
    done = F.col("outcome") != "failed"
    if "final" in ledger.columns:
        done = done | F.col("final")
    return ledger.where(done).select(*VERSION).distinct()


def written_versions(ledger: DataFrame) -> DataFrame:
    """Per dataset, the (modified_at, path, size) of the version its curated folder holds."""
    return (
        ledger.where(F.col("outcome").isin("converted", "overwritten") & F.col("dataset").isNotNull())
        .groupBy("dataset")
        .agg(F.max(F.struct("modified_at", "path", "size")).alias("_w"))
        .select("dataset", "_w.modified_at", "_w.path", "_w.size")
    )


def pending_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current CSV files whose version no run has finished; failures are retried."""
    return manifest.join(handled_versions(ledger), VERSION, "left_anti")


def ledger_latest(ledger: DataFrame) -> DataFrame:
    """Latest record per version (by recorded_at, run_id, outcome) and how often it was written."""
    latest = F.max(F.struct("recorded_at", "run_id", "outcome", "error"))
    return (
        ledger.groupBy(*VERSION)
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("writes"))
        .select(
            *VERSION,
            F.col("_l.outcome").alias("outcome"),
            F.col("_l.error").alias("error"),
            F.col("_l.run_id").alias("run_id"),
            F.col("_l.recorded_at").alias("recorded_at"),
            "writes",
        )
    )


def retry_failed(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current versions recorded only as failures: attempts and the last error."""
    records = ledger.join(manifest.select(*VERSION), VERSION, "left_semi")
    return (
        records.groupBy(*VERSION)
        .agg(
            F.count_if(F.col("outcome") != "failed").alias("_done"),
            F.count_distinct("run_id").alias("attempts"),
            F.max(F.struct("recorded_at", "run_id", "error")).alias("_last"),
        )
        .where(F.col("_done") == 0)
        .select(*VERSION, "attempts", F.col("_last.error").alias("last_error"))
    )


def pending_backlog_age(
    pending: DataFrame, as_of: dt.datetime = dt.datetime(2026, 4, 5, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Hours each pending file has waited since its modification time."""
    as_of_micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    age = (F.lit(as_of_micros) - F.unix_micros("modified_at")) / F.lit(float(MICROS_PER_HOUR))
    return pending.select("path", "modified_at", age.cast("double").alias("age_hours"))


def utc_day(ts: str) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def intake_outcome_daily(ledger: DataFrame) -> DataFrame:
    """Handled files and bytes per UTC day of recording and outcome; repeats count once."""
    return (
        ledger.distinct()
        .groupBy(utc_day("recorded_at").alias("day"), "outcome")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes"))
    )


#: Parts of a ledger table; an upsert rewrites only those that hold its versions.
BUCKETS = 64
MERGED_SCHEMA = "path string, modified_at timestamp, size bigint, outcome string, run_id bigint"


def read_merged(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """A ledger table with one row for each version, as :func:`upsert` writes it."""
    return spark.read.schema(MERGED_SCHEMA).parquet(ledger_dir).drop("bucket")


def upsert(ledger_dir: str, rows: DataFrame) -> None:
    """Put ``rows`` (a version, outcome, run_id) into a ledger table; they replace rows of the same version.

    Null key parts are equal to each other. The same upsert again changes nothing.
    """
    spark, bucket = rows.sparkSession, F.pmod(F.xxhash64(*VERSION), F.lit(BUCKETS)).cast("int")
    new = materialize(rows.select(*VERSION, "outcome", "run_id").withColumn("bucket", bucket))
    if folder_exists(spark, ledger_dir):
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        held = spark.read.schema(MERGED_SCHEMA + ", bucket int").parquet(ledger_dir).where(F.col("bucket").isin(touched))
        same = [F.col(f"held.{c}").eqNullSafe(F.col(f"new.{c}")) for c in VERSION]
        kept = held.alias("held").join(new.alias("new"), same, "left_anti")
        new = materialize(kept.unionByName(new))
    # One task writes a bucket, so that buckets stay single files.
    out = new.repartition("bucket").write.mode("overwrite").partitionBy("bucket")
    out.option("partitionOverwriteMode", "dynamic").parquet(ledger_dir)
