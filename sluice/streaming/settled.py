"""Passes on landing files whose upload has finished, so that no half-copied file is processed.

A stream logs the captures of the landing folder, one light row each. :func:`release`
then finds the versions that stayed unchanged long enough. It looks at all captures
in the order of their times, so the order in which they arrived does not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions import names as N
from sluice.operators.archive import folder_exists
from sluice.operators.ledger import VERSION
from sluice.plans.materialize import materialize
from sluice.plans.ranking import with_row_numbers

QUIET = dt.timedelta(hours=1)
LOG_SCHEMA = "path string, modified_at timestamp, size bigint, at timestamp, capture_id bigint"


def log_captures(
    captures: DataFrame, log_dir: str, checkpoint: str, root: str = N.LANDING_ROOT, available_now: bool = True
) -> StreamingQuery:
    """Append each capture of a CSV file to the log once, across restarts.

    A capture without a time counts at the file's modification time.
    """
    csv = captures.where(F.coalesce(N.is_csv_name(N.landing_name("path", root)), F.lit(False)))
    rows = csv.select(*VERSION, F.coalesce("captured_at", "modified_at").alias("at"), "capture_id")
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(log_dir)


def settled_versions(log: DataFrame, quiet: dt.timedelta = QUIET) -> DataFrame:
    """Versions that stayed in place for ``quiet`` before another one followed, and when that was reached.

    Captures are numbered over the whole log and compared with their neighbours by
    number, so a path that is captured constantly is spread over many tasks.
    """
    order = ["path", "at", "capture_id"]
    captures = with_row_numbers(log, order, "n")
    before = captures.select((F.col("n") + 1).alias("n"), F.struct(*VERSION).alias("before"))
    changed = captures.join(before, "n", "left").where(~F.struct(*VERSION).eqNullSafe(F.col("before")))
    stays = with_row_numbers(changed.drop("n", "before"), order, "n")
    following = stays.select((F.col("n") - 1).alias("n"), F.struct("path", "at").alias("next"))
    lasted = F.unix_micros("next.at") - F.unix_micros("at")
    replaced_soon = (F.col("next.path") == F.col("path")) & (lasted < quiet // dt.timedelta(microseconds=1))
    long_enough = stays.join(following, "n", "left").where(~F.coalesce(replaced_soon, F.lit(False)))
    return long_enough.groupBy(*VERSION).agg((F.min("at") + F.lit(quiet)).alias("settled_at"))


def release(log: DataFrame, out_dir: str, quiet: dt.timedelta = QUIET, until: dt.datetime | None = None) -> None:
    """Append the settled versions that ``out_dir`` does not hold yet.

    While files still arrive, ``until`` must be a time whose captures have all been
    logged; versions that settle later wait. Without it the log counts as complete.
    A call that was interrupted is made up for by the next one.
    """
    if until is not None:
        log = log.where(F.col("at") <= F.lit(until))
    settled = settled_versions(log, quiet)
    if until is not None:
        settled = settled.where(F.col("settled_at") <= F.lit(until))
    if folder_exists(log.sparkSession, out_dir):
        settled = settled.join(log.sparkSession.read.parquet(out_dir).select(*VERSION), VERSION, "left_anti")
    materialize(settled).write.mode("append").parquet(out_dir)
