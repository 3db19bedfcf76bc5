"""Rebuilds datasets from past uploads: those that were lost, or all as they stood at some moment.

Sources are chosen from light columns; only the chosen uploads are read again and written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.operators import datasets as D
from sluice.operators import uploads as U
from sluice.operators.ledger import VERSION
from sluice.plans import versions as V
from sluice.plans.materialize import broadcast_if_small, materialize

#: Of several uploads of a dataset the greatest in this order counts; ``nth`` orders equal ones by their bytes.
_ORDER = ["modified_at", "path", "size", "nth"]
_SOURCE = [*_ORDER, "n_rows", "header"]


def lost_versions(ledger: DataFrame, catalog: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """File versions that were converted and whose dataset is no longer in the curated folder."""
    converted = ledger.where(F.col("outcome").isin("converted", "overwritten")).select(*VERSION).distinct()
    named = V.with_names(converted, root).where("is_csv").withColumn("name", F.concat("dataset", F.lit(".parquet")))
    return named.join(catalog.select("name"), "name", "left_anti").select(*VERSION, "dataset")


def restore_lost(landing: DataFrame, lost: DataFrame, curated_dir: str, root: str = N.LANDING_ROOT) -> DataFrame:
    """Write each dataset of ``lost`` again from the latest of its converted versions that still exists.

    One row per lost dataset; ``status`` is ``unrecoverable`` where no source is left.
    """
    lost = materialize(lost)
    uploads = U.csv_uploads(landing.join(broadcast_if_small(lost.select(*VERSION)), VERSION, "left_semi"), root)
    sources = V.with_names(U.convertible(uploads), root)
    best = sources.groupBy("dataset").agg(F.max(F.struct(*_SOURCE)).alias("source"))
    chosen = materialize(best.select("dataset", "source.*"))
    _write(uploads, chosen, curated_dir)
    status = F.when(F.col("path").isNull(), F.lit("unrecoverable")).otherwise(F.lit("restored"))
    found = lost.select("dataset").distinct().join(chosen, "dataset", "left")
    return found.select("dataset", status.alias("status"), "path", "modified_at", "n_rows")


def restore_as_of(
    landing: DataFrame, captures: DataFrame, as_of: dt.datetime, restored_dir: str, root: str = N.LANDING_ROOT
) -> DataFrame:
    """Write every dataset as it stood at ``as_of`` to ``restored_dir``.

    ``status`` tells whether the version of that time is still the latest (``same``),
    an ``older`` one, or ``absent``. A capture without a time counts at the file's own.
    """
    moment = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    there = captures.where(F.unix_micros(F.coalesce("captured_at", "modified_at")) <= moment).select(*VERSION).distinct()
    there = broadcast_if_small(materialize(there.withColumn("there", F.lit(True))))
    uploads = U.csv_uploads(landing, root)
    sources = V.with_names(U.convertible(uploads), root).select("dataset", *_SOURCE).join(there, VERSION, "left")
    source = F.struct(*_SOURCE)
    best = materialize(sources.groupBy("dataset").agg(F.max(source).alias("latest"), F.max(F.when(F.col("there"), source)).alias("source")))
    _write(uploads, best.where("source IS NOT NULL").select("dataset", "source.*"), restored_dir)
    status = (
        F.when(F.col("source").isNull(), F.lit("absent")).when(F.col("source") == F.col("latest"), F.lit("same")).otherwise(F.lit("older"))
    )
    return best.select("dataset", status.alias("status"), "source.path", "source.modified_at", "source.n_rows")


def _write(uploads: DataFrame, chosen: DataFrame, folder: str) -> None:
    """Write the ``chosen`` upload of each dataset to its Parquet folder below ``folder``."""
    if chosen.isEmpty():
        return
    files = uploads.join(broadcast_if_small(chosen.select("dataset", *_ORDER)), _ORDER)
    failures = D.write_files(files.repartition("dataset"), chosen, folder)
    if failures:
        raise RuntimeError(f"datasets not restored: {failures}")
