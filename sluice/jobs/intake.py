"""Jobs that write: conversion, raw archive, intake runs, ledger upserts.

Each job writes under a folder it is given; when none is given it takes a
fresh folder under the session's shared checkpoint folder. Results are read
back from what was written, so they show what a reader would see.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.functions import text as X
from sluice.jobs.files import current_facts
from sluice.operators import archive as A
from sluice.operators import catalog as CAT
from sluice.operators import content as K
from sluice.operators import convert as C
from sluice.operators import datasets as D
from sluice.operators import events as EV
from sluice.operators import intake as I
from sluice.operators import ledger as L
from sluice.operators import repair as RP
from sluice.operators import types as TY
from sluice.plans import versions as V
from sluice.plans.materialize import materialize
from sluice.plans.ranking import with_row_numbers
from sluice.sources import tables as T

LIVE_FEED = "/landing/incoming/live feed.csv"


def work_targets(spark: SparkSession, root: str | None = None) -> I.IntakeTargets:
    """Raw, curated, log and ledger folders under ``root`` (or a fresh shared folder)."""
    base = (root or D.staging_dir(spark, "intake")).rstrip("/")
    return I.IntakeTargets(f"{base}/raw", f"{base}/curated", f"{base}/log", f"{base}/ledger")


def _stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CAT.dataset_catalog(T.target_catalog(spark, tables_dir))


def csv_to_parquet(
    spark: SparkSession, tables_dir: str, source: str = LIVE_FEED, target: str | None = None
) -> DataFrame:
    """Convert one landing CSV file's current version and read the target back as cells."""
    landing = T.landing_files(spark, tables_dir).where(F.col("path") == source)
    file = V.current_contents(landing, csv_only=False)
    return C.csv_to_parquet(file, target or D.staging_dir(spark, "csv-to-parquet"))


def parquet_overwrite(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the intake ledger over ``target`` as Snappy Parquet and read it back."""
    C.write_parquet(T.intake_ledger(spark, tables_dir), target)
    return spark.read.parquet(target)


def raw_archive(spark: SparkSession, tables_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Archive each dataset's latest CSV file and read the raw zone back."""
    landing = T.landing_files(spark, tables_dir)
    files = V.current_csv_files(landing, ["sha256"])
    kept = materialize(A.kept_per_dataset(files))
    content = V.attach_content(kept.select(*V.VERSION_KEY), landing).join(kept.select("path", "dataset"), "path")
    raw_dir = raw_dir or D.staging_dir(spark, "raw")
    A.write_raw(content, raw_dir)
    stored = A.read_raw(spark, raw_dir).join(kept.select("dataset"), "dataset", "left_semi")
    return stored.select(
        "dataset", "path", "modified_at", F.length("content").cast("bigint").alias("size"), F.sha2("content", 256).alias("sha256")
    )


def ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed and stored events of every current CSV file."""
    files = V.current_files(T.landing_files(spark, tables_dir))
    return EV.ingest_events(files).drop("dataset")


def _pending_facts(spark: SparkSession, tables_dir: str, ledger: DataFrame) -> DataFrame:
    return V.current_csv_files(T.landing_files(spark, tables_dir), ["n_rows", "header"], handled=L.handled_versions(ledger))


def ingest_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store every pending file under its dataset in the raw zone and announce it.

    Stored versions are recorded last, so a later call with the same ``root``
    takes only new ones and a stopped call loses none.
    """
    targets = work_targets(spark, root)
    landing = T.landing_files(spark, tables_dir)
    record = f"{targets.ledger_dir}-stored"
    handled = L.handled_versions(T.intake_ledger(spark, tables_dir))
    if A.folder_exists(spark, record):
        handled = handled.unionByName(spark.read.parquet(record).select(*L.VERSION))
    pending = materialize(V.current_csv_files(landing, handled=handled))
    events = EV.ingest_events(pending)
    if pending.isEmpty():
        return events
    kept = materialize(A.kept_per_dataset(pending))
    content = V.attach_content(kept.select(*V.VERSION_KEY), landing).join(kept.select("path", "dataset"), "path")
    A.write_raw(content, targets.raw_dir)
    I.publish(events, targets.log_dir)
    pending.select(*L.VERSION, "dataset", F.current_timestamp().alias("stored_at")).write.mode("append").parquet(record)
    return events


def _winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = current_facts(spark, tables_dir, "n_rows", "header", "sha256")
    return C.valid_winners(files, _stems(spark, tables_dir))


def convert_valid_files(
    spark: SparkSession, tables_dir: str, curated_dir: str | None = None, log_dir: str | None = None
) -> DataFrame:
    """Write each dataset's latest valid file to its Parquet folder; announce each write."""
    landing = T.landing_files(spark, tables_dir)
    winners = materialize(_winners(spark, tables_dir))
    written = winners.where(F.col("status") == "written")
    if not written.isEmpty():
        files = V.attach_content(written.select(*V.VERSION_KEY, "dataset"), landing)
        failures = D.write_files(files.repartition("dataset"), written, curated_dir or D.staging_dir(spark, "curated"))
        if failures:
            winners = winners.withColumn(
                "status", F.when(F.col("dataset").isin(list(failures)), F.lit("failed")).otherwise(F.col("status"))
            )
    events = EV.conversion_events(winners).join(winners.select("dataset", "path"), "dataset").select(
        "path", "seq", "code", "audience", F.col("target_file").alias("file"), "dataset", "text"
    )
    I.publish(events, log_dir or D.staging_dir(spark, "convert-log"))
    return winners.select("dataset", "path", "n_rows", "columns", "overwrites", "status")


def conversion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted or overwritten event per dataset conversion writes."""
    return EV.conversion_events(_winners(spark, tables_dir))


def catalog_refresh(
    spark: SparkSession, tables_dir: str, catalog_dir: str | None = None, curated_dir: str | None = None
) -> DataFrame:
    """Convert the valid files, enter their datasets in the catalog table, and tell which are new there.

    ``catalog_dir`` gets the catalog as it is afterwards, in the columns of the given one.
    """
    catalog, stems = T.target_catalog(spark, tables_dir), materialize(_stems(spark, tables_dir))
    converted = convert_valid_files(spark, tables_dir, curated_dir)
    written = materialize(converted.where(F.col("status") == "written").select("dataset"))
    folders = written.select(
        F.concat("dataset", F.lit(".parquet")).alias("name"),
        F.lit("DIRECTORY").alias("type"),
        F.lit(0).cast("bigint").alias("size"),
        F.current_timestamp().alias("modified_at"),
    )
    merged = catalog.join(folders.select("name"), "name", "left_anti").unionByName(folders)
    materialize(merged).write.mode("overwrite").parquet(catalog_dir or D.staging_dir(spark, "catalog"))
    return CAT.catalog_refresh(stems, written)


def bulk_convert_by_header(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the winning valid files as one table per header, partitioned by dataset."""
    landing = T.landing_files(spark, tables_dir)
    winners = materialize(_winners(spark, tables_dir).where(F.col("status") == "written"))
    if not winners.isEmpty():
        files = V.attach_content(winners.select(*V.VERSION_KEY, "dataset"), landing)
        D.write_header_tables(files.repartition("dataset"), winners, out_dir or D.staging_dir(spark, "bulk"))
    return winners.select("dataset", F.col("columns").alias("group_header"), "n_rows")


def type_datasets(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Write the datasets of the winning valid files with typed columns, apart from the all-text ones."""
    landing = T.landing_files(spark, tables_dir)
    winners = materialize(_winners(spark, tables_dir).where(F.col("status") == "written"))
    content = V.attach_content(winners.select(*V.VERSION_KEY), landing).join(winners.select("path", "dataset"), "path")
    return TY.write_typed(content, winners.select("dataset", "header", "columns"), typed_dir or D.staging_dir(spark, "typed"))


def run_intake(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    run_id: int | None = None,
    after_write: Callable[[str], None] | None = None,
    on_planned: Callable[[DataFrame], None] | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """One intake run over all pending files; returns its events.

    ``known`` holds further ledger records of versions that are done.
    """
    targets = work_targets(spark, root)
    given = T.intake_ledger(spark, tables_dir)
    if known is not None:
        given = given.unionByName(known, allowMissingColumns=True)
    ledger = I.read_ledger(spark, targets.ledger_dir, given)
    stems = _stems(spark, tables_dir).unionByName(
        ledger.where(F.col("outcome").isin("converted", "overwritten") & F.col("dataset").isNotNull()).select("dataset")
    )
    files = _pending_facts(spark, tables_dir, ledger)
    return I.run(
        files,
        T.landing_files(spark, tables_dir),
        stems,
        targets,
        run_id if run_id is not None else I.now_run_id(),
        written=L.written_versions(ledger),
        after_write=after_write,
        on_planned=on_planned,
    ).select(*I.EVENT_COLUMNS)


def intake_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and files per event code of one intake run."""
    events = run_intake(spark, tables_dir)
    return events.groupBy("code", "audience").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("path").alias("files")
    )


def publish_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the intake and read back the messages it published."""
    base = (root or D.staging_dir(spark, "publish")).rstrip("/")
    run_intake(spark, tables_dir, root=base)
    return I.read_log(spark, work_targets(spark, base).log_dir).select("key", "value", "topic")


class _Stop(Exception):
    pass


def rerun_intake(spark: SparkSession, tables_dir: str, stop_after: str = "raw", root: str | None = None) -> DataFrame:
    """Stop a run after one of its writes, start again, and return the (path, code) pairs of both.

    ``stop_after`` names the write step: ``raw``, ``curated``, ``log`` or
    ``ledger``. A third run must find nothing pending; it raises if it emits
    events.
    """
    base = (root or D.staging_dir(spark, "rerun")).rstrip("/")
    first: list[DataFrame] = []

    def stop(step: str) -> None:
        if step == stop_after:
            raise _Stop(step)

    try:
        run_intake(spark, tables_dir, root=base, after_write=stop, on_planned=first.append)
    except _Stop:
        pass
    second = materialize(run_intake(spark, tables_dir, root=base))
    third = run_intake(spark, tables_dir, root=base)
    if not third.isEmpty():
        raise RuntimeError("a third intake run still found pending files")
    pairs = second.select("path", "code")
    for ev in first:
        pairs = pairs.unionByName(ev.select("path", "code"))
    return pairs.distinct()


def drain_backlog(spark: SparkSession, tables_dir: str, k: int = 1, root: str | None = None) -> DataFrame:
    """Intake rounds of at most ``k`` files, oldest first, until nothing is pending.

    A version is taken once, whatever its outcome.
    """
    targets = work_targets(spark, root)
    landing, given, catalog = T.landing_files(spark, tables_dir), T.intake_ledger(spark, tables_dir), _stems(spark, tables_dir)
    attempted = materialize(I.read_ledger(spark, targets.ledger_dir).select(*L.VERSION))
    done = L.handled_versions(given).unionByName(attempted).distinct()
    pending = with_row_numbers(V.current_csv_files(landing, ["n_rows", "header"], handled=done), ["modified_at", "path"], "_n")
    pending = materialize(pending.withColumn("round", F.ceil(F.col("_n") / k).cast("bigint")).drop("_n"))
    left = pending
    while not left.isEmpty():
        ledger = I.read_ledger(spark, targets.ledger_dir, given)
        converted = ledger.where(F.col("outcome").isin("converted", "overwritten") & F.col("dataset").isNotNull())
        stems = materialize(catalog.unionByName(converted.select("dataset")).distinct())
        failed = I.run_rounds(left, landing, stems, targets)
        if failed is None:
            break
        # A run of its own records what went wrong; later rounds are planned anew, as they may depend on it.
        ledger = I.read_ledger(spark, targets.ledger_dir).where(F.col("outcome").isin("converted", "overwritten"))
        I.run(left.where(F.col("round") == failed).drop("round"), landing, stems.unionByName(ledger.select("dataset")), targets, run_id=failed)
        left = materialize(left.where(F.col("round") > failed))
    taken = I.read_ledger(spark, targets.ledger_dir).join(pending.select(*L.VERSION), L.VERSION, "left_semi")
    return taken.select("path", F.col("run_id").alias("round"), "outcome")


def ledger_merge(spark: SparkSession, tables_dir: str, run_id: int = 9_999_999_999, ledger_dir: str | None = None) -> DataFrame:
    """Run the intake, upsert its outcomes into the ledger table ``ledger_dir``, and read that back.

    A new table starts with the latest records of the given ledger. Versions that an
    earlier run put into the table are not handled again.
    """
    root = D.staging_dir(spark, "merge")
    target = ledger_dir or f"{root}/merged-ledger"
    given = T.intake_ledger(spark, tables_dir)
    known = None
    if A.folder_exists(spark, target):
        known = materialize(L.read_merged(spark, target))
    events = materialize(run_intake(spark, tables_dir, root=root, run_id=run_id, known=known))
    outcomes = I.outcomes_of(events).join(V.current_files(T.landing_files(spark, tables_dir)).select(*L.VERSION), "path")
    if known is None:
        L.upsert(target, L.ledger_latest(given))
    L.upsert(target, outcomes.withColumn("run_id", F.lit(run_id).cast("bigint")))
    return L.read_merged(spark, target)


def quarantine_rejected(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rejected files with reason, written with their raw bytes to a quarantine table."""
    from sluice.operators import validate as Q

    landing = T.landing_files(spark, tables_dir)
    facts = current_facts(spark, tables_dir, "n_rows", "header", "sha256")
    rejected = materialize(Q.quarantine_rejected(facts).join(facts.select(*V.VERSION_KEY), ["path", "size"]))
    content = V.attach_content(rejected.select(*V.VERSION_KEY), landing)
    table = content.join(rejected.drop("modified_at", "size", "sha256"), "path")
    table.write.mode("overwrite").parquet(quarantine_dir or D.staging_dir(spark, "quarantine"))
    return rejected.select("path", "dataset", "verdict", "missing", "size")


def repair_rejected(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Convert rejected files whose only faults are encoding, separator or spelling, and announce each file's outcome."""
    base = (root or D.staging_dir(spark, "repair")).rstrip("/")
    landing = T.landing_files(spark, tables_dir)
    facts = materialize(current_facts(spark, tables_dir, "n_rows", "header", "sha256").where("n_rows > 0"))
    lacking = F.size(X.missing_names("header")) > 0
    clashing = F.size(K.colliding_names("header", "columns")) > 0
    valid = facts.withColumn("columns", N.clean_column_names("header")).where(~lacking & ~clashing)
    rejected = materialize(facts.where(lacking).select(*V.VERSION_KEY, "dataset"))
    content = V.attach_content(rejected.select(*V.VERSION_KEY), landing, keys_materialized=True)
    content = content.select("path", "modified_at", "content").join(rejected.select("path", "dataset"), "path")
    files = materialize(RP.with_outcome(RP.judged(content), valid))
    converted = files.where("outcome = 'converted'")
    if not converted.isEmpty():
        RP.write_repaired(content.join(converted.select("path"), "path", "left_semi"), converted.select("dataset", "header"), f"{base}/curated")
    events = files.select(
        "path", F.lit(4).alias("seq"), F.col("outcome").alias("code"), F.lit("user").alias("audience"),
        F.concat("dataset", F.lit(".csv")).alias("file"), "dataset",
        F.concat(F.lit("Repair of "), N.file_of("path"), F.lit(": "), "outcome").alias("text"),
    )
    I.publish(events, f"{base}/log")
    return files.select("path", "dataset", "encoding", "separator", "missing", "n_rows", "outcome")


def report_per_dataset(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Profile each dataset conversion writes and post the report to the user topic."""
    from sluice.operators import report as R

    base = (root or D.staging_dir(spark, "reports")).rstrip("/")
    landing = T.landing_files(spark, tables_dir)
    winners = materialize(_winners(spark, tables_dir).where(F.col("status") == "written"))
    content = V.attach_content(winners.select(*V.VERSION_KEY), landing).join(winners.select("path", "dataset"), "path")
    reports = materialize(R.dataset_reports(content))
    reports.write.mode("overwrite").parquet(f"{base}/reports")
    I.publish(
        reports.select(
            "path", F.lit(5).alias("seq"), F.lit("report").alias("code"), F.lit("user").alias("audience"),
            F.concat("dataset", F.lit(".parquet")).alias("file"), "dataset", "text",
        ),
        f"{base}/log",
    )
    return reports
