"""The intake over real folders: a landing folder in, raw, curated, log and ledger folders out.

This is the deployment form of :func:`sluice.jobs.intake.run_intake`: the
landing frame comes from Spark's ``binaryFile`` source, the curated catalog
from a one-level listing of the curated folder, and the ledger is the
folder this job appends to, so a rerun takes only new or changed files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import catalog as CAT
from sluice.operators import datasets as D
from sluice.operators import intake as I
from sluice.operators import ledger as L
from sluice.operators.requests import serve_requests
from sluice.plans import versions as V
from sluice.plans.materialize import broadcast_if_small, materialize
from sluice.sources.folders import list_folder
from sluice.sources.landing import read_landing_folder, watch_landing_folder
from sluice.sources.lines import facts_from_lines, file_lines
from sluice.streaming import intake as SI


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder's fully qualified URI, as file sources report paths under it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def run_folder_intake(
    spark: SparkSession,
    landing_dir: str,
    curated_dir: str,
    raw_dir: str,
    log_dir: str,
    ledger_dir: str,
    run_id: int | None = None,
) -> DataFrame:
    """One intake run over the files of ``landing_dir`` that the ledger has not handled."""
    root = qualified(spark, landing_dir) + "/"
    landing = read_landing_folder(spark, landing_dir)
    targets = I.IntakeTargets(raw_dir, curated_dir, log_dir, ledger_dir)
    ledger = I.read_ledger(spark, ledger_dir)
    stems = CAT.dataset_catalog(list_folder(spark, curated_dir))
    pending = V.current_csv_files(landing, ["n_rows", "header"], root=root, handled=L.handled_versions(ledger))
    events = I.run(
        pending,
        landing,
        stems,
        targets,
        run_id if run_id is not None else I.now_run_id(),
        written=L.written_versions(ledger),
    )
    return events.select(*I.EVENT_COLUMNS)


def run_folder_requests(
    spark: SparkSession, requests: DataFrame, landing_dir: str, curated_dir: str, sink: str | Callable[[DataFrame], None]
) -> DataFrame:
    """Validate and convert the requested files of ``landing_dir``, which may have any size.

    ``requests`` holds request_id, path and requested_at; paths are full ones, as file
    sources report them. See :func:`sluice.operators.requests.serve_requests`.
    """
    manifest = V.with_names(read_landing_folder(spark, landing_dir, with_content=False), qualified(spark, landing_dir) + "/")
    files = materialize(manifest.where("is_csv").join(requests.select("path").distinct(), "path", "left_semi"))
    lines = file_lines(spark, landing_dir, D.staging_dir(spark, "lines"), files)

    def write(chosen: DataFrame) -> dict[str, str]:
        datasets = broadcast_if_small(materialize(chosen.select("path", "dataset")))
        rows = lines.where("line_no > 0").withColumnRenamed("line_no", "row_no").join(datasets, "path")
        return D.write_datasets(D.stage_lines(rows, D.staging_dir(spark, "requests")), chosen.select("dataset", "header"), curated_dir)

    stems = CAT.dataset_catalog(list_folder(spark, curated_dir))
    return serve_requests(requests, materialize(facts_from_lines(files, lines)), stems, write, sink)


def run_folder_stream(
    spark: SparkSession,
    landing_dir: str,
    curated_dir: str,
    raw_dir: str,
    log_dir: str,
    ledger_dir: str,
    checkpoint: str,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """The same intake as a stream of new files, at most ``max_files`` per run, oldest first.

    Spark's file stream gives no row for an empty file or for a new upload
    under a name it has seen. :func:`run_folder_intake` with the same ledger
    takes those, so schedule it beside the stream.
    """
    return SI.run_stream(
        watch_landing_folder(spark, landing_dir, max_files),
        I.read_ledger(spark, ledger_dir).limit(0),
        CAT.dataset_catalog(list_folder(spark, curated_dir)),
        I.IntakeTargets(raw_dir, curated_dir, log_dir, ledger_dir),
        checkpoint,
        available_now,
        root=qualified(spark, landing_dir) + "/",
    )
