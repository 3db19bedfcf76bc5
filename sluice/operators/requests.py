"""Serves validation requests to the end: validate, convert the good files, announce all results.

Requests count in the order in which they were made. That order only decides which
request was the first to succeed for its dataset, so one aggregate finds it, however
many requests one dataset has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.operators import events as EV
from sluice.operators import intake as I
from sluice.operators import validate as Q
from sluice.operators.content import colliding_names
from sluice.plans.materialize import materialize


def plan_requests(requests: DataFrame, files: DataFrame, stems: DataFrame) -> DataFrame:
    """What becomes of each request, before anything is written.

    ``requests`` holds request_id, path and requested_at; ``files`` the current CSV
    files with path, dataset, modified_at, n_rows and header; ``stems`` the datasets that
    exist. Adds verdict, missing, dataset, outcome, and the file's own columns.
    """
    checked = Q.with_missing(files).withColumn("file_verdict", Q.verdict_of())
    clash = F.size(colliding_names("header", "columns")) > 0
    checked = checked.withColumn("columns", N.clean_column_names("header")).withColumn("clash", clash)
    found = requests.select("request_id", "path", "requested_at").join(checked, "path", "left")
    verdict = F.when(F.col("path").isNull(), "missing_path").otherwise(F.coalesce("file_verdict", F.lit("not_found")))
    found = materialize(found.withColumn("verdict", verdict).drop("file_verdict", "columns"))

    good = (F.col("verdict") == "ok") & ~F.col("clash")
    # One row for each dataset, so the request itself is matched and no busy dataset makes a hot key.
    firsts = found.where(good).groupBy("dataset").agg(F.min(F.struct("requested_at", "request_id")).alias("first"))
    new = firsts.join(stems.select("dataset").distinct(), "dataset", "left_anti")
    new = new.select(F.col("first.request_id").alias("request_id"), F.lit(True).alias("new"))
    outcome = (
        F.when(F.col("verdict") != "ok", F.col("verdict"))
        .when(F.col("clash"), "failed")
        .when(F.col("new"), "converted")
        .otherwise("overwritten")
    )
    return found.join(new, "request_id", "left").withColumn("outcome", outcome).drop("new", "clash")


def request_events(planned: DataFrame, errors: DataFrame, templates: Mapping[str, str] | None = None) -> DataFrame:
    """The validation event of every request, and the conversion event of every valid one.

    ``errors`` gives the reason (error) for datasets that could not be written.
    """
    file = N.file_of("path")
    source, target = F.concat("dataset", F.lit(".csv")), F.concat("dataset", F.lit(".parquet"))
    reason = F.coalesce("error", F.lit("clean column names collide"))
    failed = F.struct(
        F.lit(4).alias("seq"),
        F.lit("failed").alias("code"),
        F.lit("admin").alias("audience"),
        target.alias("file"),
        EV.event_text("failed", file, reason, templates=templates).alias("text"),
    )
    converted = EV.conversion_event(F.col("outcome") == "overwritten", source, target, templates)
    conversion = F.when(F.col("verdict") == "ok", F.when(F.col("outcome") == "failed", failed).otherwise(converted))
    checked = EV.validation_event(F.col("verdict"), file, F.col("missing"), templates)
    each = F.explode(F.array_compact(F.array(checked, conversion))).alias("event")
    return planned.join(errors, "dataset", "left").select("request_id", "path", "dataset", each).select("request_id", "path", "dataset", "event.*")


def serve_requests(
    requests: DataFrame,
    files: DataFrame,
    stems: DataFrame,
    write: Callable[[DataFrame], dict[str, str]],
    sink: str | Callable[[DataFrame], None],
    templates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate, convert and announce; returns request_id, path, dataset and outcome of every request.

    Each dataset gets the latest of its requested good files, ties by greater path.
    ``write`` writes the datasets of chosen files (rows of ``files``) and returns the errors, as the
    functions of :mod:`sluice.operators.datasets` do. ``sink`` takes the messages, see :func:`sluice.operators.intake.publish`.
    A dataset that can't be written fails its own requests only.
    """
    spark = requests.sparkSession
    planned = materialize(plan_requests(requests, files, stems))
    good = planned.where(F.col("outcome").isin("converted", "overwritten"))
    latest = good.groupBy("dataset").agg(F.max(F.struct("modified_at", "path")).alias("file")).select("file.path")
    chosen = materialize(files.join(latest, "path", "left_semi"))
    failures = {} if chosen.isEmpty() else write(chosen)
    errors = spark.createDataFrame(list(failures.items()), "dataset string, error string")
    if failures:
        lost = F.col("outcome").isin("converted", "overwritten") & F.col("lost")
        marked = planned.join(errors.select("dataset", F.lit(True).alias("lost")), "dataset", "left")
        planned = materialize(marked.withColumn("outcome", F.when(lost, "failed").otherwise(F.col("outcome"))).drop("lost"))
    I.publish(request_events(planned, errors, templates), sink)
    dataset = F.when(~F.col("verdict").isin("missing_path", "not_found"), F.col("dataset"))
    return planned.select("request_id", "path", dataset.alias("dataset"), "outcome")
