"""Status events of the intake, and their publication as log messages.

An event is a row: which file, a sequence number within the file's flow,
a code, an audience (``user`` or ``admin``) and a human text. Texts come
from templates a caller can override per code; ``%s`` slots take the
event's fields in the order given in :data:`TEMPLATES`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Event texts per code, with the fields filling their ``%s`` slots.
TEMPLATES: dict[str, str] = {
    "renamed": "File «%s» was renamed to «%s».",
    "stored": "File «%s» was stored in the raw zone.",
    "missing_path": "A validation request arrived without the parameter «%s».",
    "not_found": "File «%s» was not found in the landing folder.",
    "empty": "File «%s» has no data rows.",
    "invalid": "File «%s» lacks the required columns: %s.",
    "validated": "File «%s» passed validation.",
    "overwritten": "File «%s» was converted and replaced «%s».",
    "converted": "File «%s» was converted to «%s».",
    "failed": "File «%s» could not be converted: %s.",
}

USER_TOPIC = "intake.user"
ADMIN_TOPIC = "intake.admin"


def event_text(code: str, *fields: Column, templates: Mapping[str, str] | None = None) -> Column:
    template = {**TEMPLATES, **(templates or {})}[code]
    return F.format_string(template, *fields)


def _event(seq: int, code: str, audience: str, file: Column, text: Column) -> Column:
    return F.struct(
        F.lit(seq).alias("seq"),
        F.lit(code).alias("code"),
        F.lit(audience).alias("audience"),
        file.alias("file"),
        text.alias("text"),
    )


def ingest_events(files: DataFrame, templates: Mapping[str, str] | None = None) -> DataFrame:
    """``renamed`` when the dataset differs from the stem, then ``stored``, per file.

    ``files`` holds path, name, stem and dataset.
    """
    stored_file = F.concat(F.col("dataset"), F.lit(".csv"))
    renamed = F.when(
        F.col("dataset") != F.col("stem"),
        _event(1, "renamed", "user", F.col("name"), event_text("renamed", F.col("name"), stored_file, templates=templates)),
    )
    stored = _event(2, "stored", "user", stored_file, event_text("stored", stored_file, templates=templates))
    exploded = files.select("path", "dataset", F.explode(F.array_compact(F.array(renamed, stored))).alias("_e"))
    return exploded.select("path", "_e.seq", "_e.code", "_e.audience", "_e.file", "dataset", "_e.text")


def validation_event(
    verdict: Column, file: Column, missing: Column, templates: Mapping[str, str] | None = None
) -> Column:
    """The seq-3 event of a verdict, as a struct."""
    missing_text = F.array_join(missing, ", ")
    return (
        F.when(verdict == "missing_path", _event(3, "missing_path", "admin", F.lit(None).cast("string"), event_text("missing_path", F.lit("path"), templates=templates)))
        .when(verdict == "not_found", _event(3, "not_found", "user", file, event_text("not_found", file, templates=templates)))
        .when(verdict == "empty", _event(3, "empty", "user", file, event_text("empty", file, templates=templates)))
        .when(verdict == "invalid", _event(3, "invalid", "user", file, event_text("invalid", file, missing_text, templates=templates)))
        .otherwise(_event(3, "validated", "user", file, event_text("validated", file, templates=templates)))
    )


def validation_events(validated: DataFrame, templates: Mapping[str, str] | None = None) -> DataFrame:
    """One event per validation request, from its verdict."""
    file = F.regexp_extract(F.col("path"), r"(?s)([^/]*)$", 1)
    ev = validated.select(
        "request_id",
        "verdict",
        "missing",
        validation_event(F.col("verdict"), file, F.col("missing"), templates).alias("_e"),
    )
    return ev.select(
        "request_id",
        "_e.seq",
        "_e.code",
        "_e.audience",
        "_e.file",
        F.when(F.col("verdict") == "invalid", F.col("missing")).alias("missing"),
        "_e.text",
    )


def conversion_event(
    overwrites: Column, source: Column, target: Column, templates: Mapping[str, str] | None = None
) -> Column:
    return F.when(
        overwrites, _event(4, "overwritten", "user", target, event_text("overwritten", source, target, templates=templates))
    ).otherwise(_event(4, "converted", "user", target, event_text("converted", source, target, templates=templates)))


def conversion_events(converted: DataFrame, templates: Mapping[str, str] | None = None) -> DataFrame:
    """``converted`` or ``overwritten`` per dataset written (status ``written``)."""
    source = F.concat(F.col("dataset"), F.lit(".csv"))
    target = F.concat(F.col("dataset"), F.lit(".parquet"))
    ev = converted.where(F.col("status") == "written").select(
        "dataset",
        source.alias("source_file"),
        target.alias("target_file"),
        conversion_event(F.col("overwrites"), source, target, templates).alias("_e"),
    )
    return ev.select("dataset", "_e.seq", "_e.code", "_e.audience", "source_file", "target_file", "_e.text")


def to_messages(events: DataFrame, user_topic: str = USER_TOPIC, admin_topic: str = ADMIN_TOPIC) -> DataFrame:
    """Events as keyless log messages: UTF-8 text routed by audience."""
    topic = F.when(F.col("audience") == "admin", F.lit(admin_topic)).otherwise(F.lit(user_topic))
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("text"), "UTF-8").alias("value"),
        topic.alias("topic"),
    )


def kafka_sink(options: Mapping[str, str]) -> Callable[[DataFrame], None]:
    """Sends messages to Kafka (needs the Kafka connector); ``options`` are those of Spark's Kafka sink."""
    return lambda messages: messages.write.format("kafka").options(**options).save()
