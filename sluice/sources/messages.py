"""The status message log as a stream, from Kafka or from a Parquet log folder.

Both give Kafka's columns: key, value, topic, partition, offset, timestamp,
timestampType. Kafka batches are bounded by ``maxOffsetsPerTrigger``; a
Parquet log is written in files of bounded record count (see
:func:`sluice.operators.intake.publish`) and read one file per batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
#: Most records one micro-batch takes from Kafka.
MAX_RECORDS_PER_BATCH = 5000


def message_stream(
    spark: SparkSession,
    log_dir: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    topics: str = "intake.user,intake.admin",
    max_records: int = MAX_RECORDS_PER_BATCH,
    files_per_batch: int = 1,
) -> DataFrame:
    """Messages from the earliest offset on, in bounded micro-batches."""
    if kafka_options:
        return (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topics)
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", str(max_records))
            .load()
        )
    if log_dir is None:
        raise ValueError("give a Parquet log folder or Kafka options")
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(log_dir)
    )
