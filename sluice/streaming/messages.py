"""Continuous work on the message log: decoding, relaying, hourly volumes.

Relays are stateless projections written by a checkpointed file sink, so a
restart resumes after the last committed batch and adds no duplicates. A
value that is null or not UTF-8 decodes to null and is skipped; it never
stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.messages import message_text

#: How late a message may arrive, in event time, and still be counted.
LATENESS = "1 day"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def decoded(messages: DataFrame, topic: str = "intake.user") -> DataFrame:
    """Messages of one topic with their value decoded: partition, offset, timestamp, text."""
    return messages.where(F.col("topic") == topic).select(
        "partition", "offset", "timestamp", message_text().alias("text")
    )


def deliveries(messages: DataFrame, topic: str = "intake.user", chat_id: str = "0") -> DataFrame:
    """One delivery record per decodable message of ``topic``: chat_id, partition, offset, text."""
    return (
        decoded(messages, topic)
        .where(F.col("text").isNotNull())
        .select(F.lit(chat_id).alias("chat_id"), "partition", "offset", "text")
    )


def write_stream(
    df: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, interval: str = "5 seconds"
) -> StreamingQuery:
    """Append a stream to a Parquet folder with a checkpoint (exactly once per batch)."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(out_dir)


def relay(
    messages: DataFrame,
    outbox_dir: str,
    checkpoint: str,
    topic: str = "intake.user",
    chat_id: str = "0",
    available_now: bool = True,
) -> StreamingQuery:
    """Relay a topic into the outbox table, once per message across restarts."""
    return write_stream(deliveries(messages, topic, chat_id), outbox_dir, checkpoint, available_now)


def hourly_volume(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Messages and bytes per topic and UTC hour of message time, bounded by a watermark."""
    return (
        messages.withWatermark("timestamp", lateness)
        .groupBy("topic", F.window("timestamp", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        )
        .select(
            "topic",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "messages",
            "bytes",
        )
    )


def write_volume(
    counts: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Record every window update with its batch id; :func:`read_volume` keeps the latest."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_dir)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    return _trigger(writer, available_now, "1 minute").start()


def read_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final count per topic and window: the update of the latest batch."""
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy("topic", "window_start").agg(F.max("batch_id").alias("batch_id"))
    return updates.join(latest, ["topic", "window_start", "batch_id"]).drop("batch_id")
