"""Batch operators over the status message log.

The log has Kafka's layout: a message is (topic, partition, offset), and a
topic partition can hold a large share of all messages. Order-dependent
checks (gaps, repeats, lateness) therefore never put a whole partition into
one task: offsets are cut into fixed buckets, each bucket is ordered on its
own, and the seams between buckets are checked on one summary row per
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.plans.materialize import broadcast_if_small, materialize

TP = ["topic", "partition"]
#: Offsets per ordering bucket.
OFFSET_BUCKET = 1 << 20


def message_text(value: str = "value") -> F.Column:
    """The value as UTF-8 text; null when null or not valid UTF-8."""
    return F.try_validate_utf8(F.col(value).cast("string"))


def _bucketed(messages: DataFrame, bucket: int) -> DataFrame:
    return messages.withColumn("_b", F.floor(F.col("offset") / F.lit(bucket)))


def partition_load(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, time range, bytes and null values."""
    return messages.groupBy(*TP).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def partition_offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Holes between consecutive present offsets of each topic partition."""
    b = _bucketed(messages.select(*TP, "offset"), bucket)
    inner = b.withColumn(
        "after_offset", F.lag("offset").over(Window.partitionBy(*TP, "_b").orderBy("offset"))
    ).select(*TP, "after_offset", F.col("offset").alias("before_offset"))
    summary = b.groupBy(*TP, "_b").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    seams = summary.select(
        *TP,
        F.lag("hi").over(Window.partitionBy(*TP).orderBy("_b")).alias("after_offset"),
        F.col("lo").alias("before_offset"),
    )
    return (
        inner.unionByName(seams)
        .where(F.col("before_offset") > F.col("after_offset") + 1)
        .select(*TP, "after_offset", "before_offset", (F.col("before_offset") - F.col("after_offset") - 1).alias("missing"))
    )


def duplicate_messages(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Messages whose value equals that of the previous present offset in their partition."""
    b = _bucketed(messages.select(*TP, "offset", "value"), bucket)
    w = Window.partitionBy(*TP, "_b").orderBy("offset")
    inner = b.select(
        *TP,
        "offset",
        "value",
        F.lag("offset").over(w).alias("prev_offset"),
        F.lag("value").over(w).alias("prev_value"),
    )
    summary = b.groupBy(*TP, "_b").agg(
        F.min(F.struct("offset", "value")).alias("lo"), F.max(F.struct("offset", "value")).alias("hi")
    )
    seams = summary.select(
        *TP,
        F.col("lo.offset").alias("offset"),
        F.col("lo.value").alias("value"),
        F.lag("hi").over(Window.partitionBy(*TP).orderBy("_b")).alias("_prev"),
    ).select(*TP, "offset", "value", F.col("_prev.offset").alias("prev_offset"), F.col("_prev.value").alias("prev_value"))
    return (
        inner.unionByName(seams)
        .where(F.col("prev_offset").isNotNull() & (F.col("value") == F.col("prev_value")))
        .select(*TP, "offset", "prev_offset")
    )


def late_messages(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Messages older than one already seen at a lower offset, with the lag in microseconds."""
    b = _bucketed(messages.select(*TP, "offset", "timestamp"), bucket)
    before = Window.partitionBy(*TP, "_b").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_seen", F.max("timestamp").over(before))
    summary = b.groupBy(*TP, "_b").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy(*TP).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = materialize(summary.select(*TP, "_b", F.max("_bmax").over(earlier).alias("_carry")))
    seen = inner.join(broadcast_if_small(carry), [*TP, "_b"], "left").withColumn(
        "_max", F.greatest("_seen", "_carry")
    )
    return seen.where(F.col("_max") > F.col("timestamp")).select(
        *TP,
        "offset",
        "timestamp",
        (F.unix_micros("_max") - F.unix_micros("timestamp")).alias("lag_us"),
    )


def message_decode_errors(messages: DataFrame) -> DataFrame:
    """Messages whose value is null or not UTF-8, with the reason and byte size."""
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~F.is_valid_utf8(F.col("value").cast("string")), F.lit("invalid_utf8"))
    )
    return messages.select(
        *TP, "offset", reason.alias("reason"), F.length("value").cast("int").alias("size"), "value"
    ).where(F.col("reason").isNotNull())


def approx_message_heavy_hitters(messages: DataFrame, k: int = 20) -> DataFrame:
    """Per topic, the texts occurring in more than 1/k of its decodable messages.

    Counts are partially aggregated before the shuffle, so a text that fills
    a third of the log still costs one row per task. They are exact, which
    is within any error bound.
    """
    texts = messages.select("topic", message_text().alias("text")).where(F.col("text").isNotNull())
    counts = texts.groupBy("topic", "text").agg(F.count(F.lit(1)).alias("est_count"))
    totals = materialize(texts.groupBy("topic").agg(F.count(F.lit(1)).alias("_n")))
    return (
        counts.join(broadcast_if_small(totals), "topic")
        .where(F.col("est_count") * F.lit(k) > F.col("_n"))
        .select("topic", "text", "est_count")
    )
