"""Batch jobs over the status message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import messages as G
from sluice.sources import tables as T


def partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, offsets, times and bytes per topic partition."""
    return G.partition_load(T.message_log(spark, tables_dir))


def partition_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each topic partition's offsets."""
    return G.partition_offset_gaps(T.message_log(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages repeating the previous message's value."""
    return G.duplicate_messages(T.message_log(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages older than one already seen at a lower offset."""
    return G.late_messages(T.message_log(spark, tables_dir))


def message_decode_errors(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Undecodable messages, written with their raw value to a quarantine table."""
    from sluice.operators.convert import staging_dir

    target = quarantine_dir or staging_dir(spark, "message-quarantine")
    errors = G.message_decode_errors(T.message_log(spark, tables_dir))
    errors.write.mode("append").parquet(target)
    return errors.drop("value")


def approx_message_heavy_hitters(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent message texts per topic."""
    return G.approx_message_heavy_hitters(T.message_log(spark, tables_dir), k)


# SQL over the same table (DuckDB dialect), stating what the jobs above return.

PARTITION_LOAD_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       coalesce(sum(octet_length(value)), 0) AS bytes, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM message_log GROUP BY 1, 2
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", after_offset, before_offset, before_offset - after_offset - 1 AS missing FROM (
  SELECT topic, "partition", "offset" AS before_offset,
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS after_offset
  FROM message_log
) WHERE before_offset > after_offset + 1
"""

REPEATED_VALUES_SQL = """
SELECT topic, "partition", "offset", prev_offset FROM (
  SELECT topic, "partition", "offset", value,
         lag("offset") OVER w AS prev_offset, lag(value) OVER w AS prev_value
  FROM message_log WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
) WHERE prev_offset IS NOT NULL AND value = prev_value
"""

LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", epoch_us(seen) - epoch_us("timestamp") AS lag_us FROM (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM message_log
) WHERE seen > "timestamp"
"""
