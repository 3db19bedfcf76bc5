"""Row numbers over a whole table without funnelling it through one task.

A global ``row_number()`` window sends every row to a single task. Here the
table is range-sorted across tasks, each task numbers its own rows, and a
per-partition count table (one row per partition, so bounded by the
partition count) supplies each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.plans.materialize import broadcast_if_small, materialize

_RECORD_BITS = 33


def with_row_numbers(df: DataFrame, order: Sequence[Column | str] | None = None, name: str = "row_no") -> DataFrame:
    """``df`` plus a 1-based ``name`` following ``order`` (or the current row order)."""
    ordered = df.orderBy(*order) if order else df
    tagged = materialize(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _RECORD_BITS)
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + local + 1).cast("bigint"))
        .drop("_part", "_mid", "_start")
    )


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """``df`` plus a 1-based ``name`` within each group in ``order``, and the group's size ``_n``.

    The table is numbered as a whole in (group, order), so a group holding a
    large share of the rows is spread over many tasks; each group's first
    number and size come from a per-group aggregate. The join back is by
    group and is split by adaptive execution when one group is skewed.
    """
    numbered = with_row_numbers(df, [*group, *order], "_g")
    firsts = materialize(numbered.groupBy(*group).agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("_n")))
    return (
        numbered.join(broadcast_if_small(firsts), list(group))
        .withColumn(name, (F.col("_g") - F.col("_first") + 1).cast("int"))
        .drop("_g", "_first")
    )
