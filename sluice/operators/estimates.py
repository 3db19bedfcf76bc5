"""Bounded-error summaries of the landing folder and the message log.

Quantiles use Spark's percentile sketch (a value that occurs in the data,
rank error about 1/accuracy); distinct counts use HyperLogLog++. Both merge
partial sketches map-side, so the shuffle carries one sketch per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)
#: Sketch accuracy; rank error is about 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float] = QUANTILES) -> DataFrame:
    """One row per q: q and a value of ``column`` at about rank ceil(q·n)."""
    est = df.agg(
        F.percentile_approx(column, list(qs), QUANTILE_ACCURACY).alias("_v")
    )
    return est.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v")))
    ).select(F.col("col.q").alias("q"), F.col("col.v").cast("bigint").alias(column))


def approx_distinct_column_names(files: DataFrame) -> DataFrame:
    """Estimated distinct column names over all headers, and the exact count of files with one.

    Each header contributes its names; a file is counted by its first name.
    """
    names = files.select(F.posexplode("header").alias("pos", "name"))
    return names.agg(
        F.approx_count_distinct("name", DISTINCT_RSD).cast("bigint").alias("est_names"),
        F.count_if(F.col("pos") == 0).alias("est_files"),
    )
