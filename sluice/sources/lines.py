"""Landing files of any size, read as lines.

Spark cuts large files into byte ranges and gives the line that crosses a border to one
of them, so no task and no row ever holds a whole file. The ranges' counts then number
the lines of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import text as X
from sluice.plans.materialize import broadcast_if_small, materialize


def file_lines(spark: SparkSession, landing_dir: str, staging: str, files: DataFrame) -> DataFrame:
    """Lines of the given files (path) in a folder: path, line_no from 0, line.

    Lines without visible characters are left out, as everywhere. The lines are written
    to the new folder ``staging`` once and read from there.
    """
    lines = spark.read.option("lineSep", "\n").text(landing_dir).select(
        # File metadata has escaped paths, in which a plus sign stands for itself.
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
        F.col("_metadata.file_block_start").alias("range"),
        F.regexp_replace(F.make_valid_utf8("value"), "\r$", "").alias("line"),
    )
    # The lines of a range follow each other in one task, so their ids have no gaps.
    lines = lines.where(X.is_not_blank(F.col("line"))).withColumn("id", F.monotonically_increasing_id())
    lines.join(broadcast_if_small(materialize(files.select("path"))), "path", "left_semi").write.parquet(staging)
    lines = spark.read.schema(lines.schema).parquet(staging)

    ranges = lines.groupBy("path", "range").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    starts = materialize(starts.select("path", "range", (F.col("start") - F.col("first")).alias("shift")))
    return lines.join(broadcast_if_small(starts), ["path", "range"]).select("path", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def facts_from_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``files`` with n_rows and header, as they follow from the files' lines."""
    header = F.max(F.when(F.col("line_no") == 0, F.col("line")))
    read = lines.groupBy("path").agg((F.count(F.lit(1)) - 1).alias("n_rows"), header.alias("header_line"))
    facts = files.join(read, "path", "left").withColumn("header", X.header_names("header_line"))
    return facts.withColumn("n_rows", F.coalesce("n_rows", F.lit(0))).drop("header_line")
