"""Per-dataset reports of converted measurement files, sent to the user.

A report profiles one dataset's converted file: rows, the span of its
``Time`` column, and per column how many values are filled, how many read
as numbers (a decimal comma counts), and their range and mean. Cells are
aggregated per (dataset, column) with partial aggregation, so one large
file spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.operators.content import csv_scan


def dataset_reports(winners: DataFrame, time_column: str = "Time") -> DataFrame:
    """One report per dataset of ``winners`` (dataset, path, content).

    ``NaN`` and other text that does not read as a number is counted as
    filled but not numeric.
    """
    cells = csv_scan(winners.select("path", "content")).join(winners.select("path", "dataset"), "path")
    typed = cells.select(
        "dataset",
        "path",
        "row_no",
        "col_no",
        N.clean_column_name("column").alias("column"),
        "value",
        F.expr("try_cast(replace(value, ',', '.') AS DOUBLE)").alias("_d"),
        F.when(F.col("column") == time_column, F.try_to_timestamp("value")).alias("ts"),
    )
    typed = typed.withColumn("num", F.when(~F.isnan("_d"), F.col("_d")))
    per_column = typed.groupBy("dataset", "col_no", "column").agg(
        F.count("value").alias("filled"),
        F.count("num").alias("numeric"),
        F.min("num").alias("min"),
        F.max("num").alias("max"),
        F.avg("num").alias("mean"),
        F.min("ts").alias("_t0"),
        F.max("ts").alias("_t1"),
        F.max("row_no").alias("_rows"),
    )
    per_dataset = per_column.groupBy("dataset").agg(
        F.max("_rows").alias("n_rows"),
        F.min("_t0").alias("time_start"),
        F.max("_t1").alias("time_end"),
        F.sort_array(
            F.collect_list(F.struct("col_no", "column", "filled", "numeric", "min", "max", "mean"))
        ).alias("_cols"),
    )
    columns = F.transform(
        "_cols",
        lambda c: F.struct(
            c["column"].alias("column"),
            c["filled"].alias("filled"),
            c["numeric"].alias("numeric"),
            c["min"].alias("min"),
            c["max"].alias("max"),
            c["mean"].alias("mean"),
        ),
    )
    lines = F.array_join(
        F.transform(
            "_cols",
            lambda c: F.format_string(
                "%s: %d filled, %d numeric%s",
                c["column"],
                c["filled"],
                c["numeric"],
                F.when(
                    c["numeric"] > 0,
                    F.format_string(" (%.4g to %.4g, mean %.4g)", c["min"], c["max"], c["mean"]),
                ).otherwise(F.lit("")),
            ),
        ),
        "; ",
    )
    text = F.format_string(
        "Report on «%s.parquet»: %d rows from %s to %s. %s.",
        F.col("dataset"),
        F.coalesce(F.col("n_rows"), F.lit(0)),
        F.coalesce(F.col("time_start").cast("string"), F.lit("?")),
        F.coalesce(F.col("time_end").cast("string"), F.lit("?")),
        lines,
    )
    return per_dataset.join(winners.select("dataset", "path"), "dataset").select(
        "dataset", "path", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "time_start", "time_end",
        columns.alias("columns"), text.alias("text"),
    )
