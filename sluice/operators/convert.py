"""Conversion of CSV files to Parquet with clean column names.

Values stay text and keep their column order; only names change (see
:func:`sluice.functions.names.clean_column_name`). A file whose clean names
collide is refused before anything is written.

:mod:`sluice.operators.datasets` writes many files at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.functions import text as X
from sluice.operators.content import colliding_names
from sluice.operators.datasets import case_sensitive, staging_dir
from sluice.plans.ranking import with_row_numbers


class ColumnCollision(ValueError):
    """Clean column names of a file collide; the file cannot be written."""


def write_parquet(df: DataFrame, path: str) -> None:
    """Snappy Parquet replacing whatever ``path`` held."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def parsed_rows(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Data rows of files with ``content``: path, row_no, values (array of text), and ``keep``."""
    lined = files.select("path", *keep, X.content_lines("content").alias("_lines"))
    rows = lined.select("path", *keep, F.posexplode(X.data_lines("_lines")).alias("_pos", "_line"))
    return rows.select(
        "path", (F.col("_pos") + 1).cast("bigint").alias("row_no"), X.field_values("_line").alias("values"), *keep
    )


def as_columns(rows: DataFrame, header: Sequence[str]) -> DataFrame:
    """Rows of one header as named string columns, short rows padded with nulls."""
    cleans = [N.clean_name(n) for n in header]
    return rows.select(*[F.get(F.col("values"), i).alias(c) for i, c in enumerate(cleans)])


def collisions(header: Sequence[str]) -> dict[str, list[str]]:
    by: dict[str, list[str]] = {}
    for n in header:
        by.setdefault(N.clean_name(n), []).append(n)
    return {c: ns for c, ns in by.items() if len(ns) > 1}


def cells_of(table: DataFrame) -> DataFrame:
    """A written table read back as cells: row_no, col_no, column, value."""
    cols = table.columns
    numbered = with_row_numbers(table)
    packed = numbered.select(
        "row_no",
        F.posexplode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in cols])).alias(
            "col_no", "_cell"
        ),
    )
    return packed.select("row_no", F.col("col_no").cast("int").alias("col_no"), "_cell.column", "_cell.value")


def csv_to_parquet(file: DataFrame, target: str) -> DataFrame:
    """Convert one CSV file (one row with ``path``, ``content``) and read the target back as cells.

    Raises :class:`ColumnCollision` naming the clashing columns before any write.
    """
    spark = file.sparkSession
    head = file.select(X.header_names(X.header_line(X.content_lines("content"))).alias("h")).first()
    if head is None:
        raise FileNotFoundError("no such CSV file")
    header = list(head.h)
    clash = collisions(header)
    if clash:
        raise ColumnCollision(f"clean column names collide: {clash}")
    staging = staging_dir(spark, "csv")
    parsed_rows(file).write.parquet(staging)
    exact = case_sensitive(spark)
    rows = exact.read.parquet(staging).sortWithinPartitions("row_no")
    write_parquet(as_columns(rows, header), target)
    return cells_of(exact.read.parquet(target))


def valid_winners(files: DataFrame, stems: DataFrame) -> DataFrame:
    """Per dataset with a valid file: its latest valid file, clean columns, overwrite flag, status.

    ``files`` holds path, modified_at, size, sha256, dataset, n_rows and
    header of current CSV files; the winner keeps its version key.
    """
    valid = files.withColumn("_missing", X.missing_names("header")).where(
        (F.col("n_rows") > 0) & (F.size("_missing") == 0)
    )
    per = valid.groupBy("dataset").agg(
        F.max(F.struct("modified_at", "path", "n_rows", "header", "size", "sha256")).alias("_w"),
        F.count(F.lit(1)).alias("_valid_files"),
    )
    hits = stems.select("dataset").distinct().withColumn("_stem", F.lit(True))
    return (
        per.join(hits, "dataset", "left")
        .select(
            "dataset",
            F.col("_w.path").alias("path"),
            F.col("_w.n_rows").alias("n_rows"),
            N.clean_column_names("_w.header").alias("columns"),
            (F.col("_stem").isNotNull() | (F.col("_valid_files") > 1)).alias("overwrites"),
            F.col("_w.header").alias("header"),
            F.col("_w.modified_at").alias("modified_at"),
            F.col("_w.size").alias("size"),
            F.col("_w.sha256").alias("sha256"),
        )
        .withColumn("_clash", F.size(colliding_names("header", "columns")) > 0)
        .withColumn("status", F.when(F.col("_clash"), F.lit("rejected")).otherwise(F.lit("written")))
        .drop("_clash")
    )


def convert_csv_path(spark: SparkSession, csv_path: str, parquet_path: str, sep: str = ";") -> None:
    """Convert one CSV file on disk to Snappy Parquet with clean column names.

    Spark's CSV reader reads the file alone with its own header; one
    ``toDF`` renames every column in a single projection. Clashing clean
    names raise :class:`ColumnCollision` before anything is written. The
    plan is a scan, a projection and a write, with no shuffle.
    """
    from sluice.sources.csv import read_csv

    df = read_csv(spark, csv_path, sep=sep)
    clash = collisions(df.columns)
    if clash:
        raise ColumnCollision(f"clean column names collide: {clash}")
    write_parquet(df.toDF(*[N.clean_name(c) for c in df.columns]), parquet_path)
