"""Operators over the text of CSV files: cells, lines, headers and defects.

Each file's work is an array expression over its own row, so a file is
parsed inside the task that holds its bytes and only results leave it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.functions import text as X


def _parsed(files: DataFrame) -> DataFrame:
    """path, header line, header names and data lines of files with ``content``."""
    lined = files.select("path", X.content_lines("content").alias("_lines"))
    return lined.select(
        "path",
        X.header_line("_lines").alias("header_line"),
        X.header_names(X.header_line("_lines")).alias("header"),
        X.data_lines("_lines").alias("data"),
    )


def csv_scan(files: DataFrame) -> DataFrame:
    """Every cell of every file, each read alone with its own header.

    Columns: path, row_no (1-based data line), col_no (0-based), column,
    value. Short rows give nulls, extra fields are dropped.
    """
    rows = _parsed(files).select("path", "header", F.posexplode("data").alias("_pos", "_line"))
    valued = rows.select(
        "path",
        (F.col("_pos") + 1).cast("bigint").alias("row_no"),
        "header",
        X.field_values("_line").alias("_values"),
    )
    cells = valued.select(
        "path", "row_no", "_values", F.posexplode("header").alias("col_no", "column")
    )
    return cells.select(
        "path",
        "row_no",
        F.col("col_no").cast("int").alias("col_no"),
        "column",
        F.get(F.col("_values"), F.col("col_no")).alias("value"),
    )


def file_preview(files: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` data lines of every file, unsplit."""
    first = _parsed(files).select("path", F.posexplode(F.slice("data", 1, n)).alias("_pos", "line"))
    return first.select("path", (F.col("_pos") + 1).cast("bigint").alias("row_no"), "line")


def ragged_rows(files: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    lines = _parsed(files).select(
        "path",
        F.size(X.split_fields("header_line")).alias("expected"),
        F.posexplode("data").alias("_pos", "_line"),
    )
    return lines.select(
        "path",
        (F.col("_pos") + 1).cast("bigint").alias("row_no"),
        F.size(X.split_fields("_line")).alias("fields"),
        "expected",
    ).where(F.col("fields") != F.col("expected"))


def repeated_header_rows(files: DataFrame) -> DataFrame:
    """Data lines equal to their file's header line."""
    lines = _parsed(files).select(
        "path", "header_line", F.posexplode("data").alias("_pos", "_line")
    )
    return lines.where(F.col("_line") == F.col("header_line")).select(
        "path", (F.col("_pos") + 1).cast("bigint").alias("row_no")
    )


def _with_cleans(files: DataFrame) -> DataFrame:
    return files.select("path", "header", N.clean_column_names("header").alias("_cleans"))


def sanitize_columns(files: DataFrame) -> DataFrame:
    """Every column of every file with its clean name and whether it collides."""
    cols = _with_cleans(files).select(
        "path",
        F.transform(
            "header",
            lambda name, pos: F.struct(
                pos.cast("int").alias("position"),
                name.alias("name"),
                N.clean_column_name(name).alias("clean"),
                (F.size(F.filter("_cleans", lambda c: c == N.clean_column_name(name))) > 1).alias(
                    "collides"
                ),
            ),
        ).alias("_cols"),
    )
    return cols.select("path", F.inline("_cols"))


def colliding_names(header: str = "header", cleans: str = "_cleans") -> F.Column:
    """Per file: clean names shared by two or more columns, with the original names."""
    pairs = F.arrays_zip(F.col(header).alias("name"), F.col(cleans).alias("clean"))
    shared = F.array_distinct(
        F.filter(cleans, lambda c: F.size(F.filter(cleans, lambda d: d == c)) > 1)
    )
    return F.transform(
        shared,
        lambda c: F.struct(
            c.alias("clean"),
            F.transform(F.filter(pairs, lambda p: p["clean"] == c), lambda p: p["name"]).alias("names"),
        ),
    )


def column_name_collisions(files: DataFrame) -> DataFrame:
    """Per file and clean name used by two or more of its columns: the original names."""
    return _with_cleans(files).select("path", F.explode(colliding_names()).alias("_c")).select(
        "path", "_c.clean", "_c.names"
    )


TEXT_FLAGS = (
    "valid_utf8",
    "has_bom",
    "crlf_lines",
    "blank_lines",
    "final_newline",
    "header_semicolons",
    "header_commas",
)


def file_text_flags(files: DataFrame) -> DataFrame:
    """Encoding, byte order mark, line ends, blank lines and header separators per file."""
    return files.select("path", *TEXT_FLAGS)


def header_groups(files: DataFrame, required: Sequence[str] = N.REQUIRED_COLUMNS) -> DataFrame:
    """Files grouped by identical header, with data rows and whether the header is valid."""
    return (
        files.where(F.col("header_line").isNotNull())
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n_rows").cast("bigint").alias("data_rows"))
        .withColumn("valid", F.size(X.missing_names("header", required)) == 0)
    )


def header_drift(versions: DataFrame) -> DataFrame:
    """Datasets whose uploaded versions have two or more distinct headers.

    Versions are ordered by modified_at, then path, then greater size; the
    first and last header are those of the ends of that order.
    """
    order = F.struct("modified_at", "path", (-F.col("size")).alias("_neg_size"), "header")
    return (
        versions.where(F.col("is_csv") & F.col("header_line").isNotNull())
        .groupBy("dataset")
        .agg(
            F.count_distinct("header").alias("headers"),
            F.min(order).alias("_first"),
            F.max(order).alias("_last"),
        )
        .where(F.col("headers") >= 2)
        .select(
            "dataset",
            "headers",
            F.col("_first.header").alias("first_header"),
            F.col("_last.header").alias("last_header"),
        )
    )
