"""Jobs over the contents of the current CSV files: checks, verdicts, text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import catalog as C
from sluice.operators import content as K
from sluice.operators import estimates as E
from sluice.operators import validate as Q
from sluice.plans import versions as V
from sluice.sources import tables as T


def current_facts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current CSV files with name parts and the content facts named in ``columns``."""
    return V.current_csv_files(T.landing_files(spark, tables_dir), columns)


def current_with_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current CSV versions with their bytes, one row per path."""
    return V.current_contents(T.landing_files(spark, tables_dir))


def check_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows per CSV file and whether it is empty."""
    return Q.check_nonempty(current_facts(spark, tables_dir, "n_rows"))


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header of each CSV file and the required names it lacks."""
    return Q.check_required_columns(current_facts(spark, tables_dir, "header"))


def file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every CSV file from one pass over the contents."""
    return Q.file_verdicts(current_facts(spark, tables_dir, "n_rows", "header"))


def quarantine_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected CSV files with reason, missing names and size (no write)."""
    return Q.quarantine_rejected(current_facts(spark, tables_dir, "n_rows", "header"))


def unconverted_raw_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets with no valid file that are not curated either."""
    verdicts = Q.file_verdicts(current_facts(spark, tables_dir, "n_rows", "header"))
    stems = C.dataset_catalog(T.target_catalog(spark, tables_dir))
    return Q.unconverted_raw_datasets(verdicts, stems)


def sanitize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean name of every column and whether it collides."""
    return K.sanitize_columns(current_facts(spark, tables_dir, "header"))


def column_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean names shared by two or more columns of a file."""
    return K.column_name_collisions(current_facts(spark, tables_dir, "header"))


def file_text_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding, BOM, line-end, blank-line and separator flags per CSV file."""
    return K.file_text_flags(current_facts(spark, tables_dir, *K.TEXT_FLAGS))


def header_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files grouped by identical header."""
    return K.header_groups(current_facts(spark, tables_dir, "header", "header_line", "n_rows"))


def approx_distinct_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct column names over all headers."""
    return E.approx_distinct_column_names(current_facts(spark, tables_dir, "header"))


def approx_rows_per_file_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of data rows per file."""
    return E.approx_quantiles(current_facts(spark, tables_dir, "n_rows"), "n_rows")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every current CSV file, each file read with its own header."""
    return K.csv_scan(current_with_content(spark, tables_dir))


def file_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n data lines of every CSV file."""
    return K.file_preview(current_with_content(spark, tables_dir), n)


def ragged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field count differs from the header's."""
    return K.ragged_rows(current_with_content(spark, tables_dir))


def repeated_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that repeat their file's header line."""
    return K.repeated_header_rows(current_with_content(spark, tables_dir))
