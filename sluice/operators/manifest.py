"""The landing folder as a manifest: listing, naming, ordering and history.

Every operator here works on light columns (path, modified_at, size, and
facts of :mod:`sluice.plans.versions`); none moves file bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.plans import versions as V
from sluice.plans.ranking import rank_within


def file_manifest(landing: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """CSV files of the landing folder, current version each: path, file, modified_at, size."""
    cur = V.current_files(landing, root)
    return cur.select("path", F.col("name").alias("file"), "modified_at", "size")


def split_paths(landing: DataFrame) -> DataFrame:
    """Every distinct landing path split into directory, file, stem and extension."""
    paths = landing.select("path").distinct()
    file = N.file_of("path")
    return paths.select(
        "path",
        N.directory_of("path").alias("directory"),
        file.alias("file"),
        N.stem_of(file).alias("stem"),
        N.extension_of(file).alias("extension"),
    )


def csv_paths(landing: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """Distinct CSV file paths with name parts and dataset."""
    paths = landing.select("path").distinct()
    return V.with_names(paths, root).where("is_csv")


def normalize_names(landing: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """Per CSV file path: stem, the dataset it cleans to, and whether the name changed."""
    return csv_paths(landing, root).select(
        "path", "stem", "dataset", (F.col("dataset") != F.col("stem")).alias("renamed")
    )


def plan_targets(
    landing: DataFrame,
    raw_dir: str = "/raw/csv",
    curated_dir: str = "/curated",
    root: str = N.LANDING_ROOT,
) -> DataFrame:
    """Raw and curated target paths of every CSV file, joined literally from its dataset."""
    return with_targets(csv_paths(landing, root), raw_dir, curated_dir).select(
        "path", "dataset", "raw_file", "raw_path", "target_file", "target_path"
    )


def with_targets(df: DataFrame, raw_dir: str, curated_dir: str) -> DataFrame:
    raw_file = F.concat(F.col("dataset"), F.lit(".csv"))
    target_file = F.concat(F.col("dataset"), F.lit(".parquet"))
    return (
        df.withColumn("raw_file", raw_file)
        .withColumn("raw_path", F.concat(F.lit(raw_dir.rstrip("/") + "/"), raw_file))
        .withColumn("target_file", target_file)
        .withColumn("target_path", F.concat(F.lit(curated_dir.rstrip("/") + "/"), target_file))
    )


def _top_k(df: DataFrame, k: int, *order) -> DataFrame:
    # The sort runs as a per-task top-k and a merge of k rows per task; the
    # rank is numbered over the k survivors only.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def oldest_first(manifest: DataFrame, k: int = 1) -> DataFrame:
    """The k CSV files with the earliest modification time, ties by path."""
    return _top_k(manifest, k, F.col("modified_at").asc(), F.col("path").asc()).select(
        "rank", "path", "modified_at", "size"
    )


def largest_files(manifest: DataFrame, k: int = 10) -> DataFrame:
    """The k largest CSV files, ties by path."""
    return _top_k(manifest, k, F.col("size").desc(), F.col("path").asc()).select(
        "rank", "path", "size", "modified_at"
    )


def ignored_landing_entries(landing: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """Landing paths the intake skips, with the first reason that applies."""
    latest = landing.groupBy("path").agg(F.max("modified_at").alias("last_modified"))
    named = latest.withColumn("name", N.landing_name("path", root))
    reason = F.coalesce(N.skip_reason("name"), F.when(F.col("name").isNull(), F.lit("outside")))
    return named.select("path", reason.alias("reason"), "last_modified").where(
        F.col("reason").isNotNull()
    )


def landing_folder_summary(landing: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """Per directory: entries, CSV files, bytes, zero-byte files and newest time."""
    cur = V.current_files(landing, root, csv_only=False)
    return (
        cur.withColumn("directory", N.directory_of("path"))
        .groupBy("directory")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("is_csv")).alias("csv_files"),
            F.sum("size").cast("bigint").alias("bytes"),
            F.count_if(F.col("size") == 0).alias("zero_byte"),
            F.max("modified_at").alias("newest"),
        )
    )


def arrival_versions(versions: DataFrame) -> DataFrame:
    """Upload history per landing path: captures, distinct versions and time range."""
    return versions.groupBy("path").agg(
        F.sum("copies").cast("bigint").alias("captures"),
        F.count(F.lit(1)).alias("versions"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
        F.count_if(F.col("size") == 0).alias("zero_byte_versions"),
    )


def dedupe_captures(versions: DataFrame) -> DataFrame:
    """One row per distinct capture, with its SHA-256 and how many copies arrived."""
    return versions.select("path", "modified_at", "size", "sha256", "copies")


def dataset_history(versions: DataFrame) -> DataFrame:
    """Per dataset: every landed version of every CSV path that cleans to it."""
    return (
        versions.where("is_csv")
        .groupBy("dataset")
        .agg(
            F.count_distinct("path").alias("paths"),
            F.count(F.lit(1)).alias("versions"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
            F.sum("size").cast("bigint").alias("bytes"),
        )
    )


def duplicate_content_files(current: DataFrame) -> DataFrame:
    """Contents shared by two or more CSV files (current versions, non-empty)."""
    return (
        current.where(F.col("size") > 0)
        .groupBy("sha256")
        .agg(
            F.first("size").alias("size"),
            F.count(F.lit(1)).alias("files"),
            F.sort_array(F.collect_list("path")).alias("paths"),
        )
        .where(F.col("files") >= 2)
    )


def resolve_name_collisions(manifest: DataFrame) -> DataFrame:
    """Files whose names clean to one dataset, in rounds; the latest upload wins.

    ``manifest`` holds path, modified_at and dataset of current CSV files.
    Ranks are numbered over the whole table, so one dataset with very many
    files does not fall to a single task.
    """
    ranked = rank_within(manifest.select("dataset", "path", "modified_at"), ["dataset"], ["modified_at", "path"], "round")
    return ranked.where(F.col("_n") >= 2).select(
        "dataset", "path", "modified_at", "round", (F.col("round") == F.col("_n")).alias("winner")
    )
