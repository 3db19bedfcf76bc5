"""Jobs over the landing folder, its names and its history.

Every job takes a session and the folder holding the intake's tables and
returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import catalog as C
from sluice.operators import content as K
from sluice.operators import estimates as E
from sluice.operators import manifest as M
from sluice.plans import versions as V
from sluice.sources import tables as T


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files of the landing folder, current version each."""
    return M.file_manifest(T.landing_files(spark, tables_dir))


def split_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing path split into directory, file, stem and extension."""
    return M.split_paths(T.landing_files(spark, tables_dir))


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset name of every CSV file path and whether cleaning changed it."""
    return M.normalize_names(T.landing_files(spark, tables_dir))


def plan_targets(spark: SparkSession, tables_dir: str, raw_dir: str = "/raw/csv", curated_dir: str = "/curated") -> DataFrame:
    """Raw and curated target paths of every CSV file."""
    return M.plan_targets(T.landing_files(spark, tables_dir), raw_dir, curated_dir)


def oldest_first(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The k CSV files with the earliest modification time."""
    return M.oldest_first(M.file_manifest(T.landing_files(spark, tables_dir)), k)


def largest_files(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k largest CSV files."""
    return M.largest_files(M.file_manifest(T.landing_files(spark, tables_dir)), k)


def ignored_landing_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing entries the intake skips, with the reason."""
    return M.ignored_landing_entries(T.landing_files(spark, tables_dir))


def landing_folder_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, CSV files, bytes and zero-byte files per landing directory."""
    return M.landing_folder_summary(T.landing_files(spark, tables_dir))


def arrival_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures, distinct versions and time range per landing path."""
    return M.arrival_versions(V.landing_versions(T.landing_files(spark, tables_dir)))


def dedupe_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct capture with its SHA-256 and copy count."""
    return M.dedupe_captures(V.landing_versions(T.landing_files(spark, tables_dir)))


def dataset_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed version of every file that cleans to a dataset."""
    return M.dataset_history(V.landing_versions(T.landing_files(spark, tables_dir)))


def duplicate_content_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents shared by two or more current CSV files."""
    cur = V.current_csv_files(T.landing_files(spark, tables_dir), ["sha256"])
    return M.duplicate_content_files(cur)


def resolve_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files cleaning to one dataset, in rounds; the latest wins."""
    return M.resolve_name_collisions(V.current_files(T.landing_files(spark, tables_dir)))


def dataset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset stems already in the curated folder."""
    return C.dataset_catalog(T.target_catalog(spark, tables_dir))


def flag_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each CSV file's dataset is already curated."""
    files = V.current_files(T.landing_files(spark, tables_dir))
    stems = C.dataset_catalog(T.target_catalog(spark, tables_dir))
    return C.flag_overwrites(files, stems).select("path", "dataset", "overwrites")


def stale_catalog_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated Parquet datasets with no source file left."""
    datasets = M.csv_paths(T.landing_files(spark, tables_dir))
    return C.stale_catalog_datasets(T.target_catalog(spark, tables_dir), datasets)


def header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets whose column layout changed between versions."""
    return K.header_drift(V.landing_versions(T.landing_files(spark, tables_dir)))


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of CSV file sizes."""
    return E.approx_quantiles(V.current_files(T.landing_files(spark, tables_dir)), "size")


# SQL over the same tables (DuckDB dialect), stating what the jobs above return.

_NAME = "substr(path, 19)"
_IS_CSV = (
    f"starts_with(path, '/landing/incoming/') AND strpos({_NAME}, '/') = 0 "
    f"AND NOT starts_with({_NAME}, '.') AND ends_with({_NAME}, '.csv')"
)
# White space stripped from dataset names: Unicode White_Space plus U+001C..U+001F.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_FILE = "regexp_extract(path, '([^/]*)$', 1)"


def _ext(f: str) -> str:
    return "regexp_extract(" + f + r", '^\.*[^.].*(\.[^.]*)$', 1)"


def _stem(f: str) -> str:
    return f"left({f}, length({f}) - length({_ext(f)}))"


def _dataset(s: str) -> str:
    return "regexp_replace(regexp_replace(" + s + ", '^" + _WS + "+|" + _WS + "+$', '', 'g'), ' {1,2}', '_', 'g')"


CURRENT_CSV_FILES_CTE = f"""
current_csv AS (
  SELECT path, modified_at, size FROM (
    SELECT path, modified_at, size,
           row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, size DESC, content DESC) AS rn
    FROM landing_files WHERE {_IS_CSV}
  ) WHERE rn = 1
)"""

CURRENT_CSV_FILES_SQL = f"""
WITH {CURRENT_CSV_FILES_CTE}
SELECT path, {_NAME} AS file, modified_at, size FROM current_csv
"""

SPLIT_PATHS_SQL = f"""
WITH p AS (SELECT DISTINCT path, {_FILE} AS file FROM landing_files)
SELECT path, regexp_extract(path, '^(.*)/', 1) AS directory, file,
       {_stem("file")} AS stem, {_ext("file")} AS extension
FROM p
"""

DATASET_NAMES_SQL = f"""
WITH p AS (SELECT DISTINCT path, {_stem(_FILE)} AS stem FROM landing_files WHERE {_IS_CSV})
SELECT path, stem, {_dataset("stem")} AS dataset, {_dataset("stem")} <> stem AS renamed FROM p
"""

TARGET_PATHS_SQL = f"""
WITH n AS ({DATASET_NAMES_SQL})
SELECT path, dataset, dataset || '.csv' AS raw_file, '/raw/csv/' || dataset || '.csv' AS raw_path,
       dataset || '.parquet' AS target_file, '/curated/' || dataset || '.parquet' AS target_path
FROM n
"""

OLDEST_CSV_FILE_SQL = f"""
WITH {CURRENT_CSV_FILES_CTE}
SELECT CAST(row_number() OVER (ORDER BY modified_at, path) AS INTEGER) AS rank, path, modified_at, size
FROM current_csv ORDER BY modified_at, path LIMIT 1
"""

LARGEST_CSV_FILES_SQL = f"""
WITH {CURRENT_CSV_FILES_CTE}
SELECT CAST(row_number() OVER (ORDER BY size DESC, path) AS INTEGER) AS rank, path, size, modified_at
FROM current_csv ORDER BY size DESC, path LIMIT 10
"""

SKIPPED_ENTRIES_SQL = f"""
SELECT path,
       CASE WHEN strpos({_NAME}, '/') > 0 THEN 'nested'
            WHEN starts_with({_NAME}, '.') THEN 'hidden'
            ELSE 'extension' END AS reason,
       max(modified_at) AS last_modified
FROM landing_files WHERE NOT ({_IS_CSV}) GROUP BY path
"""

FOLDER_SUMMARY_SQL = f"""
WITH cur AS (
  SELECT path, modified_at, size FROM (
    SELECT path, modified_at, size,
           row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, size DESC) AS rn
    FROM landing_files) WHERE rn = 1
)
SELECT regexp_extract(path, '^(.*)/', 1) AS directory, count(*) AS entries,
       count(*) FILTER (WHERE {_IS_CSV}) AS csv_files, sum(size) AS bytes,
       count(*) FILTER (WHERE size = 0) AS zero_byte, max(modified_at) AS newest
FROM cur GROUP BY 1
"""

UPLOAD_HISTORY_SQL = """
SELECT path, count(*) AS captures, count(DISTINCT (modified_at, size, content)) AS versions,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified,
       count(DISTINCT (modified_at, size, content)) FILTER (WHERE size = 0) AS zero_byte_versions
FROM landing_files GROUP BY path
"""

CATALOG_STEMS_SQL = r"""
SELECT DISTINCT left(name, length(name) - length(regexp_extract(name, '^\.*[^.].*(\.[^.]*)$', 1))) AS dataset
FROM target_catalog
"""

CAPTURE_COPIES_SQL = """
SELECT path, modified_at, size, sha256(content) AS sha256, count(*) AS copies
FROM landing_files GROUP BY path, modified_at, size, content
"""

DATASET_VERSIONS_SQL = f"""
WITH v AS (
  SELECT DISTINCT path, modified_at, size, content, {_dataset(_stem(_FILE))} AS dataset
  FROM landing_files WHERE {_IS_CSV}
)
SELECT dataset, count(DISTINCT path) AS paths, count(*) AS versions,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified, sum(size) AS bytes
FROM v GROUP BY dataset
"""

SHARED_CONTENT_SQL = f"""
WITH cur AS (
  SELECT path, size, content FROM (
    SELECT path, size, content,
           row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, size DESC, content DESC) AS rn
    FROM landing_files WHERE {_IS_CSV}
  ) WHERE rn = 1 AND size > 0
)
SELECT sha256(content) AS sha256, min(size) AS size, count(*) AS files, list_sort(list(path)) AS paths
FROM cur GROUP BY content HAVING count(*) >= 2
"""

CATALOG_HITS_SQL = f"""
WITH {CURRENT_CSV_FILES_CTE},
stems AS ({CATALOG_STEMS_SQL})
SELECT path, {_dataset(_stem(_FILE))} AS dataset,
       {_dataset(_stem(_FILE))} IN (SELECT dataset FROM stems) AS overwrites
FROM current_csv
"""

COLLISION_ROUNDS_SQL = f"""
WITH {CURRENT_CSV_FILES_CTE},
d AS (SELECT path, modified_at, {_dataset(_stem(_FILE))} AS dataset FROM current_csv),
r AS (
  SELECT dataset, path, modified_at,
         CAST(row_number() OVER (PARTITION BY dataset ORDER BY modified_at, path) AS INTEGER) AS round,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM d
)
SELECT dataset, path, modified_at, round, round = n AS winner FROM r WHERE n >= 2
"""

STALE_CURATED_SQL = f"""
WITH ds AS (SELECT DISTINCT {_dataset(_stem(_FILE))} AS dataset FROM landing_files WHERE {_IS_CSV}),
e AS (
  SELECT name, {_stem("name")} AS dataset, modified_at FROM target_catalog
  WHERE type = 'DIRECTORY' AND {_ext("name")} = '.parquet'
)
SELECT name, dataset, modified_at FROM e WHERE dataset NOT IN (SELECT dataset FROM ds)
"""
