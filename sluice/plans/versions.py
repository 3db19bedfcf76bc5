"""File versions of the landing folder, and the current one per path.

The landing frame holds one row per capture, and a path appears again for
every re-upload (one path may hold a large share of all rows). The plan
therefore never moves file bytes by path:

1. *Facts* are computed where each capture lies, in one map-only pass over
   the bytes: SHA-256, the non-blank line count and the header. Only these
   light columns leave the task.
2. Captures collapse into *versions* by (path, modified_at, size, sha256),
   a key spread over all versions, with partial aggregation before the
   shuffle.
3. The *current version* of a path is the greatest (modified_at, size,
   content) per path. It is chosen from light columns before any bytes are
   read, so a path with many re-uploads sends one row per map task and only
   its current version is parsed. Contents decide between captures of one
   time and size.
4. Queries that need the bytes of chosen versions join them back by version
   key (:func:`attach_content`): broadcast when the key table is checked to
   be small, otherwise a shuffle spread by version, not by path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.functions import text as X
from sluice.plans.materialize import broadcast_if_small, materialize

VERSION_KEY = ("path", "modified_at", "size", "sha256")

FACT_COLUMNS = (
    "header_line",
    "header",
    "n_rows",
    "valid_utf8",
    "has_bom",
    "crlf_lines",
    "blank_lines",
    "final_newline",
    "header_semicolons",
    "header_commas",
)


def capture_facts(landing: DataFrame, *keep: str) -> DataFrame:
    """Per capture: its key columns, everything derived from its bytes, and the columns ``keep``."""
    flags = X.text_flags("content")
    with_lines = landing.select(
        "path",
        "modified_at",
        "size",
        F.sha2(F.col("content"), 256).alias("sha256"),
        *keep,
        X.content_lines("content").alias("lines"),
        *[c.alias(k) for k, c in flags.items()],
    )
    with_fields = with_lines.select(
        *VERSION_KEY,
        *keep,
        X.header_line("lines").alias("header_line"),
        X.header_fields(X.header_line("lines")).alias("header_fields"),
        X.data_row_count("lines").alias("n_rows"),
        *flags.keys(),
    )
    return with_fields.select(
        *VERSION_KEY,
        *keep,
        "header_line",
        X.safe_header_names("header_fields").alias("header"),
        "n_rows",
        *flags.keys(),
        *[c.alias(k) for k, c in X.header_flags("header_line").items()],
    )


def landing_versions(landing: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """One row per distinct version: key, copies, name parts and content facts.

    Columns: path, modified_at, size, sha256, copies, name, is_csv, file,
    stem, dataset, and :data:`FACT_COLUMNS`. Unused facts are pruned by the
    optimizer, so a query pays only for what it selects.
    """
    facts = capture_facts(landing)
    versions = facts.groupBy(*VERSION_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in FACT_COLUMNS],
    )
    return with_names(versions, root)


def with_names(df: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """Add name, is_csv, file, stem and dataset derived from ``path``."""
    name = N.landing_name("path", root)
    file = N.file_of("path")
    return (
        df.withColumn("name", name)
        .withColumn("is_csv", F.coalesce(N.is_csv_name(name), F.lit(False)))
        .withColumn("file", file)
        .withColumn("stem", N.stem_of(file))
        .withColumn("dataset", N.dataset_name(N.stem_of(file)))
    )


def current_csv_files(
    landing: DataFrame,
    columns: Sequence[str] = (),
    root: str = N.LANDING_ROOT,
    handled: DataFrame | None = None,
) -> DataFrame:
    """Current version of every CSV file, with sha256, name parts and the facts in ``columns``.

    The current version is the one with the latest modified_at, then the larger
    size, then the greater content. It is chosen from light columns, and
    versions in ``handled`` are left out, before any file is read and parsed.
    Contents are compared only where one was captured several times.
    """
    current = current_files(landing, root)
    if handled is not None:
        current = current.join(handled, ["path", "modified_at", "size"], "left_anti")
    keys = materialize(current.select("path", "modified_at", "size", "captures"))
    chosen = landing.join(broadcast_if_small(keys), ["path", "modified_at", "size"])
    facts = capture_facts(chosen.withColumn("tie", F.when(F.col("captures") > 1, F.col("content"))), "tie")
    wanted = [c for c in columns if c not in VERSION_KEY]
    versions = facts.groupBy(*VERSION_KEY).agg(*[F.first(c).alias(c) for c in ("tie", *wanted)])
    picked = versions.groupBy("path").agg(F.max(F.struct("tie", "modified_at", "size", "sha256", *wanted)).alias("v"))
    return with_names(picked.select("path", *[f"v.{c}" for c in ("modified_at", "size", "sha256", *wanted)]), root)


def attach_content(keys: DataFrame, landing: DataFrame, keys_materialized: bool = False) -> DataFrame:
    """Rows of ``keys`` (holding the version key) with the ``content`` of that version.

    One row per key even when a version was captured several times. The key
    table is checkpointed first unless ``keys_materialized`` says it already
    reads from a checkpoint.
    """
    if not keys_materialized:
        keys = materialize(keys)
    captures = landing.select("path", "modified_at", "size", "content")
    joined = captures.join(broadcast_if_small(keys), ["path", "modified_at", "size"])
    # Only the bytes of matching captures are hashed.
    same = joined.where(F.sha2(F.col("content"), 256) == F.col("sha256"))
    counts = landing.join(broadcast_if_small(keys.select("path").distinct()), "path", "left_semi").groupBy("path", "modified_at", "size")
    repeated = materialize(counts.agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    if repeated.isEmpty():
        return same
    # Only versions that were captured several times are shuffled to drop their copies.
    repeated, key = broadcast_if_small(repeated), ["path", "modified_at", "size"]
    copies = same.join(repeated, key, "left_semi").dropDuplicates(list(VERSION_KEY))
    return same.join(repeated, key, "left_anti").unionByName(copies)


def greatest_contents(landing: DataFrame) -> DataFrame:
    """One row for each (path, modified_at, size): its greatest content.

    Only bytes of versions that were captured several times are shuffled.
    """
    key = ["path", "modified_at", "size"]
    repeated = materialize(landing.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    if repeated.isEmpty():
        return landing.select(*key, "content")
    repeated = broadcast_if_small(repeated)
    single = landing.select(*key, "content").join(repeated, key, "left_anti")
    return single.unionByName(landing.join(repeated, key, "left_semi").groupBy(*key).agg(F.max("content").alias("content")))


def current_files(landing: DataFrame, root: str = N.LANDING_ROOT, csv_only: bool = True) -> DataFrame:
    """Current (path, modified_at, size) per path and how often it was captured, read without file bytes.

    Ties in (modified_at, size) between versions that differ only in content
    do not change these columns, so the bytes are never scanned.
    """
    light = landing.select("path", "modified_at", "size")
    if csv_only:
        light = light.where(F.coalesce(N.is_csv_name(N.landing_name("path", root)), F.lit(False)))
    counted = light.groupBy("path", "modified_at", "size").agg(F.count(F.lit(1)).alias("captures"))
    picked = counted.groupBy("path").agg(F.max(F.struct("modified_at", "size", "captures")).alias("v"))
    return with_names(picked.select("path", "v.modified_at", "v.size", "v.captures"), root)


def current_contents(landing: DataFrame, root: str = N.LANDING_ROOT, csv_only: bool = True) -> DataFrame:
    """Current version of every path with its bytes, reading the bytes once.

    Candidates are the versions with the greatest (modified_at, size) per
    path, found from light columns alone; only their bytes are fetched
    (through a checkpointed key table, broadcast when small), and ties among
    them go to the greater content, compared byte by byte. Columns: path,
    modified_at, size, content.
    """
    keys = materialize(current_files(landing, root, csv_only).select("path", "modified_at", "size"))
    candidates = landing.select("path", "modified_at", "size", "content").join(
        broadcast_if_small(keys), ["path", "modified_at", "size"], "left_semi"
    )
    best = candidates.groupBy("path").agg(F.max(F.struct("content", "modified_at", "size")).alias("_v"))
    return best.select("path", "_v.modified_at", "_v.size", "_v.content")
