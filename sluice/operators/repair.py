"""Saves rejected files whose only faults are their encoding, separator or spelling of required columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.functions import text as X
from sluice.operators import datasets as D
from sluice.operators.content import colliding_names
from sluice.plans.materialize import materialize

# The upper half of the code page, beside the characters that Latin-1 reads from the same bytes.
_HIGH_BYTES = bytes(range(128, 256))
_AS_LATIN1, _AS_CYRILLIC = _HIGH_BYTES.decode("latin-1"), _HIGH_BYTES.decode("windows-1251", errors="replace")
_CYRILLIC_ER = "р"


def reread(files: DataFrame) -> DataFrame:
    """``files`` with ``lines`` instead of content, and the encoding and separator they were read with.

    Bytes that are not UTF-8 are read as Windows-1251, and a header line without
    ``;`` is split at ``,``.
    """
    utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    cyrillic = F.translate(F.decode("content", "ISO-8859-1"), _AS_LATIN1, _AS_CYRILLIC)
    text = F.when(utf8, X.decoded_text("content")).otherwise(cyrillic)
    read = files.withColumn("encoding", F.when(utf8, "UTF-8").otherwise("windows-1251"))
    read = read.withColumn("lines", F.filter(X.text_lines(text), X.is_not_blank)).drop("content")
    return read.withColumn("separator", F.when(X.header_line("lines").contains(";"), ";").otherwise(","))


def by_separator(line: Column) -> Column:
    """Fields of one line under the file's own separator, as :func:`sluice.functions.text.field_values` gives them."""
    return F.when(F.col("separator") == ";", X.field_values(line, ";")).otherwise(X.field_values(line, ","))


def folded(name: Column) -> Column:
    """A column name without its case, outer white space and the difference of Latin p and its Cyrillic double."""
    return F.translate(F.lower(N.stripped(name)), _CYRILLIC_ER, "p")


def repaired_header(header: str, required: Sequence[str] = N.REQUIRED_COLUMNS) -> Column:
    """The names in ``header``, where the one column that resembles a lacking required name gets that name."""

    def fits(name: Column, wanted: str) -> Column:
        alike = F.filter(header, lambda other: folded(other) == folded(F.lit(wanted)))
        return ~F.array_contains(header, wanted) & (F.size(alike) == 1) & (folded(name) == folded(F.lit(wanted)))

    def repaired(name: Column) -> Column:
        return F.coalesce(*[F.when(fits(name, wanted), F.lit(wanted)) for wanted in required], name)

    return F.transform(header, repaired)


def judged(files: DataFrame) -> DataFrame:
    """Per rejected file (path, dataset, modified_at, content): how it was read, what it still lacks, and its header."""
    line = X.header_line("lines")
    names = F.when(F.col("separator") == ";", X.header_names(line, ";")).otherwise(X.header_names(line, ","))
    named = reread(files).withColumn("n_rows", X.data_row_count("lines")).withColumn("header", names).drop("lines")
    # Each step uses the header many times, so it is computed once and stored.
    named = materialize(materialize(named).withColumn("header", repaired_header("header")))
    clashing = colliding_names("header", "columns")
    named = materialize(named.withColumn("columns", N.clean_column_names("header")).withColumn("missing", X.missing_names("header")))
    return named.withColumn("usable", (F.size("missing") == 0) & (F.size(clashing) == 0))


def with_outcome(files: DataFrame, valid: DataFrame) -> DataFrame:
    """``files`` from :func:`judged` with their outcome; ``valid`` holds the files that need no repair."""
    key = ["dataset", "modified_at", "path"]
    rivals = files.where("usable").select(*key).unionByName(valid.select(*key))
    latest = rivals.groupBy("dataset").agg(F.max(F.struct("modified_at", "path")).alias("latest"))
    outcome = (
        F.when(~F.col("usable"), "rejected").when(F.col("latest") > F.struct("modified_at", "path"), "superseded").otherwise("converted")
    )
    return files.join(latest, "dataset", "left").withColumn("outcome", outcome).drop("latest")


def write_repaired(files: DataFrame, plan: DataFrame, curated_dir: str) -> None:
    """Write the datasets of ``plan`` (dataset, header) from ``files`` (path, dataset, content)."""
    staging = D.staging_dir(files.sparkSession, "repaired")
    lined = reread(files).join(plan.select("dataset", D.header_table("header").alias("table")), "dataset")
    rows = lined.select("path", "dataset", "table", "separator", F.posexplode(X.data_lines("lines")).alias("pos", "line"))
    values = by_separator(F.col("line")).alias("values")
    rows.select("path", "dataset", (F.col("pos") + 1).cast("bigint").alias("row_no"), values, "table").write.partitionBy("table").parquet(staging)
    failures = D.write_datasets(staging, plan, curated_dir)
    if failures:
        raise RuntimeError(f"repaired datasets not written: {failures}")
