"""Writes any number of datasets with few Spark jobs.

:func:`write_files` writes whole files to datasets of text columns, each in the task that
holds its bytes. For files read in pieces and for typed columns, :func:`write_datasets`
works on rows staged before. Typed columns take one job for each header and types, which
writes a table partitioned by dataset.
Each dataset is moved to its own folder, which appears complete.

What a new version replaces is moved beside its place, under a folder that ends in
``-replaced``; nothing is deleted.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.functions import text as X
from sluice.llm.storage import new_file
from sluice.plans.materialize import broadcast_if_small, checkpoint_dir, materialize

#: Column that tells the datasets of a table apart; clean column names hold no parentheses.
DATASET = "(dataset)"
#: Names the one table that each dataset belongs to.
MEMBERS = "_members"
#: Tables written, and folders moved, at the same time.
PARALLEL = 8
#: Rows that a task holds at once, and writes to one file, in a dataset of text columns.
BLOCK_ROWS = 100_000
STAGED_SCHEMA = "path string, dataset string, row_no bigint, values array<string>"


#: The folder of a dataset in the curated folder.
_FOLDER = "concat(dataset, '.parquet') AS folder"


def staging_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for this run's staging tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/sluice-{label}-{uuid.uuid4().hex}"


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` in which column names may differ in case alone."""
    exact = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        exact.conf.set(name, spark.conf.get(name))
    exact.conf.set("spark.sql.caseSensitive", "true")
    return exact


def header_table(header: Column | str) -> Column:
    """Name of the table that holds the files with this header."""
    return F.concat(F.lit("group_"), F.sha2(F.to_json(header), 256))


def stage_rows(files: DataFrame, staging: str, repeated_headers: bool = True) -> str:
    """Extract the data rows of ``files`` (dataset, path, content) into the new folder ``staging``.

    Data lines equal to the header are left out unless ``repeated_headers`` is true.
    """
    lined = files.select("path", "dataset", X.content_lines("content").alias("lines"))
    data = X.data_lines("lines")
    if not repeated_headers:
        data = F.filter(data, lambda line: line != X.header_line("lines"))
    rows = lined.select("path", "dataset", F.posexplode(data).alias("pos", "line"))
    return stage_lines(rows.select("path", "dataset", (F.col("pos") + 1).alias("row_no"), "line"), staging)


def stage_lines(lines: DataFrame, staging: str) -> str:
    """The same from single data lines: path, dataset, row_no and line."""
    rows = lines.select("path", "dataset", F.col("row_no").cast("bigint").alias("row_no"), X.field_values("line").alias("values"))
    rows.write.parquet(staging)
    return staging


def write_datasets(
    staging: str, plan: DataFrame, curated_dir: str, columns: Callable[[Row], list[Column]] | None = None
) -> dict[str, str]:
    """Write each dataset of ``plan`` (dataset, header) to the folder ``<curated_dir>/<dataset>.parquet``.

    ``staging`` holds one file for each dataset. Values stay text under clean names unless
    ``columns`` makes other columns of them, for which ``plan`` may name another ``table``
    than its header gives. A dataset that fails stops no other; returns the errors.
    """
    spark, written = plan.sparkSession, staging_dir(plan.sparkSession, "tables")
    if "table" not in plan.columns:
        plan = plan.withColumn("table", header_table("header"))
    plan = materialize(plan)
    broken = _write_tables(staging, plan, written, columns) if columns else write_texts(staging, plan, written)
    part = F.sha2("dataset", 256)
    made = F.concat("table", F.lit(f"/{DATASET}="), part) if columns else part
    unit = F.col("table") if columns else part
    return _place(plan.select("dataset", made.alias("made"), unit.alias("unit"), F.expr(_FOLDER)), written, curated_dir, broken)


def write_files(files: DataFrame, plan: DataFrame, curated_dir: str) -> dict[str, str]:
    """Write each of ``files`` (dataset, content) to the folder ``<curated_dir>/<dataset>.parquet``.

    ``plan`` names the datasets, which have one file each. Values stay text under clean
    names. A dataset that fails stops no other; returns the errors.
    """
    written = staging_dir(files.sparkSession, "tables")
    broken = write_file_texts(files, written)
    part = F.sha2("dataset", 256)
    return _place(plan.select("dataset", part.alias("made"), part.alias("unit"), F.expr(_FOLDER)), written, curated_dir, broken)


def _place(plan: DataFrame, written: str, out_dir: str, broken: dict[str, str]) -> dict[str, str]:
    """Move each dataset of ``plan`` from ``written``/``made`` to ``out_dir``/``folder``, unless its ``unit`` is ``broken``; returns the errors."""
    out_dir = out_dir.rstrip("/")
    replaced, folders = f"{out_dir}-replaced/{uuid.uuid4().hex}", Folders(plan.sparkSession)
    # Nothing needs to be looked up in a folder that is new.
    fresh = not folders.exists(out_dir)

    def place(row: Row) -> tuple[str, str | None]:
        if row.unit in broken:
            return row.dataset, broken[row.unit]
        source, target = f"{written}/{row.made}", f"{out_dir}/{row.folder}"
        if fresh:
            return row.dataset, _error_of(lambda: folders.move(source, target))
        return row.dataset, _error_of(lambda: folders.replace(source, target, f"{replaced}/{row.folder}"))

    return {dataset: error for dataset, error in _in_parallel(place, plan.toLocalIterator()) if error}


def write_header_tables(files: DataFrame, plan: DataFrame, out_dir: str) -> None:
    """Write ``files`` (dataset, content), one for each dataset of ``plan`` (dataset, header), into one table for each header.

    Only these datasets are replaced. One whose header changed leaves its old table.
    """
    spark, out_dir = plan.sparkSession, out_dir.rstrip("/")
    plan = materialize(plan.select("dataset", "header", header_table("header").alias("table")))
    written, part = staging_dir(spark, "tables"), F.sha2("dataset", 256)
    folder = F.concat("table", F.lit(f"/{DATASET}="), part)
    broken = write_file_texts(files, written)
    broken = _place(plan.select("dataset", part.alias("made"), part.alias("unit"), folder.alias("folder")), written, out_dir, broken)
    if broken:
        raise RuntimeError(f"datasets not written: {broken}")
    members, folders = f"{out_dir}/{MEMBERS}", Folders(spark)
    if not folders.exists(members):
        plan.write.parquet(members)
        return
    before = materialize(spark.read.schema(plan.schema).parquet(members))
    moved = before.join(plan.select("dataset", F.col("table").alias("new_table")), "dataset").where("table != new_table")
    moved = materialize(moved.select("table", F.sha2("dataset", 256).alias("part")))
    before.join(plan, "dataset", "left_anti").unionByName(plan).write.mode("overwrite").parquet(members)
    replaced = f"{out_dir}-replaced/{uuid.uuid4().hex}"
    for row in moved.toLocalIterator():
        part = f"{row.table}/{DATASET}={row.part}"
        folders.move(f"{out_dir}/{part}", f"{replaced}/{part}")


def read_header_table(spark: SparkSession, out_dir: str, header: Sequence[str], dataset: str | None = None) -> DataFrame:
    """The rows of all datasets with this header, or of one of them.

    For all, the column :data:`DATASET` holds the SHA-256 of each row's dataset.
    """
    exact = case_sensitive(spark)
    columns = [N.clean_name(n) for n in header]
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in [*columns, DATASET])
    wanted = F.array(*map(F.lit, header)).cast("array<string>")
    table = exact.range(1).select(header_table(wanted)).first()[0]
    if not Folders(spark).exists(f"{out_dir.rstrip('/')}/{table}"):
        return exact.createDataFrame([], schema)
    rows = exact.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{table}")
    if dataset is None:
        return rows
    return rows.where(F.col(f"`{DATASET}`") == F.sha2(F.lit(dataset), 256)).drop(DATASET)


def restage(staging: str, plan: DataFrame, folder: str) -> str:
    """Stage the rows of ``staging`` again, by the ``table`` that ``plan`` gives each dataset."""
    tables = broadcast_if_small(materialize(plan.select("dataset", "table")))
    rows = plan.sparkSession.read.schema(STAGED_SCHEMA).parquet(staging)
    rows.join(tables, "dataset").write.partitionBy("table").parquet(folder)
    return folder


def write_texts(staging: str, plan: DataFrame, out_dir: str) -> dict[str, str]:
    """Write every dataset of ``plan`` to ``<out_dir>/<SHA-256 of its name>``; returns the errors by that digest.

    Blocks of rows are spread over the tasks, so a large dataset has many files.
    """
    part, block = F.sha2("dataset", 256).alias("part"), F.floor(F.col("row_no") / BLOCK_ROWS).cast("int").alias("block")
    staged = plan.sparkSession.read.schema(STAGED_SCHEMA).parquet(staging)
    rows = staged.select(part, block, "row_no", "values")
    names = plan.select(part, F.lit(-1).cast("bigint").alias("row_no"), N.clean_column_names("header").alias("values"))
    heads = staged.select(part, block).distinct().join(names, "part").select("part", "block", "row_no", "values")
    blocks = rows.unionByName(heads).repartition("part", "block").sortWithinPartitions("part", "block", "row_no")
    return _write_texts(blocks.select(F.when(F.col("row_no") < 0, F.col("part")).alias("part"), "block", "values"), out_dir)


def write_file_texts(files: DataFrame, out_dir: str) -> dict[str, str]:
    """The same from whole files (dataset, content), one for each dataset; their rows are not shuffled."""
    lines = files.select(F.sha2("dataset", 256).alias("part"), F.posexplode(X.content_lines("content")).alias("row_no", "line"))
    head = F.col("row_no") == 0
    values = F.when(head, N.clean_column_names(X.header_names("line"))).otherwise(X.field_values("line"))
    return _write_texts(lines.select(F.when(head, F.col("part")).alias("part"), F.lit(0).alias("block"), values.alias("values")), out_dir)


def _write_texts(rows: DataFrame, out_dir: str) -> dict[str, str]:
    size = BLOCK_ROWS
    failed = rows.mapInArrow(lambda batches: _write_blocks(batches, out_dir, size), "part string, error string")
    return {row.part: row.error for row in materialize(failed).toLocalIterator()}


def write_parts(rows: DataFrame, folder: str) -> None:
    """Write the rows of each ``part`` to the Parquet file ``<folder>/<part>.parquet``, a batch at a time."""

    def write(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, _, name = f"{folder}/{key[0].as_py()}.parquet".rpartition("/")
        batches = (batch.drop_columns("part") for batch in batches)
        first = next(batches)
        with new_file(place, name) as out, pq.ParquetWriter(out, first.schema, compression="snappy") as file:
            for batch in itertools.chain([first], batches):
                file.write_batch(batch)
        yield pa.RecordBatch.from_pydict({"part": [name]})

    rows.groupBy("part").applyInArrow(write, "part string").write.format("noop").mode("overwrite").save()


def _write_blocks(batches: Iterator[pa.RecordBatch], out_dir: str, size: int) -> Iterator[pa.RecordBatch]:
    """Write rows to Parquet files of at most ``size`` rows; returns part and error of those that fail.

    A row with a ``part`` holds the column names of the rows after it, which belong to
    that part and go to its files from number ``block`` on.
    """

    def write(part: str, block: int, names: list[str], pieces: list[pa.Array]) -> None:
        values = pa.concat_arrays(pieces)
        starts, ends = values.offsets.to_numpy()[:-1], values.offsets.to_numpy()[1:]
        cells = [values.values.take(pa.array(starts + i, mask=starts + i >= ends)) for i in range(len(names))]
        schema = pa.schema([pa.field(name, pa.string()) for name in names])
        with new_file(f"{out_dir}/{part}", f"part-{block:05d}.snappy.parquet") as out:
            pq.write_table(pa.Table.from_arrays(cells, schema=schema), out, compression="snappy")

    def blocks() -> Iterator[tuple[str, int, list[str], list[pa.Array]]]:
        head, pieces, held = None, [], 0
        for batch in batches:
            parts, numbers, values = (batch.column(name) for name in ("part", "block", "values"))
            heads = np.flatnonzero(parts.is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, end in itertools.pairwise([0, *heads, batch.num_rows]):
                if start < end and parts[start].is_valid:
                    if pieces:
                        yield *head, pieces
                    head, pieces, held = (parts[start].as_py(), numbers[start].as_py(), values[start].as_py()), [], 0
                    start += 1
                while start < end:
                    if held == size:
                        yield *head, pieces
                        head, pieces, held = (head[0], head[1] + 1, head[2]), [], 0
                    taken = min(end - start, size - held)
                    pieces.append(values.slice(start, taken))
                    start, held = start + taken, held + taken
        if pieces:
            yield *head, pieces

    for part, block, names, pieces in blocks():
        error = _error_of(lambda: write(part, block, names, pieces))
        if error:
            yield pa.RecordBatch.from_pydict({"part": [part], "error": [error]})


def _write_tables(staging: str, plan: DataFrame, out_dir: str, columns: Callable[[Row], list[Column]]) -> dict[str, str]:
    """Write every table of ``plan``, partitioned by dataset; returns the errors."""
    exact = case_sensitive(plan.sparkSession)

    def write(table: Row) -> tuple[str, str | None]:
        rows = exact.read.schema(STAGED_SCHEMA).parquet(f"{staging}/table={table.table}")
        rows = rows.withColumn(DATASET, F.sha2("dataset", 256)).sortWithinPartitions(f"`{DATASET}`", "row_no")
        out = rows.select(*columns(table), f"`{DATASET}`").write.mode("overwrite").partitionBy(DATASET)
        out = out.option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
        return table.table, _error_of(lambda: out.parquet(f"{out_dir}/{table.table}"))

    tables = plan.select("table", "header", *(c for c in ("types",) if c in plan.columns)).distinct()
    return {table: error for table, error in _in_parallel(write, tables.toLocalIterator()) if error}


def _in_parallel(work: Callable[[Row], tuple], rows: Iterator[Row]) -> Iterator[tuple]:
    """Results of ``work`` for each row, with a bounded number of rows in memory."""
    with ThreadPoolExecutor(PARALLEL) as pool:
        waiting = []
        for row in rows:
            waiting.append(pool.submit(work, row))
            if len(waiting) >= 8 * PARALLEL:
                yield waiting.pop(0).result()
        for future in waiting:
            yield future.result()


def _error_of(action: Callable[[], None]) -> str | None:
    try:
        action()
    except Exception as error:  # one dataset that fails must not stop the others
        return f"{type(error).__name__}: {str(error).splitlines()[0][:300]}"
    return None


class Folders:
    """Moves folders of any file system that Spark reads."""

    def __init__(self, spark: SparkSession):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._parents = set()

    def exists(self, path: str) -> bool:
        place = self._path(path)
        return place.getFileSystem(self._conf).exists(place)

    def make(self, path: str) -> None:
        place = self._path(path)
        place.getFileSystem(self._conf).mkdirs(place)

    def move(self, source: str, target: str) -> None:
        old, new = self._path(source), self._path(target)
        system, parent = old.getFileSystem(self._conf), target.rpartition("/")[0]
        if parent not in self._parents:
            system.mkdirs(new.getParent())
            self._parents.add(parent)
        if not system.rename(old, new):
            raise OSError(f"cannot move {source} to {target}")

    def replace(self, source: str, target: str, replaced: str) -> None:
        """Put ``source`` in the place of ``target``, which moves to ``replaced``."""
        held = self.exists(target)
        if held:
            self.move(target, replaced)
        try:
            self.move(source, target)
        except Exception:
            if held:
                self.move(replaced, target)
            raise
