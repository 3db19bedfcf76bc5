"""What successive uploads of the same files add up to.

Every landed version of a file counts here, not only the current one. A path
that is uploaded constantly may hold a large share of all rows, so versions
are numbered over the whole table and compared line by line in groups of
(path, version, line), never one path in one task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import names as N
from sluice.functions import text as X
from sluice.functions.values import number_value, time_value
from sluice.llm.storage import stored
from sluice.operators.content import colliding_names
from sluice.plans import versions as V
from sluice.plans.materialize import broadcast_if_small, materialize
from sluice.plans.ranking import rank_within, with_row_numbers

_UPLOAD = ["path", "modified_at", "size"]
#: Which of several readings of one time and column counts: the greatest in this order.
_PRECEDENCE = ["modified_at", "path", "size", "nth", "row_no"]
#: A stored series; ``added_by`` tells the calls of :func:`add_readings` apart.
SERIES_SCHEMA = (
    "dataset string, time timestamp, column string, modified_at timestamp, path string, size long, nth int, row_no long, "
    "value double, added_by string"
)


def csv_uploads(landing: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """Distinct uploads of CSV files: path, modified_at, size, content and nth.

    ``nth`` orders uploads alike in path, time and size by their bytes. Only
    the bytes of files captured several times are shuffled.
    """
    csv = landing.where(F.coalesce(N.is_csv_name(N.landing_name("path", root)), F.lit(False)))
    repeated = materialize(csv.groupBy(*_UPLOAD).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*_UPLOAD))
    files = csv.select(*_UPLOAD, "content")
    once = files.join(broadcast_if_small(repeated), _UPLOAD, "left_anti").withColumn("nth", F.lit(1))
    several = files.join(broadcast_if_small(repeated), _UPLOAD, "left_semi").distinct()
    order = Window.partitionBy(*_UPLOAD).orderBy("content")
    return once.unionByName(several.withColumn("nth", F.row_number().over(order)))


def upload_changes(landing: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """Per re-upload: data lines added, removed and kept against the version it replaced.

    Lines are compared as whole text and counted as often as they occur. Each
    version's line counts are sent to the version itself and to the next one,
    so that no version is joined with another.
    """
    uploads = csv_uploads(landing, root)
    order = ["modified_at", "size", "nth"]
    numbers = materialize(rank_within(uploads.select("path", *order), ["path"], order, "version").drop("_n"))
    lines = uploads.join(broadcast_if_small(numbers), [*_UPLOAD, "nth"]).select(
        "path", "version", "modified_at", F.posexplode_outer(X.content_lines("content")).alias("_pos", "line")
    )
    # A file without lines has an empty header.
    counts = (
        lines.withColumn("header", F.coalesce(F.col("_pos") == 0, F.lit(True)))
        .withColumn("line", F.coalesce("line", F.lit("")))
        .groupBy("path", "version", "header", "line")
        .agg(F.count(F.lit(1)).alias("n"), F.first("modified_at").alias("at"))
    )
    none, never = F.lit(0).cast("long"), F.lit(None).cast("timestamp")
    sides = F.array(
        F.struct(F.col("version").cast("long").alias("version"), F.col("n").alias("now"), none.alias("before"),
                 F.col("at").alias("modified_at"), never.alias("previous_modified_at")),
        F.struct((F.col("version") + 1).cast("long").alias("version"), none.alias("now"), F.col("n").alias("before"),
                 never.alias("modified_at"), F.col("at").alias("previous_modified_at")),
    )
    compared = (
        counts.select("path", "header", "line", F.inline(sides))
        .groupBy("path", "version", "header", "line")
        .agg(*[F.sum(c).alias(c) for c in ("now", "before")], *[F.max(c).alias(c) for c in ("modified_at", "previous_modified_at")])
    )

    def data_lines(n: F.Column) -> F.Column:
        return F.sum(F.when(F.col("header"), 0).otherwise(n)).cast("long")

    kept = F.least("now", "before")
    changes = compared.groupBy("path", "version").agg(
        F.max("modified_at").alias("modified_at"),
        F.max("previous_modified_at").alias("previous_modified_at"),
        F.max(F.col("header") & (F.col("now") != F.col("before"))).alias("header_changed"),
        data_lines(F.col("now") - kept).alias("added"),
        data_lines(F.col("before") - kept).alias("removed"),
        data_lines(kept).alias("kept"),
    )
    return changes.where(F.col("modified_at").isNotNull() & F.col("previous_modified_at").isNotNull())


def convertible(uploads: DataFrame) -> DataFrame:
    """Uploads with data rows, all required columns and distinct clean names.

    ``content`` gives way to its ``lines``, the header, clean ``columns`` and n_rows.
    """
    lined = uploads.withColumn("lines", X.computed_once(X.content_lines("content"))).drop("content")
    headed = lined.withColumn("header", X.computed_once(X.header_names(X.header_line("lines")))).withColumn("n_rows", X.data_row_count("lines"))
    return headed.withColumn("columns", X.computed_once(N.clean_column_names("header"))).where(
        (F.col("n_rows") > 0)
        & (F.size(X.missing_names("header")) == 0)
        & (F.size(colliding_names("header", "columns")) == 0)
    )


def timed_rows(landing: DataFrame, root: str = N.LANDING_ROOT) -> DataFrame:
    """Data rows of every convertible upload: its key, dataset, row_no, clean columns, values and time.

    ``time`` is null where the row's ``Time`` cannot be read.
    """
    # Names are derived for each file, not for each of its rows.
    # Files are dealt out first, as a few large blocks of the landing table would keep few tasks busy.
    named = V.with_names(convertible(csv_uploads(landing, root).repartition(*_UPLOAD)), root)
    rows = named.select(*_UPLOAD, "nth", "dataset", "columns", F.posexplode(X.data_lines("lines")).alias("_pos", "_line"))
    valued = rows.select(
        *_UPLOAD, "nth", "dataset", "columns", (F.col("_pos") + 1).cast("long").alias("row_no"), X.field_values("_line").alias("values")
    )
    written = F.get("values", F.array_position("columns", "Time").cast("int") - 1)
    return valued.withColumn("time", time_value(written))


def readings(rows: DataFrame) -> DataFrame:
    """The number in each cell of :func:`timed_rows`, the latest one per dataset, time and column.

    Most times belong to a single row, whose cells need no comparison. Rows that share
    one are told by a hash; a chance match only has some rows compared in vain.
    """
    timed = rows.where(F.col("time").isNotNull()).withColumn("_hash", F.xxhash64("dataset", "time"))
    shared = timed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    shared = broadcast_if_small(materialize(shared))
    alone = _numbers(timed.join(shared, "_hash", "left_anti"), *_PRECEDENCE)
    return alone.unionByName(_latest_numbers(timed.join(shared, "_hash", "left_semi")))


def _numbers(rows: DataFrame, *keep: str) -> DataFrame:
    """dataset, time, column and value of each cell that holds a number, with the columns ``keep`` of its row."""
    cells = rows.select("dataset", "time", *keep, "columns", F.posexplode(F.transform("values", number_value)).alias("_at", "value"))
    named = cells.select("dataset", "time", F.get("columns", F.col("_at")).alias("column"), *keep, "value")
    return named.where("value IS NOT NULL AND column != 'Time'")


def _latest_numbers(timed: DataFrame) -> DataFrame:
    """The latest number per dataset, time and column.

    Uploads are numbered in order of precedence first. One integer then tells which
    reading counts, so that readings are hashed, not sorted.
    """
    upload = [*_UPLOAD, "nth"]
    uploads = with_row_numbers(timed.select(*upload).distinct(), [c for c in _PRECEDENCE if c in upload], "_upload")
    uploads = broadcast_if_small(materialize(uploads))
    # A file is one array of lines, so a row number has 31 bits at most.
    place = F.shiftleft("_upload", 31).bitwiseOR(F.col("row_no")).alias("_place")
    placed = timed.join(uploads, upload).select("dataset", "time", place, "values", "columns")
    # Whole rows are shuffled, as their cells are many more.
    numbers = _numbers(placed.repartition("dataset", "time"), "_place")
    latest = numbers.groupBy("dataset", "time", "column").agg(F.max_by("value", "_place").alias("value"), F.max("_place").alias("_place"))
    numbered = latest.withColumn("_upload", F.shiftright("_place", 31)).withColumn("row_no", F.col("_place").bitwiseAND(F.lit((1 << 31) - 1)))
    return numbered.join(uploads, "_upload").select("dataset", "time", "column", *_PRECEDENCE, "value")


def latest_readings(numbers: DataFrame) -> DataFrame:
    """One reading per dataset, time and column: that of the latest upload, and its last row there."""
    best = numbers.groupBy("dataset", "time", "column").agg(F.max(F.struct(*_PRECEDENCE, "value")).alias("_best"))
    return best.select("dataset", "time", "column", "_best.*")


def add_readings(landing: DataFrame, series_dir: str, unreadable_dir: str, root: str = N.LANDING_ROOT) -> None:
    """Add all readings of the landed files to a stored series.

    Each call appends its own latest readings; :func:`read_series` picks among
    them, so a repeated or interrupted call changes nothing and older uploads
    that arrive later replace nothing. Uploads alike in path, time and size are
    told apart by their bytes only within one call. Rows whose ``Time`` cannot
    be read are appended to ``unreadable_dir``.
    """
    rows = stored(timed_rows(landing, root), "timed-rows")
    rows.where(F.col("time").isNull()).drop("time").write.mode("append").parquet(unreadable_dir)
    readings(rows).withColumn("added_by", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(series_dir)


def read_series(spark, series_dir: str) -> DataFrame:
    """The stored series: dataset, time, column, value, and path of the file each value comes from."""
    series = spark.read.schema(SERIES_SCHEMA).parquet(series_dir)
    calls = [row.added_by for row in series.select("added_by").distinct().limit(2).collect()]
    # The readings of a single call are the latest ones already.
    latest = series if len(calls) == 1 and calls[0] else latest_readings(series)
    return latest.select("dataset", "time", "column", "value", "path")


def hourly_readings(series: DataFrame) -> DataFrame:
    """Count, mean, least, greatest and last value per dataset, column and UTC hour."""
    # Whole hours since 1970 are UTC hours in every session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_micros("time") / 3_600_000_000) * 3600)
    return series.groupBy("dataset", "column", hour.alias("hour")).agg(
        F.count("value").alias("readings"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.max_by("value", "time").alias("last"),
    )


def recording_sessions(series: DataFrame, gap: dt.timedelta = dt.timedelta(seconds=60)) -> DataFrame:
    """Uninterrupted stretches of each dataset's readings; a pause longer than ``gap`` parts them.

    Times in one slot as wide as ``gap`` always belong together, so they are summed
    up first. One task then orders at most one row for each such slot of a dataset.
    """
    micros = gap // dt.timedelta(microseconds=1)
    time = F.unix_micros("time")
    slot = time - F.pmod(time, F.lit(max(micros, 1)))
    times = series.groupBy("dataset", "time").agg(F.count(F.lit(1)).alias("readings"))
    slots = times.groupBy("dataset", slot.alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("times"), F.sum("readings").alias("readings")
    )
    order = Window.partitionBy("dataset").orderBy("first")
    silent = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    marked = slots.withColumn("silent", silent)
    starts = F.count_if(F.col("silent").isNull() | (F.col("silent") > micros))
    return (
        marked.withColumn("session", starts.over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("dataset", "session")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("times").alias("times"),
            F.sum("readings").alias("readings"),
            F.min_by("silent", "first").alias("silent_us"),
        )
        .drop("session")
    )


def capture_lag(captures: DataFrame) -> DataFrame:
    """Per directory: how long after its modification time each file version was first captured.

    Quantiles are exact: lags are ranked over the whole table, so one folder
    holding most files is spread over many tasks.
    """
    first = captures.groupBy(*_UPLOAD).agg(F.min("captured_at").alias("_first"))
    lags = first.select(
        N.directory_of("path").alias("directory"), (F.unix_micros("_first") - F.unix_micros("modified_at")).alias("lag")
    )
    known = rank_within(lags.where("lag IS NOT NULL"), ["directory"], ["lag"], "_rank")
    ranked = known.unionByName(lags.where("lag IS NULL"), allowMissingColumns=True)

    def quantile(percent: int) -> F.Column:
        return F.max(F.when(F.col("_rank") == F.expr(f"({percent} * _n + 99) div 100"), F.col("lag")))

    return ranked.groupBy("directory").agg(
        F.count("lag").alias("versions"),
        F.count_if(F.col("lag").isNull()).alias("unknown"),
        quantile(50).alias("median_lag_us"),
        quantile(99).alias("p99_lag_us"),
        F.max("lag").alias("max_lag_us"),
    )
