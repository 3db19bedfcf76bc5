"""Materialising small intermediate tables and choosing join strategies.

Intermediate per-file tables are light (no file bytes), so they are cut off
from their lineage with a reliable checkpoint in the folder the session names
in ``spark.checkpoint.dir``. A lost executor then costs a re-read of the
checkpoint, not a re-scan of every landing file.

A table is broadcast to a join only after its row count has been checked
against a bound; beyond the bound the join falls back to a shuffle.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows a light key table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 500_000
#: Lets adaptive execution join small partitions of a persisted table; off by default in Spark.
_SIZED_BY_ROWS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        # One machine runs every task, so a private folder is shared by all.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the checkpoint files.
    Small tables get few partitions, as adaptive execution sizes them.
    """
    checkpoint_dir(df.sparkSession)
    persisted(df)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def persisted(df: DataFrame) -> DataFrame:
    """``df`` kept in memory and on disk, in partitions sized by adaptive execution."""
    with settings(df.sparkSession, {_SIZED_BY_ROWS: "true"}):
        return df.persist(StorageLevel.MEMORY_AND_DISK)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Run a block with other settings of the session, which then gets its own back."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Counts ``df``, so pass a materialised table.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
