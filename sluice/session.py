"""A SparkSession configured for the intake's workloads."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings the intake relies on: UTC session time (timestamps are UTC),
#: adaptive execution with skew handling, stream state kept in RocksDB (it
#: grows with the number of file versions seen), and no web UI.
INTAKE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`INTAKE_CONF`.

    ``checkpoint_dir`` is applied only when the cluster has not named one in
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName("sluice")
    if master:
        builder = builder.master(master)
    for k, v in {**INTAKE_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if configured:
            sc.setCheckpointDir(configured)
    return spark
