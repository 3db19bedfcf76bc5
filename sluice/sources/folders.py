"""One-level listings of folders, in the layout of the curated catalog table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

CATALOG_SCHEMA = "name string, type string, size bigint, modified_at timestamp"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Entries directly under ``folder``: name, type (DIRECTORY or FILE), size, modified_at.

    Only the folder's own status list is read, on the driver; a missing
    folder gives no rows.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            directory = status.isDirectory()
            rows.append(
                (
                    status.getPath().getName(),
                    "DIRECTORY" if directory else "FILE",
                    0 if directory else int(status.getLen()),
                    dt.datetime.fromtimestamp(status.getModificationTime() / 1000, tz=dt.timezone.utc),
                )
            )
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
