"""Spark's own CSV reader, for single measurement files in a folder.

A file is read alone, with its own header: reading unlike files together
would apply one header by position to all of them. Values stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, sep: str = ";", encoding: str = "utf-8") -> DataFrame:
    """One headed CSV file as all-string columns; empty fields are null."""
    return (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("encoding", encoding)
        .option("inferSchema", "false")
        .option("multiLine", "false")
        .csv(path)
    )
