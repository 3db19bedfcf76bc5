"""Folders that every machine of the cluster shares.

Tasks write their own files through Arrow's file systems, under a name of
their own that is renamed when complete; a repeated attempt leaves no half file.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from sluice.plans.materialize import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name not used before, under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written as Parquet to a shared folder and read from there."""
    folder = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder and the path in it; ``file:/x`` counts as ``file:///x``."""
    scheme, _, rest = uri.partition(":")
    if rest.startswith("/") and not rest.startswith("//"):
        uri = f"{scheme}://{rest}"
    return pafs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, name: str):
    """An output stream whose file appears as ``folder/name`` only when it is complete."""
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    part = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(part, compression=None) as out:
        yield out
    fs.move(part, f"{path}/{name}")
