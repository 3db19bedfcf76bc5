"""Typed datasets: the all-text columns of converted files get the types that all their values fit.

The types of a column are one bit set per value, combined by ``bit_and``. Each task
thus sends one row for each column it saw, however many rows a dataset has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sluice.functions import names as N
from sluice.functions import values as VAL
from sluice.operators import datasets as D
from sluice.plans.materialize import materialize


def column_types(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Type and number of values of every column of ``datasets`` (dataset, columns).

    ``rows`` holds the dataset and ``values`` of each data row. ``filled`` is null for
    all columns of a dataset without rows.
    """
    cells = rows.select("dataset", F.posexplode("values").alias("position", "value"))
    found = cells.groupBy("dataset", "position").agg(
        F.count("value").alias("filled"), F.bit_and(VAL.fitting_types(F.col("value"))).alias("bits")
    )
    columns = datasets.select("dataset", F.posexplode("columns").alias("position", "column"))
    typed = columns.join(found, ["dataset", "position"], "left")
    return typed.select(
        "dataset", F.col("position").cast("int").alias("position"), "column", VAL.first_type(F.col("bits")).alias("type"), "filled"
    )


def typed_columns(table: Row) -> list[Column]:
    """The values of a staged row in the types of its table, under clean names."""
    named = enumerate(zip(table.header, table.types, strict=True))
    return [VAL.typed_value(F.get("values", F.lit(i)), kind).alias(N.clean_name(name)) for i, (name, kind) in named]


def write_typed(files: DataFrame, datasets: DataFrame, typed_dir: str) -> DataFrame:
    """Write each dataset to ``<typed_dir>/<dataset>.parquet`` with typed columns; returns :func:`column_types`.

    ``files`` holds dataset, path and content, ``datasets`` dataset, header and
    columns. Lines that repeat the header are left out. One Spark job writes all
    datasets of the same header and types.
    """
    spark = files.sparkSession
    staged = D.stage_rows(files, D.staging_dir(spark, "text-rows"), repeated_headers=False)
    rows = spark.read.schema(D.STAGED_SCHEMA).parquet(staged)
    types = materialize(column_types(rows, datasets))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("position", "type"))), lambda c: c["type"])
    per_dataset = types.groupBy("dataset").agg(in_order.alias("types"), F.count("filled").alias("seen"))
    plan = materialize(
        datasets.select("dataset", "header").join(per_dataset, "dataset")
        .withColumn("table", F.concat(D.header_table("header"), F.lit("_"), F.sha2(F.to_json("types"), 256)))
    )
    filled = plan.where("seen > 0").drop("seen")
    if not filled.isEmpty():
        failures = D.write_datasets(D.restage(staged, filled, D.staging_dir(spark, "typed-rows")), filled, typed_dir, typed_columns)
        if failures:
            raise RuntimeError(f"typed datasets not written: {failures}")
    exact = D.case_sensitive(spark)
    for row in plan.where("seen = 0").toLocalIterator():
        schema = StructType()
        for name in row.header:
            schema = schema.add(N.clean_name(name), StringType())
        exact.createDataFrame([], schema).write.mode("overwrite").parquet(f"{typed_dir.rstrip('/')}/{row.dataset}.parquet")
    return types.withColumn("filled", F.coalesce("filled", F.lit(0).cast("bigint")))
