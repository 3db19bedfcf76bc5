"""The work per file and per header stays small, however many there are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators import datasets as D

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_datasets_of_many_headers_take_few_jobs(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(D, "BLOCK_ROWS", 2)
    count = 60
    files = spark.createDataFrame(
        [(f"d{i}", f"/d{i}", bytearray(f"Time;V {i};v {i}\n1;\n2;b;x;y\n3\n".encode())) for i in range(count)],
        "dataset string, path string, content binary",
    )
    plan = spark.createDataFrame([(f"d{i}", ["Time", f"V {i}", f"v {i}0"]) for i in range(count)], "dataset string, header array<string>")
    staged = D.stage_rows(files, f"{scratch_dir}/staged")
    spark.sparkContext.setJobGroup("many headers", "")
    try:
        assert D.write_datasets(staged, plan, f"{scratch_dir}/curated") == {}
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("many headers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < count
    table = spark.read.parquet(f"{scratch_dir}/curated/d7.parquet")
    assert table.columns == ["Time", "V_7", "v_70"]
    assert [tuple(r) for r in table.orderBy(F.col("Time")).collect()] == [("1", None, None), ("2", "b", "x"), ("3", None, None)]


def test_whole_files_are_written_where_they_lie(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(D, "BLOCK_ROWS", 2)
    texts = {"long": "Time;V 1\n" + "".join(f"{i};v{i}\n" for i in range(5)), "quoted": 'Time;"a;b"\n"1;2";\n3\n', "bare": "Time;Time\n1;2;3\n"}
    files = spark.createDataFrame([(n, bytearray(t.encode())) for n, t in texts.items()], "dataset string, content binary").coalesce(1)
    assert D.write_files(files, files.select("dataset"), f"{scratch_dir}/curated") == {}
    tables = {n: spark.read.parquet(f"{scratch_dir}/curated/{n}.parquet") for n in texts}
    assert {n: sorted(map(tuple, t.collect()), key=str) for n, t in tables.items()} == {
        "long": [(str(i), f"v{i}") for i in range(5)], "quoted": [("1;2", None), ("3", None)], "bare": [("1", "2")]
    }
    assert tables["long"].columns == ["Time", "V_1"] and tables["bare"].columns == ["Time0", "Time1"]
    assert len(tables["long"].inputFiles()) == 3
