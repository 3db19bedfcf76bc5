"""Jobs that write twice into one place: ledger table, header tables, streams of repeated versions."""

from __future__ import annotations

import datetime as dt

from sluice.functions.names import LANDING_ROOT
from sluice.jobs import intake
from sluice.operators import datasets as D
from sluice.operators import ledger as L

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def tables(spark, folder, files):
    """Made-up tables: the given landing files, an empty ledger and an empty catalog."""
    rows = [(LANDING_ROOT + name, NOON + dt.timedelta(hours=i), len(text.encode()), bytearray(text.encode())) for i, (name, text) in enumerate(files)]
    landing = spark.createDataFrame(rows, "path string, modified_at timestamp, size bigint, content binary")
    landing.write.parquet(f"{folder}/landing_files.parquet")
    ledger = "path string, modified_at timestamp, size bigint, outcome string, error string, run_id bigint, recorded_at timestamp"
    spark.createDataFrame([], ledger).write.parquet(f"{folder}/intake_ledger.parquet")
    spark.createDataFrame([], "name string, type string, size bigint, modified_at timestamp").write.parquet(f"{folder}/target_catalog.parquet")
    return folder


def test_two_runs_into_one_ledger_keep_both(spark, scratch_dir):
    first = tables(spark, f"{scratch_dir}/a", [("one.csv", "Time;Vпр\n1;2\n")])
    second = tables(spark, f"{scratch_dir}/b", [("one.csv", "Time;Vпр\n1;2\n"), ("two.csv", "Time;Vпр\n")])
    ledger = f"{scratch_dir}/ledger"
    intake.ledger_merge(spark, first, 1, ledger)
    for _ in range(2):
        rows = intake.ledger_merge(spark, second, 2, ledger).collect()
        assert sorted((r.path[len(LANDING_ROOT) :], r.outcome, r.run_id) for r in rows) == [("one.csv", "converted", 1), ("two.csv", "empty", 2)]


def test_upsert_replaces_rows_with_nulls_in_the_key(spark, scratch_dir):
    schema = "path string, modified_at timestamp, size bigint, outcome string, run_id bigint"
    for run in (1, 2):
        L.upsert(f"{scratch_dir}/ledger", spark.createDataFrame([(None, None, 3, "empty", run), ("a", NOON, run, "failed", run)], schema))
    rows = L.read_merged(spark, f"{scratch_dir}/ledger").collect()
    assert sorted((r.path or "", r.size, r.run_id) for r in rows) == [("", 3, 2), ("a", 1, 1), ("a", 2, 2)]


def test_header_tables_take_any_name_and_let_datasets_move(spark, scratch_dir):
    odd = "Time;Vпр;dataset;P_a;P_(A)\n1;2;x;3;4\n"
    files = [("one.csv", odd), (" .csv", odd), ("two.csv", "Time;Vпр\n5;6\n")]
    first = tables(spark, f"{scratch_dir}/a", files)
    second = tables(spark, f"{scratch_dir}/b", [("one.csv", "Time;Vпр\n7;8\n")])
    out, wide = f"{scratch_dir}/out", ["Time", "Vпр", "dataset", "P_a", "P_(A)"]
    assert {r.dataset for r in intake.bulk_convert_by_header(spark, first, out).collect()} == {"one", "", "two"}
    for dataset in ("one", ""):
        assert [tuple(r) for r in D.read_header_table(spark, out, wide, dataset).collect()] == [("1", "2", "x", "3", "4")]
    intake.bulk_convert_by_header(spark, second, out)
    assert D.read_header_table(spark, out, wide).count() == 1
    assert sorted(tuple(r)[:2] for r in D.read_header_table(spark, out, ["Time", "Vпр"]).collect()) == [("5", "6"), ("7", "8")]
    assert D.read_header_table(spark, out, ["never"]).count() == 0


def test_catalog_gets_the_converted_datasets(spark, scratch_dir):
    folder = tables(spark, f"{scratch_dir}/a", [("one.csv", "Time;Vпр\n1;2\n")])
    rows = intake.catalog_refresh(spark, folder, f"{scratch_dir}/catalog", f"{scratch_dir}/curated").collect()
    assert [tuple(r) for r in rows] == [("one", "added")]
    assert [(r.name, r.type) for r in spark.read.parquet(f"{scratch_dir}/catalog").collect()] == [("one.parquet", "DIRECTORY")]
    assert spark.read.parquet(f"{scratch_dir}/curated/one.parquet").count() == 1
