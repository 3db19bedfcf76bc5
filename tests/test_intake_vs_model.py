"""Writing jobs against the plain-Python model; what they write is read back."""

from __future__ import annotations

from collections import Counter

import pytest

from sluice.jobs import files, intake, landing, requests
from sluice.operators import convert as C
from sluice.operators import datasets as D
from tests import brute
from tests.conftest import data_dir, same_rows

TABLES = ["odd", "sf0.01"]


@pytest.mark.parametrize("tables", TABLES)
def test_convert_valid_files_writes_latest_valid(spark, tables, scratch_dir):
    d = data_dir(tables)
    got = intake.convert_valid_files(spark, d, curated_dir=scratch_dir)
    same_rows(got, brute.convert_valid_files(d))
    cells = brute.csv_scan(d)
    for r in got.where("status = 'written'").collect():
        table = spark.read.parquet(f"{scratch_dir}/{r.dataset}.parquet")
        assert table.columns == list(r.columns)
        expected = {}
        for p, row_no, col_no, _, value in cells:
            if p == r.path:
                expected.setdefault(row_no, [None] * len(r.columns))[col_no] = value
        assert Counter(tuple(x) for x in table.collect()) == Counter(tuple(v) for v in expected.values())


@pytest.mark.parametrize("tables", TABLES)
def test_csv_to_parquet_round_trip(spark, tables, scratch_dir):
    d = data_dir(tables)
    got = intake.csv_to_parquet(spark, d, target=scratch_dir)
    source = intake.LIVE_FEED
    expected = [
        (row_no, col_no, brute.clean(column), value)
        for (p, row_no, col_no, column, value) in brute.csv_scan(d)
        if p == source
    ]
    same_rows(got, expected)


def test_csv_to_parquet_refuses_collisions(spark, scratch_dir):
    # Made-up file whose clean names clash: "a b" and "a_b".
    file = spark.createDataFrame([("/landing/incoming/x.csv", bytearray(b"a b;a_b\n1;2\n"))], "path string, content binary")
    with pytest.raises(C.ColumnCollision):
        C.csv_to_parquet(file, scratch_dir + "/x")


@pytest.mark.parametrize("tables", TABLES)
def test_raw_archive(spark, tables, scratch_dir):
    d = data_dir(tables)
    same_rows(intake.raw_archive(spark, d, raw_dir=scratch_dir), brute.raw_archive(d))


@pytest.mark.parametrize("tables", TABLES)
def test_drain_backlog_in_rounds_of_three(spark, tables, scratch_dir):
    d = data_dir(tables)
    same_rows(intake.drain_backlog(spark, d, k=3, root=scratch_dir), brute.drain_backlog(d, k=3))


@pytest.mark.parametrize(
    "job,model",
    [
        (files.quarantine_rejected, brute.quarantine_rejected),
        (files.unconverted_raw_datasets, brute.unconverted_raw_datasets),
        (landing.resolve_name_collisions, brute.resolve_name_collisions),
        (landing.stale_catalog_datasets, brute.stale_catalog_datasets),
        (requests.validation_events, brute.validation_events),
    ],
)
@pytest.mark.parametrize("tables", TABLES)
def test_derived_jobs(spark, tables, job, model):
    d = data_dir(tables)
    df = job(spark, d)
    if "text" in df.columns:
        df = df.drop("text")
    same_rows(df, model(d))


@pytest.mark.parametrize("tables", TABLES)
def test_ingest_events(spark, tables):
    d = data_dir(tables)
    same_rows(intake.ingest_events(spark, d).drop("text"), brute.ingest_events(d))


@pytest.mark.parametrize("tables", TABLES)
def test_bulk_convert_by_header(spark, tables, scratch_dir):
    d = data_dir(tables)
    got = intake.bulk_convert_by_header(spark, d, out_dir=scratch_dir)
    written = [r for r in brute.convert_valid_files(d) if r[5] == "written"]
    same_rows(got, [(r[0], r[3], r[2]) for r in written])
    headers = {f["dataset"]: f["header"] for f in brute._current_files(d) if f["path"] in {w[1] for w in written}}
    for r in got.collect():
        rows = D.read_header_table(spark, scratch_dir, headers[r.dataset], r.dataset)
        assert rows.count() == r.n_rows


def test_folder_intake_end_to_end(spark, scratch_dir):
    import os

    from sluice.jobs.folders import run_folder_intake

    landing_dir = f"{scratch_dir}/incoming"
    os.makedirs(landing_dir)
    # Made-up measurement files: valid with a renamed name, header only, wrong separator, a text file.
    files = {
        "run 1.csv": "Time;Vпр;P (k Pa)\n2026-01-05 00:00:00.1;1,5;2\n2026-01-05 00:00:00.2;2;3\n",
        "head.csv": "Time;Vпр\n",
        "comma.csv": "Time,Vпр\n1,2\n",
        "notes.txt": "not a csv\n",
    }
    for i, (name, body) in enumerate(files.items()):
        path = f"{landing_dir}/{name}"
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
        os.utime(path, (1_767_000_000 + i, 1_767_000_000 + i))
    dirs = {k: f"{scratch_dir}/{k}" for k in ("curated", "raw", "log", "ledger")}
    events = run_folder_intake(spark, landing_dir, dirs["curated"], dirs["raw"], dirs["log"], dirs["ledger"])
    got = {(r.path.rsplit("/", 1)[1], r.code) for r in events.collect()}
    assert got == {
        ("run 1.csv", "renamed"), ("run 1.csv", "stored"), ("run 1.csv", "validated"), ("run 1.csv", "converted"),
        ("head.csv", "stored"), ("head.csv", "empty"),
        ("comma.csv", "stored"), ("comma.csv", "invalid"),
    }
    table = spark.read.parquet(f"{dirs['curated']}/run_1.parquet")
    assert table.columns == ["Time", "Vпр", "P_k_Pa"]
    assert sorted(tuple(r) for r in table.collect()) == [("2026-01-05 00:00:00.1", "1,5", "2"), ("2026-01-05 00:00:00.2", "2", "3")]
    again = run_folder_intake(spark, landing_dir, dirs["curated"], dirs["raw"], dirs["log"], dirs["ledger"])
    assert again.count() == 0
    # A re-upload under the same name is taken again and overwrites the dataset.
    with open(f"{landing_dir}/run 1.csv", "w", encoding="utf-8") as f:
        f.write("Time;Vпр\n2026-01-06 00:00:00.1;7\n")
    os.utime(f"{landing_dir}/run 1.csv", (1_767_100_000, 1_767_100_000))
    third = {r.code for r in run_folder_intake(spark, landing_dir, dirs["curated"], dirs["raw"], dirs["log"], dirs["ledger"]).collect()}
    assert "overwritten" in third
    assert spark.read.parquet(f"{dirs['curated']}/run_1.parquet").collect()[0][1] == "7"
