"""Requests served to the end, over tables and over real folders of files in byte ranges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from sluice.jobs.folders import run_folder_requests
from tests import brute


def outcomes(d):
    """request_id, path, dataset, outcome; and per dataset the file it must hold."""
    files = {f["path"]: f for f in brute._current_files(d)}
    made = brute.stems_of(brute.load(d, "target_catalog"))
    rows, latest = [], {}
    verdicts = {r[0]: r[4] for r in brute.validate_files(d)}
    for r in sorted(brute.load(d, "file_requests"), key=lambda r: (r["requested_at"], r["request_id"])):
        f, outcome = files.get(r["path"]), verdicts[r["request_id"]]
        if outcome == "ok":
            outcome = "failed" if brute._collides(f["header"]) else "overwritten" if f["dataset"] in made else "converted"
            if outcome != "failed":
                made.add(f["dataset"])
                latest[f["dataset"]] = max(latest.get(f["dataset"], f), f, key=lambda f: (f["modified_at"], f["path"]))
        rows.append((r["request_id"], r["path"], f["dataset"] if f else None, outcome))
    return rows, latest


def test_files_are_read_in_ranges(spark, scratch_dir):
    # Made-up measurements. Ranges of 16 bytes cut lines, characters and quoted values.
    landing = f"{scratch_dir}/landing"
    os.mkdir(landing)
    rows = [f"2026-01-01 00:00:{i:02d};{i},5;\"a;{'щ' * (i % 7)}\"" for i in range(60)]
    texts = {
        "big one.csv": "﻿\r\n \nTime;Vпр;note (x)\r\n" + "\r\n".join(rows),
        "b%20[1]#.csv": "Time;Vпр\n1;2\n\n3;4\n",
        "clash.csv": "Time;Vпр;a b;a_b\n1;2;3;4\n",
        "header.csv": "Time;Vпр\n",
        "zero.csv": "",
        "bad.csv": "Time,Vпр\n1,2\n",
        "sub.txt": "Time;Vпр\n1;2\n",
    }
    for name, text in texts.items():
        with open(f"{landing}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    paths = [None, "file:/no.csv", *(f"file:{landing}/{name}" for name in texts), f"file:{landing}/big one.csv"]
    made = [(i, p, dt.datetime(2026, 1, 1) - dt.timedelta(hours=i)) for i, p in enumerate(paths)]
    asked = spark.createDataFrame(made, "request_id long, path string, requested_at timestamp")
    sent = []
    settings = {"spark.sql.files.maxPartitionBytes": "16", "spark.sql.files.openCostInBytes": "0"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = run_folder_requests(spark, asked, landing, f"{scratch_dir}/curated", lambda m: sent.extend(m.collect())).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    expected = ["missing_path", "not_found", "overwritten", "converted", "failed", "empty", "empty", "invalid", "not_found", "converted"]
    assert [r.outcome for r in sorted(got)] == expected
    table = spark.read.parquet(f"{scratch_dir}/curated/big_one.parquet")
    assert table.columns == ["Time", "Vпр", "note_x"]
    values = sorted(tuple(r) for r in table.collect())
    assert values == [(f"2026-01-01 00:00:{i:02d}", f"{i},5", f"a;{'щ' * (i % 7)}") for i in range(60)]
    assert len(sent) == len(paths) + 4 and {m.topic for m in sent} == {"intake.user", "intake.admin"}
