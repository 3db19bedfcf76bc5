"""Rejected files that can be saved, compared with a plain-Python answer."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sluice.jobs import intake
from tests import brute

UTC = dt.timezone.utc
REQUIRED = ("Time", "Vпр")


def folded(name):
    return name.strip().lower().replace("р", "p")


def reread(content):
    try:
        content.decode()
        encoding = "UTF-8"
    except UnicodeDecodeError:
        encoding, content = "windows-1251", content.decode("windows-1251", errors="replace").encode()
    lines = brute.lines_of(content)
    separator = ";" if ";" in lines[0] else ","
    # No field here holds a quoted separator, so the model may swap them.
    header = brute.header_of([lines[0].replace(separator, ";")])
    for wanted in REQUIRED:
        alike = [i for i, name in enumerate(header) if folded(name) == folded(wanted)]
        if wanted not in header and len(alike) == 1:
            header[alike[0]] = wanted
    return encoding, separator, header, len(lines) - 1


def outcomes(tables_dir):
    files, rivals, found = brute._current_files(tables_dir), {}, []
    for f in files:
        key = (f["modified_at"], f["path"].encode())
        if f["verdict"] == "invalid":
            encoding, separator, header, n_rows = reread(f["content"])
            missing = tuple(r for r in REQUIRED if r not in header)
            usable = not missing and not brute._collides(header)
            found.append((key, usable, (f["path"], f["dataset"], encoding, separator, missing, n_rows)))
        else:
            usable = f["verdict"] == "ok" and not brute._collides(f["header"])
        if usable:
            rivals[f["dataset"]] = max(rivals.get(f["dataset"], key), key)
    return [(*row, "rejected" if not usable else "converted" if rivals[row[1]] == key else "superseded") for key, usable, row in found]


def test_values_are_read_rightly(spark, scratch_dir):
    # Made-up files with the faults that can be mended, and two that cannot.
    texts = {
        "cyrillic": "Time;Vпр;Место\n1;2;Цех №5\n".encode("windows-1251"),
        "commas": ' time ,VПP,"a,b"\n1,"2,5",x\n'.encode(),
        "twice": "Time;vпр;VПР \n1;2;3\n".encode(),
        "lacking": b"Time;V\n1;2\n",
    }
    rows = [(f"/landing/incoming/{n}.csv", dt.datetime(2026, 2, 1, tzinfo=UTC), len(t), bytearray(t)) for n, t in texts.items()]
    tables = f"{scratch_dir}/tables"
    spark.createDataFrame(rows, "path string, modified_at timestamp, size long, content binary").write.parquet(f"{tables}/landing_files.parquet")
    got = {r.dataset: r.outcome for r in intake.repair_rejected(spark, tables, scratch_dir).collect()}
    assert got == {"commas": "converted", "cyrillic": "converted", "lacking": "rejected", "twice": "rejected"}
    table = spark.read.parquet(f"{scratch_dir}/curated/cyrillic.parquet")
    assert table.columns == ["Time", "Vпр", "Место"] and list(table.first()) == ["1", "2", "Цех №5"]
    table = spark.read.parquet(f"{scratch_dir}/curated/commas.parquet")
    assert table.columns == ["Time", "Vпр", "a,b"] and list(table.first()) == ["1", "2,5", "x"]
