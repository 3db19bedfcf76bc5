"""Typed datasets, compared with types found value by value in plain Python."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from sluice.jobs import intake
from sluice.operators import types as TY
from tests import brute
from tests.conftest import data_dir, norm, same_rows


def is_time(v):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", v):
        return False
    try:
        return bool(dt.datetime.fromisoformat(v[:19]))
    except ValueError:
        return False


FITS = {
    "timestamp": is_time,
    "bigint": lambda v: re.fullmatch("[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63,
    "double": lambda v: v == "NaN" or re.fullmatch("[+-]?[0-9]+([.,][0-9]+)?", v),
    "boolean": lambda v: v.lower() in ("true", "false"),
    "string": lambda v: True,
}


def type_of(values):
    return next(kind for kind, fits in FITS.items() if all(map(fits, values))) if values else "string"


def exact(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_types_of_converted_datasets(spark, tables, scratch_dir):
    tables_dir = data_dir(tables)
    content = {f["path"]: f["content"] for f in brute._current_files(tables_dir)}
    expected, lines_of = [], {}
    for dataset, path, _, columns, _, status in brute.convert_valid_files(tables_dir):
        if status != "written":
            continue
        lines = brute.lines_of(content[path])
        rows = [list(map(brute.unquote, brute.fields_of(line))) for line in lines[1:] if line != lines[0]]
        lines_of[dataset] = len(rows)
        for i, column in enumerate(columns):
            values = [r[i] for r in rows if i < len(r) and r[i]]
            expected.append((dataset, i, column, type_of(values), len(values)))
    same_rows(intake.type_datasets(spark, tables_dir, scratch_dir), expected)
    for dataset in sorted(lines_of)[:5]:
        table = exact(spark).read.parquet(f"{scratch_dir}/{dataset}.parquet")
        kinds = [(c, t) for d, _, c, t, _ in sorted(expected) if d == dataset]
        assert table.dtypes == kinds and table.count() == lines_of[dataset]
        filled = table.selectExpr(*[f"count(`{c}`)" for c, _ in kinds]).first()
        assert list(filled) == [n for d, _, _, _, n in sorted(expected) if d == dataset]


def test_values_of_each_type(spark, scratch_dir):
    # Made-up files: one with every type and near misses, one that only repeats its header.
    header = "at;n;x;ok;big;bad time;p;P"
    lines = ["2026-02-26 19:46:03.5;+7;1,5;TRUE;9223372036854775808;2026-02-30 00:00:00; 1;",
             "2026-02-26 19:46:04;-8;NaN;false;1;2026-02-26 19:46:03;2;", header, "2026-02-26 19:46:05"]
    text = {"all": "\n".join([header, *lines]), "none": f"{header}\n{header}\n"}
    files = spark.createDataFrame([(n, n, bytearray(t.encode())) for n, t in text.items()], "dataset string, path string, content binary")
    names, clean = header.split(";"), header.replace(" ", "_").split(";")
    names[-2:] = clean[-2:] = ["p6", "P7"]
    datasets = spark.createDataFrame([(n, names, clean) for n in text], "dataset string, header array<string>, columns array<string>")
    types = TY.write_typed(files, datasets, scratch_dir)
    kinds = ["timestamp", "bigint", "double", "boolean", "double", "string", "string", "string"]
    filled = [3, 2, 2, 2, 2, 2, 2, 0]
    same_rows(types, [("all", i, c, kinds[i], filled[i]) for i, c in enumerate(clean)] + [("none", i, c, "string", 0) for i, c in enumerate(clean)])
    first, _, last = exact(spark).read.parquet(f"{scratch_dir}/all.parquet").orderBy("at").collect()
    assert norm(first.at) == dt.datetime(2026, 2, 26, 19, 46, 3, 500000)
    assert (first.n, first.x, first.ok, first.big, first.bad_time, first.p6) == (7, 1.5, True, 2.0**63, "2026-02-30 00:00:00", " 1")
    assert list(last)[1:] == [None] * 7
    assert exact(spark).read.parquet(f"{scratch_dir}/none.parquet").count() == 0
