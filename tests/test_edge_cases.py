"""Edge cases on small tables built here: names, CSV text, and bucket seams."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.functions import names as N
from sluice.operators import messages as G
from tests import brute
from tests.conftest import data_dir, same_rows

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def test_stem_and_extension(spark):
    files = ["a.b.csv", "a", "a.", ".csv", ".a.csv", "..a.b", "a..csv", "run_1"]
    df = spark.createDataFrame([(f,) for f in files], "file string")
    got = {r[0]: (r[1], r[2]) for r in df.select("file", N.stem_of("file"), N.extension_of("file")).collect()}
    for f in files:
        assert got[f] == brute.stem_ext(f)


@pytest.mark.parametrize(
    "stem",
    ["a b", "a  b", "a   b", "a    b", "a     b", "\t a\tb \xa0", " run   7 ", "x\x1cy\x1f", "Жук б"],
)
def test_dataset_name_matches_strip_and_replace(spark, stem):
    got = spark.createDataFrame([(stem,)], "s string").select(N.dataset_name("s")).first()[0]
    assert got == brute.dataset_of(stem)


def test_clean_column_names(spark):
    names = ["P (k Pa)", "a  b", "x.y", "(a)"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(N.clean_column_name("n")).collect()]
    assert got == ["P_k_Pa", "a__b", "x.y", "a"]


# Made-up file contents for the test: every odd shape the reader must handle.
ODD_FILES = {
    "zero.csv": b"",
    "newlines.csv": b"\n\n\r\n",
    "header_only.csv": b"a;b\n",
    "blank_lines.csv": b"\n  \na;b\n\n1;2\n   \n",
    "separators.csv": b"a;b\n;\n",
    "bom_crlf.csv": b"\xef\xbb\xbfa;b\r\n1;2\r\n",
    "comma.csv": b"a;b\n1,5;2\n",
    "wrong_sep.csv": b"a,b\n1,2\n",
    "dup_blank.csv": b"a;A;;b;\n1;2;3;4;5\n",
    "short_long.csv": b"a;b\n1\n1;2;3\n",
    "padding.csv": b'a; b\n 1 ;""\n',
    "quoted.csv": b'a;b\n"x;y";"pq"\n',
    "repeat_header.csv": b"a;b\n1;2\na;b\n3;4\n",
    "cp1251.csv": "Time;Vпр\n1;2\n".encode("cp1251"),
    "no_final_newline.csv": b"Time;V\xd0\xbf\xd1\x80\n1;2",
    "time_twice.csv": b"Time;time;V\xd0\xbf\xd1\x80\n1;2;3\n",
    "unicode_blank.csv": "a;b\n\u00a0\u2003\n\x1c\x1f\n\u00a0x;y\n\t\n".encode(),
}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("bucket", [1, 3, 7])
def test_message_order_checks_across_buckets(spark, tables, bucket):
    d = data_dir(tables)
    log = spark.read.parquet(f"{d}/message_log.parquet")
    same_rows(G.partition_offset_gaps(log, bucket), brute.partition_offset_gaps(d))
    same_rows(G.duplicate_messages(log, bucket), brute.duplicate_messages(d))
    same_rows(G.late_messages(log, bucket), brute.late_messages(d))


def test_message_order_checks_on_built_log(spark):
    # Made-up log rows: gaps, a repeated value across a seam, a late message.
    rows = [
        ("t", 0, 0, b"x", T0),
        ("t", 0, 1, b"x", T0 + dt.timedelta(seconds=5)),
        ("t", 0, 2, None, T0 + dt.timedelta(seconds=1)),
        ("t", 0, 5, None, T0 + dt.timedelta(seconds=6)),
        ("t", 0, 6, b"", T0 + dt.timedelta(seconds=7)),
        ("t", 0, 9, b"", T0 + dt.timedelta(seconds=2)),
        ("t", 1, 3, b"y", T0),
    ]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary, timestamp timestamp")
    for bucket in (1, 2, 4, 100):
        same_rows(G.partition_offset_gaps(log, bucket), [("t", 0, 2, 5, 2), ("t", 0, 6, 9, 2)])
        same_rows(G.duplicate_messages(log, bucket), [("t", 0, 1, 0), ("t", 0, 9, 6)])
        same_rows(
            G.late_messages(log, bucket),
            [("t", 0, 2, T0 + dt.timedelta(seconds=1), 4_000_000), ("t", 0, 9, T0 + dt.timedelta(seconds=2), 5_000_000)],
        )


def test_spark_csv_reader_agrees_on_a_plain_file(spark, scratch_dir):
    from sluice.sources.csv import read_csv

    # Made-up measurement file.
    path = f"{scratch_dir}/m.csv"
    with open(path, "wb") as f:
        f.write("Time;Vпр;P (k Pa)\n2026-01-05 00:00:00.1;1,5;\n2026-01-05 00:00:00.2;2;3\n".encode())
    df = read_csv(spark, path)
    assert df.columns == ["Time", "Vпр", "P (k Pa)"]
    assert [tuple(r) for r in df.collect()] == [("2026-01-05 00:00:00.1", "1,5", None), ("2026-01-05 00:00:00.2", "2", "3")]


def test_folder_listing(spark, scratch_dir):
    import os

    from sluice.sources.folders import list_folder

    os.makedirs(f"{scratch_dir}/a.parquet")
    with open(f"{scratch_dir}/b.csv", "w") as f:
        f.write("x")
    got = {(r.name, r.type, r.size) for r in list_folder(spark, scratch_dir).collect()}
    assert got == {("a.parquet", "DIRECTORY", 0), ("b.csv", "FILE", 1)}
    assert list_folder(spark, f"{scratch_dir}/missing").count() == 0


def test_convert_csv_path(spark, scratch_dir):
    from sluice.operators.convert import ColumnCollision, convert_csv_path

    # Made-up measurement file and one with clashing names.
    with open(f"{scratch_dir}/m.csv", "w", encoding="utf-8") as f:
        f.write("Time;Vпр;P (k Pa)\n1;2;\n")
    with open(f"{scratch_dir}/bad.csv", "w", encoding="utf-8") as f:
        f.write("a b;a_b\n1;2\n")
    convert_csv_path(spark, f"{scratch_dir}/m.csv", f"{scratch_dir}/m.parquet")
    back = spark.read.parquet(f"{scratch_dir}/m.parquet")
    assert back.columns == ["Time", "Vпр", "P_k_Pa"]
    assert [tuple(r) for r in back.collect()] == [("1", "2", None)]
    with pytest.raises(ColumnCollision):
        convert_csv_path(spark, f"{scratch_dir}/bad.csv", f"{scratch_dir}/bad.parquet")
