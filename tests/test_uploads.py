"""Jobs over every upload, compared with plain-Python answers."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from sluice.jobs import uploads
from sluice.operators import uploads as U
from sluice.plans.materialize import materialize
from tests import brute
from tests.conftest import data_dir, norm, rows_of, same_rows

TABLES = ["odd", "sf0.01"]
UTC = dt.timezone.utc


def csv_uploads(tables_dir):
    rows = brute.load(tables_dir, "landing_files")
    return {(r["path"], r["modified_at"], r["size"], r["content"]) for r in rows if brute.is_csv(brute.name_of(r["path"]))}


def time_of(text):
    if not text or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def series_of(tables_dir):
    series = {}
    for path, at, size, content in sorted(csv_uploads(tables_dir), key=lambda u: (u[1], u[0], u[2], u[3])):
        lines = brute.lines_of(content)
        header = brute.header_of(lines)
        columns = [brute.clean(n) for n in header]
        if len(lines) < 2 or brute.missing_of(header) or len(set(columns)) < len(columns):
            continue
        dataset = brute.dataset_of(brute.stem_ext(brute.file_of(path))[0])
        for line in lines[1:]:
            cells = dict(zip(columns, map(brute.unquote, brute.fields_of(line))))
            time = time_of(cells.get("Time"))
            for column, value in cells.items():
                if time and column != "Time" and re.fullmatch(r"[+-]?[0-9]+([.,][0-9]+)?", value or ""):
                    series[dataset, time, column] = (float(value.replace(",", ".")), path)
    return series


def sessions_of(series, gap):
    found = []
    for (dataset, time), readings in sorted(Counter(key[:2] for key in series).items()):
        last = found[-1] if found and found[-1][0] == dataset else None
        if last and time - last[2] <= gap:
            last[2:5] = time, last[3] + 1, last[4] + readings
        else:
            found.append([dataset, time, time, 1, readings, last and (time - last[2]) // dt.timedelta(microseconds=1)])
    return found


@pytest.mark.parametrize("tables", TABLES)
def test_upload_changes(spark, tables):
    by_path = defaultdict(list)
    for path, *version in csv_uploads(data_dir(tables)):
        by_path[path].append(version)
    expected = []
    for path, versions in by_path.items():
        versions.sort()
        for n, (old, new) in enumerate(zip(versions, versions[1:]), 2):
            a, b = brute.lines_of(old[2]), brute.lines_of(new[2])
            before, now = Counter(a[1:]), Counter(b[1:])
            kept = (before & now).total()
            expected.append((path, n, new[0], old[0], a[:1] != b[:1], now.total() - kept, before.total() - kept, kept))
    assert expected
    same_rows(uploads.upload_changes(spark, data_dir(tables)), expected)


@pytest.mark.parametrize("tables", TABLES)
def test_series_and_its_hours(spark, tables, scratch_dir):
    tables_dir = data_dir(tables)
    series = series_of(tables_dir)
    got = uploads.measurement_history(spark, tables_dir, scratch_dir)
    same_rows(got, [(*key, *value) for key, value in series.items()])
    # Adding the same uploads again changes nothing.
    same_rows(uploads.measurement_history(spark, tables_dir, scratch_dir), [(*k, *v) for k, v in series.items()])

    hours = defaultdict(list)
    for (dataset, time, column), (value, _) in series.items():
        hours[dataset, column, time.replace(minute=0, second=0, microsecond=0)].append((time, value))
    expected = []
    for key, found in hours.items():
        values = [v for _, v in found]
        expected.append((*key, len(values), sum(values) / len(values), min(values), max(values), max(found)[1]))
    same_rows(U.hourly_readings(got), expected)
    same_rows(U.recording_sessions(got), sessions_of(series, dt.timedelta(seconds=60)))
    same_rows(U.recording_sessions(got, dt.timedelta(0)), sessions_of(series, dt.timedelta(0)))


def test_older_upload_replaces_no_reading(spark, scratch_dir):
    def upload(day: int, text: str):
        content = bytearray(("Time;Vпр\n" + text).encode())
        row = ("/landing/incoming/a.csv", dt.datetime(2026, 2, day, tzinfo=UTC), len(content), content)
        return spark.createDataFrame([row], "path string, modified_at timestamp, size long, content binary")

    series, unreadable = f"{scratch_dir}/series", f"{scratch_dir}/unreadable"
    U.add_readings(upload(10, "2026-02-01 00:00:00;1,5\nsoon;3\n"), series, unreadable)
    U.add_readings(upload(5, "2026-02-01 00:00:00;7\n2026-02-01 00:00:01;8\n2026-02-30 00:00:00;9\n"), series, unreadable)
    found = {norm(r.time): r.value for r in U.read_series(spark, series).collect()}
    assert found == {dt.datetime(2026, 2, 1): 1.5, dt.datetime(2026, 2, 1, 0, 0, 1): 8.0}
    assert sorted(r["values"][0] for r in spark.read.parquet(unreadable).collect()) == ["2026-02-30 00:00:00", "soon"]


def test_latest_readings_are_hashed_not_sorted(spark):
    text = "Time;Vпр\n2026-02-01 00:00:00;1\n2026-02-01 00:00:00;2\n"
    row = ("/landing/incoming/a.csv", dt.datetime(2026, 2, 1, tzinfo=UTC), len(text), bytearray(text.encode()))
    landing = spark.createDataFrame([row], "path string, modified_at timestamp, size long, content binary")
    latest = U.readings(materialize(U.timed_rows(landing)))
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()
    assert [r.value for r in latest.collect()] == [2.0]


@pytest.mark.parametrize("tables", TABLES)
def test_landing_capture_lag(spark, tables):
    first = {}
    for r in brute.load(data_dir(tables), "landing_captures"):
        key = r["path"], r["modified_at"], r["size"]
        times = [t for t in (first.get(key), r["captured_at"]) if t is not None]
        first[key] = min(times, default=None)
    by_directory = defaultdict(list)
    for (path, at, _), captured in first.items():
        by_directory[brute.directory_of(path)].append(captured and (captured - at) // dt.timedelta(microseconds=1))
    expected = []
    for directory, lags in by_directory.items():
        known = sorted(x for x in lags if x is not None)
        at = [known[-(-len(known) * p // 100) - 1] if known else None for p in (50, 99, 100)]
        expected.append((directory, len(known), len(lags) - len(known), *at))
    assert rows_of(uploads.landing_capture_lag(spark, data_dir(tables))) == Counter(expected)


def test_sessions_end_after_longer_pauses_only(spark):
    start = dt.datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC)
    rows = [("a", start + dt.timedelta(seconds=s), "x") for s in (0, 59, 119, 180, 180.5)]
    got = U.recording_sessions(spark.createDataFrame(rows, "dataset string, time timestamp, column string"))
    second = start + dt.timedelta(seconds=180)
    same_rows(got, [("a", start, start + dt.timedelta(seconds=119), 3, 3, None),
                    ("a", second, second + dt.timedelta(seconds=0.5), 2, 2, 61_000_000)])
