"""Uploads that have finished, compared with a plain-Python answer."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest

from sluice.jobs import uploads
from sluice.streaming import settled as S
from tests import brute
from tests.conftest import data_dir, same_rows

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def settled_of(captures, quiet):
    """``captures`` as (path, modified_at, size, at, capture_id)."""
    first = {}
    for path, rows in groupby(sorted(captures, key=lambda c: (c[0], c[3], c[4])), key=lambda c: c[0]):
        stays = [(version, next(same)[3]) for version, same in groupby(rows, key=lambda c: c[:3])]
        for (version, start), after in zip(stays, [*stays[1:], None]):
            if after is None or after[1] - start >= quiet:
                first.setdefault(version, start + quiet)
    return [(*version, at) for version, at in first.items()]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_settled_uploads(spark, tables, scratch_dir):
    captures = [
        (r["path"], r["modified_at"], r["size"], r["captured_at"] or r["modified_at"], r["capture_id"])
        for r in brute.load(data_dir(tables), "landing_captures")
        if brute.is_csv(brute.name_of(r["path"]))
    ]
    expected = settled_of(captures, HOUR)
    assert expected
    for _ in range(2):  # the second start finds nothing new
        same_rows(uploads.settled_uploads(spark, data_dir(tables), HOUR, scratch_dir), expected)


def test_half_copied_file_is_never_passed_on(spark, scratch_dir):
    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    # A file grows for 20 minutes, stays, and is uploaded again much later; an equal time and size returns.
    sizes = [(0, 10), (10, 20), (20, 30), (50, 30), (80, 30), (300, 40), (330, 30)]
    captures = [("/landing/incoming/a.csv", START, size, at(m), n) for n, (m, size) in enumerate(sizes)]
    log = spark.createDataFrame(captures[::-1], S.LOG_SCHEMA)
    done = ("/landing/incoming/a.csv", START, 30, at(80))
    same_rows(S.settled_versions(log), [done])
    out = f"{scratch_dir}/out"
    S.release(log, out, until=at(79))
    assert spark.read.parquet(out).count() == 0
    for minutes in (80, 320, 900):
        S.release(log, out, until=at(minutes))
        same_rows(spark.read.parquet(out), [done])
