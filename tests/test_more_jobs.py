"""Remaining jobs: summaries, estimates within their bounds, ledger merge, catalog refresh."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from sluice.jobs import files, intake, landing, ledger, messages, requests
from tests import brute
from tests.conftest import data_dir, norm, same_rows

TABLES = ["odd", "sf0.01"]


@pytest.mark.parametrize("tables", TABLES)
def test_request_verdict_summary(spark, tables):
    d = data_dir(tables)
    by = {}
    for _, p, _, _, v in brute.validate_files(d):
        n, paths = by.get(v, (0, set()))
        by[v] = (n + 1, paths | ({p} if p is not None else set()))
    same_rows(requests.request_verdict_summary(spark, d), [(v, n, len(ps)) for v, (n, ps) in by.items()])


@pytest.mark.parametrize("tables", TABLES)
def test_pending_backlog_age(spark, tables):
    d = data_dir(tables)
    as_of = dt.datetime(2026, 4, 5, tzinfo=dt.timezone.utc)
    expected = [(p, m, (as_of - m) / dt.timedelta(hours=1)) for p, m, _ in brute.pending_files(d)]
    same_rows(ledger.pending_backlog_age(spark, d), expected)


@pytest.mark.parametrize("tables", TABLES)
def test_intake_run_summary(spark, tables):
    d = data_dir(tables)
    ev = brute.run_intake_events(d)
    by = {}
    for p, _, code, aud, _, _ in ev:
        n, ps = by.get((code, aud), (0, set()))
        by[(code, aud)] = (n + 1, ps | {p})
    same_rows(intake.intake_run_summary(spark, d), [(c, a, n, len(ps)) for (c, a), (n, ps) in by.items()])


@pytest.mark.parametrize("tables", TABLES)
def test_publish_events(spark, tables, scratch_dir):
    d = data_dir(tables)
    got = intake.publish_events(spark, d, root=scratch_dir).collect()
    ev = brute.run_intake_events(d)
    assert Counter(r.topic for r in got) == Counter("intake.admin" if e[3] == "admin" else "intake.user" for e in ev)
    assert all(r.key is None and bytes(r.value).decode("utf-8") for r in got)


@pytest.mark.parametrize("tables", TABLES)
def test_conversion_events(spark, tables):
    d = data_dir(tables)
    expected = [
        (r[0], 4, "overwritten" if r[4] else "converted", "user", r[0] + ".csv", r[0] + ".parquet")
        for r in brute.convert_valid_files(d)
        if r[5] == "written"
    ]
    same_rows(intake.conversion_events(spark, d).drop("text"), expected)


@pytest.mark.parametrize("tables", TABLES)
def test_catalog_refresh(spark, tables, scratch_dir):
    d = data_dir(tables)
    stems = brute.stems_of(brute.load(d, "target_catalog"))
    written = {r[0] for r in brute.convert_valid_files(d) if r[5] == "written"}
    expected = [
        (ds, "replaced" if ds in stems and ds in written else "added" if ds in written else "kept")
        for ds in stems | written
    ]
    same_rows(intake.catalog_refresh(spark, d, catalog_dir=scratch_dir), expected)


@pytest.mark.parametrize("tables", TABLES)
def test_ledger_merge(spark, tables, scratch_dir):
    d = data_dir(tables)
    run_id = 9_999_999_999
    new = {
        (f["path"], f["modified_at"], f["size"]): code
        for f in brute._pending(d)
        for p, code in brute.last_codes(brute.run_intake_events(d)).items()
        if p == f["path"]
    }
    expected = {(r[0], r[1], r[2]): (r[3], r[5]) for r in brute.ledger_latest(d)}
    expected.update({k: (v, run_id) for k, v in new.items()})
    got = intake.ledger_merge(spark, d, run_id=run_id, ledger_dir=scratch_dir + "/ledger")
    same_rows(got, [(*k, *v) for k, v in expected.items()])


@pytest.mark.parametrize("tables", TABLES)
def test_ingest_files(spark, tables, scratch_dir):
    d = data_dir(tables)
    pending = brute._pending(d)
    expected = [(*e, f["dataset"]) for f in pending for e in brute.ingest_events(d, [f])]
    same_rows(intake.ingest_files(spark, d, root=scratch_dir).drop("text"), expected)
    assert intake.I.read_log(spark, f"{scratch_dir}/log").count() == len(expected)
    assert intake.ingest_files(spark, d, root=scratch_dir).isEmpty()


def _rank_ok(values, q, got):
    values = sorted(values)
    lo, hi = brute.rank_bounds(values, q)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(lo <= r <= hi for r in ranks)


@pytest.mark.parametrize("tables", TABLES)
def test_quantile_estimates(spark, tables):
    d = data_dir(tables)
    sizes = [r[3] for r in brute.file_manifest(d)]
    rows = [r[1] for r in brute.check_nonempty(d)]
    for r in landing.approx_file_size_quantiles(spark, d).collect():
        assert _rank_ok(sizes, r.q, r.size), r
    for r in files.approx_rows_per_file_quantiles(spark, d).collect():
        assert _rank_ok(rows, r.q, r.n_rows), r


@pytest.mark.parametrize("tables", TABLES)
def test_distinct_column_names_estimate(spark, tables):
    d = data_dir(tables)
    headers = [h for _, h, _ in brute.check_required_columns(d)]
    true_names = len({n for h in headers for n in h})
    got = files.approx_distinct_column_names(spark, d).first()
    assert abs(got.est_names - true_names) <= 0.05 * true_names
    assert got.est_files == sum(1 for h in headers if h)


@pytest.mark.parametrize("tables", TABLES)
def test_heavy_hitters_bounds(spark, tables):
    d = data_dir(tables)
    k = 20
    truth = brute.heavy_hitter_bounds(d, k)
    got = messages.approx_message_heavy_hitters(spark, d, k).collect()
    by_topic = Counter(r.topic for r in got)
    assert all(n <= k for n in by_topic.values())
    for r in got:
        n, counts = truth[r.topic]
        assert abs(r.est_count - counts[r.text]) <= math.ceil(0.01 * n)
        assert counts[r.text] * 2 * k > n
    returned = {(r.topic, r.text) for r in got}
    for topic, (n, counts) in truth.items():
        for text, c in counts.items():
            if c * k > n:
                assert (topic, text) in returned


def test_norm_is_stable():
    assert norm([1, (2, 3)]) == (1, (2, 3))
