"""Plain-Python model of the intake's rules, used to check the Spark jobs.

Reads the same Parquet tables with pyarrow and computes every answer with
ordinary loops, one file at a time. Slow and simple on purpose.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import posixpath
from collections import Counter, defaultdict

import pyarrow.parquet as pq

ROOT = "/landing/incoming/"
REQUIRED = ("Time", "Vпр")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


# ---------------------------------------------------------------- names


def name_of(path):
    return path[len(ROOT):] if path is not None and path.startswith(ROOT) else None


def is_csv(name):
    return name is not None and "/" not in name and not name.startswith(".") and name.endswith(".csv")


def file_of(path):
    return path.rsplit("/", 1)[-1]


def directory_of(path):
    return path.rsplit("/", 1)[0] if "/" in path else ""


def stem_ext(file):
    return posixpath.splitext(file)


def dataset_of(stem):
    return stem.strip().replace("  ", "_").replace(" ", "_")


def clean(name):
    return name.replace("(", "").replace(")", "").replace(" ", "_")


# ---------------------------------------------------------------- text


def lines_of(content: bytes) -> list[str]:
    text = content.decode("utf-8", "replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    parts = text.split("\n")
    out = [p[:-1] if p.endswith("\r") and i < len(parts) - 1 else p for i, p in enumerate(parts)]
    return [ln for ln in out if ln.strip() != ""]


def fields_of(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(f: str) -> str:
    return f[1:-1] if len(f) >= 2 and f.startswith('"') and f.endswith('"') else f


def header_of(lines: list[str]) -> list[str]:
    if not lines:
        return []
    raw = [unquote(f) for f in fields_of(lines[0])]
    lowered = Counter(r.lower() for r in raw)
    out = []
    for i, r in enumerate(raw):
        if r == "":
            out.append(f"_c{i}")
        elif lowered[r.lower()] > 1:
            out.append(f"{r}{i}")
        else:
            out.append(r)
    return out


def missing_of(header):
    return [r for r in REQUIRED if r not in header]


# ---------------------------------------------------------------- versions


def current(landing, csv_only=True):
    """path -> current row (latest modified_at, larger size, greater content)."""
    best = {}
    for r in landing:
        if csv_only and not is_csv(name_of(r["path"])):
            continue
        key = (r["modified_at"], r["size"], r["content"])
        if r["path"] not in best or key > best[r["path"]][0]:
            best[r["path"]] = (key, r)
    return {p: v[1] for p, v in best.items()}


def facts(row):
    lines = lines_of(row["content"])
    header = header_of(lines)
    return {
        "lines": lines,
        "header": header,
        "n_rows": max(len(lines) - 1, 0),
        "missing": missing_of(header),
    }


def verdict_of(f):
    return "empty" if f["n_rows"] == 0 else ("invalid" if f["missing"] else "ok")


def stems_of(catalog):
    return {stem_ext(r["name"])[0] for r in catalog}


# ---------------------------------------------------------------- queries


def file_manifest(d):
    return [(p, name_of(p), r["modified_at"], r["size"]) for p, r in current(load(d, "landing_files")).items()]


def split_paths(d):
    out = []
    for p in {r["path"] for r in load(d, "landing_files")}:
        f = file_of(p)
        s, e = stem_ext(f)
        out.append((p, directory_of(p), f, s, e))
    return out


def normalize_names(d):
    out = []
    for p in {r["path"] for r in load(d, "landing_files") if is_csv(name_of(r["path"]))}:
        s = stem_ext(file_of(p))[0]
        out.append((p, s, dataset_of(s), dataset_of(s) != s))
    return out


def check_nonempty(d):
    return [(p, facts(r)["n_rows"], facts(r)["n_rows"] == 0) for p, r in current(load(d, "landing_files")).items()]


def check_required_columns(d):
    out = []
    for p, r in current(load(d, "landing_files")).items():
        f = facts(r)
        out.append((p, tuple(f["header"]), tuple(f["missing"])))
    return out


def file_verdicts(d):
    out = []
    for p, r in current(load(d, "landing_files")).items():
        f = facts(r)
        out.append((p, dataset_of(stem_ext(file_of(p))[0]), f["n_rows"], tuple(f["missing"]), verdict_of(f)))
    return out


def validate_files(d):
    cur = current(load(d, "landing_files"))
    out = []
    for q in load(d, "file_requests"):
        p = q["path"]
        if p is None:
            out.append((q["request_id"], p, None, None, "missing_path"))
        elif p not in cur:
            out.append((q["request_id"], p, None, None, "not_found"))
        else:
            f = facts(cur[p])
            out.append((q["request_id"], p, f["n_rows"], tuple(f["missing"]), verdict_of(f)))
    return out


def csv_scan(d):
    out = []
    for p, r in current(load(d, "landing_files")).items():
        f = facts(r)
        for i, line in enumerate(f["lines"][1:], start=1):
            vals = [unquote(x) for x in fields_of(line)]
            for j, name in enumerate(f["header"]):
                v = vals[j] if j < len(vals) else None
                out.append((p, i, j, name, None if v == "" else v))
    return out


def sanitize_columns(d):
    out = []
    for p, r in current(load(d, "landing_files")).items():
        h = facts(r)["header"]
        cl = [clean(n) for n in h]
        for i, n in enumerate(h):
            out.append((p, i, n, cl[i], cl.count(cl[i]) > 1))
    return out


def pending_files(d):
    done = {(r["path"], r["modified_at"], r["size"]) for r in load(d, "intake_ledger") if r["outcome"] != "failed"}
    return [
        (p, r["modified_at"], r["size"])
        for p, r in current(load(d, "landing_files")).items()
        if (p, r["modified_at"], r["size"]) not in done
    ]


def dataset_catalog(d):
    return [(s,) for s in stems_of(load(d, "target_catalog"))]


def flag_overwrites(d):
    stems = stems_of(load(d, "target_catalog"))
    out = []
    for p in current(load(d, "landing_files")):
        ds = dataset_of(stem_ext(file_of(p))[0])
        out.append((p, ds, ds in stems))
    return out


def file_text_flags(d):
    out = []
    for p, r in current(load(d, "landing_files")).items():
        c = r["content"]
        try:
            c.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        text = c.decode("utf-8", "replace")
        body = text[1:] if text.startswith("\ufeff") else text
        parts = body.split("\n")
        if parts and parts[-1] == "":
            parts = parts[:-1]
        lines = lines_of(c)
        first = lines[0] if lines else ""
        out.append(
            (
                p,
                valid,
                c.startswith(b"\xef\xbb\xbf"),
                text.count("\r\n"),
                sum(1 for x in parts if x.strip() == ""),
                c.endswith(b"\n"),
                first.count(";"),
                first.count(","),
            )
        )
    return out


def ragged_rows(d):
    out = []
    for p, r in current(load(d, "landing_files")).items():
        lines = facts(r)["lines"]
        if not lines:
            continue
        exp = len(fields_of(lines[0]))
        for i, line in enumerate(lines[1:], start=1):
            n = len(fields_of(line))
            if n != exp:
                out.append((p, i, n, exp))
    return out


def repeated_header_rows(d):
    out = []
    for p, r in current(load(d, "landing_files")).items():
        lines = facts(r)["lines"]
        out += [(p, i) for i, line in enumerate(lines[1:], start=1) if line == lines[0]]
    return out


def file_preview(d, n=5):
    out = []
    for p, r in current(load(d, "landing_files")).items():
        out += [(p, i, line) for i, line in enumerate(facts(r)["lines"][1 : n + 1], start=1)]
    return out


def header_groups(d):
    groups = defaultdict(lambda: [0, 0])
    for p, r in current(load(d, "landing_files")).items():
        f = facts(r)
        if not f["lines"]:
            continue
        g = groups[tuple(f["header"])]
        g[0] += 1
        g[1] += f["n_rows"]
    return [(h, v[0], v[1], not missing_of(list(h))) for h, v in groups.items()]


def column_name_collisions(d):
    out = []
    for p, r in current(load(d, "landing_files")).items():
        h = facts(r)["header"]
        by = defaultdict(list)
        for n in h:
            by[clean(n)].append(n)
        out += [(p, c, tuple(ns)) for c, ns in by.items() if len(ns) > 1]
    return out


def versions(d):
    seen = {}
    for r in load(d, "landing_files"):
        k = (r["path"], r["modified_at"], r["size"], r["content"])
        if k in seen:
            seen[k]["copies"] += 1
        else:
            seen[k] = {**r, "copies": 1}
    return list(seen.values())


def dedupe_captures(d):
    return [
        (v["path"], v["modified_at"], v["size"], hashlib.sha256(v["content"]).hexdigest(), v["copies"])
        for v in versions(d)
    ]


def arrival_versions(d):
    by = defaultdict(list)
    for v in versions(d):
        by[v["path"]].append(v)
    return [
        (
            p,
            sum(v["copies"] for v in vs),
            len(vs),
            min(v["modified_at"] for v in vs),
            max(v["modified_at"] for v in vs),
            sum(1 for v in vs if v["size"] == 0),
        )
        for p, vs in by.items()
    ]


def dataset_history(d):
    by = defaultdict(list)
    for v in versions(d):
        if is_csv(name_of(v["path"])):
            by[dataset_of(stem_ext(file_of(v["path"]))[0])].append(v)
    return [
        (
            ds,
            len({v["path"] for v in vs}),
            len(vs),
            min(v["modified_at"] for v in vs),
            max(v["modified_at"] for v in vs),
            sum(v["size"] for v in vs),
        )
        for ds, vs in by.items()
    ]


def header_drift(d):
    by = defaultdict(list)
    for v in versions(d):
        if is_csv(name_of(v["path"])):
            f = facts(v)
            if f["lines"]:
                by[dataset_of(stem_ext(file_of(v["path"]))[0])].append((v, tuple(f["header"])))
    out = []
    for ds, vs in by.items():
        hs = {h for _, h in vs}
        if len(hs) < 2:
            continue

        def key(x):
            return (x[0]["modified_at"], x[0]["path"], -x[0]["size"])

        out.append((ds, len(hs), min(vs, key=key)[1], max(vs, key=key)[1]))
    return out


def ignored_landing_entries(d):
    last = {}
    for r in load(d, "landing_files"):
        last[r["path"]] = max(last.get(r["path"], r["modified_at"]), r["modified_at"])
    out = []
    for p, t in last.items():
        n = name_of(p)
        if is_csv(n):
            continue
        reason = "nested" if "/" in n else "hidden" if n.startswith(".") else "extension"
        out.append((p, reason, t))
    return out


def landing_folder_summary(d):
    by = defaultdict(list)
    for p, r in current(load(d, "landing_files"), csv_only=False).items():
        by[directory_of(p)].append(r)
    return [
        (
            k,
            len(rs),
            sum(1 for r in rs if is_csv(name_of(r["path"]))),
            sum(r["size"] for r in rs),
            sum(1 for r in rs if r["size"] == 0),
            max(r["modified_at"] for r in rs),
        )
        for k, rs in by.items()
    ]


def duplicate_content_files(d):
    by = defaultdict(list)
    for p, r in current(load(d, "landing_files")).items():
        if r["size"] > 0:
            by[r["content"]].append(p)
    return [
        (hashlib.sha256(c).hexdigest(), len(c), len(ps), tuple(sorted(ps, key=lambda s: s.encode())))
        for c, ps in by.items()
        if len(ps) >= 2
    ]


def ledger_latest(d):
    by = defaultdict(list)
    for r in load(d, "intake_ledger"):
        by[(r["path"], r["modified_at"], r["size"])].append(r)
    out = []
    for k, rs in by.items():
        b = max(rs, key=lambda r: (r["recorded_at"], r["run_id"], r["outcome"]))
        out.append((*k, b["outcome"], b["error"], b["run_id"], b["recorded_at"], len(rs)))
    return out


def retry_failed(d):
    cur = {(p, r["modified_at"], r["size"]) for p, r in current(load(d, "landing_files")).items()}
    by = defaultdict(list)
    for r in load(d, "intake_ledger"):
        k = (r["path"], r["modified_at"], r["size"])
        if k in cur:
            by[k].append(r)
    out = []
    for k, rs in by.items():
        if all(r["outcome"] == "failed" for r in rs):
            last = max(rs, key=lambda r: (r["recorded_at"], r["run_id"]))
            out.append((*k, len({r["run_id"] for r in rs}), last["error"]))
    return out


def intake_outcome_daily(d):
    rows = {tuple(sorted(r.items())) for r in load(d, "intake_ledger")}
    by = defaultdict(lambda: [0, 0])
    for t in rows:
        r = dict(t)
        k = (r["recorded_at"].astimezone(dt.timezone.utc).date(), r["outcome"])
        by[k][0] += 1
        by[k][1] += r["size"]
    return [(*k, v[0], v[1]) for k, v in by.items()]


def check_exists(d):
    cur = current(load(d, "landing_files"))
    return [(q["request_id"], q["path"]) for q in load(d, "file_requests") if q["path"] is not None and q["path"] not in cur]


def duplicate_requests(d):
    by = defaultdict(list)
    for q in load(d, "file_requests"):
        if q["path"] is not None:
            by[q["path"]].append(q)
    return [
        (
            p,
            len(qs),
            min(qs, key=lambda q: (q["requested_at"], q["request_id"]))["request_id"],
            max(q["requested_at"] for q in qs),
        )
        for p, qs in by.items()
        if len(qs) >= 2
    ]


def _messages(d):
    return load(d, "message_log")


def partition_load(d):
    by = defaultdict(list)
    for m in _messages(d):
        by[(m["topic"], m["partition"])].append(m)
    return [
        (
            t,
            p,
            len(ms),
            min(m["offset"] for m in ms),
            max(m["offset"] for m in ms),
            min(m["timestamp"] for m in ms),
            max(m["timestamp"] for m in ms),
            sum(len(m["value"]) if m["value"] is not None else 0 for m in ms),
            sum(1 for m in ms if m["value"] is None),
        )
        for (t, p), ms in by.items()
    ]


def _ordered(d):
    by = defaultdict(list)
    for m in _messages(d):
        by[(m["topic"], m["partition"])].append(m)
    for ms in by.values():
        ms.sort(key=lambda m: m["offset"])
    return by


def partition_offset_gaps(d):
    out = []
    for (t, p), ms in _ordered(d).items():
        for a, b in zip(ms, ms[1:]):
            if b["offset"] > a["offset"] + 1:
                out.append((t, p, a["offset"], b["offset"], b["offset"] - a["offset"] - 1))
    return out


def duplicate_messages(d):
    out = []
    for (t, p), ms in _ordered(d).items():
        for a, b in zip(ms, ms[1:]):
            if a["value"] is not None and a["value"] == b["value"]:
                out.append((t, p, b["offset"], a["offset"]))
    return out


def late_messages(d):
    out = []
    for (t, p), ms in _ordered(d).items():
        seen = None
        for m in ms:
            if seen is not None and seen > m["timestamp"]:
                lag = (seen - m["timestamp"]) // dt.timedelta(microseconds=1)
                out.append((t, p, m["offset"], m["timestamp"], lag))
            seen = m["timestamp"] if seen is None else max(seen, m["timestamp"])
    return out


def _text(v):
    if v is None:
        return None
    try:
        return v.decode("utf-8")
    except UnicodeDecodeError:
        return None


def message_decode_errors(d):
    out = []
    for m in _messages(d):
        if m["value"] is None:
            out.append((m["topic"], m["partition"], m["offset"], "null", None))
        elif _text(m["value"]) is None:
            out.append((m["topic"], m["partition"], m["offset"], "invalid_utf8", len(m["value"])))
    return out


def relay(d, topic, chat_id):
    return [
        (chat_id, m["partition"], m["offset"], _text(m["value"]))
        for m in _messages(d)
        if m["topic"] == topic and _text(m["value"]) is not None
    ]


def read_messages(d, topic="intake.user"):
    return [(m["partition"], m["offset"], m["timestamp"], _text(m["value"])) for m in _messages(d) if m["topic"] == topic]


def message_volume_windows(d):
    by = defaultdict(lambda: [0, 0])
    for m in _messages(d):
        ts = m["timestamp"].astimezone(dt.timezone.utc)
        start = ts.replace(minute=0, second=0, microsecond=0)
        k = (m["topic"], start, start + dt.timedelta(hours=1))
        by[k][0] += 1
        by[k][1] += len(m["value"]) if m["value"] is not None else 0
    return [(*k, *v) for k, v in by.items()]


def heavy_hitter_bounds(d, k=20):
    """Per topic: N, and the true count of every text."""
    counts = defaultdict(Counter)
    for m in _messages(d):
        t = _text(m["value"])
        if t is not None:
            counts[m["topic"]][t] += 1
    return {topic: (sum(c.values()), c) for topic, c in counts.items()}


def rank_bounds(values, q):
    """Allowed ascending ranks (1-based) for quantile q: within 1% of n of ceil(q·n)."""
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    return target - slack, target + slack


# ---------------------------------------------------------------- intake


def _current_files(d):
    out = []
    for p, r in current(load(d, "landing_files")).items():
        f = facts(r)
        stem = stem_ext(file_of(p))[0]
        out.append({**r, **f, "name": name_of(p), "stem": stem, "dataset": dataset_of(stem), "verdict": verdict_of(f)})
    return out


def _collides(header):
    cl = [clean(n) for n in header]
    return len(set(cl)) < len(cl)


def _pending(d, extra_done=()):
    done = {(r["path"], r["modified_at"], r["size"]) for r in load(d, "intake_ledger") if r["outcome"] != "failed"}
    done |= set(extra_done)
    return [f for f in _current_files(d) if (f["path"], f["modified_at"], f["size"]) not in done]


def run_intake_events(d, files=None, stems=None):
    """(path, seq, code, audience, file, dataset) of one run over the pending files."""
    files = _pending(d) if files is None else files
    stems = stems_of(load(d, "target_catalog")) if stems is None else stems
    first_ok = {}
    for f in files:
        if f["verdict"] == "ok":
            k = (f["modified_at"], f["path"])
            first_ok[f["dataset"]] = min(first_ok.get(f["dataset"], k), k)
    out = []
    for f in files:
        csv, pq_ = f["dataset"] + ".csv", f["dataset"] + ".parquet"
        if f["dataset"] != f["stem"]:
            out.append((f["path"], 1, "renamed", "user", f["name"], f["dataset"]))
        out.append((f["path"], 2, "stored", "user", csv, f["dataset"]))
        code = {"empty": "empty", "invalid": "invalid", "ok": "validated"}[f["verdict"]]
        out.append((f["path"], 3, code, "user", csv, f["dataset"]))
        if f["verdict"] == "ok":
            if _collides(f["header"]):
                out.append((f["path"], 4, "failed", "admin", pq_, f["dataset"]))
            else:
                over = f["dataset"] in stems or (f["modified_at"], f["path"]) > first_ok[f["dataset"]]
                out.append((f["path"], 4, "overwritten" if over else "converted", "user", pq_, f["dataset"]))
    return out


def last_codes(events):
    last = {}
    for e in events:
        if e[0] not in last or e[1] > last[e[0]][0]:
            last[e[0]] = (e[1], e[2])
    return {p: v[1] for p, v in last.items()}


def drain_backlog(d, k=1):
    files = sorted(_pending(d), key=lambda f: (f["modified_at"], f["path"].encode()))
    stems = set(stems_of(load(d, "target_catalog")))
    out = []
    for i in range(0, len(files), k):
        batch = files[i : i + k]
        ev = run_intake_events(d, batch, stems)
        for p, code in last_codes(ev).items():
            out.append((p, i // k + 1, code))
        stems |= {e[5] for e in ev if e[2] in ("converted", "overwritten")}
    return out


def convert_valid_files(d):
    stems = stems_of(load(d, "target_catalog"))
    by = defaultdict(list)
    for f in _current_files(d):
        if f["verdict"] == "ok":
            by[f["dataset"]].append(f)
    out = []
    for ds, fs in by.items():
        w = max(fs, key=lambda f: (f["modified_at"], f["path"].encode()))
        cols = tuple(clean(n) for n in w["header"])
        out.append((ds, w["path"], w["n_rows"], cols, ds in stems or len(fs) > 1, "rejected" if _collides(w["header"]) else "written"))
    return out


def raw_archive(d):
    by = {}
    for f in _current_files(d):
        k = (f["modified_at"], f["path"].encode())
        if f["dataset"] not in by or k > by[f["dataset"]][0]:
            by[f["dataset"]] = (k, f)
    return [
        (ds, f["path"], f["modified_at"], f["size"], hashlib.sha256(f["content"]).hexdigest()) for ds, (_, f) in by.items()
    ]


def quarantine_rejected(d):
    return [
        (f["path"], f["dataset"], f["verdict"], tuple(f["missing"]), f["size"])
        for f in _current_files(d)
        if f["verdict"] != "ok"
    ]


def unconverted_raw_datasets(d):
    stems = stems_of(load(d, "target_catalog"))
    by = defaultdict(list)
    for f in _current_files(d):
        by[f["dataset"]].append(f["verdict"])
    return [
        (ds, len(vs), tuple(sorted(set(vs))))
        for ds, vs in by.items()
        if "ok" not in vs and ds not in stems
    ]


def resolve_name_collisions(d):
    by = defaultdict(list)
    for f in _current_files(d):
        by[f["dataset"]].append(f)
    out = []
    for ds, fs in by.items():
        if len(fs) < 2:
            continue
        fs.sort(key=lambda f: (f["modified_at"], f["path"].encode()))
        out += [(ds, f["path"], f["modified_at"], i, i == len(fs)) for i, f in enumerate(fs, start=1)]
    return out


def stale_catalog_datasets(d):
    datasets = {f["dataset"] for f in _current_files(d)}
    out = []
    for r in load(d, "target_catalog"):
        stem, ext = stem_ext(r["name"])
        if r["type"] == "DIRECTORY" and ext == ".parquet" and stem not in datasets:
            out.append((r["name"], stem, r["modified_at"]))
    return out


def validation_events(d):
    out = []
    for rid, p, n, missing, verdict in validate_files(d):
        code = "validated" if verdict == "ok" else verdict
        audience = "admin" if verdict == "missing_path" else "user"
        file = None if p is None else file_of(p)
        out.append((rid, 3, code, audience, file, missing if verdict == "invalid" else None))
    return out


def ingest_events(d, files=None):
    files = _current_files(d) if files is None else files
    out = []
    for f in files:
        if f["dataset"] != f["stem"]:
            out.append((f["path"], 1, "renamed", "user", f["name"]))
        out.append((f["path"], 2, "stored", "user", f["dataset"] + ".csv"))
    return out


def stream_intake(d):
    stems = stems_of(load(d, "target_catalog"))
    done = {(r["path"], r["modified_at"], r["size"]) for r in load(d, "intake_ledger") if r["outcome"] != "failed"}
    vs = {}
    for v in versions(d):
        if is_csv(name_of(v["path"])) and (v["path"], v["modified_at"], v["size"]) not in done:
            f = facts(v)
            stem = stem_ext(file_of(v["path"]))[0]
            vs[(v["path"], v["modified_at"], v["size"])] = {**v, **f, "dataset": dataset_of(stem), "verdict": verdict_of(f)}
    first = {}
    for v in vs.values():
        if v["verdict"] == "ok":
            k = (v["modified_at"], v["path"])
            first[v["dataset"]] = min(first.get(v["dataset"], k), k)
    out = []
    for (p, m, s), v in vs.items():
        if v["verdict"] != "ok":
            outcome = v["verdict"]
        elif _collides(v["header"]):
            outcome = "failed"
        else:
            over = v["dataset"] in stems or (m, p) > first[v["dataset"]]
            outcome = "overwritten" if over else "converted"
        out.append((p, m, s, v["dataset"], outcome))
    return out


def watch_landing(d):
    return list({(v["path"], v["modified_at"], v["size"]) for v in versions(d) if is_csv(name_of(v["path"]))})
