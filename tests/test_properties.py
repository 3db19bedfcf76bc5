"""Property tests: generated names and CSV texts, Spark against the plain-Python model.

Each example holds many generated items and is checked with one Spark job.
"""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.functions import names as N
from sluice.operators.content import csv_scan
from tests import brute

NAME_CHARS = st.sampled_from(list("ab. _\t()-%+#[]") + ["\xa0", "\u2003", "\x1c", "Ж", "ё"])
names = st.lists(st.text(NAME_CHARS, min_size=0, max_size=12), min_size=20, max_size=40)

FIELD_CHARS = st.sampled_from(list("ab1 ,.") + ['"', ";", "\t", "Ж", "\xa0"])
field = st.text(FIELD_CHARS, max_size=6)
line = st.lists(field, min_size=1, max_size=5).map(";".join)
csv_text = st.lists(st.one_of(line, st.sampled_from(["", "  ", "\r", " "])), min_size=0, max_size=8).map(
    "\n".join
)
newline_style = st.sampled_from(["\n", "\r\n"])

# More examples with PROPERTY_EXAMPLES=<n>.
SETTINGS = settings(
    max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "6")), deadline=None, suppress_health_check=list(HealthCheck)
)


@SETTINGS
@given(names)
def test_name_rules_match_model(spark, items):
    df = spark.createDataFrame([(s,) for s in items], "s string")
    got = df.select(
        "s", N.stem_of("s").alias("stem"), N.extension_of("s").alias("ext"), N.dataset_name("s").alias("ds"),
        N.clean_column_name("s").alias("clean"),
    ).collect()
    for r in got:
        assert (r.stem, r.ext) == brute.stem_ext(r.s)
        assert r.stem + r.ext == r.s
        assert r.ds == brute.dataset_of(r.s)
        assert r.clean == brute.clean(r.s)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=12))
def test_conversion_preserves_values(spark, data_lines):
    import tempfile

    from sluice.operators.convert import csv_to_parquet

    text = "Time;Vпр;P (k Pa)\n" + "\n".join(data_lines) + "\n"
    file = spark.createDataFrame([(N.LANDING_ROOT + "g.csv", bytearray(text.encode("utf-8")))], "path string, content binary")
    got = csv_to_parquet(file, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/g.parquet")
    f = brute.facts({"content": text.encode("utf-8")})
    expected = []
    for i, ln in enumerate(f["lines"][1:], start=1):
        vals = [brute.unquote(x) for x in brute.fields_of(ln)]
        for j, name in enumerate(f["header"]):
            v = vals[j] if j < len(vals) else None
            expected.append((i, j, brute.clean(name), None if v == "" else v))
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected)
