"""Stretches of a text in which a few words, lines or paragraphs repeat over and over.

A run is a stretch of words that equal the word one period earlier, over at
least three periods and :data:`LEAST` words, as far as it goes. Periods of up to
:data:`SHORT` words are found by comparing the text with itself at each distance.
Longer ones are found from window minima at growing scales. In a run, the windows
one period apart have equal minima, so two neighbours with the same minimum give
the period and a place from which to extend the run word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from sluice.llm.text import mix, text_bytes, word_groups

#: Fewest words and periods of a run.
LEAST, PERIODS = 24, 3
#: Longest period that is found by comparing all words at its distance.
SHORT = 16
#: Only blanks, tabs and line ends separate words; case counts. Zero bytes become 255, which UTF-8 never has.
_EXACT = np.array([0 if b == 32 or 9 <= b <= 13 else b or 255 for b in range(256)], dtype=np.uint8)
_C1, _C2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_RESULT = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("collapsed", BinaryType())])


def with_runs(docs: DataFrame, name: str = "repeats", text: str = "text") -> DataFrame:
    """``docs`` with the column ``name``, which replaces one of that name.

    Its fields: n_words; runs, by start and then period, each with the number of its
    first word, its words and its smallest period; collapsed, the text with only the
    first period left of each run and single blanks between words. Null and empty
    texts have no words and no runs.
    """
    found = docs.withColumn(name, _repeats(F.col(text)))
    fields = {f: F.col(name)[f] for f in ("n_words", "runs")}
    return found.withColumn(name, F.struct(*(c.alias(f) for f, c in fields.items()), F.col(name)["collapsed"].cast("string").alias("collapsed")))


def strongest_run(runs: Column) -> Column:
    """The run with most periods, the first of equal ones; null without runs."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(more, run).otherwise(best)

    return F.reduce(runs, F.get(runs, F.lit(0)), better)


def find_runs(x: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in the word hashes ``x`` of several texts.

    ``sizes`` holds for each word how many its text has. Words of different texts must differ.
    """
    found: dict[tuple[int, int], int] = {}
    for period in range(1, SHORT + 1):
        for stretch in _stretches(x, period, max(LEAST, PERIODS * period)):
            found.setdefault(stretch, period)
    at = np.arange(len(x))
    below, scale, power = SHORT, SHORT * 5 // 4, SHORT
    factors = _doubled(x, power)
    while True:
        long = sizes[at] >= PERIODS * (below + 1)
        if not long.any():
            return sorted((start, length, period) for (start, length), period in found.items())
        if np.count_nonzero(long) < 0.8 * len(at):
            at, x = at[long], x[long]
            factors = _doubled(x, power)
        while 2 * power <= scale:
            factors = _join(factors, factors, power)
            power *= 2
        for start, length, period in _runs_at_scale(x, _join(factors, factors, scale - power), below, scale):
            stretch = int(at[start]), length
            found[stretch] = min(period, found.get(stretch, period))
        below, scale = scale, scale * 5 // 4


def _stretches(x: np.ndarray, period: int, least: int) -> Iterator[tuple[int, int]]:
    """Start and length of each longest stretch of at least ``least`` words with this period."""
    if len(x) < least:
        return
    breaks = np.concatenate(([-1], np.flatnonzero(x[:-period] != x[period:]), [len(x) - period]))
    for i in np.flatnonzero(np.diff(breaks) > least - period).tolist():
        yield int(breaks[i]) + 1, int(breaks[i + 1] - breaks[i]) - 1 + period


def _join(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of the stretches that begin with ``a`` and end with what ``b`` has ``shift`` words later."""
    n = max(len(a) - shift, 0)
    return mix(a[:n] * _C1 + b[shift : shift + n] * _C2)


def _doubled(x: np.ndarray, power: int) -> np.ndarray:
    """A hash of the ``power`` words from each place on; ``power`` is a power of two."""
    size = 1
    while size < power:
        x = _join(x, x, size)
        size *= 2
    return x


def _runs_at_scale(x: np.ndarray, factors: np.ndarray, below: int, scale: int) -> Iterator[tuple[int, int, int]]:
    """Runs with a period above ``below`` and up to ``scale``; ``factors`` are hashes of ``scale`` words.

    A stretch of a whole period or more repeats in a run only after full periods.
    Three periods leave room for this window twice, one period apart.
    """
    window = 2 * below - scale + 3
    if len(factors) < window:
        return
    least = _extreme(np.minimum, factors, window)
    edge = np.zeros(window - 1, np.uint64)
    chosen = np.flatnonzero(_extreme(np.maximum, np.concatenate((edge, least, edge)), window) == factors)
    values = factors[chosen]
    order = np.argsort(values, kind="stable")
    same = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    first, second = chosen[order[same]], chosen[order[same + 1]]
    period = second - first
    fits = (period > below) & (period <= scale)
    first, period = first[fits], period[fits]
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    i = 0
    while i < len(first):
        p = int(period[i])
        start, end = _extend(x, int(first[i]), p)
        if end - start >= PERIODS * p:
            yield start, end - start, p
        # Pairs of this period that begin before its last repeat belong to the same stretch.
        last = int(np.searchsorted(period, p, side="right"))
        i += max(1, int(np.searchsorted(first[i:last], end - p)))


def _extreme(pick: np.ufunc, x: np.ndarray, window: int) -> np.ndarray:
    """The least or greatest value of every window."""
    size = 1
    while 2 * size <= window:
        x = pick(x[:-size], x[size:])
        size *= 2
    rest = window - size
    return pick(x[:-rest], x[rest:]) if rest else x


def _extend(x: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words equal those a period later."""
    end = _equal_until(x, at, period) + period
    return len(x) - period - _equal_until(x[::-1], len(x) - at - period, period), end


def _equal_until(x: np.ndarray, at: int, period: int) -> int:
    step = 64
    while at + period < len(x):
        later = x[at + period : at + period + step]
        other = np.flatnonzero(x[at : at + len(later)] != later)
        if len(other):
            return at + int(other[0])
        at += len(later)
        step *= 2
    return at


@F.arrow_udf(_RESULT)
def _repeats(text: pa.Array) -> pa.Array:
    texts = text_bytes(text)
    counts = np.zeros(len(texts), np.int64)
    collapsed: list[bytes] = []
    rows: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for group in word_groups(texts, _EXACT):
        per_doc = group.per_doc
        counts[group.first : group.last] = per_doc
        origin = np.cumsum(per_doc) - per_doc
        hashes = mix(group.hash + group.doc.astype(np.uint64) * _C1)
        for start, length, period in find_runs(hashes, per_doc[group.doc]):
            doc = int(group.doc[start])
            rows[group.first + doc].append((start - int(origin[doc]), length, period))
        for i in range(group.first, group.last):
            parts = texts[i].split()
            if rows[i]:
                kept = np.ones(len(parts), bool)
                for start, length, period in rows[i]:
                    kept[start + period : start + length] = False
                parts = [parts[k] for k in np.flatnonzero(kept).tolist()]
            collapsed.append(b" ".join(parts))
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    flat = np.array([run for r in rows for run in r], np.int64).reshape(-1, 3)
    runs = pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], ["start", "length", "period"])
    columns = [pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(collapsed, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])
