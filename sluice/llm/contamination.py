"""Finds passages of benchmark items in training documents.

Items and documents are compared in windows of consecutive words, ignoring
letter case and signs. The windows of the items go to every task as a set of
hashes; a document window whose hash is in it is compared word by word. A
benchmark larger than :data:`BLOCK_BYTES` is searched for in several blocks,
one after another, so no task holds more than one block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.text import text_bytes, window_hashes, word_groups

#: Most bytes of item texts that are sent to every task at once.
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 22
_HITS = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"


class ItemWindows:
    """The windows of benchmark items, by length, hash and words."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(dict)
        texts = [text for _, text in items]
        for words in word_groups(texts):
            counts = words.per_doc
            for length in np.unique(np.clip(counts, 0, size)):
                if not length:
                    continue
                at, hashes = window_hashes(words, int(length))
                for i, value in zip(at.tolist(), hashes.tolist()):
                    doc = words.doc[i]
                    if min(counts[doc], size) == length:
                        same = found[int(length)].setdefault(value, {})
                        same.setdefault(words.text(i, i + int(length)), set()).add(items[words.first + doc][0])
        self.windows = dict(found)
        self.sorted = {k: np.sort(np.fromiter(v, np.uint64, len(v))) for k, v in found.items()}

    def find(self, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """Of each text: its number of words, the word spans in any item's window, and those items."""
        filters = {k: _bitmap(v) for k, v in self.sorted.items()}
        for words in word_groups(text_bytes(column)):
            hit: dict[int, list[tuple[int, int]]] = defaultdict(list)
            items: dict[int, set[str]] = defaultdict(set)
            for length, known in self.sorted.items():
                at, hashes = window_hashes(words, length)
                maybe = np.flatnonzero(filters[length][(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
                near = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
                for j in maybe[known[near] == hashes[maybe]].tolist():
                    i = int(at[j])
                    if owners := self.windows[length][int(hashes[j])].get(words.text(i, i + length)):
                        doc = int(words.doc[i])
                        hit[doc].append((i, i + length))
                        items[doc] |= owners
            counts = words.per_doc
            starts = np.concatenate(([0], np.cumsum(counts)))
            for doc, n in enumerate(counts.tolist()):
                spans = [(s - int(starts[doc]), e - int(starts[doc])) for s, e in _merged(hit.get(doc, []))]
                yield n, spans, sorted(items.get(doc, ()))


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, name: str, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with a column ``name`` on the benchmark passages in each text.

    It holds n_words; spans, the ranges of words that occur in any window of
    an item; and items, the sorted ids of those items as strings. An item of
    fewer words than ``window`` is one window. Null and empty texts and items
    have no words; items without an id count under an empty one.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.encode(item_text, "UTF-8").alias("text")
    ).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text") + 64), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    context = docs.sparkSession.sparkContext
    out = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        known = context.broadcast(ItemWindows([(r.item, bytes(r.text)) for r in rows], window))
        found = _hits_udf(known)(F.col(text))
        if block == 0:
            out = out.withColumn(name, found)
        else:
            out = stored(out, "benchmark-hits").withColumn(f"{name}_next", found)
            out = out.withColumn(name, _together(F.col(name), F.col(f"{name}_next"))).drop(f"{name}_next")
    return out


def _hits_udf(known: Broadcast):
    """The hits of each text; nondeterministic, so that a filter on them does not run it twice."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(_HITS)
    def hits(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                {"n_words": n, "spans": [{"start": s, "end": e} for s, e in spans], "items": items}
                for n, spans, items in known.value.find(column)
            ],
            kind,
        )

    return hits.asNondeterministic()


def hit_words(hits: Column) -> Column:
    """How many words lie in the spans of a column made by :func:`with_benchmark_hits`."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _together(a: Column, b: Column) -> Column:
    """The hits of two blocks; spans that touch or overlap become one."""

    def add(spans: Column, s: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(
            last["end"] >= s["start"],
            F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(joined)),
        ).otherwise(F.concat(spans, F.array(s)))

    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    merged = F.aggregate(spans, F.slice(spans, 1, 0), add)
    items = F.array_sort(F.array_union(a["items"], b["items"]))
    return F.struct(a["n_words"].alias("n_words"), merged.alias("spans"), items.alias("items"))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    """Which leading bits any of the hashes has, to rule most others out at once."""
    out = np.zeros(1 << _FILTER_BITS, bool)
    out[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return out
