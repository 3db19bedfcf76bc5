"""Shards: sizes, gapless places and how little moves. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.llm.sharding import shard_documents


def documents(spark, n: int):
    chance = random.Random(n)
    rows = [(i, "é" * int(chance.paretovariate(1.1) * 20)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_sizes_are_nearly_equal_and_places_have_no_gaps(spark):
    docs = documents(spark, 4000).where(F.length("text") < 4000)
    rows = shard_documents(docs, 8).collect()
    texts = {r.doc_id: r.text.encode() for r in docs.collect()}
    assert {r.key: (r.size, r.text_crc32) for r in rows} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("slack, most", [(0.0, 0.45), (0.25, 0.25)])
def test_one_more_shard_moves_few_documents(spark, slack, most):
    docs = documents(spark, 4000)
    before = {r.key: r.shard for r in shard_documents(docs, 7, slack).collect()}
    after = {r.key: r.shard for r in shard_documents(docs, 8, slack).collect()}
    # Dealing by remainder would move 7 of 8, and 1 of 8 is the least for equal sizes.
    assert sum(before[k] != after[k] for k in before) < most * len(before)


def test_a_key_with_most_rows_fills_no_shard(spark):
    docs = spark.range(3000).select(F.when(F.col("id") % 10 == 0, F.col("id")).alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit(1).alias("shard"))
    counts = Counter(r.shard for r in shard_documents(docs, 5).collect())
    assert sum(counts.values()) == 3000 and max(counts.values()) < 1.1 * min(counts.values())


def test_few_or_no_documents(spark):
    assert shard_documents(documents(spark, 1).limit(0), 4).count() == 0
    assert [(r.slot, r.size) for r in shard_documents(spark.createDataFrame([(None, "")], "doc_id long, text string"), 4).collect()] == [(0, 1)]
