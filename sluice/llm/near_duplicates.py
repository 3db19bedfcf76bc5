"""Groups of documents whose texts are nearly the same, by order min-hashing.

A text is the sequence of its five-word shingles, each labelled with how often
it occurred before. Each of several sketches takes the few shingles with the
smallest hashes and keeps their order in the text, so two texts share a sketch
when they agree in content and order. Texts sharing sketches are compared by
aligning the sequences of their different shingles within a band around the
diagonal.

Pairs within a group need not all be compared. So every text is first compared
with the most central texts of each sketch it has, which links most groups.
Then all texts that share sketches but no group yet are compared in blocks of
bounded size, which give only the links found. A small signature of each text
rules most of these comparisons out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from sluice.llm.storage import stored
from sluice.llm.text import Words, mix, text_bytes, window_hashes, word_groups
from sluice.plans.materialize import broadcast_if_small

#: Words of a shingle, sketches of a text, and shingles of a sketch.
SHINGLE, SKETCHES, PICKED = 5, 16, 3
#: Central texts of a sketch that its other texts are compared with at once.
CENTRES = 3
#: Sketches that two texts have in common before they are compared. Texts of
#: similarity 0.8 share about half of them, and fewer than two once in 2,000 pairs.
SHARED = 2
#: Texts of a sketch that the others are compared with in one task at once.
_CHUNK = 1024
#: Values of a signature, and how many standard errors its estimate may be too low: one pair in 300,000 is beyond.
_VALUES, _ERRORS = 256, 4.5
_LAST = np.uint64(2**64 - 1)


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every row of ``docs``.

    Columns: row, its number as ``monotonically_increasing_id`` gives it; key;
    group_id, the smallest key of the group; group_rows; kept, true for the
    first row of the group. Similarity is the number of different shingles that two
    texts share in order, over the number that either has. Equal texts are always in
    one group, null and empty ones together; a text of fewer than five words is
    a single shingle. ``docs`` must give its rows in the same order each time
    it is read, as stored tables do.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    light = stored(rows.select("row", "key", F.md5("text").alias("digest"), _sketches("text").alias("sketches")), "sketches")
    texts = light.groupBy("digest").agg(F.min(F.struct("row", "sketches")).alias("one"), F.count(F.lit(1)).alias("copies"))
    texts = stored(texts.select("digest", "one.row", "one.sketches", "copies"), "texts")

    shared = _shared_sketches(texts)
    central = stored(_candidates(shared), "pairs")
    roots = _roots(stored(_similar(central, rows, similarity), "links"))
    more = stored(_separate_links(shared, texts, roots, rows, similarity), "links")
    if not more.isEmpty():
        roots = _roots(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    repeated = texts.where("copies > 1").select("digest", F.col("row").alias("first"))
    placed = light.select("row", "key", "digest").join(repeated, "digest", "left")
    placed = placed.select("row", "key", F.coalesce("first", "row").alias("node"))
    placed = stored(placed.join(roots, "node", "left").select("row", "key", F.coalesce("root", "node").alias("root")), "rows")
    groups = placed.groupBy("root").agg(F.min("key").alias("group_id"), F.min("row").alias("kept_row"), F.count(F.lit(1)).alias("group_rows"))
    groups = groups.where("group_rows > 1")
    return placed.join(groups, "root", "left").select(
        "row",
        "key",
        F.when(F.col("kept_row").isNull(), F.col("key")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("group_rows", F.lit(1)).alias("group_rows"),
        F.coalesce(F.col("row") == F.col("kept_row"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates."""
    groups = near_duplicate_groups(docs, similarity, key, text)
    dropped = stored(groups.where("not kept").select(F.col("row").alias("dropped_row")), "dropped")
    numbered = docs.select(F.monotonically_increasing_id().alias("numbered_row"), F.struct("*").alias("document"))
    left = numbered.join(broadcast_if_small(dropped), F.col("numbered_row") == F.col("dropped_row"), "left_anti")
    return left.select("document.*")


def shingle_labels(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and hash of each shingle in text order, and whether it is the first of its kind there.

    A repeated shingle has another hash each time.
    """
    at, hashes = window_hashes(words, SHINGLE)
    doc = words.doc[at]
    counts = words.per_doc
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        first = np.searchsorted(words.doc, short)
        whole = [hash_of_run(words.hash[i : i + n]) for i, n in zip(first, counts[short])]
        doc, hashes = np.append(doc, short), np.append(hashes, np.array(whole, np.uint64))
        order = np.argsort(doc, kind="stable")
        doc, hashes = doc[order], hashes[order]
    own = mix(hashes + doc.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    place = np.arange(len(own))
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))[: len(own)]
    earlier = np.empty(len(own), np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return doc, mix(hashes + earlier * np.uint64(0xA24BAED4963EE407)), earlier == 0


def hash_of_run(hashes: np.ndarray) -> int:
    """A hash of a few word hashes in order."""
    value = 0
    for h in hashes.tolist():
        value = (value * 0xD6E8FEB86659FD93 + h) % (1 << 64)
    return value


def order_sketches(words: Words) -> np.ndarray:
    """A row of sketches for each document; 0 throughout for one without words."""
    doc, labels, _ = shingle_labels(words)
    out = np.zeros((words.last - words.first, SKETCHES), np.int64)
    if not len(doc):
        return out
    starts = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
    sizes = np.diff(np.append(starts, len(doc)))
    group = np.repeat(np.arange(len(starts)), sizes)
    for s in range(SKETCHES):
        value = (labels ^ np.uint64(0x9E3779B97F4A7C15 * (s + 1) % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xC4CEB9FE1A85EC53)
        places = np.full((len(starts), PICKED), len(value))
        left = value.copy()
        for p in range(PICKED):
            least = np.minimum.reduceat(left, starts)
            found = np.flatnonzero((left == least[group]) & (left != _LAST))
            places[group[found], p] = found
            left[found] = _LAST
        places.sort(axis=1)
        picked = np.append(value, np.uint64(0))[places]
        key = np.full(len(starts), s + 1, np.uint64)
        for p in range(PICKED):
            key = mix(key * np.uint64(0xD6E8FEB86659FD93) + picked[:, p])
        out[doc[starts], s] = key.view(np.int64)
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of different shingles that two texts have in common in the same order.

    Only matches that far from the diagonal are left out which no two texts of
    similarity ``least`` have; below ``least`` the result may be too small.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    match = order[at]
    same = np.flatnonzero(b[match] == a)
    match = match[same]
    band = max(len(a), len(b)) - least / (1 + least) * (len(a) + len(b))
    match = match[np.abs(match - same) <= band + 1]
    common = len(match)
    if common / (len(a) + len(b) - common) < least:
        return 0.0
    if np.any(match[1:] <= match[:-1]):
        ends: list[int] = []  # smallest end of a rising run of each length
        for m in match.tolist():
            i = bisect_left(ends, m)
            ends[i : i + 1] = [m]
        common = len(ends)
    return common / (len(a) + len(b) - common)


@F.arrow_udf(ArrayType(LongType()))
def _sketches(text: pa.Array) -> pa.Array:
    texts = text_bytes(text)
    parts = [order_sketches(words) for words in word_groups(texts)]
    values = np.concatenate(parts) if parts else np.zeros((0, SKETCHES), np.int64)
    filled = values.any(axis=1)
    offsets = np.concatenate(([0], np.cumsum(np.where(filled, SKETCHES, 0)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[filled].ravel()))


@F.arrow_udf(BinaryType())
def _shingles(text: pa.Array) -> pa.Array:
    out: list[bytes] = []
    for words in word_groups(text_bytes(text)):
        doc, labels, new = shingle_labels(words)
        cuts = np.searchsorted(doc[new], np.arange(words.last - words.first + 1))
        data = labels[new].astype("<u4")
        out += [data[s:e].tobytes() for s, e in zip(cuts[:-1], cuts[1:])]
    return pa.array(out, pa.binary())


def _shared_sketches(texts: DataFrame) -> DataFrame:
    """node, sketch: the sketches that at least two different texts have."""
    each = texts.select(F.col("row").alias("node"), F.explode("sketches").alias("sketch"))
    common = each.groupBy("sketch").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    return stored(each.join(common, "sketch"), "shared-sketches")


def _candidates(shared: DataFrame) -> DataFrame:
    """a, b: each text with the central texts of its sketches.

    A text is central when its sketches are common: the original of many
    edited copies shares more of them with each copy than the copies do.
    """
    # A node has at most SKETCHES rows, so its window is small.
    weighted = shared.withColumn("weight", F.sum("texts").over(Window.partitionBy("node")))
    best = Window.partitionBy("sketch").orderBy(F.desc("weight"), "node")
    central = weighted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= CENTRES)
    centres = central.groupBy("sketch").agg(F.collect_list("node").alias("centres"))
    # Two centres of one sketch meet twice; the larger one makes the pair.
    others = F.filter("centres", lambda c: (c < F.col("node")) | ((c > F.col("node")) & ~F.array_contains("centres", F.col("node"))))
    pairs = shared.join(centres, "sketch").select("node", F.explode(others).alias("centre"))
    pairs = pairs.groupBy(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).agg(F.count(F.lit(1)).alias("common"))
    return pairs.where(F.col("common") >= SHARED).select("a", "b")


def _separate_links(shared: DataFrame, texts: DataFrame, roots: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """a, b: every two similar texts of different groups that have enough sketches in common."""
    placed = shared.select("node", "sketch").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = stored(placed, "placed")
    each = placed.groupBy("sketch", "root").agg(F.count(F.lit(1)).alias("members"))
    apart = each.groupBy("sketch").agg(F.sum("members").alias("texts"), F.max(F.struct("members", "root")).alias("main"))
    apart = apart.where("texts > main.members")
    blocks = {"left_blocks": F.col("texts"), "right_blocks": F.col("texts") - F.col("main.members")}
    apart = apart.select("sketch", F.col("main.root").alias("main"), *(F.ceil(n / _CHUNK).alias(name) for name, n in blocks.items()))
    open_ = placed.join(apart, "sketch")
    enough = open_.groupBy("node").agg(F.count(F.lit(1)).alias("open")).where(F.col("open") >= SHARED).select("node")
    own = texts.join(enough, F.col("row") == F.col("node"), "left_semi").select("row", F.transform("sketches", _short).alias("own"))
    known = stored(_shingles_of(own.select("row"), rows).join(own, "row").withColumnRenamed("row", "node"), "shingles")
    open_ = stored(open_.join(known, "node"), "open-sketches")

    # All texts of a sketch meet those outside its largest group.
    def side(of: DataFrame, right: bool) -> DataFrame:
        ours, theirs = ("right", "left") if right else ("left", "right")
        block = F.pmod(F.xxhash64("node"), f"{ours}_blocks").alias(ours)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{theirs}_blocks") - 1)).alias(theirs)
        spread = of.select("sketch", block, every, F.lit(right).alias("is_right"), "node", "root", "main", "own", "shingles")
        return spread.select("sketch", "left", "right", "is_right", "node", "root", "main", "own", "shingles")

    both = side(open_, False).unionByName(side(open_.where("root != main"), True))
    both = both.repartition("sketch", "left", "right").sortWithinPartitions("sketch", "left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            pairs = np.array(_links_of_block(block, similarity), np.int64).reshape(-1, 2)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return both.mapInArrow(compare, "a long, b long").distinct()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that agree in their first three columns, which follow each other."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        keys = np.stack([table.column(i).to_numpy() for i in range(3)])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        start = 0
        for cut in cuts.tolist():
            yield table.slice(start, cut - start)
            start = cut
        held = table.slice(start)
    if held is not None and len(held):
        yield held


def _links_of_block(block: pa.Table, similarity: float) -> list[tuple[int, int]]:
    """The pairs of one text of the left and one of the right side that are similar and meet here first."""
    right = block.column("is_right").to_numpy(zero_copy_only=False)
    if right.all() or not right.any():
        return []
    own = block.column("own").combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
    node, root = block.column("node").to_numpy(), block.column("root").to_numpy()
    main, sketch = block.column("main")[0].as_py(), np.int64(block.column("sketch")[0].as_py() >> 32)
    a, b = np.flatnonzero(~right), np.flatnonzero(right)
    meet = (root[a, None] != root[b]) & ((root[a, None] == main) | (node[a, None] < node[b]))
    here = int(np.argmax(own[a[0]] == sketch))
    common = np.ones(meet.shape, np.int8)
    for i in range(SKETCHES):
        if i != here:
            same = own[a, i, None] == own[b, i]
            common += same
            if i < here:
                meet &= ~same  # the pair meets in that sketch too
    left, other = np.nonzero(meet & (common >= SHARED))
    if not len(left):
        return []
    shingles = [np.frombuffer(s, "<u4") for s in block.column("shingles").to_pylist()]
    marks = {i: _signature(shingles[i]) for i in {*a[left].tolist(), *b[other].tolist()}}
    found = []
    for i in np.unique(left).tolist():
        near = b[other[left == i]]
        mine, theirs = marks[a[i]], np.stack([marks[j] for j in near.tolist()])
        filled = np.maximum(((mine != 0) | (theirs != 0)).sum(axis=1), 1)
        alike = ((mine == theirs) & (mine != 0)).sum(axis=1) / filled
        least = similarity - _ERRORS * np.sqrt(similarity * (1 - similarity) / filled)
        for j in near[alike >= least].tolist():
            if aligned_similarity(shingles[a[i]], shingles[j], similarity) >= similarity:
                found.append((int(min(node[a[i]], node[j])), int(max(node[a[i]], node[j]))))
    return found


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle in each of :data:`_VALUES` equal ranges; 0 for none."""
    ordered = np.sort(shingles)
    share = ordered // (2**32 // _VALUES)
    first = np.flatnonzero(np.append(True, share[1:] != share[:-1])[: len(share)])
    out = np.zeros(_VALUES, np.uint32)
    out[share[first]] = np.maximum(ordered[first], 1)
    return out


def _short(sketch: Column) -> Column:
    """Half of a sketch's bits, enough to tell those of two texts apart."""
    return F.shiftright(sketch, 32).cast("int")


def _shingles_of(needed: DataFrame, rows: DataFrame) -> DataFrame:
    """row, shingles: the different shingles of each needed text, in text order."""
    found = rows.join(broadcast_if_small(stored(needed, "needed")), "row", "left_semi")
    return stored(found.select("row", _shingles("text").alias("shingles")), "shingles")


def _similar(pairs: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The pairs of texts that are at least ``similarity`` alike."""
    shingles = _shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), rows)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("first", "second"))
            keep = [
                aligned_similarity(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), similarity) >= similarity
                for a, b in zip(left, right)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(shingles.select(F.col("row").alias("a"), F.col("shingles").alias("first")), "a")
    both = both.join(shingles.select(F.col("row").alias("b"), F.col("shingles").alias("second")), "b")
    return both.select("a", "b", "first", "second").mapInArrow(verify, "a long, b long")


def _roots(links: DataFrame) -> DataFrame:
    """node, root: the smallest node that each linked node is connected with.

    Alternately links the larger neighbours of every node, then the smaller
    ones, to the smallest neighbour, until all links are stars.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every larger end ``a`` has one edge only and is no smaller end ``b`` of another."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
    nodes = ends.groupBy("col.node").agg(F.sum("col.up").alias("ups"), F.min("col.up").alias("least"))
    return nodes.where("ups > 1 or (ups = 1 and least = 0)").isEmpty()
