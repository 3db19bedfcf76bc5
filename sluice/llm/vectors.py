"""Approximate nearest neighbours by cosine, from balanced posting lists.

Vectors are kept in lists around centres. A vector near the border of several
lists stands in each of them. The centres form a graph in every task's memory,
which finds those nearest to a query; lists whose centre is much farther than
the nearest one are left out. The chosen lists are then compared in full.

Equal vectors are searched as one, and a long list is dealt to several tasks.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored

#: About how many vectors the centres are fitted to, at least in all and for each centre.
SAMPLE, SAMPLE_EACH = 100_000, 25
#: Vectors for each centre, up to so many centres. Beyond, these grow with the square root of the vectors.
LIST_SIZE, MANY_LISTS = 250, 4096
#: A vector stands in up to so many lists, none with a centre farther than this times the nearest one's distance.
COPIES, COPY_RATIO = 4, 1.1
#: A query reads up to so many lists, by the same rule: at least the first number, and the second times the
#: number of lists to the power of two thirds. Vectors without clusters need that many for an even recall.
PROBES, PROBE_SHARE, PROBE_RATIO = 64, 1.5, 1.4
#: Neighbours of a centre in the graph.
_DEGREE = 24
#: Vectors, and queries, of a list that are compared in one task at once.
_SLICE, _QUERY_SLICE = 4096, 1024


@dataclass
class CentreGraph:
    """Centres of lists, each linked with those nearest to it."""

    centres: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> CentreGraph:
        """Halve the sample again and again, each time into equal parts along its widest direction."""
        parts = [np.arange(len(sample))]
        while len(parts) < lists:
            parts = [half for part in parts for half in _halved(sample, part)]
        centres = _unit(np.stack([sample[p].mean(axis=0) for p in parts if len(p)]))
        links = np.empty((len(centres), min(_DEGREE, len(centres))), np.int64)
        for i in range(0, len(centres), 1024):
            links[i : i + 1024] = _nearest(centres[i : i + 1024] @ centres.T, links.shape[1])
        step = max(1, int(len(centres) ** 0.5))
        return cls(centres, links, np.arange(0, len(centres), step))

    def search(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` centres found nearest to each unit vector, nearest first, and their distances.

        Many are found by comparing all centres. The search for a few starts from
        some centres spread over all and goes on to the neighbours of the best
        ones found, until these no longer change.
        """
        count = min(count, len(self.centres))
        if count > _DEGREE:
            cosine = vectors @ self.centres.T
            found = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
            near = np.take_along_axis(cosine, found, axis=1)
            order = np.argsort(-near, axis=1, kind="stable")
            found, near = np.take_along_axis(found, order, axis=1), np.take_along_axis(near, order, axis=1)
            return found, np.sqrt(np.maximum(0, 2 - 2 * near))
        width = min(len(self.centres), max(2 * count, _DEGREE))
        start = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        found, near = self._best(vectors, start, width)
        while True:
            open_ = self.links[found[:, : max(1, width // 4)]].reshape(len(vectors), -1)
            further, nearer = self._best(vectors, np.hstack((found, open_)), width)
            if further.shape == found.shape and np.array_equal(further, found):
                return found[:, :count], np.sqrt(np.maximum(0, 2 - 2 * near[:, :count]))
            found, near = further, nearer

    def _best(self, vectors: np.ndarray, centres: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        centres = np.sort(centres, axis=1)
        cosine = np.einsum("ij,ikj->ik", vectors, self.centres[centres])
        cosine[:, 1:][centres[:, 1:] == centres[:, :-1]] = -np.inf
        order = np.argsort(-cosine, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(centres, order, axis=1), np.take_along_axis(cosine, order, axis=1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every row that ``is_query`` marks.

    Columns: query_id; rank, from 1; key; score, the cosine in double
    precision. Ties go to the smaller key. Rows of the query's own key are no
    candidates. Vectors that are null or zero, that hold null, infinite or NaN,
    or whose length is not the commonest one take no part, nor do null keys.
    Repeated rows count once.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("key").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = stored(rows.where(F.size("vector") == (sizes.size if sizes else 0)), "vectors")

    # A result holds at most k rows of one vector besides the query's own.
    first = Window.partitionBy("vector").orderBy("key")
    few = rows.select("key", "vector").withColumn("place", F.dense_rank().over(first)).where(F.col("place") <= k + 1)
    distinct = stored(few.groupBy("vector").agg(F.sort_array(F.collect_set("key")).alias("keys")), "distinct-vectors")
    count = distinct.count()
    wanted = max(SAMPLE, SAMPLE_EACH * _list_count(count))
    sample = distinct.where(F.xxhash64("vector") < int(2**64 * wanted / count) - 2**63) if count > wanted else distinct
    fitted = np.array([np.array(r.vector, np.float32) for r in sample.select("vector").toLocalIterator()])
    graph = CentreGraph.fit(_unit(fitted), _list_count(count)) if count else None
    probes = _probe_count(len(graph.centres)) if graph else PROBES
    known = vectors.sparkSession.sparkContext.broadcast(graph)

    lists = _in_lists(known, COPIES, COPY_RATIO)
    posted = distinct.withColumn("list", F.explode(lists("vector")))
    asked = rows.where("query").select(F.col("key").alias("query_id"), "vector").distinct()
    asked = asked.withColumn("list", F.explode(_in_lists(known, probes, PROBE_RATIO)("vector")))
    posted, asked = stored(posted, "posting-lists"), stored(asked, "queries")

    # A row for each list, as the centres have, so both counts can go to every task.
    slices = posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / _SLICE).alias("slices"))
    query_slices = asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / _QUERY_SLICE).alias("query_slices"))
    both = F.broadcast(stored(slices.join(query_slices, "list"), "slices"))
    posted = posted.join(both, "list").withColumn("slice", F.pmod(F.xxhash64("vector"), "slices")).withColumn("query_slice", _each("query_slices"))
    asked = asked.join(both, "list").withColumn("query_slice", F.pmod(F.xxhash64("query_id"), "query_slices")).withColumn("slice", _each("slices"))
    by = ["list", "slice", "query_slice"]
    pairs = asked.select("query_id", "vector", *by).groupBy(*by).cogroup(posted.select("keys", "vector", *by).groupBy(*by))
    kind = "query_id long, query long, key long, score double"
    found = pairs.applyInArrow(lambda queries, vectors: _compared(queries, vectors, k), kind)
    found = found.groupBy("query_id", "query", "key").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "key")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("key").alias(key), "score")


def _list_count(vectors: int) -> int:
    """About how many lists so many vectors are kept in."""
    return math.ceil(min(vectors / LIST_SIZE, math.sqrt(vectors * MANY_LISTS / LIST_SIZE)))


def _probe_count(lists: int) -> int:
    """The most lists that a query reads."""
    return max(PROBES, math.ceil(PROBE_SHARE * lists ** (2 / 3)))


def _each(count: str) -> Column:
    """A row for each number from 0 up to ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _compared(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The nearest keys of one slice of a list for each of its queries."""
    asked, posted = _matrix(queries["vector"]), _matrix(vectors["vector"])
    keys, own = vectors["keys"].to_pylist(), queries["query_id"].to_pylist()
    digest = np.array([zlib.crc32(v.tobytes()) for v in asked], np.int64)
    norms, lengths = np.sqrt((posted * posted).sum(axis=1)), np.sqrt((asked * asked).sum(axis=1))
    out: list[tuple[int, int, int, float]] = []
    for i in range(len(asked)) if len(posted) else ():
        rough = posted @ asked[i] / norms
        least = np.partition(rough, -min(k + 1, len(rough)))[-min(k + 1, len(rough))]
        near = np.flatnonzero(rough >= least - 1e-9 * lengths[i])
        score = (posted[near] * asked[i]).sum(axis=1) / (norms[near] * lengths[i])
        found = sorted((-s, key) for s, j in zip(score.tolist(), near) for key in keys[j] if key != own[i])
        out += [(own[i], int(digest[i]), key, -s) for s, key in found[:k]]
    columns = zip(*out) if out else ([], [], [], [])
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "query", "key", "score"])


def _in_lists(known, most: int, ratio: float):
    """The lists whose centres are nearest to each vector, up to ``ratio`` times the nearest distance."""

    @F.arrow_udf("array<int>")
    def lists(column: pa.Array) -> pa.Array:
        vectors, out = _unit(_matrix(column)).astype(np.float32), []
        for i in range(0, len(vectors), 256):
            found, distance = known.value.search(vectors[i : i + 256], most)
            near = distance <= ratio * distance[:, :1] + 1e-6
            out += [row[keep] for row, keep in zip(found.astype(np.int32), near)]
        return pa.array(out, pa.list_(pa.int32()))

    return lists


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _nearest(cosine: np.ndarray, count: int) -> np.ndarray:
    return np.argsort(-cosine, axis=1, kind="stable")[:, :count]


def _halved(sample: np.ndarray, part: np.ndarray) -> list[np.ndarray]:
    """Two halves of equal size, on either side of the widest direction's median."""
    if len(part) < 2:
        return [part]
    centred = sample[part] - sample[part].mean(axis=0)
    widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    order = np.argsort(centred @ widest, kind="stable")
    return [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
