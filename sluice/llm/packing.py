"""Packs documents into training sequences of one length with little padding.

Documents are tokenised and cut into pieces no longer than a sequence. Only
the number of pieces of each length decides the packing: lengths are placed
longest first, each into the sequences that are emptiest so far. The result
is a short list of patterns, which the pieces take up by their rank in length
order. The list depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.llm.text import release_memory
from sluice.llm.tokens import Encoder, encoder
from sluice.plans.ranking import with_row_numbers

#: Documents whose ids are held in memory at once.
_DOCUMENTS = 1000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of every text, followed by ``end_id``, in pieces of at most ``size`` ids.

    Columns: key; start, the place of the piece in its document; length; ids,
    little-endian unsigned 32-bit integers; doc_tokens. A null text counts as
    empty and gives one piece of ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, _DOCUMENTS):
                yield _pieces(batch.slice(first, _DOCUMENTS), encode, end_id, size)
            release_memory()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "key long, start long, length long, ids binary, doc_tokens long")


def _pieces(docs: pa.RecordBatch, encode: Encoder, end_id: int, size: int) -> pa.RecordBatch:
    rows, pieces = [], []
    for i, value in enumerate(docs.column("text")):
        ids = np.append(encode.encode(value.as_py() or ""), np.uint32(end_id)).astype("<u4")
        for start in range(0, len(ids), size):
            piece = ids[start : start + size]
            rows.append((i, start, len(piece), len(ids)))
            pieces.append(piece.tobytes())
    at, start, length, total = np.array(rows, np.int64).reshape(-1, 4).T
    return pa.RecordBatch.from_arrays(
        [docs.column("key").take(pa.array(at)), pa.array(start), pa.array(length), pa.array(pieces, pa.binary()), pa.array(total)],
        names=["key", "start", "length", "ids", "doc_tokens"],
    )


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each, by shortest-pack-first on lengths.

    ``pieces`` has the columns key, start and length, 1 to ``size``, and any others.
    An empty table gives an empty result. Which of several pieces of one length
    takes which place follows key and start.
    """
    pieces = stored(pieces, "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    first, sequence, offset = plan_sequences(counts, size)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(number: pa.Array) -> pa.Array:
        rank = number.to_numpy(zero_copy_only=False) - 1
        at = np.searchsorted(first, rank, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])], names=["sequence_id", "offset"]
        )

    ranked = with_row_numbers(pieces, [F.desc("length"), "key", "start"], "_rank").withColumn("_place", place("_rank"))
    return ranked.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def plan_sequences(counts: dict[int, int], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces go, given how many there are of each length.

    Pieces are numbered from 0, longest first. Returns three arrays: from piece
    ``first[i]`` up to the next entry, pieces stand at ``offset[i]`` of the
    sequences ``sequence[i]``, ``sequence[i] + 1`` and so on.
    """
    open_: list[tuple[int, int, int]] = []  # taken ids, first sequence, number of sequences alike
    plan, piece, sequences = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not open_ or open_[0][0] + length > size:
                new = -(-left // (size // length))
                heapq.heappush(open_, (0, sequences, new))
                sequences += new
            taken, start, alike = heapq.heappop(open_)
            n = min(left, alike)
            plan.append((piece, start, taken))
            heapq.heappush(open_, (taken + length, start, n))
            if n < alike:
                heapq.heappush(open_, (taken, start + n, alike - n))
            piece, left = piece + n, left - n
    first, sequence, offset = np.array(plan, np.int64).reshape(-1, 3).T
    return first, sequence, offset
