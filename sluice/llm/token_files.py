"""Binary files of token ids with compact document boundaries.

A file holds the ids of its documents one after another, as unsigned 16-bit
integers where the vocabulary allows it and 32-bit ones elsewhere. After them
stand two Elias-Fano sequences, where each document ends and which key it has,
then a trailer with their places. Files are numbered in ascending key order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.elias_fano import EliasFano
from sluice.llm.storage import file_system, new_file, stored
from sluice.llm.tokens import encoder

_MAGIC = b"TOKENID1"
#: Ids, bytes of an id, keys that are null, bytes of the ends and of the keys.
_TRAILER = "<QBQQQ8s"
#: Bytes of ids in a batch that a reading task hands on.
_BATCH_BYTES = 8 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, to files in ``folder``.

    Documents stand in ascending ``key`` order, null keys first; rows of one
    key keep their order in ``docs``. A null text counts as empty and gives
    only ``end_id``. An empty table gives no file. Returns a row per file:
    part, path, documents, ids.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange("key", "place").sortWithinPartitions("key", "place")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encode = encoder(tokenizer)
        kind = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}.ids"
        keys, sizes = [], []
        with new_file(folder, name) as out:
            batch = first
            while batch is not None:
                keys.append(batch.column("key"))
                for value in batch.column("text"):
                    ids = np.append(encode.encode(value.as_py() or ""), np.uint32(end_id))
                    sizes.append(len(ids))
                    out.write(ids.astype(kind).tobytes())
                batch = next(batches, None)
            column = pa.chunked_array(keys)
            ends = np.cumsum(sizes, dtype=np.int64)
            parts = [EliasFano.encode(x).to_bytes() for x in (ends, column.drop_null().to_numpy())]
            for x in parts:
                out.write(x)
            out.write(struct.pack(_TRAILER, ends[-1], int(kind[-1]), column.null_count, *map(len, parts), _MAGIC))
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "path": [f"{folder}/{name}"], "documents": [len(sizes)], "ids": [int(ends[-1])]}
        )

    return stored(ordered.select("key", "text").mapInArrow(write, "part long, path string, documents long, ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the files that :func:`write_token_files` listed.

    Columns: key; start, the number of ids in all documents before it;
    n_tokens; ids, its ids as little-endian unsigned 32-bit integers.
    """
    spark = files.sparkSession
    listed, start = [], 0
    for f in files.orderBy("part").toLocalIterator():  # a row per file
        listed.append((f.path, start))
        start += f.ids
    todo = spark.createDataFrame(listed, "path string, start long")
    if listed:
        todo = todo.repartition(len(listed))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _documents(row["path"], row["start"])

    return todo.mapInArrow(read, "key long, start long, n_tokens long, ids binary")


def _documents(path: str, first: int) -> Iterator[pa.RecordBatch]:
    fs, name = file_system(path)
    with fs.open_input_file(name) as f:
        size = f.size()
        count, width, nulls, ends_bytes, keys_bytes, magic = struct.unpack(
            _TRAILER, f.read_at(struct.calcsize(_TRAILER), size - struct.calcsize(_TRAILER))
        )
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a file of token ids")
        ends = EliasFano.from_bytes(f.read_at(ends_bytes, count * width)).decode()
        keys = EliasFano.from_bytes(f.read_at(keys_bytes, count * width + ends_bytes)).decode()
        keys = pa.concat_arrays([pa.nulls(nulls, pa.int64()), pa.array(keys, pa.int64())])
        starts = np.concatenate(([0], ends[:-1]))
        i = 0
        while i < len(ends):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BATCH_BYTES // 4, side="right")))
            data = f.read_at(int(ends[j - 1] - starts[i]) * width, int(starts[i]) * width)
            ids = np.frombuffer(data, f"<u{width}").astype("<u4")
            texts = [ids[s:e].tobytes() for s, e in zip(starts[i:j] - starts[i], ends[i:j] - starts[i])]
            yield pa.RecordBatch.from_arrays(
                [keys[i:j], pa.array(first + starts[i:j]), pa.array(ends[i:j] - starts[i:j]), pa.array(texts, pa.binary())],
                names=["key", "start", "n_tokens", "ids"],
            )
            i = j
