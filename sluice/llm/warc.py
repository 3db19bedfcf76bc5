"""Writes web pages to WARC archives and reads archives back in parallel.

Every record is a gzip member of its own that states its length in an extra
field, as the WARC standard suggests. A reader of part of a file therefore sees
where each record would end, but the bytes that begin a record may also occur
inside one. Tasks list all such places with the place that follows them; pointer
jumping from the start of each file then tells which of them are records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import file_system, new_file, stored
from sluice.plans.materialize import broadcast_if_small

#: Bytes of an archive that one task reads.
PART_BYTES = 8 << 20
#: Start of a gzip member with an extra field of two lengths.
MEMBER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_HEAD = len(MEMBER) + 8
_ID = "urn:page:"
_BATCH_BYTES = 8 << 20
_RECORD = "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page to archives in ``folder``; returns their path and bytes.

    Of pages with equal contents the one with the largest key is stored and the
    others refer to it. Null contents count as empty, and null keys as the
    smallest; of repeated rows one is stored. ``date`` is the capture time in
    the records. ``pages`` must give its rows in the same order each time it is
    read, as stored tables do.
    """
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).cast("long").alias("key"),
        F.col(url).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    best = F.max(F.struct("key", "row")).alias("best")
    copied = rows.groupBy("sha1").agg(best, F.count(F.lit(1)).alias("n")).where("n > 1")
    copied = stored(copied.select(F.col("sha1").alias("copied"), "best"), "copied-pages")
    joined = rows.join(broadcast_if_small(copied), F.col("sha1") == F.col("copied"), "left")
    revisit = F.coalesce(F.col("row") != F.col("best.row"), F.lit(False))
    records = joined.select("key", "url", "payload", "sha1", revisit.alias("revisit"), F.col("best.key").alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        name, size = f"part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(folder, name) as out:
            while batch is not None:
                for row in batch.to_pylist():
                    member = gzip_member(_record(row, date))
                    out.write(member)
                    size += len(member)
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return stored(records.mapInArrow(write, "path string, bytes long"), "archives")


def read_archives(archives: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Every record of archives given by path and bytes.

    Columns: key, url, record_type, refers_to, payload_bytes and payload_digest
    of the full payload, and payload, null for records that refer to another.
    A payload that does not match its digest, or a file whose records do not
    follow each other to its end, raises an error.
    """
    parts = archives.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(part_bytes).cast("long"))))
    known = archives.agg(F.max("bytes"), F.sum(F.ceil(F.col("bytes") / part_bytes))).first()
    tasks = max(1, min(int(known[1] or 1), 100_000))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = member_exits(row["path"], row["start"], min(row["start"] + part_bytes, row["bytes"]))
                at, leaves = list(found), list(found.values())
                yield pa.RecordBatch.from_pydict(
                    {"path": pa.array([row["path"]] * len(at), pa.string()), "at": pa.array(at, pa.int64()), "next": pa.array(leaves, pa.int64())}
                )

    links = stored(parts.repartition(tasks).mapInArrow(candidates, "path string, at long, next long"), "candidates")
    entries = reachable(archives.select("path", F.lit(0).cast("long").alias("at")), links, -(-int(known[0] or 1) // part_bytes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _records(row["path"], row["at"], (row["at"] // part_bytes + 1) * part_bytes)

    return entries.repartition(tasks).mapInArrow(read, _RECORD)


def reachable(starts: DataFrame, links: DataFrame, steps: int) -> DataFrame:
    """path, at: the places that up to ``steps`` links lead to from ``starts``, and these.

    Each round doubles the length of the jumps, so the rounds grow with the
    logarithm of ``steps``.
    """
    targets = links.select("path", F.col("next").alias("at")).unionByName(starts).distinct()
    jumps = stored(links.join(targets, ["path", "at"]), "jumps")
    found = starts
    for _ in range(max(0, steps - 1).bit_length()):
        further = found.join(jumps, ["path", "at"]).select("path", F.col("next").alias("at"))
        found = stored(found.unionByName(further).distinct(), "reached")
        second = jumps.select("path", F.col("at").alias("next"), F.col("next").alias("last"))
        jumps = stored(jumps.join(second, ["path", "next"]).select("path", "at", F.col("last").alias("next")), "jumps")
    return found


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member that states its own length and that of ``data``."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    lengths = struct.pack("<II", _HEAD + len(body) + 8, len(data) & 0xFFFFFFFF)
    return MEMBER + lengths + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def member_exits(path: str, start: int, end: int) -> dict[int, int]:
    """Each place from ``start`` to ``end`` where a record may begin, and where its chain leaves that range.

    Chains that break off within the range are left out.
    """
    fs, name = file_system(path)
    with fs.open_input_file(name) as f:
        data = f.read_at(end - start + _HEAD, start)
    at, found = data.find(MEMBER), []
    while 0 <= at < end - start:
        found.append(at)
        at = data.find(MEMBER, at + 1)
    exits: dict[int, int] = {}
    for at in reversed(found):
        if len(data) < at + _HEAD:
            continue
        following = start + at + struct.unpack_from("<I", data, at + len(MEMBER))[0]
        leaves = following if following >= end else exits.get(following)
        if leaves is not None:
            exits[start + at] = leaves
    return exits


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"]
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if row['revisit'] else 'response'}", f"WARC-Date: {date}"]
    lines.append(f"WARC-Record-ID: <{_ID}{'' if row['key'] is None else row['key']}>")
    if row["url"]:
        lines.append(f"WARC-Target-URI: {quote(row['url'], safe=_URL_SIGNS)}")
    if row["revisit"]:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{_ID}{'' if row['first'] is None else row['first']}>")
    body = head if row["revisit"] else head + payload
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


#: Signs that stand in addresses as they are; all others, line ends too, are escaped.
_URL_SIGNS = "%:/?#[]@!$&'()*+,;=-._~"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    stored_here = fields["WARC-Type"] == "response"
    if stored_here and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")

    def key(field: str) -> int | None:
        value = fields.get(field, "").removeprefix(f"<{_ID}").removesuffix(">")
        return int(value) if value else None

    return {
        "key": key("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": key("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if stored_here else None,
    }


def _records(path: str, at: int, end: int) -> Iterator[pa.RecordBatch]:
    """The records that begin from ``at``, where one does, up to ``end``."""
    kind = pa.schema(
        [("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    fs, name = file_system(path)
    rows, size = [], 0
    with fs.open_input_file(name) as f:
        total = f.size()
        while at < min(end, total):
            head = f.read_at(_HEAD, at)
            if head[: len(MEMBER)] != MEMBER:
                raise ValueError(f"{path} has no record at {at}")
            length = struct.unpack_from("<I", head, len(MEMBER))[0]
            record = zlib.decompress(f.read_at(length, at), 31)
            rows.append(_parse(record))
            size, at = size + len(record), at + length
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=kind)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=kind)
