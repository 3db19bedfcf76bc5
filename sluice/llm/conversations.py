"""Repairs conversations so that user and assistant take turns, at the least cost.

Rows may be kept, given another role or deleted, and empty turns may be added. The
result has an optional system turn, then user and assistant in alternation, or no
turns. An audit names the edits in order: D deleted, I inserted, K kept, R given
another role. Of equally cheap audits the first in ASCII order counts.

The audits of all reachable states share their beginnings as linked nodes. Each node
knows its ancestors 1, 2, 4, ... edits before and a hash of its whole path, so two
audits of equal cost are compared where they first differ, without being written out.

A conversation of any length is cut into pieces of bounded rows. Each piece gives its
cheapest audit between every two states, and these are chained by the same search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored

#: Costs of the edits, and of an undeleted row that breaks off.
DELETE, REROLE, INSERT, BROKEN_OFF = 3, 2, 2, 1
#: Most rows of a piece.
PIECE = 4096
_BLANKS = " \t\n\x0b\x0c\r"
_HASH = (1 << 61) - 1

# States: 0 no turn yet, 1 after system, 2 after user, 3 after assistant.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_ENDING = {0: "", 1: "II", 2: "I", 3: ""}


class Path:
    """A sequence of labels that shares its beginning with others."""

    __slots__ = ("label", "state", "hash", "up")

    def __init__(self, label=None, state: int = 0, before: Path | None = None):
        self.label, self.state = label, state
        self.hash, self.up = 0, []
        if before is not None:
            self.hash = (before.hash * 1_000_003 + hash(label) + 1) % _HASH
            self.up = [before]
            while len(self.up[-1].up) >= len(self.up):
                self.up.append(self.up[-1].up[len(self.up) - 1])

    def labels(self) -> list[tuple]:
        """Each label and the state before it, in order."""
        out, node = [], self
        while node.up:
            out.append((node.label, node.up[0].state))
            node = node.up[0]
        return out[::-1]


def first_difference(a: Path, b: Path) -> tuple[Path, Path]:
    """The nodes at which two different paths of equal length part."""
    start = a, b
    for step in reversed(range(len(a.up))):
        if step < len(a.up) and a.up[step].hash != b.up[step].hash:
            a, b = a.up[step], b.up[step]
    if a.up[0] is b.up[0]:
        return a, b
    # Equal hashes of different nodes prove nothing, so all labels are compared.
    a, b = found = start
    while a is not b:
        if a.label != b.label:
            found = a, b
        a, b = a.up[0], b.up[0]
    return found


def _comes_first(a: Path, label, b: Path, other) -> bool:
    """Whether ``a`` and then ``label`` is smaller than ``b`` and then ``other``."""
    if a is b:
        return label < other
    a, b = first_difference(a, b)
    return a.label < b.label if a.label != b.label else label < other


def _edits(initial: str, fault: str) -> list[tuple[int, int, str, int]]:
    """State before and after, edits and cost of the ways to treat a row; turns may be inserted before it."""
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    extra = BROKEN_OFF if fault == "truncated" else 0
    for before in range(4):
        at = before
        for inserted in range(3):
            expected = 3 if at == 2 else 2
            options = [(at, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                options.append((expected, REROLE + extra, "R"))
                if (at, initial) in _AFTER:
                    options.append((_AFTER[at, initial], extra, "K"))
            for after, cost, edit in options:
                way = cost + inserted * INSERT, "I" * inserted + edit
                ways[before, after] = min(way, ways.get((before, after), way))
            at = expected
    return [(before, after, edits, cost) for (before, after), (cost, edits) in ways.items()]


_WAYS = {(i, f): _edits(i, f) for i in ("s", "u", "a", "") for f in ("blank", "duplicate", "truncated", "")}


def cheapest_paths(steps: Iterator[list[tuple]], state: int) -> dict[int, tuple[int, Path]]:
    """Cost and path of the best way from ``state`` to every state that can be reached.

    A step lists the state before and after, the label and the cost of each choice.
    """
    live = {state: (0, Path(state=state))}
    for ways in steps:
        best: dict[int, tuple[int, Path, object]] = {}
        for before, after, label, cost in ways:
            if before in live:
                total, path = live[before]
                total += cost
                rival = best.get(after)
                if rival is None or total < rival[0] or total == rival[0] and _comes_first(path, label, *rival[1:]):
                    best[after] = total, path, label
        live = {after: (total, Path(label, after, path)) for after, (total, path, label) in best.items()}
    return live


def repair_conversations(
    rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and a summary of each.

    Rows are taken by turn, nulls first; ties by role and the first characters of the
    text. A row's fault is the first that applies: blank, without visible characters;
    duplicate, with role and text of an earlier row; truncated, not ending in ``.``,
    ``!`` or ``?``. Blank and duplicate rows are always deleted. Null roles and texts
    count as one blank, and rows with a null key are a conversation too. An empty
    table gives two empty tables.

    Turns: conversation, its number; place, which orders its turns; key; turn, null if
    inserted; role; text; edit. Summary: conversation, key, gaps (numbers missing
    between the first and last turn), blank, duplicate, truncated, illegal (neighbours
    that may not follow each other, before the repair), cost and audit.
    """
    ordered = _ordered(rows.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")))
    pieces = stored(_pieces(ordered), "pieces")
    ends = [F.col("paths")[c].alias(c) for c in ("before", "after", "cost", "rank")]
    links = pieces.select("key", "first_row", "first_turn", "last_turn", "first_initial", "last_initial", *ends)
    links = links.repartition("key").sortWithinPartitions("key", "first_row")
    chosen = stored(links.mapInArrow(_chain_pieces, _CHOSEN), "chosen")
    path = F.filter("paths", lambda p: (p["before"] == F.col("entry")) & (p["after"] == F.col("exit")))[0]
    solved = stored(pieces.join(chosen, "first_row").withColumn("path", path).drop("paths"), "solved")

    edits = solved.select("conversation", "first_row", "path.edits", "path.states", "exit", "ending").mapInArrow(_edited_turns, _EDITED)
    kept = ordered.select("row", "key", "turn", F.col("role").alias("old_role"), "text")
    keys = solved.groupBy("conversation").agg(F.min_by("key", "first_row").alias("key"))
    old = edits.where("edit != 'I'").join(kept, "row")
    old = old.select("conversation", "place", "key", "turn", F.coalesce("role", "old_role").alias("role"), "text", "edit")
    new = edits.where("edit = 'I'").join(keys, "conversation")
    new = new.select("conversation", "place", "key", F.lit(None).cast("long").alias("turn"), "role", F.lit("").alias("text"), "edit")
    return old.unionByName(new), _summary(solved)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conversation, sha256: of its turns as ``role:text``, joined by line feeds.

    A conversation's texts pass through one task in order, a batch at a time, as such a digest can't be put together from parts.
    """
    lines = turns.select("conversation", "place", F.encode(F.concat_ws(":", "role", "text"), "UTF-8").alias("line"))
    return lines.repartition("conversation").sortWithinPartitions("conversation", "place").mapInArrow(_digest_lines, "conversation long, sha256 string")


def _ordered(rows: DataFrame) -> DataFrame:
    """All rows in order and numbered. A long conversation spans several parts, as do many equal rows."""
    rows = rows.select("key", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = [F.col("key"), F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 64), F.xxhash64("text"), F.col("copy")]
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "turns")


def _pieces(ordered: DataFrame) -> DataFrame:
    """Counts and cheapest audits of each piece of a conversation."""
    visible = F.rtrim("text", F.lit(_BLANKS))
    light = ordered.select(
        "row",
        "key",
        "turn",
        F.substring("role", 1, 1).alias("initial"),
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("digest"),
        (visible == "").alias("blank"),
        (~F.right(visible, F.lit(1)).isin(*".!?")).alias("truncated"),
    )
    light = stored(light, "faults")
    # Joined by row, so that a text repeated all over a conversation makes no hot key.
    firsts = light.groupBy("key", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    faults = light.join(firsts, "row", "left").select("row", "key", "turn", "initial", F.coalesce(fault, F.lit("")).alias("fault"))
    faults = faults.withColumn("part", F.shiftright("row", 33)).repartition("part").sortWithinPartitions("row")
    return faults.mapInArrow(_solve_pieces, f"key {ordered.schema['key'].dataType.simpleString()}, {_PIECES}")


_PATHS = "array<struct<before: bigint, after: bigint, cost: bigint, rank: bigint, edits: string, states: string>>"
_COUNTS = ("first_row", "first_turn", "last_turn", "turns", "blank", "duplicate", "truncated", "illegal")
_PIECES = ", ".join(f"{c} bigint" for c in _COUNTS) + f", first_initial string, last_initial string, paths {_PATHS}"
_CHOSEN = "first_row long, conversation long, entry long, exit long, same_turn long, illegal_seam long, ending string"
_EDITED = "conversation long, place long, row long, role string, edit string"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(records: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(records, 5000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _longs(*names: str) -> list[pa.Field]:
    return [pa.field(n, pa.int64()) for n in names]


def _illegal(initial: str, following: str) -> bool:
    return initial + following not in ("su", "ua", "au")


def _solve_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    texts = [pa.field(n, pa.string()) for n in ("edits", "states")]
    paths = pa.field("paths", pa.list_(pa.struct(_longs("before", "after", "cost", "rank") + texts)))
    initials = [pa.field(n, pa.string()) for n in ("first_initial", "last_initial")]
    schema = pa.schema([pa.field("key", first.schema.field("key").type), *_longs(*_COUNTS), *initials, paths])

    def pieces() -> Iterator[tuple]:
        last_part = None
        for (part, key), rows in groupby(_rows(chain([first], batches)), key=lambda r: (r[5], r[1])):
            # Only the first conversation of a part may have begun in the one before.
            entries = range(1) if part == last_part else range(4)
            last_part = part
            while piece := list(islice(rows, PIECE)):
                yield key, *_solve_piece(piece, entries)
                entries = range(4)

    yield from _batches(pieces(), schema)


def _solve_piece(rows: list[tuple], entries: range) -> tuple:
    numbers, _, turns, initials, faults, _ = zip(*rows)
    known = [t for t in turns if t is not None]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(map(_illegal, initials, initials[1:]))
    paths = []
    for entry in entries:
        ways = (_WAYS[i if i in "sua" else "", f] for i, f in zip(initials, faults))
        found = sorted(cheapest_paths(ways, entry).items(), key=cmp_to_key(lambda a, b: _order(a[1][1], b[1][1])))
        for rank, (after, (cost, path)) in enumerate(found):
            labels = path.labels()
            edits, states = "".join(label for label, _ in labels), "".join(str(state) for _, state in labels)
            paths.append({"before": entry, "after": after, "cost": cost, "rank": rank, "edits": edits, "states": states})
    ends = (known[0], known[-1]) if known else (None, None)
    return numbers[0], *ends, len(set(known)), *counts, illegal, initials[0], initials[-1], paths


def _order(a: Path, b: Path) -> int:
    if a is b:
        return 0
    a, b = first_difference(a, b)
    return (a.label > b.label) - (a.label < b.label)


def _chain_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path through each piece that makes the whole conversation cheapest."""

    def chosen() -> Iterator[tuple]:
        for _, rows in groupby(_rows(batches), key=lambda r: r[0]):
            pieces = list(rows)
            ways = ([(b, a, (rank, b, a), cost) for b, a, cost, rank in zip(*piece[6:])] for piece in pieces)
            ends = cheapest_paths(ways, 0)
            least = min(cost + INSERT * len(_ENDING[state]) for state, (cost, _) in ends.items())
            best = [(path, state) for state, (cost, path) in ends.items() if cost + INSERT * len(_ENDING[state]) == least]
            path, state = min(best, key=cmp_to_key(lambda a, b: _order(a[0], b[0])))
            last_turn, last_initial = None, None
            for i, (piece, ((_, entry, after), _)) in enumerate(zip(pieces, path.labels())):
                same = last_turn is not None and piece[2] == last_turn
                seam = last_initial is not None and _illegal(last_initial, piece[4])
                last_turn, last_initial = piece[3], piece[5]
                yield piece[1], pieces[0][1], entry, after, int(same), int(seam), _ENDING[state] if i == len(pieces) - 1 else ""

    schema = pa.schema([*_longs("first_row", "conversation", "entry", "exit", "same_turn", "illegal_seam"), pa.field("ending", pa.string())])
    yield from _batches(chosen(), schema)


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn of the repaired conversations; the role is null where it stays."""

    def turns() -> Iterator[tuple]:
        for conversation, row, edits, states, after, ending in _rows(batches):
            later, state, step = iter([*map(int, states[1:]), after]), int(states[0]), 0
            for edit in edits + ending:
                role = "assistant" if state == 2 else "user"
                if edit != "D":
                    yield conversation, row * 8 + step, row, None if edit == "K" else role, edit
                step += 1
                if edit == "I":
                    state = 3 if state == 2 else 2
                else:
                    state, row, step = next(later), row + 1, 0

    schema = pa.schema([*_longs("conversation", "place", "row"), pa.field("role", pa.string()), pa.field("edit", pa.string())])
    yield from _batches(turns(), schema)


def _summary(solved: DataFrame) -> DataFrame:
    order = F.array_sort(F.collect_list(F.struct("first_row", F.concat("path.edits", "ending").alias("edits"))))
    numbers = F.max("last_turn") - F.min("first_turn") + 1 - F.sum(F.col("turns") - F.col("same_turn"))
    return solved.groupBy("conversation").agg(
        F.min_by("key", "first_row").alias("key"),
        F.coalesce(numbers, F.lit(0)).alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        F.sum(F.col("illegal") + F.col("illegal_seam")).alias("illegal"),
        F.sum(F.col("path.cost") + INSERT * F.length("ending")).alias("cost"),
        F.array_join(order["edits"], "").alias("audit"),
    )


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), key=lambda r: r[0]):
            digest = hashlib.sha256(next(rows)[2])
            for _, _, line in rows:
                digest.update(b"\n" + line)
            yield conversation, digest.hexdigest()

    yield from _batches(digests(), pa.schema([*_longs("conversation"), pa.field("sha256", pa.string())]))
