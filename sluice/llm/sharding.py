"""Shards of nearly equal size from a consistent-hash ring with bounded loads.

Every shard has virtual nodes on a ring of hashes, and a document goes to the
first node clockwise from the hash of its key. Documents come in turns, the
largest first. A shard that has reached its share takes none of the later turns;
these continue clockwise to the next shard with room. So no shard exceeds its
share by more than half of a turn, and one more shard moves few documents.

Only the sizes per place and turn decide which shards are full when, a table
that has at most ``PLACES * TURNS`` rows however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.storage import stored
from sluice.plans.materialize import broadcast_if_small

#: Virtual nodes of a shard, and places on the ring.
NODES, PLACES = 64, 1024
#: Turns within each doubling of size, and turns altogether.
STEPS = 1024
TURNS = 40 * STEPS


def shard_documents(docs: DataFrame, shards: int, slack: float = 0.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and place in it of every row of ``docs``.

    Columns: key; size, the bytes of the text and one more; text_crc32; shard,
    from 0; slot, from 0 without gaps in each shard. Null texts count as empty.
    A shard's share is the average size and ``slack`` times more; some slack moves
    fewer documents to other shards. Rows with equal or null keys start at one place, yet overflow like all others,
    so that no key makes a shard larger. An empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(content) + F.lit(1).cast("long")).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(PLACES)).cast("int").alias("place"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Copies of one row take different turns, as they differ in their row number.
    larger = F.lit(39) - F.floor(F.log2("size"))
    rows = stored(rows.withColumn("turn", (larger * STEPS + F.pmod(F.xxhash64("row"), F.lit(STEPS))).cast("int")), "sizes")
    ring = F.broadcast(stored(ring_places(docs.sparkSession, shards), "ring"))
    last_turns = _last_turns(rows, ring, shards, slack)
    placed = rows.join(ring, "place").withColumn("shard", _first_open("clockwise", "turn", last_turns))
    return _with_slots(placed.select("key", "size", "text_crc32", "row", "shard")).select("key", "size", "text_crc32", "shard", "slot")


def ring_places(spark: SparkSession, shards: int) -> DataFrame:
    """place, clockwise: for each place of the ring all shards in the order in which their nodes follow.

    The nodes of a shard do not depend on how many others there are.
    """
    nodes = spark.range(shards * NODES).select(
        F.struct(F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(PLACES)).alias("place"), F.floor(F.col("id") / NODES).cast("int").alias("shard")).alias("node")
    )
    ring = nodes.agg(F.array_sort(F.collect_list("node")).alias("nodes"))
    places = ring.select("nodes", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))).alias("place"))
    after = F.filter("nodes", lambda n: n["place"] >= F.col("place"))
    before = F.filter("nodes", lambda n: n["place"] < F.col("place"))
    return places.select("place", F.array_distinct(F.concat(after, before)["shard"]).alias("clockwise"))


def _first_open(clockwise: str, turn: str, last_turns: list[int]) -> Column:
    """The first shard clockwise that still takes documents of this turn."""
    last = F.array(*(F.lit(t) for t in last_turns))
    return F.filter(clockwise, lambda shard: F.get(last, shard) >= F.col(turn))[0]


def _last_turns(rows: DataFrame, ring: DataFrame, shards: int, slack: float) -> list[int]:
    """The last turn in which each shard takes documents.

    Each step closes the shards that are full first and leads later turns past them.
    """
    loads = stored(rows.groupBy("place", "turn").agg(F.sum("size").alias("size")).join(ring, "place"), "loads")
    share = (loads.agg(F.sum("size")).first()[0] or 0) * (1 + slack) / shards
    last_turns = [TURNS] * shards
    so_far = Window.partitionBy("shard").orderBy("turn")
    while True:
        taken = loads.groupBy(_first_open("clockwise", "turn", last_turns).alias("shard"), "turn").agg(F.sum("size").alias("size"))
        taken = taken.withColumn("load", F.sum("size").over(so_far))
        still_open = [s for s, last in enumerate(last_turns) if last == TURNS]
        # A turn stays where more than half of it fits.
        full = taken.where((F.col("load") - F.col("size") / 2 >= share) & F.col("shard").isin(still_open))
        first = full.groupBy("turn").agg(F.collect_set("shard").alias("shards")).orderBy("turn").first()
        if first is None or len(first.shards) == len(still_open):
            return last_turns
        for shard in first.shards:
            last_turns[shard] = first.turn - 1


def _with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard, those of one stored part after the other."""
    part = F.shiftright("row", 33)
    within = Window.partitionBy("shard", "part").orderBy("row")
    numbered = placed.withColumn("part", part).withColumn("number", F.row_number().over(within))
    sizes = placed.groupBy("shard", part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")), "starts")
    return numbered.join(broadcast_if_small(starts), ["shard", "part"]).withColumn("slot", F.col("start") + F.col("number") - 1)
