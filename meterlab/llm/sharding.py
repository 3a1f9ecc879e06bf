"""Put documents into shards of equal size by best-fit-decreasing bin packing.

Documents with equal text form a group that stays together. Groups enter the shards by falling
size, each the shard with the least room that still fits it, found through a balanced tree. Only
groups above a small share of a shard are packed one by one; smaller ones are first bundled by
hash, so the number of packed units depends on the shards and not on the data. A group larger
than a shard can't stay whole and is split by document into pieces.

Null text counts as empty. Extra columns pass through. An empty table gives an empty table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.llm.joins import saved

OVERHEAD_BYTES = 8
#: Units of a shard's size that groups are measured in; fewer for very many shards.
GRAINS, MOST_GRAINS, FEWEST_GRAINS = 400, 200_000, 20
ROWS_PER_CELL = 50_000


class Rooms:
    """Open shards in a balanced tree (a treap) ordered by the room that is left."""

    def __init__(self) -> None:
        self.root = None

    def _split(self, node, key):
        """Nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[2], right = self._split(node[2], key)
            return node, right
        left, node[1] = self._split(node[1], key)
        return left, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[3] > b[3]:
            a[2] = self._merge(a[2], b)
            return a
        b[1] = self._merge(a, b[1])
        return b

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        node = [(room, shard), None, None, zlib.crc32(b"%d %d" % (room, shard))]
        self.root = self._merge(self._merge(low, node), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        first = high
        while first[1] is not None:
            first = first[1]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self.root = self._merge(low, rest)
        return first[0]


def best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """A shard for each of ``sizes``, which must fall; opens as few shards as this order needs."""
    rooms, opened, shards = Rooms(), 0, []
    for size in sizes:
        room, shard = rooms.take(size) or (capacity, opened)
        opened = max(opened, shard + 1)
        rooms.add(room - size, shard)
        shards.append(shard)
    return shards


def fewest_bytes(sizes: list[int], shards: int) -> list[int]:
    """``best_fit`` under the least capacity found at which ``shards`` shards are enough."""
    if not sizes:
        return []
    low = max(-(-sum(sizes) // shards), sizes[0])
    high, step = low, max(1, low // 1000)
    while max(packed := best_fit(sizes, high)) >= shards:
        low, high, step = high + 1, high + step, 2 * step
    while high - low > high // 5000:
        middle = (low + high) // 2
        if max(trial := best_fit(sizes, middle)) < shards:
            high, packed = middle, trial
        else:
            low = middle + 1
    return packed


def _size(docs: DataFrame) -> Column:
    return F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("long") + OVERHEAD_BYTES


def sharded(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """``docs`` with ``shard``, from 0. A column of that name is replaced.

    Give the number of ``shards``, which then come out nearly equal in bytes, or the ``capacity``
    in bytes, for as few shards as this packing needs.
    """
    docs = docs.drop("shard")
    key = F.md5(F.coalesce(docs["text"], F.lit("")))
    groups = saved(docs.select(key.alias("key"), _size(docs).alias("size")).groupBy("key").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    if capacity is None:
        capacity = -(-total // shards)
    count = max(1, -(-total // max(1, capacity)))
    grains = max(FEWEST_GRAINS, min(GRAINS, MOST_GRAINS // count))
    grain = max(1, capacity // grains)
    # At most total / grain groups are this large, whatever the data.
    large = groups.filter(F.col("size") >= grain).select(
        F.col("key").alias("_large"), F.when(F.col("size") > capacity, F.ceil(F.col("size") / F.lit(grain))).alias("_pieces"))
    placed = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), key.alias("_key"), _size(docs).alias("_bytes")).join(F.broadcast(large), F.col("_key") == F.col("_large"), "left")
    unit = F.when(F.col("_large").isNull(), F.pmod(F.xxhash64("_key"), F.lit(count * grains)).cast("string")).when(
        F.col("_pieces").isNull(), F.col("_key")).otherwise(F.concat_ws("/", "_key", F.pmod(F.xxhash64("_id"), F.col("_pieces"))))
    placed = placed.withColumn("_unit", unit)
    units = placed.groupBy("_unit").agg(F.sum("_bytes").alias("size")).orderBy(F.desc("size"), "_unit").collect()
    sizes = [r["size"] for r in units]
    chosen = fewest_bytes(sizes, shards) if shards else best_fit(sizes, max([capacity, *sizes[:1]]))
    where = docs.sparkSession.createDataFrame([(r["_unit"], s) for r, s in zip(units, chosen, strict=True)], "_in string, shard int")
    return placed.join(F.broadcast(where), F.col("_unit") == F.col("_in")).select("_doc.*", "shard")


def slots(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``: numbers every row of a ``shard`` from 0 without gaps.

    Rows are numbered inside cells of bounded size, and each cell starts where the last one ends,
    so that no task sees a whole shard.
    """
    rows = saved(rows)
    cells = max(1, rows.count() // ROWS_PER_CELL)
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64("doc_id", "size"), F.lit(cells)))
    counts = rows.groupBy(F.col("shard").alias("_s"), F.col("_cell").alias("_c")).agg(F.count("*").alias("n"))
    counts = counts.withColumn("_from", F.sum("n").over(Window.partitionBy("_s").orderBy("_c")) - F.col("n"))
    inside = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("doc_id")) - 1
    joined = rows.withColumn("_at", inside).join(counts, (F.col("shard") == F.col("_s")) & (F.col("_cell") == F.col("_c")))
    return joined.withColumn("slot", (F.col("_from") + F.col("_at")).cast("long")).drop("_cell", "_s", "_c", "n", "_from", "_at")
