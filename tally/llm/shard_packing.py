"""Pack documents into shards of nearly equal bytes, equal texts together.

Groups that can't be divided are packed best fit decreasing: the largest first,
each into the shard with the least room that still holds it, which a balanced
tree of the remaining room finds.  The packing itself sees a bounded number of
items, whatever the corpus: groups larger than a small share of a shard, and
parcels of all the smaller groups, dealt by the hash of their text.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_dir

SHARDS = 16
#: Parcels per shard; groups above the size of an average parcel are packed one by one, so there are at most as many again.
PARCELS = 256
#: A group of equal texts larger than a whole shard is cut into pieces of this share of a shard.
PIECES = 8
#: Rows that are numbered together within a shard.
SLOT_ROWS = 20_000


class RoomTree:
    """Shards by remaining room, in a treap: a search tree kept balanced by random priorities."""

    def __init__(self, seed: int = 0):
        self._root, self._random = None, random.Random(seed)

    def _split(self, node, key):
        """The nodes below ``key`` and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            left, right = self._split(node[3], key)
            return (node[0], node[1], node[2], left), right
        left, right = self._split(node[2], key)
        return left, (node[0], node[1], right, node[3])

    def _join(self, left, right):
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            return (left[0], left[1], left[2], self._join(left[3], right))
        return (right[0], right[1], self._join(left, right[2]), right[3])

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self._root, (room, shard))
        self._root = self._join(self._join(left, ((room, shard), self._random.random(), None, None)), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least room of at least ``size``, with its shard."""
        left, right = self._split(self._root, (size, -1))
        if right is None:
            self._root = left
            return None
        node = right
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(right, (node[0][0], node[0][1] + 1))
        self._root = self._join(left, rest)
        return node[0]


def pack(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The shard of each size, no shard above ``capacity``; a new shard opens when none has room.

    A size above ``capacity`` gets a shard of its own.  None if more than ``most`` shards would be needed.
    """
    tree, shards, out = RoomTree(), 0, [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        found = tree.take_tightest(sizes[item])
        if found is None:
            if shards == most:
                return None
            found, shards = (max(capacity, sizes[item]), shards), shards + 1
        out[item] = found[1]
        tree.add(found[0] - sizes[item], found[1])
    return out


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The packing into ``shards`` shards with the smallest capacity that best fit decreasing manages."""
    low = max([-(-sum(sizes) // shards), *sizes, 1])
    high = 2 * low
    best = pack(sizes, high, shards)
    while low < high:
        middle = (low + high) // 2
        found = pack(sizes, middle, shards)
        low, high, best = (low, middle, found) if found else (middle + 1, high, best)
    return best


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... within the shard) of every document.

    ``size`` is the UTF-8 bytes of the text plus 1.  A NULL text counts as empty.  Equal texts share a shard, unless
    together they are larger than a shard; then they are spread so that shards stay equal.  Repeated rows each take a
    slot.  Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")
    ).checkpoint()
    groups = sized.groupBy("group").agg(F.sum("size").alias("bytes"))
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    shard_bytes = max(1, total // shards)
    pieces = F.when(F.col("bytes") > shard_bytes, F.ceil(F.col("bytes") * PIECES / shard_bytes)).otherwise(1)
    large = groups.where(F.col("bytes") > shard_bytes / PARCELS).select("group", pieces.alias("pieces"), F.lit(True).alias("large"))
    tagged = sized.join(F.broadcast(large), "group", "left").select(  # fewer than shards * PARCELS rows
        "id",
        "size",
        "text_crc32",
        F.coalesce("large", F.lit(False)).alias("large"),
        F.when(F.col("large"), F.col("group")).otherwise(F.pmod("group", F.lit(shards * PARCELS))).alias("item"),
        F.coalesce(F.pmod(F.xxhash64("id"), "pieces"), F.lit(0)).alias("piece"),
        F.pmod(F.xxhash64("id", "group"), F.lit(1 + rows // (shards * SLOT_ROWS))).alias("block"),
    )
    key = ["large", "item", "piece"]
    items = tagged.groupBy(*key).agg(F.sum("size").alias("bytes")).orderBy(*key).collect()
    placed = [(*(item[c] for c in key), shard) for item, shard in zip(items, pack_evenly([item["bytes"] for item in items], shards), strict=True)]
    plan = spark.createDataFrame(placed, "large boolean, item long, piece long, shard int")
    sharded = tagged.join(F.broadcast(plan), key)

    order = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sharded.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    blocks = blocks.select("shard", "block", F.coalesce(F.sum("rows").over(order), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "text_crc32")) - 1
    slotted = sharded.withColumn("within", within).join(blocks, ["shard", "block"])
    return slotted.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"))


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, shards holding nearly the same number of bytes."""
    sharded = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
