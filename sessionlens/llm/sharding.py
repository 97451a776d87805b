"""Pack documents into shards of near-equal bytes by best-fit decreasing.

Documents with equal texts form one indivisible group.  Groups are taken by
falling size, each into the shard with the least room that still fits it.
Groups of one size are interchangeable, so the packing itself needs only how
many groups there are of each size; Spark does everything that touches rows.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.numbering import numbered
from sessionlens.llm.texts import documents
from sessionlens.storage import stored

SHARDS = 16


class RoomTree:
    """Shards ordered by remaining room, in a balanced two-level tree of sorted leaves."""

    LEAF = 512

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.largest: list[tuple[int, int]] = []

    def add(self, room: int, shard: int) -> None:
        entry = (room, shard)
        if not self.leaves:
            self.leaves, self.largest = [[entry]], [entry]
            return
        i = min(bisect_left(self.largest, entry), len(self.leaves) - 1)
        leaf = self.leaves[i]
        insort(leaf, entry)
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[i : i + 1] = [leaf[:half], leaf[half:]]
            self.largest[i : i + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.largest[i] = leaf[-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        i = bisect_left(self.largest, (size, -1))
        if i == len(self.leaves):
            return None
        leaf = self.leaves[i]
        entry = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.largest[i] = leaf[-1]
        else:
            del self.leaves[i], self.largest[i]
        return entry


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int, int]], int]:
    """Pack ``count`` groups of each ``size`` (at most ``capacity``) into as few shards as best fit finds.

    Returns runs ``(size, first, shard)``: the groups of that size numbered from
    ``first`` up to the next run go to ``shard``; and the number of shards.
    After a group is placed its shard is still the tightest, so equal groups
    fill one shard before they open the next, and whole runs move at once.
    """
    tree, runs, shards = RoomTree(), [], 0
    for size, count in sorted(sizes, reverse=True):
        first = 0
        while first < count:
            entry = tree.take_tightest(size)
            if entry is None:
                entry, shards = (capacity, shards), shards + 1
            room, shard = entry
            placed = min(count - first, room // size)
            runs.append((size, first, shard))
            tree.add(room - placed * size, shard)
            first += placed
    return runs, shards


def smallest_capacity(sizes: list[tuple[int, int]], shards: int) -> tuple[int, list[tuple[int, int, int]]]:
    """The first capacity, from an even share up in steps of a two-thousandth, that needs at most ``shards``."""
    capacity = max(math.ceil(sum(s * n for s, n in sizes) / shards), max((s for s, _ in sizes), default=1))
    while True:
        runs, used = best_fit_decreasing(sizes, capacity)
        if used <= shards:
            return capacity, runs
        capacity += 1 + capacity // 2000


def pack(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every document to one of ``shards`` shards of near-equal bytes.

    A document weighs its text's UTF-8 bytes plus 1; a null text counts as empty.
    Equal texts stay together, unless a group outweighs a fair share of all bytes:
    such groups, fewer than ``shards``, are cut into quarters of a share.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``,
    the document's number within its shard, gapless from 0.  Repeated rows are kept.
    The driver receives one count per distinct group size; sizes that add up to B
    bytes have at most sqrt(2 B) distinct values.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(content.cast("binary"))).alias("same"),
        ),
        "shard-sizes",
    )
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    share = max(1, total // shards)
    by_text = rows.groupBy("same").agg(F.sum("size").alias("bytes"))
    heavy = by_text.filter(F.col("bytes") > share).collect()
    piece = F.lit(0)
    for group in heavy:
        pieces = 4 * group["bytes"] // share
        piece = F.when(F.col("same") == group["same"], F.pmod(F.xxhash64("doc_id"), F.lit(pieces)).cast("int")).otherwise(piece)
    rows = rows.withColumn("piece", piece)
    groups = stored(rows.groupBy("same", "piece").agg(F.sum("size").alias("bytes")), "shard-groups")
    sizes = [(r["bytes"], r["count"]) for r in groups.groupBy("bytes").count().collect()]
    _, runs = smallest_capacity(sizes, shards)
    placed = spark.createDataFrame(runs, "bytes long, first long, shard int").groupBy("bytes").agg(
        F.sort_array(F.collect_list(F.struct("first", "shard"))).alias("runs")
    )
    ranked = numbered(groups, ["bytes"], ["same", "piece"], "nth", sum(c for _, c in sizes)).join(placed, "bytes")
    own = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("nth")), -1)["shard"]
    assigned = rows.join(ranked.select("same", "piece", own.alias("shard")), ["same", "piece"])
    table = stored(assigned.select("doc_id", "size", "text_crc32", "shard"), "shard-members")
    return numbered(table, ["shard"], ["doc_id", "text_crc32"], "slot", n)


def shards_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    return pack(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
