"""Byte-balanced shards through a fixed set of virtual slots.

Every record hashes into one of a few thousand slots, and a slot lies in one
shard.  The slot-to-shard map is a small versioned table: version 0 deals the
slots out in turn; a rebalance edits it with the slots' total bytes, moving as
few slots as it takes to even out the shards, and stores the next version.
Records are never compared with each other, and only the slot totals (a fixed
number of rows) reach the driver.
"""

from __future__ import annotations

import os
import uuid
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.sources.workspace import job_dir

#: A slot is crowded with this many times the rows of an average one.
CROWDED = 10
SLOTS = 4096


def slot_of(columns: list[Column], slots: int = SLOTS) -> Column:
    """The virtual slot of a record; the same values always give the same slot."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def rebalance(owner: list[int], weight: list[int], shards: int) -> list[int]:
    """Edit a slot-to-shard list until no move or swap of slots evens out the heaviest and lightest shard.

    Each edit takes, of the heaviest shard, the slot (or the slot and one to
    swap it with) whose transfer comes closest to halving the gap.
    """
    owner = list(owner)
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(owner):
        if weight[slot]:
            held[shard].append((weight[slot], slot))
    for one in held:
        one.sort()
    load = [sum(w for w, _ in one) for one in held]
    while True:
        high, low = load.index(max(load)), load.index(min(load))
        gap = load[high] - load[low]
        best: tuple[int, int, int] | None = None
        for back, other in [(0, -1), *held[low]]:
            at = bisect_right(held[high], (back + gap // 2, len(owner)))
            for w, slot in held[high][max(0, at - 1) : at + 1]:
                moved = w - back
                if 0 < moved < gap and (best is None or abs(2 * moved - gap) < best[0]):
                    best = (abs(2 * moved - gap), slot, other)
        if best is None:
            return owner
        for slot, source, target in ((best[1], high, low), (best[2], low, high)):
            if slot >= 0:
                held[source].remove((weight[slot], slot))
                held[target].insert(bisect_right(held[target], (weight[slot], slot)), (weight[slot], slot))
                load[source] -= weight[slot]
                load[target] += weight[slot]
                owner[slot] = target


class SlotMap:
    """The versioned slot-to-shard table under one folder; versions are only ever added."""

    def __init__(self, spark: SparkSession, folder: str, slots: int = SLOTS):
        self.spark, self.folder, self.slots = spark, folder, slots

    def write(self, version: int, owner: list[int]) -> None:
        rows = self.spark.createDataFrame(list(enumerate(owner)), "virtual_slot int, shard int")
        rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.folder, f"version={version}"))

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("virtual_slot int, shard int").parquet(os.path.join(self.folder, f"version={version}"))

    def edit(self, version: int, totals: DataFrame, shards: int) -> int:
        """Store the next version after rebalancing by ``(virtual_slot, bytes)``; returns its number."""
        owner = [r.shard for r in self.read(version).orderBy("virtual_slot").collect()]
        weight = [0] * self.slots
        for r in totals.collect():
            weight[r.virtual_slot] = int(r.bytes)
        self.write(version + 1, rebalance(owner, weight, shards))
        return version + 1


def _spread_repeats(rows: DataFrame, slots: int) -> DataFrame:
    """``rows`` with those that are repeated very often dealt over all slots by their ``number``.

    Such rows crowd their slot, so only crowded slots, a few at most, are searched for them.
    """
    held = {r.virtual_slot: r.n for r in rows.groupBy("virtual_slot").agg(F.count("*").alias("n")).collect()}
    limit = max(CROWDED * sum(held.values()) / slots, CROWDED)
    crowded = [slot for slot, n in held.items() if n > limit]
    if not crowded:
        return rows
    counts = rows.where(F.col("virtual_slot").isin(crowded)).groupBy("id", "text_crc32").agg(F.count("*").alias("n"))
    often = counts.where(F.col("n") > limit / 2).select(F.struct("id", "text_crc32").alias("key"))
    rows = rows.join(F.broadcast(often), F.struct("id", "text_crc32").eqNullSafe(F.col("key")), "left")
    dealt = F.pmod(F.col("virtual_slot") + F.col("number"), F.lit(slots)).cast("int")
    return rows.withColumn("virtual_slot", F.when(F.col("key").isNotNull(), dealt).otherwise(F.col("virtual_slot"))).drop("key")


def shard(docs: DataFrame, shards: int = 16, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, virtual_slot, shard, slot)`` per document, shards near equal in bytes.

    ``size`` is the text's UTF-8 bytes plus 1, so null and empty texts weigh 1
    and have the checksum of the empty text.  ``slot`` numbers the rows of a
    shard from 0 without gaps: each virtual slot is numbered by itself and
    starts where the shard's previous one ends.  Rows that share an id spread by
    their text, and rows repeated very often over all slots.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    own = slot_of([F.col("id"), F.col("text_crc32")], slots)
    rows = _spread_repeats(stored(rows.withColumns({"virtual_slot": own, "number": F.monotonically_increasing_id()})), slots).drop("number")
    totals = stored(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")))

    plan = SlotMap(spark, os.path.join(job_dir(spark, "slot_map"), uuid.uuid4().hex), slots)
    plan.write(0, [s % shards for s in range(slots)])
    owner = plan.read(plan.edit(0, totals, shards))

    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = owner.join(totals, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(F.broadcast(starts), "virtual_slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
