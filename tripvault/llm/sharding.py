"""Deal records into shards through fixed virtual slots.

Records are hashed into thousands of slots, more than any number of shards.
Only the bytes of each slot are gathered, and a map, kept in versions, says
which shard holds which slot. Rebalancing edits the map: few slots move, and
no record is hashed anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripvault.llm.common import keep

SLOTS = 4096
# Each slot is numbered in so many parts, so that no task numbers a whole slot.
PARTS = 16


def slot_of(*key) -> F.Column:
    return F.floor(_cell(*key) / PARTS).cast("int")


def _cell(*key) -> F.Column:
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS * PARTS))


def balanced_map(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Slot -> shard with near-equal bytes per shard.

    Without a current map, slots go to the lightest shard, heaviest slot first.
    With one, slots stay where they are unless their shard is gone or holds
    more than its part; then its lightest slots move, as few bytes as needed.
    """
    placed: dict[int, int] = {}
    load = [0] * shards
    if current:
        part = sum(slot_bytes.values()) / shards
        for slot in sorted(range(SLOTS), key=lambda s: (-slot_bytes.get(s, 0), s)):
            shard = current.get(slot, shards)
            if shard < shards and load[shard] + slot_bytes.get(slot, 0) <= part:
                placed[slot] = shard
                load[shard] += slot_bytes.get(slot, 0)
    lightest = [(b, i) for i, b in enumerate(load)]
    heapq.heapify(lightest)
    for slot in sorted(set(range(SLOTS)) - set(placed), key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, shard = heapq.heappop(lightest)
        placed[slot] = shard
        heapq.heappush(lightest, (size + slot_bytes.get(slot, 0), shard))
    return placed


def save_map(spark: SparkSession, path: str, version: int, placed: dict[int, int]) -> None:
    """Add a version of the map to the table at ``path``; a version is written
    once and never changed."""
    rows = spark.createDataFrame(sorted(placed.items()), "slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    return {r.slot: r.shard for r in spark.read.parquet(f"{path.rstrip('/')}/version={version}").collect()}


def slot_sizes(records: DataFrame, key: list[str], size_col: str) -> dict[int, int]:
    """Bytes of each slot that holds records (at most SLOTS entries)."""
    return {r.slot: r.bytes or 0 for r in records.groupBy(slot_of(*key).alias("slot")).agg(F.sum(size_col).alias("bytes")).collect()}


def assign_shards(records: DataFrame, key: list[str], placed: dict[int, int]) -> DataFrame:
    """``records`` with ``shard`` and ``position``, the row's place in its
    shard, counted from 0 without gaps.

    Rows with equal or null keys share a slot; repeated rows get places of
    their own. An empty table gives no rows.
    """
    if {"shard", "position"} & {c.lower() for c in records.columns}:
        raise ValueError("records must not have columns shard or position")
    cells = records.withColumn("_cell", _cell(*key))
    spark = records.sparkSession
    shards = spark.createDataFrame(sorted(placed.items()), "_slot int, shard int")  # SLOTS rows
    counts = cells.groupBy("_cell").agg(F.count("*").alias("_rows")).withColumn("_slot", F.floor(F.col("_cell") / PARTS).cast("int"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(shards, "_slot").select("_cell", "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_cell").orderBy(*key)) - 1
    numbered = cells.withColumn("_within", within).join(F.broadcast(starts), "_cell")  # SLOTS * PARTS rows at most
    return numbered.select(*records.columns, "shard", (F.col("_start") + F.col("_within")).alias("position"))


def sharded_documents(docs: DataFrame, shards: int, map_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, position) of every document, with near-equal
    bytes per shard; the slot map is saved under ``map_path`` as version 1. The
    size is the text's UTF-8 bytes plus one; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = keep(docs.select(id_col, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "sizes")
    placed = balanced_map(slot_sizes(rows, [id_col], "size"), shards)
    save_map(docs.sparkSession, map_path, 1, placed)
    return assign_shards(rows, [id_col], placed)
