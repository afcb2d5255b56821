"""Deal records into shards of nearly equal size through a fixed set of virtual slots.

A record's slot depends on its id alone and never changes.  Only the small map
from slots to shards does: it is stored in versions, and rebalancing edits as few
entries as it needs, so few records move when sizes change or shards are added.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
_MAP_SCHEMA = "virtual_slot int, shard int, bytes long, n_rows long, first_position long"


class Slot(NamedTuple):
    bytes: int
    n_rows: int


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its ``doc_id``, or of its text where it has none."""
    return F.pmod(F.coalesce(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(0)), F.lit(slots)).cast("int")


def record_size() -> Column:
    """UTF-8 bytes of the text (null: none) plus 16 for the record's frame."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")


def measure_slots(records: DataFrame) -> dict[int, Slot]:
    """Bytes and rows per slot of ``records(virtual_slot, size)``: at most one entry per slot."""
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n_rows"))
    return {r.virtual_slot: Slot(r.bytes, r.n_rows) for r in totals.collect()}


def rebalance(current: dict[int, int], sizes: dict[int, Slot], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Edit a slot-to-shard map so that all shards hold nearly the same bytes.

    Slots stay where they are as long as their shard doesn't exceed the mean.  The
    others, and slots without a shard, go from large to small to the shard that
    holds least, so an empty map is filled evenly.
    """
    weight = {s: sizes[s].bytes if s in sizes else 0 for s in range(slots)}
    mean = sum(weight.values()) / shards
    load, edited, loose = [0] * shards, {}, []
    for slot in range(slots):
        shard = current.get(slot)
        if shard is not None and shard < shards and load[shard] + weight[slot] <= mean:
            edited[slot] = shard
            load[shard] += weight[slot]
        else:
            loose.append(slot)
    free = [(held, shard) for shard, held in enumerate(load)]
    heapq.heapify(free)
    for slot in sorted(loose, key=lambda s: -weight[s]):
        held, shard = heapq.heappop(free)
        edited[slot] = shard
        heapq.heappush(free, (held + weight[slot], shard))
    return edited


def store_map(spark: SparkSession, path: str, version: int, slot_map: dict[int, int], sizes: dict[int, Slot]) -> None:
    """Store one version of the map in a folder of its own, with each slot's first position in its shard.

    Fails if that version exists, so of two runs at once only one can edit the map.
    """
    rows, filled = [], {}
    for slot, shard in sorted(slot_map.items()):
        held = sizes.get(slot, Slot(0, 0))
        rows.append((slot, shard, held.bytes, held.n_rows, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + held.n_rows
    spark.createDataFrame(rows, _MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, by default the latest."""
    stored = spark.read.schema(f"{_MAP_SCHEMA}, version int").parquet(path)
    version = stored.agg(F.max("version")).first()[0] if version is None else version
    return stored.where(F.col("version") == version)


def assign_shards(docs: DataFrame, map_path: str, shards: int, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, shard, position) per row of ``docs``.

    Measures the slots, edits the latest map stored under ``map_path`` (or starts
    one), stores it as the next version and applies it.  ``position`` numbers the
    records of a shard from 0 without gaps.  Null texts count as empty; repeated
    rows share a shard and get positions of their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    crc = F.crc32(F.coalesce("text", F.lit("")))
    records = docs.select("doc_id", record_size().alias("size"), crc.alias("text_crc32"), virtual_slot(slots).alias("virtual_slot"))
    sizes = measure_slots(records)
    stored = load_map(spark, map_path).collect() if _exists(spark, map_path) else []
    version = 1 + max((r.version for r in stored), default=0)
    store_map(spark, map_path, version, rebalance({r.virtual_slot: r.shard for r in stored}, sizes, shards, slots), sizes)
    placed = F.broadcast(load_map(spark, map_path, version).select("virtual_slot", "shard", "first_position"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = records.withColumn("_nth", F.row_number().over(inside) - 1).join(placed, "virtual_slot")
    position = (F.col("first_position") + F.col("_nth")).alias("position")
    return numbered.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", position)


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
