"""Deal records into shards through a fixed number of virtual slots.

A record's slot is a hash of its id and text and never changes.  A small,
versioned table maps all slots to shards, also those that are still empty.  Bytes are summed per slot, and a map is
made from those sums so that shards get nearly the same number of bytes.
Rebalancing edits the map: it moves as few slots as it can, and only their
records have to be copied.  Every version is stored, and later runs place their
records by the newest one.
"""

from __future__ import annotations

import heapq
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.texts import documents, text_or_empty
from adtrail.session import work_path, written

VIRTUAL_SLOTS = 4096
SHARDS = 8
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes bigint"


def with_slots(docs: DataFrame, virtual_slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) for every row; ``size`` is the UTF-8 length of the text plus 1."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text_or_empty()) + 1).cast("bigint").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(virtual_slots)).cast("int").alias("virtual_slot"),
    )


def make_map(slot_bytes: dict[int, int], shards: int, old: dict[int, int] | None = None) -> dict[int, int]:
    """Slot to shard: the largest slots first, each to the emptiest shard.

    With an ``old`` map, slots stay where they are as long as their shard is
    not above the mean; only the surplus is dealt anew.
    """
    mean = sum(slot_bytes.values()) / shards
    filled = [0] * shards
    new: dict[int, int] = {}
    by_size = sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot))
    for slot in by_size if old else []:
        shard = old.get(slot, shards)
        if shard < shards and filled[shard] + slot_bytes[slot] <= mean:
            new[slot] = shard
            filled[shard] += slot_bytes[slot]
    emptiest = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(emptiest)
    for slot in by_size:
        if slot not in new:
            size, shard = heapq.heappop(emptiest)
            new[slot] = shard
            heapq.heappush(emptiest, (size + slot_bytes[slot], shard))
    return new


def slot_map(slotted: DataFrame, shards: int = SHARDS, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the map table for the bytes in ``slotted``; one row for each of ``VIRTUAL_SLOTS``.

    ``previous`` is the table of an earlier version, whose slots move only
    where that evens out the shards.
    """
    sums = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()
    old = previous.collect() if previous is not None else []
    sizes = {row["virtual_slot"]: row["bytes"] for row in sums}
    before = {row["virtual_slot"]: row["shard"] for row in old}
    # Empty slots count as equal, so that what they will hold is spread evenly.
    empty = {slot: 1 for slot in range(VIRTUAL_SLOTS) if slot not in sizes}
    new = make_map(sizes, shards, before) | make_map(empty, shards, before)
    version = 1 + max((row["version"] for row in old), default=0)
    rows = [(version, slot, shard, sizes.get(slot, 0)) for slot, shard in sorted(new.items())]
    return slotted.sparkSession.createDataFrame(rows, MAP_SCHEMA)


def store_map(mapping: DataFrame, folder: str) -> DataFrame:
    """Add a version to the maps in ``folder``, on storage that every executor reaches, and read it back.

    A version is written once; storing the same number again is an error.
    """
    version = mapping.first()["version"]
    mapping.drop("version").coalesce(1).write.parquet(os.path.join(folder, f"version={version}"))
    return newest_map(mapping.sparkSession, folder)


def newest_map(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version among the maps in ``folder``."""
    maps = spark.read.schema(MAP_SCHEMA).parquet(folder)
    return maps.where(F.col("version") == maps.agg(F.max("version")).first()[0])


def map_for(slotted: DataFrame, shards: int, folder: str) -> DataFrame:
    """The newest map in ``folder``; a first or an edited version is stored there if it has none for ``shards`` shards."""
    try:
        newest = newest_map(slotted.sparkSession, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return store_map(slot_map(slotted, shards), folder)
    if newest.agg(F.max("shard")).first()[0] == shards - 1:
        return newest
    return store_map(slot_map(slotted, shards, newest), folder)


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, mapping: DataFrame | None = None, map_folder: str | None = None
) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, shard, slot) for every row of ``docs``.

    ``slot`` is the record's place in its shard, from 0 without gaps.
    ``mapping`` is a map table, such as :func:`newest_map` gives; without one,
    the newest map in ``map_folder`` is used (default: a new folder under the
    checkpoint root), where a missing map, or one for another number of shards,
    leads to a new version.  NULL and
    empty texts have size 1, repeated rows are placed each on their own, and
    other columns play no part.
    """
    slotted = written(with_slots(docs), "slotted")
    if mapping is None:
        mapping = map_for(slotted, shards, map_folder or work_path(docs.sparkSession, "slot-maps"))
    rows = slotted.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = rows.join(mapping.select("virtual_slot", "shard"), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    own = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    placed = slotted.withColumn("own", own).join(F.broadcast(places), "virtual_slot")
    return placed.select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("own") - 1).alias("slot")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly the same number of bytes."""
    placed = shard_documents(documents(spark, tables_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
