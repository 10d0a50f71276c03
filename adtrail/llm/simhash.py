"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits: bit *i* is set when over half of the
hashes of its word shingles have bit *i* set.  Two fingerprints are linked when
few bits differ.

Finding the links is a range join on a grid.  The 64 bits are cut into 32
segments of two bits, and each segment is mapped to its number of set bits.
The Manhattan distance of two such vectors is never more than the number of
differing bits, so it is a lower bound.  Counts 0, 1, 2 are written as 00, 01,
11, which makes that distance the number of differing bits of two words.  The
axes are dealt into ``distance + 3`` groups: two vectors within ``distance``
are equal on at least three whole groups, so they share a cell of the grid
spanned by some three groups.  Inside a cell the bound is checked, then the
fingerprints themselves.

Only distinct fingerprints are joined, so exact copies cost one row.  A cell
with more than ``BLOCK`` fingerprints is dealt out by pairs of blocks, each a
task-sized group, and a cell yields a spanning forest of its links instead of
all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.texts import ascii_words, documents, slices, text_or_empty
from adtrail.operators.graph import connected_components
from adtrail.session import ship_package, written

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 32
BLOCK = 4096
SEED = 42
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 for a text without words."""
    words = ascii_words(text)
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint) for every row; ``text_key`` is a hash of the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(text, shingle_words) for text in batch.column(2).to_pylist()]
            signed = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(signed)], names=["doc_id", "text_key", "fingerprint"]
            )

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text_or_empty()).alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id bigint, text_key bigint, fingerprint bigint")


def _segment_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits per two-bit segment, written in unary (00, 01, 11)."""
    high, low = (prints >> np.uint64(1)) & np.uint64(LOW_BITS), prints & np.uint64(LOW_BITS)
    return (high | low) | ((high & low) << np.uint64(1))


def _grids(max_distance: int) -> list[np.uint64]:
    """One bit mask for each choice of three of the ``max_distance + 3`` groups of segments."""
    groups = [0] * (max_distance + 3)
    for segment in range(SEGMENTS):
        groups[segment % len(groups)] |= 3 << (2 * segment)
    return [np.uint64(a | b | c) for a, b, c in combinations(groups, 3)]


def _cells(prints: DataFrame, max_distance: int) -> DataFrame:
    """(cell, fingerprint): each fingerprint once for each grid."""
    masks = _grids(max_distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            counts = _segment_counts(own.view(np.uint64))
            for grid, mask in enumerate(masks):
                # An odd multiplier keeps distinct cells of one grid distinct; grids rarely meet, which is harmless.
                cell = (counts & mask) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(grid)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), batch.column(0)], names=["cell", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "cell bigint, fingerprint bigint")


def _forest(prints: np.ndarray, max_distance: int) -> list[tuple[int, np.ndarray]]:
    """Links that connect what is within ``max_distance``: (fingerprint, newly reached fingerprints)."""
    left, found = np.unique(prints), []
    frontier: list[np.uint64] = []
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
        own = frontier.pop()
        bound = np.bitwise_count(_segment_counts(left) ^ _segment_counts(own)) <= max_distance
        near = bound & (np.bitwise_count(left ^ own) <= max_distance)
        if near.any():
            found.append((own, left[near]))
            frontier.extend(left[near])
            left = left[~near]
    return found


def _links(cells: DataFrame, max_distance: int) -> DataFrame:
    """(src, dst): a spanning forest of the links inside every cell."""
    crowded = written(cells.groupBy("cell").count().where(F.col("count") > BLOCK), "crowded-cells")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    dealt = (
        cells.join(crowded.select("cell", blocks.alias("blocks")), "cell", "left")
        .select("cell", "fingerprint", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("pair"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, dtype=np.int64)
        keys, prints = np.empty((2, 0), dtype=np.int64), empty
        source = iter(batches)
        done = False
        while not done:
            batch = next(source, None)
            done = batch is None
            if batch is not None:
                cell, pair, value = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
                keys = np.concatenate([keys, np.stack([cell, pair.astype(np.int64)])], axis=1)
                prints = np.concatenate([prints, value])
            if not len(prints):
                continue
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
            whole = len(prints) if done else starts[-1]  # the last group may go on in the next batch
            ends = np.append(starts[1:], len(prints))
            src, dst = [empty], [empty]
            for i in np.flatnonzero((ends - starts > 1) & (ends <= whole)):
                for one, others in _forest(prints[starts[i] : ends[i]].view(np.uint64), max_distance):
                    dst.append(others.view(np.int64))
                    src.append(np.full(len(others), one, dtype=np.uint64).view(np.int64))
            keys, prints = keys[:, whole:], prints[whole:]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], names=["src", "dst"])

    together = dealt.select("cell", "pair", "fingerprint").repartition("cell", "pair").sortWithinPartitions("cell", "pair")
    return together.mapInArrow(run, "src bigint, dst bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``max_distance`` differing bits, the row's own included.  A NULL or
    blank text has fingerprint 0 and is linked like any other; repeated rows
    stay repeated; a group whose ids are all NULL has a NULL component.  Columns
    of ``docs`` other than doc_id and text play no part.
    """
    rows = written(add_fingerprints(docs, shingle_words), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(_links(_cells(prints, max_distance), max_distance))
    placed = written(
        prints.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("label")
        ),
        "placed-fingerprints",
    )
    smallest = written(placed.groupBy("label").agg(F.min("first_id").alias("component_id")), "smallest-ids")
    named = written(placed.join(smallest, "label").select("fingerprint", "component_id"), "components")
    return rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def keep_first_of_each_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the smallest doc_id stays (a group without ids: the one
    with the smallest text hash); if that row is repeated, one copy stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = written(
        groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("unnamed"))
        .agg(F.min(row).alias("row"))
        .select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_key").alias("kept_text")),
        "kept-rows",
    )
    copies = written(groups.groupBy("doc_id", "text_key").count().where("count > 1"), "repeated-rows")
    is_kept = F.col("d.doc_id").eqNullSafe(F.col("k.kept_id")) & (F.xxhash64(text_or_empty("d.text")) == F.col("k.kept_text"))
    is_copy = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64(text_or_empty("d.text")) == F.col("c.text_key"))
    first = docs.alias("d").join(kept.alias("k"), is_kept, "left_semi")
    single = first.alias("d").join(copies.alias("c"), is_copy, "left_anti")
    repeated = first.alias("d").join(copies.alias("c"), is_copy, "left_semi")
    keyed = repeated.select("doc_id", F.xxhash64(text_or_empty()).alias("text_key"), F.struct("*").alias("row"))
    return single.unionByName(keyed.dropDuplicates(["doc_id", "text_key"]).select("row.*"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
