"""Pack token sequences of whole documents into training windows with little padding.

Each document is cut at multiples of the window size, so only its last part is
shorter than a window.  What is left to solve depends on the histogram of these
rests alone, not on their number:

1. all combinations of two or three rests that fill a window exactly are
   enumerated, and non-negative least squares gives each a repeat count so that
   together they use up the histogram;
2. the counts are rounded down, then topped up while rests remain;
3. remaining rests are packed greedily, longest first, where no more than
   ``SLACK`` tokens stay empty;
4. what fits nowhere is cut into powers of two, which fill windows exactly when
   laid end to end by falling size.

Each task solves this for groups of ``GROUP_RESTS`` documents while it encodes
them, so token ids are never stored or moved between tasks, and a group's last
window is the only one that may stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.texts import SLICE_ROWS, documents, slices
from adtrail.llm.tokens import END_ID, encoder, tokenizer_path
from adtrail.session import ship_package

WINDOW = 1024
SLACK = 8
GROUP_RESTS = 16_384
SOLVER_STEPS = 150
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass
class Plan:
    """Where the rests of each length go, by their rank among rests of that length."""

    slots: np.ndarray  # rows (length, first rank, first sequence, offset), sorted
    cut_from: list[int]  # per length: ranks from here on are cut
    cut_at: dict[tuple[int, int], int]  # (length, part size): position of the first such part in the cut stream
    sequences: int  # sequences filled by whole rests; the cut stream follows
    cut_sequences: int


def powers_of_two(length: int) -> list[int]:
    """The powers of two that sum to ``length``, falling."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


def exact_fills(lengths: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of ``lengths`` that sum to ``window``; a pair has 0 as its first part."""
    present = np.zeros(window + 1, dtype=bool)
    present[lengths] = True
    first, second = np.meshgrid(np.append(0, lengths), lengths, indexing="ij")
    third = window - first - second
    whole = (first <= second) & (second <= third) & present[np.clip(third, 0, window)]
    return np.stack([first[whole], second[whole], third[whole]], axis=1)


def repeat_counts(fills: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative steps: how often to use each fill."""
    wanted = histogram.astype(float)
    wanted[0] = 0.0
    target = wanted[fills].sum(axis=1)
    x = np.full(len(fills), wanted.sum() / max(1, 3 * len(fills)))
    for _ in range(SOLVER_STEPS):
        used = np.bincount(fills.ravel(), weights=np.repeat(x, 3), minlength=len(wanted))
        used[0] = 0.0
        x *= target / np.maximum(used[fills].sum(axis=1), 1e-9)
    return x


def make_plan(histogram: np.ndarray, window: int = WINDOW) -> Plan:
    """``histogram[n]``: number of rests of length n, for n from 0 to window - 1."""
    left = [int(n) for n in histogram]
    every = sum(left)
    taken = [0] * window
    slots: list[tuple[int, int, int, int]] = []
    sequences = 0

    def place(parts: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for part in parts:
            slots.append((part, taken[part], sequences, offset))
            taken[part] += times
            left[part] -= times
            offset += part
        sequences += times

    fits = lambda parts: min(left[part] // parts.count(part) for part in parts)
    fills = exact_fills(np.flatnonzero(histogram[1:]) + 1, window)
    if len(fills):
        counts = repeat_counts(fills, histogram)
        order = np.argsort(-counts, kind="stable")
        ranked = [([p for p in fill if p], int(n)) for fill, n in zip(fills[order].tolist(), counts[order])]
        for limit in (lambda n: n, lambda n: every):  # rounded down, then topped up
            for parts, n in ranked:
                if times := min(limit(n), fits(parts)):
                    place(parts, times)
    cut = [0] * window
    for longest in range(window - 1, 0, -1):
        while left[longest]:
            parts, space = [longest], window - longest
            while space > SLACK:
                part = next((p for p in range(min(space, window - 1), 0, -1) if left[p] > parts.count(p)), 0)
                if not part:
                    break
                parts.append(part)
                space -= part
            if space > SLACK:
                cut[longest], left[longest] = left[longest], 0
            else:
                place(parts, fits(parts))
    position, cut_at = 0, {}
    for size in powers_of_two(2 * window - 1):
        for length in range(1, window):
            if cut[length] and length & size:
                cut_at[length, size] = position
                position += size * cut[length]
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    return Plan(table, taken, cut_at, sequences, -(-position // window))


def place_rests(lengths: list[int], window: int = WINDOW) -> tuple[list[list[tuple[int, int, int, int]]], int]:
    """For each rest its pieces (start in the rest, length, sequence, offset), and the number of sequences."""
    plan = make_plan(np.bincount(lengths, minlength=window), window)
    firsts = plan.slots[:, 0] * 2**32 + plan.slots[:, 1]
    ranks, out = [0] * window, []
    for length in lengths:
        rank, start, pieces = ranks[length], 0, []
        ranks[length] += 1
        if length and rank < plan.cut_from[length]:
            _, first, sequence, offset = plan.slots[np.searchsorted(firsts, length * 2**32 + rank, "right") - 1].tolist()
            pieces = [(0, length, sequence + rank - first, offset)]
        elif length:
            for size in powers_of_two(length):
                at = plan.cut_at[length, size] + size * (rank - plan.cut_from[length])
                pieces.append((start, size, plan.sequences + at // window, at % window))
                start += size
        out.append(pieces)
    return out, plan.sequences + plan.cut_sequences


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """The token ids of all rows of ``docs``, packed: one row per piece.

    A piece is ``length`` ids from ``start`` of its document and lies in
    ``sequence_id`` at ``offset``.  ``ids`` holds them as little-endian unsigned
    32-bit numbers, so the pieces of a sequence joined by offset are its
    training window.  Sequence ids are distinct but have gaps, and they depend
    on how ``docs`` is divided into tasks: store the result before using it
    twice.  Every document ends with the end id, so a
    NULL or empty text is one piece of one id; repeated rows are packed each on
    their own, a NULL doc_id stays NULL, and columns other than doc_id and text
    play no part.  ``tokenizer`` is the path of a tokenizers file that every
    worker can read (default: the byte-level BPE file in TOKENIZER_DIR).
    """
    path = tokenizer or tokenizer_path()
    names = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        rests: list[tuple[int | None, int, bytes]] = []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, type=kind) for column, kind in zip(zip(*pieces), kinds)], names=names)

        def place() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            placed, used = place_rests([len(ids) // 4 for _, _, ids in rests], window)
            for first in range(0, len(rests), SLICE_ROWS):
                pieces = [
                    (doc_id, before + start, length, ids[4 * start : 4 * (start + length)], before + len(ids) // 4, sequence + number, offset)
                    for (doc_id, before, ids), own in zip(rests[first : first + SLICE_ROWS], placed[first : first + SLICE_ROWS])
                    for start, length, number, offset in own
                ]
                if pieces:
                    yield rows(pieces)
            sequence += used
            rests.clear()

        end = END_ID.to_bytes(4, "little")
        for batch in slices(batches):
            full = []
            for doc_id, own in zip(batch.column(0).to_pylist(), encoder(path).encode(batch.column(1).to_pylist())):
                ids = own + end
                tokens = len(ids) // 4
                whole = tokens - tokens % window
                for start in range(0, whole, window):
                    full.append((doc_id, start, window, ids[4 * start : 4 * (start + window)], tokens, sequence, 0))
                    sequence += 1
                rests.append((doc_id, whole, ids[4 * whole :]))
            if full:
                yield rows(full)
            if len(rests) >= GROUP_RESTS:
                yield from place()
        yield from place()

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 1,024 tokens, with a checksum of each piece's ids."""
    return pack(documents(spark, tables_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
