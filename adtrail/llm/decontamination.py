"""Find documents that repeat passages of benchmark items.

A passage counts when it contains a *window*: ten consecutive words of an item
(all words of a shorter item).  Finding windows in documents is a set join with
full containment, so it needs only the rarest word of each window as a key:

1. the benchmark's words are counted in all documents and ordered by rarity;
2. every window is filed under its rarest word, with that word's place in it;
3. each occurrence of such a word in a document gives the few places where a
   window could start; places outside the document are passed over;
4. what is left is compared word by word with the windows.

Documents never move.  Spark tasks cut the items into distinct windows and find
the rarest word of each.  The windows reach the workers as flat arrays, in blocks
of about ``BLOCK_WINDOWS`` pairs of window and item, one scan-side step for each
block.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.texts import documents, slices
from adtrail.session import ship_package, written
from adtrail.sources.cards import read_table

WINDOW_WORDS = 10
BLOCK_WINDOWS = 500_000
HASH_SEED = 42  # that of Spark's xxhash64
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "doc_id bigint, n_words bigint, hits array<struct<start:bigint,length:bigint>>, item_ids array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased, as UTF-8."""
    return WORDS.findall((text or "").encode().lower())


class WindowIndex:
    """A block of windows sorted by hash, and the places of their rarest words.

    ``windows`` has the columns hash, window and item_ids.
    """

    def __init__(self, windows: pa.Table, places: dict[bytes, list[tuple[int, int]]]):
        hashes = windows.column("hash").to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        self.hashes = array("Q", hashes[order].tobytes())
        self.windows, self.item_ids = (windows.column(name).combine_chunks().take(pa.array(order)) for name in ("window", "item_ids"))
        self.places = places
        self.found: dict[int, tuple[bytes, list[str]]] = {}  # windows met before

    def items_of(self, window: bytes) -> list[str] | None:
        """The items that hold this window; None if there is no such window."""
        own = xxhash.xxh64_intdigest(window, seed=HASH_SEED)
        at = bisect_left(self.hashes, own)
        while at < len(self.hashes) and self.hashes[at] == own:
            if at not in self.found:
                self.found[at] = self.windows[at].as_py().encode(), self.item_ids[at].as_py()
            if self.found[at][0] == window:
                return self.found[at][1]
            at += 1
        return None

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """(start, length) of every window in ``words``, and the items they belong to."""
        hits, items = [], set()
        if not self.places.keys().isdisjoint(words):
            for at, word in enumerate(words):
                for before, length in self.places.get(word, ()):
                    start = at - before
                    if 0 <= start <= len(words) - length:
                        found = self.items_of(b" ".join(words[start : start + length]))
                        if found is not None:
                            hits.append((start, length))
                            items.update(found)
        return hits, items


def merged(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (start, length) pairs joined, in order."""
    out: list[tuple[int, int]] = []
    for start, length in sorted(hits):
        if out and start <= sum(out[-1]):
            out[-1] = (out[-1][0], max(sum(out[-1]), start + length) - out[-1][0])
        else:
            out.append((start, length))
    return out


def _word_frequency(docs: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in all documents; at most one row per wanted word comes back."""
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                counts.update(filter(known.value.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), type=pa.binary()), pa.array(list(counts.values()), type=pa.int64())], names=["word", "n"]
        )

    counted = docs.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counted.collect()}


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(window, item_ids): every distinct window of the benchmark, its words joined by spaces, and the items that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for item_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = words_of(text)
                length = min(window_words, len(words))
                own = {b" ".join(words[start : start + length]).decode() for start in range(len(words) - length + 1 if words else 0)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(own), type=pa.string()), pa.array([item_id] * len(own), type=pa.string())], names=["window", "item_id"]
                )

    cut = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(run, "window string, item_id string")
    return cut.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def _rarest_places(windows: DataFrame, frequency: dict[bytes, int]) -> dict[bytes, list[tuple[int, int]]]:
    """For each word that is the rarest of a window: its places in such windows and their lengths."""
    shared = windows.sparkSession.sparkContext.broadcast(frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for window in batch.column(0).to_pylist():
                words = window.encode().split(b" ")
                rarest = min(range(len(words)), key=lambda i: (shared.value.get(words[i], 0), words[i]))
                rows.append((words[rarest], rarest, len(words)))
            word, place, length = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word, type=pa.binary()), pa.array(place, type=pa.int32()), pa.array(length, type=pa.int32())],
                names=["word", "place", "length"],
            )

    places = defaultdict(list)
    for row in windows.select("window").mapInArrow(run, "word binary, place int, length int").distinct().collect():
        places[bytes(row["word"])].append((row["place"], row["length"]))
    return dict(places)


def window_indexes(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> Iterator[WindowIndex]:
    """The benchmark's windows in blocks of a bounded number of windows and items."""
    ship_package(docs.sparkSession)
    windows = written(item_windows(benchmark, window_words), "benchmark-windows")
    pairs = windows.agg(F.sum(F.greatest(F.size("item_ids"), F.lit(1)))).first()[0] or 0
    blocks = 1 + pairs // BLOCK_WINDOWS
    for block in range(blocks):
        own = windows.select(F.xxhash64("window").alias("hash"), "window", "item_ids").where(F.pmod("hash", F.lit(blocks)) == block)
        words = own.select(F.explode(F.split("window", " ")).alias("word")).distinct().collect()
        frequency = _word_frequency(docs, frozenset(row["word"].encode() for row in words)) if words else {}
        yield WindowIndex(own.toArrow(), _rarest_places(own, frequency))


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, hits, item_ids) for every row of ``docs``.

    ``hits`` are the stretches of words (start, length) that lie in benchmark
    windows, merged; ``item_ids`` the items concerned, sorted.  A NULL text has
    no words.  Repeated items count once; an item without an id marks words but
    is not listed; items without words match nothing.  Other columns of either
    table play no part.
    """
    out = None
    for index in window_indexes(docs, benchmark, window_words):
        out = _with_hits(docs, index) if out is None else _with_hits(docs, index, out)
    return out.select("doc_id", "n_words", "hits", "item_ids")


def _with_hits(docs: DataFrame, index: WindowIndex, earlier: DataFrame | None = None) -> DataFrame:
    """Search one block; ``earlier`` holds text and hits of the blocks before."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = batch.to_pydict()
            counts, all_hits, all_items = [], [], []
            for i, text in enumerate(columns["text"]):
                words = words_of(text)
                hits, items = shared.value.search(words)
                if "hits" in columns:
                    hits += [(hit["start"], hit["length"]) for hit in columns["hits"][i]]
                    items |= set(columns["item_ids"][i])
                counts.append(len(words))
                all_hits.append([{"start": start, "length": length} for start, length in merged(hits)])
                all_items.append(sorted(items))
            span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(counts, type=pa.int64()), pa.array(all_hits, type=span),
                    pa.array(all_items, type=pa.list_(pa.string())), batch.column(1),
                ],
                names=["doc_id", "n_words", "hits", "item_ids", "text"],
            )

    source = docs.select(F.col("doc_id").cast("bigint"), "text") if earlier is None else earlier.select(
        "doc_id", "text", "hits", "item_ids"
    )
    return source.mapInArrow(run, FOUND + ", text string")


def without_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, unchanged and with all columns.

    A NULL or blank text shares none and stays.  Repeated rows all go or all
    stay.  With an empty benchmark every row stays.
    """

    def clean(index: WindowIndex) -> Callable:
        shared = docs.sparkSession.sparkContext.broadcast(index)
        at = docs.columns.index("text")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                keep = [not shared.value.search(words_of(text))[0] for text in batch.column(at).to_pylist()]
                yield batch.filter(pa.array(keep, type=pa.bool_()))

        return run

    out = docs
    for index in window_indexes(docs, benchmark, window_words):
        out = out.mapInArrow(clean(index), docs.schema)
    return out


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its benchmark words and the items they come from."""
    found = find_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, hit: total + hit["length"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
