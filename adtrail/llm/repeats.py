"""Remove passages that stand in several documents, all but their first occurrence.

A passage is a *window* of 13 consecutive words.  To find the documents that
share one, without comparing all windows, every window is filed under its
*anchor*: of the six-word phrases in it, the one with the smallest hash.  Equal
windows have equal anchors, and neighbouring windows mostly share theirs.

1. Equal texts are reduced to one.  Anchors that stand in more than one text
   are kept, with the stretch of words around each occurrence.
2. The windows of these stretches are counted.  Those found in more than one
   document are recurring passages; the smallest document id that has one is its
   first occurrence.
3. Passages are dealt into shards by anchor.  Each shard compiles the anchor
   phrases of its passages into an Aho-Corasick automaton and streams all
   stretches with these anchors through it.  Every hit is checked for the
   passages around the phrase and marks them, except in their first document.
4. Marked words are taken out of the texts.

Two windows are the same when their anchor phrases and a 64-bit hash of all
their words agree.  An anchor found in very many texts is split over several
shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.texts import documents, slices
from adtrail.session import ship_package, written

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
SHARD_PASSAGES = 50_000
PART_TEXTS = 20_000
HASH_SEED = 42  # the one of Spark's xxhash64
BLOCK_BYTES = 2**20
BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
KEY = ["text_hash", "text_crc32"]
STRETCHES = "doc_id bigint, text_hash bigint, text_crc32 bigint, parts bigint, first int, at int, phrase string, words string"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... modulo 2**64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word between ASCII white space; long texts are hashed in blocks that end between words."""
    out, start = [], 0
    while start < len(text):
        end = start + BLOCK_BYTES
        while end < len(text) and not SPACES[text[end]]:
            end += 1
        data = np.frombuffer(text, dtype=np.uint8, count=min(end, len(text)) - start, offset=start)
        size = 1 << len(data).bit_length()
        outside = np.concatenate([[True], SPACES[data], [True]])
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(BASE, size)[: len(data)]))
        first, last = edges[::2], edges[1::2]
        out.append(mixed((sums[last] - sums[first]) * powers(pow(BASE, -1, 2**64), size)[first]))
        start = end
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def anchors_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, last, at): the windows from ``first`` to ``last`` have the phrase at word ``at`` as their anchor."""
    words = word_hashes(text)
    count = len(words) - WINDOW_WORDS + 1
    if count <= 0:
        return (np.zeros(0, dtype=np.int64),) * 4
    phrases = np.zeros(len(words) - ANCHOR_WORDS + 1, dtype=np.uint64)
    for i in range(ANCHOR_WORDS):
        phrases = phrases * np.uint64(BASE) + words[i : i + len(phrases)]
    phrases = mixed(phrases)
    # The upper half orders phrases, the lower half is their place: the smallest is the leftmost of equals.
    smallest = (phrases & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(phrases), dtype=np.uint64)
    seen, wanted = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while seen < wanted:
        step = min(seen, wanted - seen)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        seen += step
    at = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.append(0, np.flatnonzero(at[1:] != at[:-1]) + 1)
    return phrases[at[first]].view(np.int64), first, np.append(first[1:], count) - 1, at[first]


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, and two hashes that stand for the text); NULL counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64(text).alias(KEY[0]), F.crc32(text).alias(KEY[1]))


def distinct_texts(rows: DataFrame) -> DataFrame:
    """(hashes, doc_id, anchor, first, last, at) for each distinct text, with the smallest id that has it."""
    kinds = {"anchor": pa.int64(), "first": pa.int32(), "last": pa.int32(), "at": pa.int32()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [anchors_of(text) for text in batch.column(3).cast(pa.binary()).to_pylist()]
            ends = pa.array(np.cumsum([0] + [len(own[0]) for own in found]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts)).cast(kind)) for parts, kind in zip(zip(*found), kinds.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], names=["doc_id", *KEY, *kinds])

    schema = "doc_id bigint, text_hash bigint, text_crc32 bigint, anchor array<bigint>, first array<int>, last array<int>, at array<int>"
    found = rows.where("doc_id is not null").select("doc_id", *KEY, "text").mapInArrow(run, schema)
    return found.groupBy(*KEY).agg(F.min("doc_id").alias("doc_id"), *[F.any_value(name).alias(name) for name in kinds])


def shared_stretches(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The words around every anchor that stands in more than one text."""
    anchors = texts.select("doc_id", *KEY, F.inline(F.arrays_zip("anchor", "first", "last", "at")))
    shared = written(
        anchors.groupBy("anchor")
        .agg(F.min("text_hash").alias("least"), F.max("text_hash").alias("most"), F.count(F.lit(1)).alias("n"))
        .where("least < most")
        .select("anchor", F.ceil(F.col("n") / PART_TEXTS).alias("parts")),
        "shared-anchors",
    )
    found = anchors.join(shared, "anchor").groupBy("doc_id", *KEY)
    own = written(found.agg(F.collect_list(F.struct("parts", "first", "last", "at")).alias("anchors")), "texts-with-shared-anchors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for doc_id, text_hash, crc, text, anchors in zip(*[c.to_pylist() for c in batch.columns[:3]], batch.column(3).cast(pa.binary()).to_pylist(), batch.column(4).to_pylist()):
                words = text.split()
                for a in anchors:
                    phrase = b" ".join(words[a["at"] : a["at"] + ANCHOR_WORDS])
                    stretch = b" ".join(words[a["first"] : a["last"] + WINDOW_WORDS])
                    out.append((doc_id, text_hash, crc, a["parts"], a["first"], a["at"] - a["first"], phrase, stretch))
            kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary()] * 2
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]
            columns[6:] = [column.cast(pa.string()) for column in columns[6:]]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in STRETCHES.split(", ")])

    return rows.join(own, ["doc_id", *KEY]).select("doc_id", *KEY, "text", "anchors").mapInArrow(run, STRETCHES)


def recurring_passages(stretches: DataFrame) -> DataFrame:
    """(phrase, parts, offset, window, first_doc) of the windows found in more than one document.

    ``window`` is a hash of the words, ``offset`` the place of the anchor phrase in them.
    """
    words = F.split("words", " ")
    window = lambda i: F.struct((F.col("at") - i).alias("offset"), F.xxhash64(F.array_join(F.slice(words, i + 1, WINDOW_WORDS), " ")).alias("window"))
    windows = stretches.select("doc_id", "phrase", "parts", F.inline(F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window)))
    found = windows.groupBy("phrase", "parts", "offset", "window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return found.where("first_doc < last_doc").drop("last_doc")


class Shard:
    """Passages of one shard and the automaton of their anchor phrases."""

    def __init__(self) -> None:
        self.passages: dict[str, dict[tuple[int, int], int]] = defaultdict(dict)
        self.automaton = None

    def add(self, phrase: str, offset: int, window: int, first_doc: int) -> None:
        self.passages[phrase][offset, window % 2**64] = first_doc

    def compile(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase, own in self.passages.items():
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, sorted({offset for offset, _ in own}), own))
        if self.passages:
            self.automaton.make_automaton()

    def repeated(self, text: str, doc_id: int) -> list[int]:
        """Where windows of ``text`` start that an earlier document has too."""
        if self.automaton is None:
            self.compile()
        if not self.passages:
            return []
        words, found = text.split(" "), set()
        for end, (length, offsets, own) in self.automaton.iter(f" {text} "):
            at = text.count(" ", 0, end - length)
            for offset in offsets:
                if 0 <= at - offset <= len(words) - WINDOW_WORDS:
                    window = " ".join(words[at - offset : at - offset + WINDOW_WORDS])
                    if own.get((offset, xxhash.xxh64_intdigest(window, HASH_SEED)), doc_id) < doc_id:
                        found.add(at - offset)
        return sorted(found)


def repeated_windows(stretches: DataFrame, passages: DataFrame) -> DataFrame:
    """(hashes, starts): where recurring windows start in each text that is not their first."""
    shards = 1 + passages.count() // SHARD_PASSAGES
    shard = F.pmod(F.xxhash64("phrase", "part"), F.lit(shards)).alias("shard")
    none = lambda kind: F.lit(None).cast(kind)
    known = passages.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    known = known.select(shard, F.lit(0).alias("kind"), F.col("first_doc").alias("doc_id"), F.col("window").alias("hash"), none("bigint").alias("crc32"), F.col("offset").alias("at"), F.col("phrase").alias("words"))
    searched = stretches.withColumn("part", F.pmod("text_hash", "parts"))
    searched = searched.select(shard, F.lit(1).alias("kind"), "doc_id", F.col(KEY[0]).alias("hash"), F.col(KEY[1]).alias("crc32"), F.col("first").alias("at"), "words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, own = None, Shard()
        for batch in batches:
            out = []
            for shard, kind, doc_id, hash_, crc, at, words in zip(*[c.to_pylist() for c in batch.columns]):
                if shard != number:
                    number, own = shard, Shard()
                if kind == 0:
                    own.add(words, at, hash_, doc_id)
                elif starts := own.repeated(words, doc_id):
                    out.append((hash_, crc, [at + start for start in starts]))
            columns = list(zip(*out)) or [[], [], []]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=[*KEY, "starts"])

    dealt = known.unionByName(searched).repartition("shard").sortWithinPartitions("shard", "kind")
    return dealt.mapInArrow(run, "text_hash bigint, text_crc32 bigint, starts array<int>")


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs``; ``text`` is what is left, with single spaces.

    A word goes when it lies in a window that a document with a smaller id has
    too, whatever else was removed from either.  A NULL text has no words, and
    texts of fewer than 13 words stay whole.  Rows with the same id are never
    earlier than one another, a row without an id neither loses words nor
    counts as an occurrence, and other columns play no part.
    """
    ship_package(docs.sparkSession)
    rows = keyed(docs)
    texts = written(distinct_texts(rows), "distinct-texts")
    stretches = written(shared_stretches(rows, texts), "shared-stretches")
    passages = written(recurring_passages(stretches), "recurring-passages")
    found = written(repeated_windows(stretches, passages), "repeated-windows")
    per_text = found.groupBy(*KEY).agg(F.flatten(F.collect_list("starts")).alias("starts"))
    firsts = texts.select(*KEY, F.col("doc_id").alias("first_doc")).join(per_text, KEY, "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for doc_id, text, first_doc, starts in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                words = kept = text.split()
                if doc_id is not None and len(words) >= WINDOW_WORDS:
                    if first_doc < doc_id:
                        kept = []
                    elif starts:
                        kept, end = [], 0
                        for start in sorted(starts):
                            kept += words[end:start]
                            end = max(end, start + WINDOW_WORDS)
                        kept += words[end:]
                out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept)))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([*columns[:3], columns[3].cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    marked = rows.join(firsts, KEY, "left").select("doc_id", "text", "first_doc", "starts")
    return marked.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what is left."""
    left = without_repeats(documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
