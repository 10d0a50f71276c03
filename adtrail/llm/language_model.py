"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

Counting n-grams exactly for every worker would need a table as large as the
corpus.  The filter stores a count as its logarithm: an n-gram seen *c* times
is put in once for each level from 1 to 1 + log2(c).  A reader probes level
after level until one is missing, which gives the count to within a factor of
two.  A false hit can only raise a count, and each further level makes it
rarer.  The filter grows with the corpus, so every stored level has
``BITS_PER_ENTRY`` bits at any size.

The filter is built in segments, one task each, from counts that were summed
per task before the shuffle.  Up to ``BLOCK_BYTES`` it is sent to the workers
whole.  A larger one stays where it is: each distinct n-gram of a few texts
travels to the block of segments that holds it, and its level travels back, so
texts are read a fixed number of times at any size.  The ``HOT_NGRAMS`` most
frequent n-grams stay out of that exchange, as they would pile up in a few tasks.

A plain unigram score with exact counts is given beside the model's.  The
``COMMON_TOKENS`` most frequent tokens are sent to the workers; the rare rest
of each text is joined with the count table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.texts import ascii_words, documents, id_fold, slices
from adtrail.session import ship_package, written

END = b"\n"  # no word can be white space
COMMON_TOKENS = 400_000
COUNTER_ENTRIES = 400_000
PENDING_KEYS = 4_000_000
BITS_PER_ENTRY = 12
LEVEL_BITS = 4
BLOCK_BYTES = 2**27
HOT_NGRAMS = 1_000_000
CHUNK_BITS = 8  # texts whose levels are exchanged together: 2^8
SEGMENT_TOKENS = 2**21
BIGRAM_WEIGHT = 0.2
START_KEY = np.uint64(0x243F6A8885A308D3)
MIX = np.uint64(0x9E3779B97F4A7C15)


def token_keys(text: str | None) -> np.ndarray:
    """64-bit keys of a text's tokens, the end included, after a start key."""
    tokens = ascii_words(text)
    tokens.append(END)
    return np.fromiter((START_KEY, *map(xxhash.xxh64_intdigest, tokens)), dtype=np.uint64, count=len(tokens) + 1)


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Spread 64-bit keys anew for each salt."""
    keys = (keys ^ np.uint64(salt * 0x632BE59BD9B4E019 % 2**64)) * MIX
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


def marked_bits(keys: np.ndarray, level: int, words: np.ndarray | np.uint64) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each key the 64-bit word, out of ``words``, that holds a level's bits, and their places in it.

    All bits of one level share a word, so a probe reads memory once.  ``words`` stays below 2^32.
    """
    spread = mixed(keys, level)
    word = (spread >> np.uint64(32)) * words >> np.uint64(32)
    return word.view(np.int64), [spread >> np.uint64(6 * i) & np.uint64(63) for i in range(LEVEL_BITS)]


def bigram_keys(keys: np.ndarray) -> np.ndarray:
    return mixed(keys[:-1], 101) + keys[1:]


class CountFilter:
    """``count`` consecutive segments, from number ``start`` on, of the filter over ``tokens`` tokens.

    ``parts`` holds the stored bits by segment; a segment without any is empty.
    """

    def __init__(self, parts: dict[int, bytes], tokens: int, start: int, count: int):
        self.segments, self.start = segment_count(tokens), start
        self.last_level = tokens.bit_length()  # no n-gram is seen more often than there are tokens
        sizes = np.array([len(parts.get(start + i, b"")) // 8 for i in range(count)], dtype=np.int64)
        self.size, self.first = sizes.astype(np.uint64), np.cumsum(sizes) - sizes
        self.words = np.frombuffer(b"".join(parts[segment] for segment in sorted(parts)), dtype="<u8")

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The highest level stored for each key without a gap below it; 0: unseen."""
        found = np.zeros(len(keys), dtype=np.int64)
        segment = segment_of(keys, self.segments) - self.start
        place = np.flatnonzero(self.size[segment])
        keys, size, first = keys[place], self.size[segment[place]], self.first[segment[place]]
        for level in range(1, self.last_level + 1):
            word, bits = marked_bits(keys, level, size)
            stored = self.words[first + word]
            hit = np.flatnonzero(reduce(np.bitwise_and, [stored >> bit for bit in bits]) & np.uint64(1))
            if not len(hit):
                break
            keys, size, first, place = keys[hit], size[hit], first[hit], place[hit]
            found[place] = level
        return found


class KnownLevels:
    """Levels that were read from the filter before; 0 for any other key."""

    def __init__(self, keys: np.ndarray, found: np.ndarray):
        order = np.argsort(keys)
        # The last entry stands for keys above all others.
        self.keys, self.found = np.append(keys[order], np.uint64(0)), np.append(found[order], 0).astype(np.int64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[place] == keys, self.found[place], 0)


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    return (mixed(keys, 0) % np.uint64(segments)).astype(np.int64)


def _segment_bits(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """One segment that holds every key at all levels up to that of its count."""
    levels = 1 + np.floor(np.log2(counts)).astype(np.int64)
    words = max(1, math.ceil(int(levels.sum()) * BITS_PER_ENTRY / 64))
    marked = np.zeros(64 * words, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        word, bits = marked_bits(keys[levels >= level], level, np.uint64(words))
        for bit in bits:
            marked[64 * word + bit.view(np.int64)] = True
    return np.packbits(marked, bitorder="little").tobytes()


def token_counts(texts: DataFrame) -> DataFrame:
    """(token, n) over all rows of ``texts``: its words and one end for each text."""

    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), type=pa.binary()), pa.array(list(counts.values()), type=pa.int64())], names=["token", "n"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                counts.update(ascii_words(text))
            counts[END] += batch.num_rows
            if len(counts) > COUNTER_ENTRIES:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    return texts.select("text").mapInArrow(run, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n")).where("n > 0")


def segment_count(tokens: int) -> int:
    return 1 << max(4, math.ceil(math.log2(max(1, tokens / SEGMENT_TOKENS))))


def filter_segments(texts: DataFrame, tokens: int) -> DataFrame:
    """The filter of all token and token-pair counts in ``texts``, which hold ``tokens`` tokens, by segment.

    ``hot`` and ``hot_levels`` list the n-grams of each segment that belong to the most frequent ones.
    """
    segments = segment_count(tokens)
    hot_count = max(1, math.ceil(2 * tokens / HOT_NGRAMS))  # at most HOT_NGRAMS n-grams can reach it

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []
        held = 0

        def rows() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(pending), return_counts=True)
            own = segment_of(keys, segments)
            order = np.argsort(own, kind="stable")
            cuts = np.searchsorted(own[order], np.arange(segments + 1))
            parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(range(segments), type=pa.int32()),
                    pa.array([keys[part].tobytes() for part in parts], type=pa.binary()),
                    pa.array([counts[part].astype(np.uint32).tobytes() for part in parts], type=pa.binary()),
                ],
                names=["segment", "keys", "counts"],
            )

        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                keys = token_keys(text)
                pending += [keys[1:], bigram_keys(keys)]
                held += 2 * len(keys)
            if held > PENDING_KEYS:
                yield rows()
                pending, held = [], 0
        if pending:
            yield rows()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: int | None = None
        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
            sums = np.bincount(place, weights=np.concatenate(counts), minlength=len(distinct))
            bits = _segment_bits(distinct, sums)
            hot = distinct[sums >= hot_count]
            levels = CountFilter({own: bits}, tokens, own, 1).levels(hot).astype(np.uint8)
            return pa.RecordBatch.from_arrays(
                [pa.array([own], type=pa.int32()), *(pa.array([part], type=pa.binary()) for part in (bits, hot.tobytes(), levels.tobytes()))],
                names=["segment", "bits", "hot", "hot_levels"],
            )

        for batch in slices(batches, 16):
            for segment, some_keys, some_counts in zip(*(column.to_pylist() for column in batch.columns)):
                if segment != own and own is not None:
                    yield row()
                    keys, counts = [], []
                own = segment
                keys.append(np.frombuffer(some_keys, dtype=np.uint64))
                counts.append(np.frombuffer(some_counts, dtype=np.uint32))
        if own is not None:
            yield row()

    counted = texts.select("text").mapInArrow(count, "segment int, keys binary, counts binary")
    together = counted.repartition(segments, "segment").sortWithinPartitions("segment")
    return written(together.mapInArrow(build, "segment int, bits binary, hot binary, hot_levels binary"), "count-filter")


def whole_filter(stored: DataFrame, tokens: int) -> CountFilter:
    """The filter in one piece; for filters of a checked size."""
    parts = {row["segment"]: bytes(row["bits"]) for row in stored.select("segment", "bits").toLocalIterator()}
    return CountFilter(parts, tokens, 0, segment_count(tokens))


def text_levels(filter_: CountFilter | KnownLevels, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Levels of all token keys of some texts, laid end to end, and of all their pairs."""
    # Words repeat, so each distinct one is looked up once.
    distinct_keys, place = np.unique(np.concatenate(keys), return_inverse=True)
    return filter_.levels(distinct_keys)[place], filter_.levels(np.concatenate([bigram_keys(own) for own in keys]))


def model_score(levels: np.ndarray, pair_level: np.ndarray, lengths: np.ndarray, tokens: int, distinct: int) -> list[float]:
    """log10 probability of texts of these lengths, given their levels: bigrams mixed with smoothed unigrams."""
    ends = np.cumsum(lengths + 1)
    word_level, before_level = np.delete(levels, ends - lengths - 1), np.delete(levels, ends - 1)
    seen = before_level > 0
    # A level stands for counts from 2^(level-1) up to twice that; pairs take the lower end and
    # their first word the upper, so the pairs' shares never sum to more than 1.
    count = lambda level: np.where(level > 0, 2.0 ** (level - 1), 0.0)
    unigram = (count(word_level) + 0.5) / (tokens + 0.5 * (distinct + 1))
    bigram = count(pair_level) / np.maximum(1.0, 2.0 * count(before_level) - 1)
    probability = np.where(seen, (1 - BIGRAM_WEIGHT) * unigram + BIGRAM_WEIGHT * bigram, unigram)
    starts = np.cumsum(lengths) - lengths
    return np.add.reduceat(np.log10(np.minimum(probability, 1.0)), starts).tolist()


def _scores_by_exchange(texts: DataFrame, stored: DataFrame, largest: int, tokens: int, distinct: int) -> DataFrame:
    """(row, score) for stored ``texts`` with row numbers, by a filter that is never in one place.

    ``largest`` is the size of its largest segment in bytes.
    """
    segments, per_block = segment_count(tokens), max(1, BLOCK_BYTES // largest)
    hot = stored.select("hot", "hot_levels").toLocalIterator()
    hot_keys, hot_levels = (b"".join(parts) for parts in zip(*((bytes(row["hot"]), bytes(row["hot_levels"])) for row in hot)))
    shared = texts.sparkSession.sparkContext.broadcast(
        KnownLevels(np.frombuffer(hot_keys, dtype=np.uint64), np.frombuffer(hot_levels, dtype=np.uint8))
    )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chunks, own = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for chunk in np.unique(chunks):
                keys = [token_keys(own[i]) for i in np.flatnonzero(chunks == chunk)]
                wanted = np.unique(np.concatenate(keys + [bigram_keys(some) for some in keys]))
                wanted = wanted[shared.value.levels(wanted) == 0]
                block = segment_of(wanted, segments) // per_block
                order = np.argsort(block, kind="stable")
                blocks, starts = np.unique(block[order], return_index=True)
                parts = np.split(wanted[order], starts[1:]) if len(blocks) else []
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(blocks, type=pa.int32()), pa.array([chunk] * len(blocks), type=pa.int64()),
                        pa.nulls(len(blocks), pa.int32()), pa.array([part.tobytes() for part in parts], type=pa.binary()),
                    ],
                    names=["block", "chunk", "segment", "data"],
                )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts, filter_ = None, {}, None
        for batch in slices(batches):
            chunks, asked, levels = [], [], []
            for block, chunk, segment, data in zip(*(column.to_pylist() for column in batch.columns)):
                if block != own:
                    own, parts, filter_ = block, {}, None
                if chunk is None:  # the block's segments come before the questions to it
                    parts[segment] = data
                    continue
                if filter_ is None:
                    filter_, parts = CountFilter(parts, tokens, block * per_block, per_block), {}
                chunks.append(chunk)
                asked.append(data)
                levels.append(filter_.levels(np.frombuffer(data, dtype=np.uint64)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunks, type=pa.int64()), pa.array(asked, type=pa.binary()), pa.array(levels, type=pa.binary())],
                names=["chunk", "keys", "levels"],
            )

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        keys, found = (b"".join(answers.column(name).to_pylist()) for name in ("keys", "levels"))
        asked = KnownLevels(np.frombuffer(keys, dtype=np.uint64), np.frombuffer(found, dtype=np.uint8))
        token_lists = [token_keys(text) for text in own.column("text").to_pylist()]
        levels = [np.maximum(*both) for both in zip(text_levels(asked, token_lists), text_levels(shared.value, token_lists))]
        scores = model_score(*levels, np.array([len(some) - 1 for some in token_lists]), tokens, distinct)
        return pa.table({"row": own.column("row"), "score": pa.array(scores, type=pa.float64())})

    chunked = texts.select(F.shiftright("row", CHUNK_BITS).alias("chunk"), "text", "row")
    questions = chunked.select("chunk", "text").mapInArrow(ask, "block int, chunk bigint, segment int, data binary")
    held = stored.select(
        F.floor(F.col("segment") / per_block).cast("int").alias("block"), F.lit(None).cast("bigint").alias("chunk"),
        "segment", F.col("bits").alias("data"),
    )
    # One task for each block; a fixed number, as each holds its block in memory.
    together = held.unionByName(questions).repartition(math.ceil(segments / per_block), "block").sortWithinPartitions("block", "chunk")
    answers = written(together.mapInArrow(answer, "chunk bigint, keys binary, levels binary"), "levels")
    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, "row bigint, score double")


def _common(counts: DataFrame) -> tuple[dict[bytes, int], int]:
    """The most frequent tokens, at most ``COMMON_TOKENS``, and the lowest count among them."""
    left, lowest = COMMON_TOKENS, 2**62
    sizes = counts.groupBy("n").count()  # one row for each different count: few, as counts sum to the corpus size
    for row in sizes.orderBy(F.desc("n")).toLocalIterator():
        left -= row["count"]
        if left < 0:
            break
        lowest = row["n"]
    return {bytes(row["token"]): row["n"] for row in counts.where(F.col("n") >= lowest).toLocalIterator()}, lowest


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Counts come from the texts of ``training``.  A NULL or blank text is one
    end token; repeated rows are scored each on their own; with an empty
    training table every token is unknown.  Columns other than doc_id and text
    play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = written(token_counts(training), "token-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    tokens, distinct = totals["tokens"], totals["distinct"]
    common, lowest = _common(counts)
    stored = filter_segments(training, tokens)
    size = stored.agg(F.sum(F.octet_length("bits")).alias("all"), F.max(F.octet_length("bits")).alias("largest")).first()
    whole = (size["all"] or 0) <= BLOCK_BYTES
    shared = spark.sparkContext.broadcast((common, whole_filter(stored, tokens) if whole else None))
    spread = tokens + 0.5 * (distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, filter_ = shared.value
        share = {}
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            n_tokens, n_known, base, rare = [], [], [], []
            for text in texts:
                own = ascii_words(text)
                own.append(END)
                found = [n for n in map(known.get, own) if n]
                for n in set(found).difference(share):
                    share[n] = math.log10((n + 0.5) / spread)
                n_tokens.append(len(own))
                n_known.append(len(found))
                base.append(math.fsum(map(share.__getitem__, found)))
                rare.append([token for token in own if token not in known] if len(found) < len(own) else [])
            scores = [None] * len(texts)
            if filter_:
                levels = text_levels(filter_, [token_keys(text) for text in texts])
                scores = model_score(*levels, np.array(n_tokens), tokens, distinct)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(2), pa.array(n_tokens, type=pa.int64()), pa.array(n_known, type=pa.int64()),
                    pa.array(base, type=pa.float64()), pa.array(scores, type=pa.float64()), pa.array(rare, type=pa.list_(pa.binary())),
                ],
                names=["doc_id", "row", "n_tokens", "common", "common_score", "score", "rare"],
            )

    schema = "doc_id bigint, row bigint, n_tokens bigint, common bigint, common_score double, score double, rare array<binary>"
    numbered = docs.select(F.col("doc_id").cast("bigint"), "text", F.monotonically_increasing_id().alias("row"))
    # Stored once, so that the row numbers stay the same for all uses below.
    texts = numbered if whole else written(numbered, "numbered-texts")
    rows = written(texts.mapInArrow(run, schema), "scored")
    if not whole:
        rows = rows.drop("score").join(_scores_by_exchange(texts, stored, size["largest"], tokens, distinct), "row")
    rare = rows.select("row", F.explode("rare").alias("token")).join(counts.where(F.col("n") < lowest), "token", "left")
    rest = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(spread))).alias("rare_score"),
    )
    return rows.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with counts of four fifths of them."""
    docs = documents(spark, tables_dir)
    held_out = id_fold(5) == 1
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
