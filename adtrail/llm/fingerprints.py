"""Positional fingerprints of documents from closed syncmers, in Spark expressions only.

A text is cut into words at white space; where a script puts none, each letter
is a word, and longer runs are cut every 64 letters.  A k-mer is ``KMER_WORDS`` words in a row;
its inner substrings are the word pairs in it.  The k-mer is a closed syncmer,
and becomes an anchor, when the smallest hash among its pairs belongs to the
first or the last pair.  That depends on nothing outside the k-mer, so an edit
changes no anchor but those it touches.

A fingerprint keeps every anchor with the place of its first word, so a short
passage is found in texts of any length.  Two fingerprints are compared over all
their different anchors, but one they share counts only when another one has
moved by the same number of words; lone chance matches drop out.  Where a text
has at most ``FEW`` anchors, a lone one counts too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.texts import documents, text_or_empty

KMER_WORDS = 5
# Thai, Lao, Burmese, Khmer, kana and Han letters.
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,64}}"
FEW = 8
RANGES_PER_PARTITION = 4
LOWEST = -(2**63)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """All anchors of a text: array of (hash, place), by hash.  Under ``KMER_WORDS`` words: one anchor for the text."""
    last = KMER_WORDS - 2  # the last pair of a k-mer, counted from its first word

    def is_syncmer(pairs: Column, at: Column) -> Column:
        edge = F.least(pairs[at], pairs[at + last])
        return edge <= F.least(*[pairs[at + i] for i in range(1, last)])

    def chosen(words: Column, pairs: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - KMER_WORDS), lambda at: is_syncmer(pairs, at))
        hashed = F.transform(
            starts, lambda at: F.struct(F.xxhash64(*[words[at + i] for i in range(KMER_WORDS)]).alias("hash"), at.alias("place"))
        )
        return F.sort_array(hashed)

    def of_words(words: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda at: F.xxhash64(words[at], words[at + 1]))
        return let(pairs, lambda own: chosen(words, own))

    hashes = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))
    whole = F.array(F.struct(F.xxhash64(text).alias("hash"), F.lit(0).alias("place")))
    sketch = let(hashes, lambda words: F.when(F.size(words) >= KMER_WORDS, of_words(words)))
    return let(sketch, lambda own: F.when(F.size(own) > 0, own).otherwise(whole))


def as_text(sketch: Column) -> Column:
    """A fingerprint as a string: ``hash@place`` for each anchor."""
    return F.array_join(F.transform(sketch, lambda x: F.concat(F.lower(F.hex(x["hash"])), F.lit("@"), x["place"].cast("string"))), " ")


def likeness(one: Column, other: Column) -> Column:
    """0 to 1: the share of text two sketches have in common, 1 only for equal sketches of equal places."""

    def moved_alike(shifts: Column) -> Column:
        same = lambda x, i: (x == shifts[F.greatest(i - 1, F.lit(0))]) & (i > 0) | (x == shifts[F.least(i + 1, F.size(shifts) - 1)]) & (i < F.size(shifts) - 1)
        return F.size(F.filter(shifts, same))

    def firsts(sketch: Column) -> Column:
        return F.filter(sketch, lambda x, i: (i == 0) | (x["hash"] != sketch[F.greatest(i - 1, F.lit(0))]["hash"]))

    def shifts(both: Column) -> Column:
        """How far each shared anchor has moved: in order of hashes its two places are neighbours."""
        before = lambda i: both[F.greatest(i - 1, F.lit(0))]
        moved = F.transform(both, lambda x, i: F.when((i > 0) & (x["hash"] == before(i)["hash"]), x["place"] - before(i)["place"]))
        return F.sort_array(F.filter(moved, lambda shift: shift.isNotNull()))

    def compared(a: Column, b: Column) -> Column:
        sided = lambda sketch, side: F.transform(sketch, lambda x: F.struct(x["hash"], F.lit(side).alias("side"), x["place"]))
        few = F.least(F.size(a), F.size(b)) <= FEW

        def share(moved: Column) -> Column:
            return F.when(few, F.size(moved)).otherwise(moved_alike(moved)) / (F.size(a) + F.size(b) - F.size(moved))

        both = F.sort_array(F.concat(sided(a, 0), sided(b, 1)))
        return let(let(let(both, shifts), share), lambda part: 2 * part / (1 + part))

    some = F.arrays_overlap(one["hash"], other["hash"])
    likeness_ = let(firsts(one), lambda a: let(firsts(other), lambda b: compared(a, b)))
    return F.when(one == other, 1.0).when(some, likeness_).otherwise(0.0)


def _range_of(place: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie below ``place``, by halving."""
    steps = [1 << bit for bit in range(len(bounds).bit_length() - 1, -1, -1)]
    padded = F.lit(bounds + [2**63 - 1] * (2 * steps[0] - len(bounds)))
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(padded[at + step - 1] < place, at + step).otherwise(at)
    )


def with_next(rows: DataFrame, derived: dict[str, Column]) -> DataFrame:
    """Add the ``derived`` columns, and ``next``: text and derived columns of the following row.

    The order is by descending doc_id; after the last row comes the first.
    Rows are dealt into id ranges of equal size and ordered in each; the first
    row of every range is also sent to the range before it.
    """
    spark = rows.sparkSession
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce("doc_id", F.lit(LOWEST))
    cuts = rows.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], F.lit(100 * ranges))).first()[0]
    dealt = rows.withColumn("range", _range_of(place, sorted(set(cuts or [0]))))
    tops = {row["range"]: row["top"] for row in dealt.groupBy("range").agg(F.max(place).alias("top")).collect()}  # one per range
    order = sorted(tops, reverse=True)
    borders = [(own, tops[after]) for own, after in zip(order, order[1:] + order[:1])]
    wanted = spark.createDataFrame(borders, "to_range int, top bigint")
    key = F.xxhash64("text")
    copies = dealt.join(F.broadcast(wanted), place == F.col("top")).groupBy("to_range").agg(F.min_by(F.struct(*rows.columns), key).alias("row"))
    edge = copies.select("row.*", F.col("to_range").alias("range"), F.lit(True).alias("is_border"))
    following = F.lead(F.struct("text", *derived)).over(Window.partitionBy("range").orderBy("is_border", F.desc("doc_id"), key))
    # The rows move before the derived columns are added, which may be larger than the texts.
    both = dealt.withColumn("is_border", F.lit(False)).unionByName(edge).repartition("range").withColumns(derived)
    return both.withColumn("next", following).where(~F.col("is_border")).drop("range", "is_border")


def edited(text: Column, other: Column) -> Column:
    """``text`` with its second half replaced by as many first characters of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare it with that copy and with the next document."""
    return fingerprint_with_neighbours(documents(spark, tables_dir))


def fingerprint_with_neighbours(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next) for every row.

    A NULL text counts as empty and has one anchor.  Rows without an id come
    last in the order; repeated ids are ordered by their text.  A table of one
    row is its own neighbour.  Columns other than doc_id and text play no part.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    known = with_next(rows, {"sketch": anchors(F.col("text"))})
    changed = known.withColumn("edited", edited(F.col("text"), F.col("next.text")))
    compared = changed.withColumn("edited_sketch", anchors(F.col("edited")))
    return compared.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next.sketch")).alias("near_next"),
    )
