"""Compare the word use of sources, language by language, in exact arithmetic.

Each language keeps the terms that stand in enough of its documents.  A term's
share in a source is smoothed and scaled to an integer, and two sources differ
by the sum of (p - q)**2 // (p + q) over all kept terms.

Most terms are rare, so few distinct counts stand behind a large vocabulary.
The vocabulary is sorted by its counts, which puts equal ones side by side, and
every source becomes a column of runs.  Two columns are compared run by run:
between two neighbouring run boundaries of either column both counts are
constant, so one value times the length of the stretch stands for all its terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.texts import documents, slices
from adtrail.session import ship_package, written

MIN_DOCUMENTS = 10
TOP_TERMS = 10
ONE = 1_000_000_000
HELD_TERMS = 500_000
HELD_COUNTS = 4_000_000

# Letters A-Z become a-z; other ASCII characters but a-z separate terms.
LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or 97 <= i <= 122 else 32 for i in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters of a UTF-8 text, A-Z lower-cased."""
    return text.translate(LETTERS).split()


def named(docs: DataFrame) -> DataFrame:
    """(lang, source, text) with NULLs as empty strings."""
    return docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): partial counts, summed within each task as far as memory allows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in counts.items():
                columns = [pa.array([name] * len(n), pa.string()) for name in (lang, source)] + [pa.array(list(n), pa.binary()).cast(pa.string())]
                columns += [pa.array(list(n.values()), pa.int64()), pa.array([docs[term] for term in n], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
            counts.clear()

        for batch in slices(batches):
            lang, source, text = batch.columns
            for key in zip(lang.to_pylist(), source.to_pylist(), text.cast(pa.binary()).to_pylist()):
                terms = terms_of(key[2])
                counts[key[:2]][0].update(terms)
                counts[key[:2]][1].update(set(terms))
            if sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
                yield from flush()
        yield from flush()

    ship_package(docs.sparkSession)
    return named(docs).mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def vocabulary(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term, n, counts) of the kept terms; ``counts`` lists (source, n) by source, one entry for each at most."""
    parts = term_counts(docs).repartition("lang", "term")  # serves both groupings
    by_source = parts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
        .where(F.col("docs") >= min_documents)
        .drop("docs")
    )


def share(n: str, total: str) -> Column:
    """The smoothed share of a count, scaled to an integer; ``total`` is the sum of all counts plus two for each term."""
    return F.expr(f"1 + ((cast({n} as decimal(20, 0)) + 2) * {ONE}) div {total}")


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """:func:`share` of many counts."""
    exact = counts.astype(object) if counts.size and counts.max() > 2**33 else counts
    return (1 + (exact + 2) * ONE // total).astype(np.int64)


def run_starts(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values begin."""
    return np.append(0, np.flatnonzero(column[1:] != column[:-1]) + 1)


def compare_columns(counts: np.ndarray, repeats: np.ndarray, totals: list[int]) -> np.ndarray:
    """The difference of every two columns of ``counts``; row i stands for ``repeats[i]`` terms."""
    runs = [run_starts(column) for column in counts.T]
    p = [shares(column[start], total) for column, start, total in zip(counts.T, runs, totals)]
    before = np.append(0, np.cumsum(repeats))
    out = np.zeros((len(runs), len(runs)), dtype=np.int64)
    for a, b in combinations(range(len(runs)), 2):
        start = np.union1d(runs[a], runs[b])
        length = np.diff(before[np.append(start, len(counts))])
        own, other = (p[i][np.searchsorted(runs[i], start, "right") - 1] for i in (a, b))
        out[a, b] = out[b, a] = ((own - other) ** 2 // (own + other) * length).sum()
    return out


def source_differences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language that keeps any terms."""
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.collect():  # one row for each source; the result has a row for every two
        totals[row["lang"]][row["source"]] = row["total"]
    places = {lang: {source: i for i, source in enumerate(own)} for lang, own in totals.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            bounds = np.append(run_starts(langs), len(langs)) if len(langs) else [0]
            for first, end in zip(bounds[:-1], bounds[1:]):
                place = places[langs[first]]
                rows = max(1, HELD_COUNTS // len(place))
                for start in range(first, end, rows):
                    part = batch.slice(start, min(rows, end - start))
                    entries = part.column(1)
                    counts = np.zeros((len(part), len(place)), dtype=np.int64)
                    flat = entries.flatten()
                    row = np.repeat(np.arange(len(part)), entries.value_lengths().to_numpy())
                    counts[row, [place[s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
                    found = compare_columns(counts, part.column(2).to_numpy(), list(totals[langs[first]].values()))
                    sums[langs[first]] = sums.get(langs[first], 0) + found
        for lang, values in sums.items():
            for source, i in places[lang].items():
                items = list(places[lang])
                columns = [[lang] * len(items), [source] * len(items), items, values[i].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "source", "item", "value"])

    # Terms with the same counts in every source form one row; sorting puts equal counts side by side.
    equal = kept.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("repeats"))
    ordered = equal.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    parts = ordered.mapInArrow(run, "lang string, source string, item string, value bigint")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by how much their word
    use differs, part ``term`` the ``top_terms`` terms that the source uses more
    than the language as a whole.  NULL text, lang and source count as empty
    strings; a source without terms, or a language that keeps none, still has
    its pairs.  Repeated rows count each on their own, other columns play no
    part, and an empty table gives no rows.
    """
    kept = written(vocabulary(docs, min_documents), "vocabulary")
    per_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_n"), (2 * F.count(F.lit(1))).alias("spread"))
    entries = kept.select("lang", "term", F.col("n").alias("lang_n"), F.explode("counts").alias("own")).select("lang", "term", "lang_n", "own.*")
    per_source = entries.groupBy("lang", "source").agg(F.sum("n").alias("own_n"))
    groups = written(
        named(docs).select("lang", "source").distinct().join(per_lang, "lang", "left").join(per_source, ["lang", "source"], "left").select(
            "lang", "source", (F.coalesce("own_n", F.lit(0)) + F.col("spread")).alias("total"), (F.col("lang_n") + F.col("spread")).alias("lang_total")
        ),
        "sources",
    )
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item")
    found = source_differences(kept, groups.where("total is not null"))
    pairs = pairs.join(found, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    terms = (
        entries.join(groups, ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
        .where("p > q")
        .withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
        .drop("p", "q")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words."""
    return compare_sources(documents(spark, tables_dir))
