"""Toxicity scores from gradient-boosted trees over dense text features.

The features are the density of abusive words, how often they stand near a
second-person pronoun, and the rates of capitals, exclamation and question
marks and disguised spellings.  Abusive words come from a short fixed list and
from stems (first letters of words) that labelled toxic documents use far more
often than others, so inflected words and other languages are covered.

Stems, trees and the isotonic calibration are learned from at most
``SAMPLE_ROWS`` labelled rows, picked by a hash of their id; all documents are
scored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.texts import documents, id_fold
from adtrail.session import ship_package, written
from adtrail.sources.cards import read_table

# Common insults in English, German, French and Spanish.
INSULTS = frozenset(
    "idiot idiots moron stupid dumb loser losers pathetic worthless disgusting trash scum clown fool jerk "
    "arschloch dummkopf vollidiot abschaum trottel connard crétin imbécile ordure salaud débile "
    "imbécil basura estúpido estúpida idiota escoria gilipollas".split()
)
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre usted tú ti vosotros".split())
SAMPLE_ROWS = 20_000
STEM_LENGTHS = (4, 5, 6)
MIN_TOXIC_DOCUMENTS = 5
MIN_LOG_ODDS = 2.5
NEAR_WORDS = 4
WORDS = re.compile(r"\w+")
DISGUISED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")
SCORE = "_toxicity"


def stems_of(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if len(word) >= n]


def text_features(text: str | None, stems: frozenset[str]) -> list[float]:
    """The dense features of one text; all but the length are 0 for an empty one."""
    text = text or ""
    words = WORDS.findall(text.lower())
    total, length = max(1, len(words)), max(1, len(text))
    distinct = set(words)
    listed = distinct & INSULTS
    learned = {w for w in distinct if w[:4] in stems or w[:5] in stems or w[:6] in stems} if stems else set()
    n_listed = n_learned = near = 0
    if listed or learned:
        spots = [i for i, w in enumerate(words) if w in listed or w in learned]
        n_listed = sum(words[i] in listed for i in spots)
        n_learned = sum(words[i] in learned for i in spots)
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in spots)
    raw = text.encode()
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [
        n_listed / total, math.log1p(n_listed), n_learned / total, math.log1p(n_learned), near / total,
        capitals / length, text.count("!") / length, text.count("?") / length,
        len(DISGUISED.findall(text)) / total, math.log1p(len(words)),
    ]


def features(text: Column, stems: frozenset[str]) -> Column:
    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((text_features(t.as_py(), stems) for t in texts), type=pa.list_(pa.float64()))

    return run(text)


@dataclass
class ToxicityModel:
    """Learned stems, trees and calibration; without both kinds of label, one ``constant`` score."""

    stems: frozenset[str]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a column ``_toxicity`` from 0 to 1, which replaces one of that name."""
        ship_package(docs.sparkSession)
        if self.trees is None:
            return docs.withColumn(SCORE, F.lit(self.constant))
        # The row travels as one struct, so its columns cannot clash with those of the model.
        inputs = docs.select(F.struct("*").alias("row"), array_to_vector(features(F.col("text"), self.stems)).alias("_features"))
        scored = self.calibration.transform(_raw_score(self.trees, inputs))
        kept = [F.col(f"row.`{c}`") for c in docs.columns if c != SCORE]
        return scored.select(*kept, F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0)).alias(SCORE))


def _raw_score(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("_margin", vector_to_array("_probability")[1])


def _learned_stems(sample: DataFrame) -> frozenset[str]:
    """Stems that toxic documents of the sample use far more often than its other documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                own = list({stem for word in set(WORDS.findall((text or "").lower())) for stem in stems_of(word)})
                yield pa.RecordBatch.from_arrays([pa.array(own, type=pa.string()), pa.array([toxic] * len(own), type=pa.int32())], names=["stem", "toxic"])

    totals = sample.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    odds = F.log((F.col("t") + 0.5) / (totals["toxic"] + 1)) - F.log((F.col("c") + 0.5) / (totals["clean"] + 1))
    counted = (
        sample.select("text", "toxic").mapInArrow(run, "stem string, toxic int")
        .groupBy("stem").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
        .where((F.col("t") >= MIN_TOXIC_DOCUMENTS) & (odds >= MIN_LOG_ODDS))
    )
    return frozenset(row["stem"] for row in counted.select("stem").collect())  # bounded by the size of the sample


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of the documents they name.

    Labels without an id or a value are left out; an id labelled more than once
    counts as toxic if any of its labels says so.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    picked = known.groupBy("label_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("label_id"), "label_id").limit(SAMPLE_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("label_id"))
    sample = written(texts.select("text", "toxic", F.xxhash64("label_id").alias("pick")), "toxicity-sample")
    classes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        return ToxicityModel(frozenset(), constant=float(max(classes, default=0)))
    # Stems are learned on one part, trees on another and the calibration on a third,
    # so each sees the step before it as unseen documents will.
    part = F.pmod("pick", F.lit(4))
    stems = _learned_stems(sample.where(part < 2))
    rows = written(sample.select(features(F.col("text"), stems).alias("values"), "toxic", part.alias("part")), "toxicity-features")
    rows = rows.select(array_to_vector("values").alias("_features"), F.col("toxic").cast("double").alias("toxic"), "part")
    grower = GBTClassifier(
        featuresCol="_features", labelCol="toxic", predictionCol="_class", maxIter=15, maxDepth=3, stepSize=0.3, seed=1
    ).setProbabilityCol("_probability").setRawPredictionCol("_raw")
    fitting = rows.where("part = 2")
    fitting = fitting if fitting.select("toxic").distinct().count() == 2 else rows
    trees = grower.fit(fitting)
    held = rows.where("part = 3")
    held = held if held.select("toxic").distinct().count() == 2 else rows
    # Most documents share a few scores; the fit pools equal scores anyway, so they are summed before it.
    pooled = _raw_score(trees, held).groupBy("_margin").agg(F.avg("toxic").alias("toxic"), F.count(F.lit(1)).cast("double").alias("rows"))
    calibrator = IsotonicRegression(featuresCol="_margin", labelCol="toxic", weightCol="rows", predictionCol="_calibrated")
    return ToxicityModel(stems, trees, calibrator.fit(pooled))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged and with all columns, whatever their names.

    A NULL text scores like an empty one, and repeated rows all go or all stay.
    Without labels of both kinds every row stays.
    """
    rows = docs.select("text", F.struct("*").alias("row"))
    return train(docs, labels).score(rows).where(F.col(SCORE) < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; labels of the held-out fifth are never read."""
    docs = documents(spark, tables_dir).select(F.col("doc_id").cast("bigint"), "text")
    held_out = id_fold(5) == 0
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = model.score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col(SCORE).alias("score"), (F.col(SCORE) >= 0.5).cast("int").alias("predicted")
    )
