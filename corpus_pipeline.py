"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  All stages
but the last keep the columns of ``documents``; every stage works on what the
one before it kept.  Side tables (labels, benchmark items) come from
``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.llm import decontamination, packing, pii, simhash, toxicity
from adtrail.llm.texts import documents
from adtrail.session import written
from adtrail.sources.cards import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_first_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that repeat passages of benchmark items."""
    return decontamination.without_passages(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` follows the new text."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the token ids of all documents out in training windows."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again before the next stage."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
