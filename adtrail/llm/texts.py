"""Shared pieces of the text operators: table access, Arrow slicing and words."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.sources.cards import read_table

SLICE_ROWS = 256


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so few texts exist as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def id_fold(folds: int, column: str = "doc_id") -> Column:
    """A stable fold of a row: crc32 of its id as text, modulo ``folds`` (NULL id: fold 0)."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds, F.lit(0))


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased, as UTF-8."""
    return (text or "").encode().lower().split()
