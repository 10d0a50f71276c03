"""File dispositions: decide each landed file's fate after a run.

A file whose cards are all valid is archived; any rejected card sends the
whole file to bad data.  Decisions are kept as an append-only table, and a
later run skips files already decided (left anti join on the path).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions import quality

ARCHIVE = "archive"
BAD_DATA = "bad_data"


def file_dispositions(tokenized: DataFrame, file_column: str = "input_file_name") -> DataFrame:
    """One row per file: action, target path, rows and rejected rows.

    A partial (map-side) aggregate per file precedes the shuffle, so a file
    read many times costs one shuffled row per task.
    """
    per_file = (
        tokenized.select(F.col(file_column).alias("file_path"), quality.is_valid().alias("ok"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("ok")).alias("rejected"))
    )
    return decide(per_file)


def decide(per_file: DataFrame) -> DataFrame:
    """Turn (file_path, rows, rejected) into an action and a target path."""
    action = F.when(F.col("rejected") == 0, F.lit(ARCHIVE)).otherwise(F.lit(BAD_DATA))
    target = F.when(
        F.col("rejected") == 0,
        F.replace("file_path", F.lit("scrapped_data/"), F.lit("archived_data/")),
    ).otherwise(F.replace("file_path", F.lit("scrapped_data/"), F.lit("bad_data/")))
    return per_file.select(
        "file_path", action.alias("action"), target.alias("target"), "rows", "rejected"
    )


def landing_month(file_column: str) -> Column:
    """The month of a file's landing folder (``.../2023-05-01-08-00-00/...``), or ``other``."""
    month = F.regexp_extract(F.col(file_column), r"/(\d{4}-\d{2})-\d{2}-\d{2}-\d{2}-\d{2}/", 1)
    return F.when(month != "", F.concat(F.lit("m"), month)).otherwise("other")


def skip_decided(cards: DataFrame, decided: DataFrame | None, file_column: str = "file_path") -> DataFrame:
    """Drop cards whose file already has a recorded decision.

    Decisions stored by landing month are read only for the months that
    ``cards`` come from.
    """
    if decided is None:
        return cards
    if "landed" in decided.columns:
        months = [row[0] for row in cards.select(landing_month(file_column)).distinct().collect()]
        decided = decided.where(F.col("landed").isin(months))
    done = decided.select(F.col("file_path").alias(file_column)).distinct()
    return cards.join(done, on=file_column, how="left_anti")
