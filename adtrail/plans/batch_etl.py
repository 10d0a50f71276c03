"""The batch card job: landed cards in, raw + main + four side tables out.

Steps:

1. read landed cards with the fixed schema, skipping files already decided by
   an earlier run (left anti join against the dispositions table);
2. add lineage columns and write the unfiltered raw table;
3. read the raw table back, tokenize it once and write the parsed copy, of
   which every later table scans only the columns it needs;
4. write the main, options, info, gallery and price-history tables from the
   valid rows, the rejected rows with reasons to bad data, and finally append
   each file's disposition.

Readers see only loads whose dispositions are written, so a run that breaks off
leaves no doubled rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import quarantine, tables
from adtrail.sources import cards as card_source
from adtrail.sources import sinks

ALL_TABLES = ("card_direct", "card_tokenized", "card_options", "card_info", "card_gallery", "card_price_history")
BAD_DATA = "bad_data"
DISPOSITIONS = "file_dispositions"
PARSED = "card_parsed"


def table_paths(root: str) -> dict[str, str]:
    names = list(ALL_TABLES) + [BAD_DATA, DISPOSITIONS]
    return {name: os.path.join(root, name) for name in names}


def read_loads(spark: SparkSession, path: str, exclude_run: str | None = None) -> DataFrame | None:
    """The rows that earlier runs stored under ``path`` (a retried run ignores its own); None when there are none."""
    try:
        rows = sinks.read_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows if exclude_run is None else rows.where(F.col("load_id").cast("string") != F.lit(exclude_run))


def read_decisions(spark: SparkSession, root: str, exclude_run: str | None = None) -> DataFrame | None:
    """File decisions of earlier runs; None when no run has recorded any."""
    return read_loads(spark, table_paths(root)[DISPOSITIONS], exclude_run)


def record_dispositions(tokenized: DataFrame, root: str, run_id: str) -> None:
    """Append the decisions of one run, by landing month, in a folder that a retry of the run replaces."""
    decisions = quarantine.file_dispositions(tokenized).withColumn("landed", quarantine.landing_month("file_path"))
    sinks.write_table(decisions, run_folder(table_paths(root)[DISPOSITIONS], run_id), partition_by=["landed"])


def derived_tables(valid: DataFrame) -> dict[str, DataFrame]:
    return {
        "card_tokenized": tables.card_main(valid),
        "card_options": tables.card_options(valid),
        "card_info": tables.card_info(valid),
        "card_gallery": tables.card_gallery(valid),
        "card_price_history": tables.card_price_history(valid),
    }


def run_batch_etl(
    spark: SparkSession,
    cards: DataFrame,
    root: str,
    run_id: str,
    source_id: str = card_source.DEFAULT_SOURCE_ID,
    load_time: dt.datetime | str | None = None,
    wanted: tuple[str, ...] | None = None,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Run the batch job over ``cards`` (card records) into ``root``.

    Every table is written to its own ``load_id=<run_id>`` folder with
    overwrite, so a retry of the same run replaces its output and a new run
    adds a folder.  ``wanted`` selects output tables (None or empty: all); the
    raw table is always written because later steps read it back.  Returns the
    table roots.
    """
    paths = table_paths(root)
    wanted = tuple(wanted) if wanted else ALL_TABLES
    fresh = quarantine.skip_decided(cards, read_decisions(spark, root, exclude_run=run_id))
    direct = tables.card_direct(card_source.add_lineage(fresh, source_id, load_time))
    raw_path = run_folder(paths["card_direct"], run_id)
    sinks.write_table(direct, raw_path)
    raw = sinks.read_table(spark, raw_path)
    # Parsed once; every table below reads only its own columns of the parsed copy.
    parsed_path = run_folder(os.path.join(root, PARSED), run_id)
    sinks.write_table(tables.tokenize_cards(raw), parsed_path)
    tokenized = sinks.read_table(spark, parsed_path)
    valid = tables.valid_cards(tokenized)
    for name, df in derived_tables(valid).items():
        if name in wanted:
            _write(df, run_folder(paths[name], run_id), fmt)
    sinks.write_table(tables.rejected_cards(tokenized), run_folder(paths[BAD_DATA], run_id))
    record_dispositions(tokenized, root, run_id)
    return paths


def run_folder(table_root: str, run_id: str) -> str:
    return os.path.join(table_root, f"load_id={run_id}")


def read_output(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """All finished loads of one output table (``load_id`` comes from the folders).

    A run records its dispositions last, so a load without them broke off; its
    files are decided again by a later run and its tables stay out of sight.
    """
    decided = read_decisions(spark, root)
    finished = [row["load_id"] for row in decided.select("load_id").distinct().collect()] if decided is not None else []
    rows = sinks.read_table(spark, table_paths(root)[name], fmt=fmt)
    return rows.where(F.col("load_id").cast("string").isin([str(load) for load in finished]))


def _write(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        sinks.write_csv_table(df, path)
    else:
        sinks.write_table(df, path, fmt=fmt)
