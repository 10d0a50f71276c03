"""Streaming jobs over the landed card table, run to completion.

Each function streams ``card_records`` (read as newly arrived files with the
fixed schema), runs with an ``availableNow`` trigger so it processes what has
landed and stops, and returns the accumulated output read back.  A
long-running deployment uses the same functions with a processing-time
trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adtrail.plans import card_jobs
from adtrail.session import work_path
from adtrail.sources import cards as card_source
from adtrail.sources import sinks
from adtrail.streaming import card_stream, intake


def card_files_glob(tables_dir: str) -> str:
    """The card table as a stream source path: its folder, or a pattern that only its one file matches."""
    return card_source.table_path(tables_dir, "card_records")[:-1] + "[t]"


def run_card_stream(
    spark: SparkSession,
    source: str,
    root: str,
    fmt: str = "parquet",
    max_files: int = card_stream.DEFAULT_MAX_FILES,
    with_warehouse: bool = False,
    max_bytes: int | None = None,
) -> card_stream.StreamOutputs:
    """Run the card stream over ``source`` until everything landed is processed."""
    out = card_stream.StreamOutputs(
        os.path.join(root, "tables"), os.path.join(root, "warehouse", "card_tokenized") if with_warehouse else None
    )
    stream = card_stream.stream_json_cards(spark, source, fmt=fmt, max_files=max_files, max_bytes=max_bytes)
    query = card_stream.start_card_stream(
        stream, out, os.path.join(root, "checkpoint"), load_time=card_jobs.DEFAULT_LOAD_TIME, available_now=True
    )
    card_stream.run_to_completion(query)
    return out


def card_stream_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main table accumulated over all micro-batches, with ``batch_id``."""
    out = run_card_stream(spark, card_files_glob(tables_dir), work_path(spark, "card_stream"))
    return card_stream.stream_main_table(spark, out)


def compact_stream_tables(spark: SparkSession, tables_dir: str, max_bytes: int = card_stream.BACKLOG_BYTES) -> DataFrame:
    """The main table of the card stream after the files of its micro-batches were merged."""
    out = run_card_stream(spark, card_files_glob(tables_dir), work_path(spark, "card_stream"), max_bytes=max_bytes)
    card_stream.compact(spark, out)
    return card_stream.stream_main_table(spark, out)


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected cards of each micro-batch of the card stream."""
    out = run_card_stream(spark, card_files_glob(tables_dir), work_path(spark, "card_stream"))
    return card_stream.stream_batch_counts(spark, out)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive or bad-data decision per file over the whole card stream."""
    out = run_card_stream(spark, card_files_glob(tables_dir), work_path(spark, "card_stream"))
    return card_stream.stream_dispositions(spark, out)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the warehouse holds after the stream: one load per batch."""
    out = run_card_stream(spark, card_files_glob(tables_dir), work_path(spark, "card_stream"), with_warehouse=True)
    rows = card_stream.warehouse_rows(spark, out.warehouse)
    return rows.select(*card_stream.WAREHOUSE_COLUMNS, "batch_id")


def warehouse_copy(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite ``<table>_copy`` with the whole warehouse table; return the copy."""
    warehouse = work_path(spark, "warehouse")
    source = os.path.join(warehouse, "card_tokenized")
    sinks.write_table(card_jobs.card_batch_etl(spark, tables_dir), source, fmt=fmt)
    copy_table(spark, source, fmt)
    copy = sinks.read_table(spark, source + "_copy", fmt=fmt)
    return copy.select("card_id", "vehicle", "year", "price_usd", "VIN", "scrap_date", "source_id", "dl_loaded_date")


def copy_table(spark: SparkSession, source: str, fmt: str = "parquet") -> str:
    """Read a whole warehouse table and overwrite its ``_copy`` table."""
    target = source + "_copy"
    sinks.write_table(sinks.read_table(spark, source, fmt=fmt), target, fmt=fmt, mode="overwrite")
    return target


def stream_daily_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards and valid cards per UTC day of scrape, from an event-time stream."""
    root = work_path(spark, "daily_intake")
    stream = card_stream.stream_json_cards(spark, card_files_glob(tables_dir))
    query = intake.start_daily_intake(stream, os.path.join(root, "updates"), os.path.join(root, "checkpoint"))
    card_stream.run_to_completion(query)
    return intake.daily_intake_table(spark, os.path.join(root, "updates"))


def stream_dedup_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed rows from a stream that drops repeats of seen rows."""
    root = work_path(spark, "dedup")
    stream = card_stream.stream_json_cards(spark, card_files_glob(tables_dir))
    query = intake.start_dedup(stream, os.path.join(root, "rows"), os.path.join(root, "checkpoint"))
    card_stream.run_to_completion(query)
    return sinks.read_table(spark, os.path.join(root, "rows")).select(*intake.DEDUP_COLUMNS)
