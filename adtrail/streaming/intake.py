"""Stream reports that stay exact however late a row arrives.

Daily intake writes each micro-batch's counts per day and sums them on read.
Deduplication keeps a key of every row seen in keyed state on disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import quality
from adtrail.operators import tables
from adtrail.sources import cards as card_source
from adtrail.sources import sinks

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEDUP_COLUMNS = ["file_path", "card_id", "url", "title", "price_primary", "description", "labels", "scrap_date"]


def daily_counts(cards: DataFrame) -> DataFrame:
    """Per UTC day of ``scrap_date``: cards and valid cards."""
    tokenized = tables.tokenize_cards(card_source.add_lineage(cards, load_time="2023-07-01 00:00:00"))
    return (
        tokenized.groupBy(F.window("scrap_date", "1 day"))
        .agg(F.count(F.lit(1)).alias("cards"), F.count_if(quality.is_valid()).alias("valid"))
        .select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "cards", "valid"
        )
    )


def start_daily_intake(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Write the counts of each micro-batch to a folder of its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(daily_counts(batch), os.path.join(root, f"batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_intake_table(spark: SparkSession, root: str) -> DataFrame:
    """The counts of each window summed over all micro-batches."""
    return sinks.read_table(spark, root).groupBy("window_start", "window_end").agg(
        F.sum("cards").cast("bigint").alias("cards"), F.sum("valid").cast("bigint").alias("valid")
    )


def row_key() -> F.Column:
    """Content key of a landed row: a SHA-256 of all its fields as JSON, timestamps to the microsecond."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in schemas.CARD_RECORD_COLUMNS]), sinks.JSON_OPTIONS), 256)


def start_dedup(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Write the first copy of every row as Parquet files; later copies are dropped however late they come.

    The keys seen so far are the stream's state, kept by RocksDB on the
    executors' disks and saved in the checkpoint, so a batch costs what its own
    rows cost, however many came before.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    fresh = stream.withColumn("row_key", row_key()).dropDuplicates(["row_key"]).select(*DEDUP_COLUMNS)
    writer = fresh.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
