"""The card stream: landed card files in, the batch job's tables out per micro-batch.

The stream reads files with a fixed schema and a per-trigger file limit, and
runs the same tokenizer and table operators as the batch job inside
``foreachBatch``.  A micro-batch is parsed once; its tables are then made from
the parsed copy and published together by one log entry (see
``sources.parts``).  A replayed batch (at-least-once delivery after a restart)
replaces its own output, and readers never see half a batch.  The small files
of many batches can be merged at any time with :func:`compact`.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail import schemas
from adtrail.functions import quality
from adtrail.operators import quarantine, tables
from adtrail.session import written
from adtrail.sources import cards as card_source
from adtrail.sources import sinks
from adtrail.sources.parts import PartTables

DEFAULT_MAX_FILES = 100
# Large, as each micro-batch has a fixed cost: its jobs are planned and compiled anew.
BACKLOG_BYTES = 1 << 30
DEFAULT_TRIGGER = "10 seconds"
WRITERS = 4
TABLES = ["card_direct", "card_tokenized", "card_options", "card_info", "card_gallery", "card_price_history",
          "bad_data", "file_dispositions", "batch_counts"]
WAREHOUSE_COLUMNS = ["card_id", "vehicle", "year", "price_usd", "VIN", "transmission_type", "engine_vol",
                     "milage", "scrap_date", "source_id", "dl_loaded_date"]


def stream_json_cards(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files: int = DEFAULT_MAX_FILES,
    schema: T.StructType = schemas.CARD_RECORD,
    multi_line: bool = False,
    max_bytes: int | None = None,
) -> DataFrame:
    """Newly landed card files as a stream, at most ``max_files`` per trigger.

    With ``max_bytes``, a trigger takes files of about that size together instead,
    however many they are: a large backlog then needs few micro-batches, each
    with enough files to keep the workers busy.

    ``fmt`` is the landing format: ``parquet``, ``json`` (JSON Lines, or one
    object per file with ``multi_line``).
    """
    limit = ("maxBytesPerTrigger", max_bytes) if max_bytes else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*limit)
    if fmt == "json":
        reader = reader.options(**sinks.JSON_OPTIONS).option("multiLine", multi_line)
    return reader.format(fmt).load(path)


@dataclass
class StreamOutputs:
    root: str
    warehouse: str | None = None
    warehouse_format: str = "parquet"


def process_batch(
    batch: DataFrame,
    batch_id: int,
    out: StreamOutputs,
    source_id: str = card_source.DEFAULT_SOURCE_ID,
    load_time: dt.datetime | str | None = None,
) -> None:
    """Write one micro-batch's tables; safe to replay for the same ``batch_id``."""
    spark = batch.sparkSession
    with_lineage = card_source.add_lineage(batch, source_id, load_time)
    if load_time is None:
        # Use one processing time for the whole batch.
        with_lineage = with_lineage.withColumn("dl_loaded_date", F.lit(dt.datetime.now(dt.timezone.utc)))
    # Counted while the parsed copy is written, from which every table then reads its own columns.
    counts = Observation()
    parsed = tables.tokenize_cards(with_lineage).observe(
        counts, F.count(F.lit(1)).alias("cards"), F.count_if(quality.is_valid()).alias("records")
    )
    tokenized = written(parsed, "parsed_batch")
    valid = tables.valid_cards(tokenized)
    totals = {"records": counts.get["records"], "rejected": counts.get["cards"] - counts.get["records"]}
    outputs = {
        "card_direct": tables.card_direct(tokenized),
        "card_tokenized": tables.card_main(valid),
        "card_options": tables.card_options(valid),
        "card_info": tables.card_info(valid),
        "card_gallery": tables.card_gallery(valid),
        "card_price_history": tables.card_price_history(valid),
        "bad_data": tables.rejected_cards(tokenized),
        "file_dispositions": quarantine.file_dispositions(tokenized).select("file_path", "rows", "rejected"),
        "batch_counts": spark.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in totals.items()]),
    }
    store = PartTables(spark, out.root)
    numbered = lambda df: df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    # The tables of a batch are small, so several are written side by side.
    with ThreadPoolExecutor(WRITERS) as pool:
        folders = list(pool.map(lambda name: store.write(name, numbered(outputs[name])), outputs))
    if out.warehouse:
        warehouse_append(outputs["card_tokenized"].select(*WAREHOUSE_COLUMNS), out.warehouse, batch_id, out.warehouse_format)
    store.commit(batch_id, {(name, batch_id): folder for name, folder in zip(outputs, folders)})


def warehouse_append(df: DataFrame, target: str, batch_id: int, fmt: str = "parquet") -> None:
    """Load one batch into the warehouse table; it counts once its log entry is written, and a replay replaces it."""
    store = PartTables(df.sparkSession, target, fmt=fmt)
    folder = store.write("loads", df.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    store.commit(batch_id, {("loads", batch_id): folder})


def warehouse_rows(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The rows of all loads that count, one for each batch."""
    return PartTables(spark, target, fmt=fmt).read("loads")


def compact(spark: SparkSession, out: StreamOutputs) -> dict[str, int]:
    """Merge the small files of all micro-batches, table by table; returns how many copies went into each merge.

    The stream and its readers may go on meanwhile.  Without new batches a
    second call changes nothing.
    """
    store = PartTables(spark, out.root)
    with ThreadPoolExecutor(WRITERS) as pool:
        return dict(zip(TABLES, pool.map(store.merge, TABLES)))


def start_card_stream(
    stream: DataFrame,
    out: StreamOutputs,
    checkpoint: str,
    source_id: str = card_source.DEFAULT_SOURCE_ID,
    load_time: dt.datetime | str | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
):
    """Start the card stream; it resumes from ``checkpoint`` after a stop."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, out, source_id, load_time)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_stream_table(spark: SparkSession, out: StreamOutputs, name: str) -> DataFrame:
    """All micro-batches of one output table, with ``batch_id``."""
    return PartTables(spark, out.root).read(name)


def stream_main_table(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    return read_stream_table(spark, out, "card_tokenized").select(*schemas.MAIN_COLUMNS, "batch_id")


def stream_batch_counts(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    counts = read_stream_table(spark, out, "batch_counts")
    return counts.select("batch_id", "records", "rejected")


def stream_dispositions(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """Final decision per file over all batches, with the batch that saw it last."""
    per_batch = read_stream_table(spark, out, "file_dispositions")
    folded = per_batch.groupBy("file_path").agg(
        F.sum("rows").alias("rows"), F.sum("rejected").alias("rejected"), F.max("batch_id").alias("batch_id")
    )
    return quarantine.decide(folded).join(folded.select("file_path", "batch_id"), "file_path").select(
        "file_path", "action", "target", "batch_id"
    )


def run_to_completion(query) -> None:
    """Wait until an ``availableNow`` query has processed all it found, and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
