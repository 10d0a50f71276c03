"""Readers for landed cards: the card table, raw card files and JSON Lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail import schemas

DEFAULT_SOURCE_ID = "autolot"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_card_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card table with the fixed card schema (extra columns are dropped)."""
    return spark.read.schema(schemas.CARD_RECORD).parquet(table_path(tables_dir, "card_records"))


def load_time_column(load_time: dt.datetime | str | None) -> Column:
    """The load-time stamp: a fixed instant when given, else the query start.

    Strings and naive datetimes are read as UTC.
    """
    if load_time is None:
        return F.current_timestamp()
    if isinstance(load_time, str):
        load_time = dt.datetime.fromisoformat(load_time)
    if load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=dt.timezone.utc)
    return F.lit(load_time).cast("timestamp")


def add_lineage(
    cards: DataFrame,
    source_id: str = DEFAULT_SOURCE_ID,
    load_time: dt.datetime | str | None = None,
    file_column: str | None = "file_path",
) -> DataFrame:
    """Add ``input_file_name``, ``source_id`` and ``dl_loaded_date``.

    The file name comes from ``file_column`` when the cards carry their landing
    path, else from the scan's file metadata.
    """
    if file_column and file_column in cards.columns:
        file_name = F.col(file_column)
    else:
        file_name = F.col("_metadata.file_path")
    return cards.withColumns(
        {
            "input_file_name": file_name,
            "source_id": F.lit(source_id),
            "dl_loaded_date": load_time_column(load_time),
        }
    )


CORRUPT = "_corrupt_record"
OBJECT_TEXT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def _card_schema_with_corrupt() -> T.StructType:
    return T.StructType(list(schemas.CARD_FIELDS.fields) + [T.StructField(CORRUPT, T.StringType())])


def scan_json_cards(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Landed card files on storage: one object per file (or JSON Lines).

    ``path`` may be a glob such as ``<root>/*/*/*/*.json``.  Single quotes are
    accepted; a file that is not one complete object is marked ``corrupt``
    with every card field NULL.  ``file_path`` comes from the scan metadata.
    """
    texts = spark.read.text(path, wholetext=multi_line)
    if not multi_line:
        texts = texts.where(F.trim("value") != "")
    return parse_card_files(texts.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text")))


def parse_card_files(files: DataFrame, text_column: str = "text") -> DataFrame:
    """Card files written as object text (single quotes allowed) -> typed cards.

    Each text must be one complete object; ``None``, ``True``, ``\\x``
    escapes or a cut-off body make it corrupt, and then every card field is
    NULL.  Unknown keys are ignored; a missing field is NULL.  ``scrap_date``
    is read as 'yyyy-MM-dd HH:mm:ss' in UTC.
    """
    parsed = files.withColumn(
        "_card", F.from_json(F.col(text_column), _card_schema_with_corrupt(), OBJECT_TEXT_OPTIONS)
    )
    # The object parser stops at the end of the first object; as the only item of a list, text after it shows.
    alone = F.from_json(F.concat(F.lit("["), text_column, F.lit("]")), "array<struct<url:string>>", OBJECT_TEXT_OPTIONS)
    single = F.coalesce(F.size(alone) == 1, F.lit(False))
    corrupt = F.col(f"_card.{CORRUPT}").isNotNull() | F.col("_card").isNull() | ~single
    fields = [F.when(~corrupt, F.col(f"_card.{f.name}")).alias(f.name) for f in schemas.CARD_FIELDS.fields]
    return parsed.select("file_path", *fields, corrupt.alias("corrupt"))
