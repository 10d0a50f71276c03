"""Table writers and their matching readers (Parquet, headed CSV, JSON Lines).

Timestamps are written with microseconds so every round trip is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_NULL = "\\N"
MAX_RECORDS_PER_FILE = 1_000_000
# Values may hold line breaks, so a CSV file cannot be split and one task reads all of it.
MAX_RECORDS_PER_CSV_FILE = 20_000

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}

JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    sort_by: list[str] | None = None,
) -> None:
    """Write one table.  CSV cannot hold nested values: encode them first.

    ``sort_by`` orders the rows of every file, so that a filter on these columns
    skips the parts of a file that cannot match.

    With ``partition_by``, rows are first rebalanced on the partition columns:
    small folders get one file, and a large folder (a hot model year or price
    band) is written by as many tasks as its size needs.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    opts = {"maxRecordsPerFile": str(MAX_RECORDS_PER_CSV_FILE if fmt == "csv" else MAX_RECORDS_PER_FILE)}
    if fmt == "csv":
        opts.update(CSV_OPTIONS)
    elif fmt == "json":
        opts.update(JSON_OPTIONS)
    if partition_by:
        opts["partitionOverwriteMode"] = "dynamic"
    opts.update(options or {})
    writer = df.write.format(fmt).mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    opts: dict[str, str] = {}
    if fmt == "csv":
        opts.update(CSV_OPTIONS)
    elif fmt == "json":
        opts.update(JSON_OPTIONS)
    opts.update(options or {})
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def nested_to_json(df: DataFrame) -> DataFrame:
    """Encode array, struct and map columns as JSON text (for CSV)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def csv_schema(schema: T.StructType) -> T.StructType:
    """The flat schema a CSV copy of ``schema`` is read with."""
    fields = []
    for f in schema.fields:
        nested = isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
        fields.append(T.StructField(f.name, T.StringType() if nested else f.dataType))
    return T.StructType(fields)


def json_to_nested(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Decode the JSON text columns written by ``nested_to_json``."""
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    write_table(nested_to_json(df), path, fmt="csv", mode=mode)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    flat = read_table(spark, path, fmt="csv", schema=csv_schema(schema))
    return json_to_nested(flat, schema)
