"""Keyed merge of card loads into a current-state table of listings.

``current`` has one row per url: latest observation, first sighting, times
seen.  Beside it lie the rows merged so far, each with a key made of its
content.  A load is anti-joined against those keys, so one merged twice changes
nothing, and the new rows are folded into ``current`` with one grouped
aggregate per url.  Loads can arrive in any order: the latest row is a maximum
and first_seen a minimum, both order-free.

In storage (``merge_into``) a merge adds a version of ``current`` and appends
its new rows; rows of earlier merges are never written again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail import schemas
from adtrail.sources.sinks import JSON_OPTIONS, read_table, write_table

STATE_FIELDS = ["card_id", "price_usd", "milage", "year", "vehicle"]


def row_key() -> F.Column:
    """SHA-256 of a landed row's card fields and file path, timestamps to the microsecond."""
    cols = ["input_file_name"] + [f.name for f in schemas.CARD_FIELDS.fields]
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS), 256)


def empty_state(spark) -> tuple[DataFrame, DataFrame]:
    current = spark.createDataFrame(
        [],
        T.StructType(
            [
                T.StructField("url", T.StringType()),
                T.StructField("latest", T.StructType(
                    [T.StructField("scrap_date", T.TimestampType()), T.StructField("file", T.StringType())]
                    + [T.StructField(c, t) for c, t in [
                        ("card_id", T.StringType()), ("price_usd", T.DecimalType(10, 0)),
                        ("milage", T.StringType()), ("year", T.IntegerType()), ("vehicle", T.StringType())]]
                )),
                T.StructField("times_seen", T.LongType()),
                T.StructField("first_seen", T.TimestampType()),
            ]
        ),
    )
    seen = spark.createDataFrame([], "url string, row_key string")
    return current, seen


def new_rows(seen: DataFrame, load: DataFrame) -> DataFrame:
    """The distinct rows of a load of valid tokenized cards that no earlier merge has seen."""
    rows = load.where(F.col("url").isNotNull()).withColumn("row_key", row_key()).dropDuplicates(["url", "row_key"])
    return rows.join(seen, ["url", "row_key"], "left_anti").select("url", "row_key", "scrap_date", "input_file_name", *STATE_FIELDS)


def fold(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """``current`` with new rows folded in."""
    latest = F.struct(
        F.col("scrap_date"), F.col("input_file_name").alias("file"), *[F.col(c) for c in STATE_FIELDS]
    )
    incoming = fresh.groupBy("url").agg(
        F.max(latest).alias("latest"),
        F.count(F.lit(1)).alias("times_seen"),
        F.min("scrap_date").alias("first_seen"),
    )
    return current.unionByName(incoming).groupBy("url").agg(
        F.max("latest").alias("latest"),
        F.sum("times_seen").cast("bigint").alias("times_seen"),
        F.min("first_seen").alias("first_seen"),
    )


def merge_load(current: DataFrame, seen: DataFrame, load: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge one load of valid tokenized cards; returns (current, seen)."""
    fresh = new_rows(seen, load)
    return fold(current, fresh), seen.unionByName(fresh.select("url", "row_key"))


def merge_into(spark: SparkSession, root: str, version: int, load: DataFrame) -> DataFrame:
    """Merge one load into the state stored under ``root`` as its next version, counted from 1; returns ``current``."""
    current, seen = empty_state(spark)
    if version > 1:
        current = read_table(spark, os.path.join(root, "current", f"version={version - 1}"))
        earlier = [os.path.join(root, "merged", f"version={v}") for v in range(1, version)]
        seen = spark.read.schema(seen.schema).parquet(*earlier)
    merged = os.path.join(root, "merged", f"version={version}")
    write_table(new_rows(seen, load), merged)
    path = os.path.join(root, "current", f"version={version}")
    write_table(fold(current, read_table(spark, merged)), path)
    return read_table(spark, path)


def current_view(current: DataFrame) -> DataFrame:
    return current.select(
        "url",
        F.col("latest.card_id").alias("card_id"),
        F.col("latest.scrap_date").alias("scrap_date"),
        F.col("latest.price_usd").alias("price_usd"),
        F.col("latest.milage").alias("milage"),
        F.col("latest.year").alias("year"),
        F.col("latest.vehicle").alias("vehicle"),
        "times_seen",
        "first_seen",
    )
