"""Deterministic, distributed id assignment above a high-water mark.

A global ``row_number`` would pull every row into one task.  Instead rows are
hashed into buckets, numbered inside their bucket, and shifted by the sizes of
the buckets before them.  Only the per-bucket counts (``buckets`` rows) travel
to every task, so the broadcast has a fixed size bound.  The same input gives
the same ids on a retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def max_id(frames: list[tuple[DataFrame, str]]) -> DataFrame:
    """One-row frame ``hwm``: the largest id over the given (frame, column) pairs, 0 if none."""
    parts = [df.select(F.col(col).cast("bigint").alias("id")) for df, col in frames]
    ids = parts[0]
    for part in parts[1:]:
        ids = ids.unionByName(part)
    return ids.agg(F.coalesce(F.max("id"), F.lit(0)).alias("hwm"))


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_cols: list[str],
    start_after: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``id_col``: distinct ids greater than ``start_after.hwm``.

    ``order_cols`` fix the numbering inside a bucket (and choose the bucket).
    By default there are as many buckets as shuffle partitions (at least
    ``DEFAULT_BUCKETS``), so each numbering task stays a shuffle-partition in size.
    """
    if buckets is None:
        shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(DEFAULT_BUCKETS, shuffle)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets))
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most ``buckets`` rows: a single-partition window here is cheap.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    start = start_after.select(F.col("hwm").alias("_hwm"))
    numbered = tagged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c) for c in order_cols]))
    )
    joined = numbered.join(F.broadcast(offsets), "_bucket").crossJoin(F.broadcast(start))
    return joined.withColumn(
        id_col, (F.col("_hwm") + F.col("_offset") + F.col("_rn")).cast("bigint")
    ).drop("_bucket", "_rn", "_offset", "_hwm")
