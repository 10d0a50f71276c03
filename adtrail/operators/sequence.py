"""Ordered scans that stay balanced when one key holds a large share of rows.

A window partitioned by a key sends all rows of that key to one task.  Here
rows are range-partitioned on (key, order) instead, so a hot key is split
over as many tasks as its size needs; each task computes the previous row
locally, and the first row of every task takes the last row of the task
before it from a small per-task table (one row per range partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.session import checkpoint_root


def range_sequence(df: DataFrame, key: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows in global (key, *order) order with their range partition and position.

    The result is checkpointed: positions are fixed once, so both uses below
    see the same numbering even if a task is retried.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = [F.col(key)] + [F.col(c) for c in order]
    ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    return ordered.withColumns(
        {"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    ).checkpoint()


def previous_row(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Add ``_prev``: the struct of ``values`` of the previous row with the same key.

    NULL for the first row of each key.  Columns of ``df`` are kept.
    """
    seq = range_sequence(df, key, order)
    payload = F.struct(F.col(key).alias("_k"), *[F.col(c) for c in values])
    local = seq.withColumn("_local", F.lag(payload).over(Window.partitionBy("_pid").orderBy("_pos")))
    last = seq.groupBy("_pid").agg(F.max_by(payload, F.col("_pos")).alias("_last"))
    # One row per non-empty range partition: a bounded, broadcastable table.
    carry = last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_pid", "left")
    candidate = F.coalesce(F.col("_local"), F.col("_carry"))
    same_key = candidate["_k"] == F.col(key)
    return joined.withColumn("_prev", F.when(same_key, candidate)).drop("_local", "_carry", "_pid", "_pos")
