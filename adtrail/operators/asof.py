"""As-of lookup: for each probe row, the latest fact at or before its time.

Facts and probes are unioned and scanned in (key, time) order instead of
joined (a join would pair every probe with every fact of its key).  The scan
is range-partitioned (``operators.sequence``), so a key with a large share of
rows is split over several tasks; a task that starts inside a key takes the
key's last fact from the tasks before it through a small per-task table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators import sequence


def asof_latest(
    probes: DataFrame,
    probe_key: str,
    probe_time: str,
    facts: DataFrame,
    fact_key: str,
    fact_time: str,
    fact_order: list[str],
    fact_values: list[str],
) -> DataFrame:
    """Add ``fact_values`` of the latest fact with ``fact_time <= probe_time``.

    Facts tie-break by ``fact_order`` (greatest wins).  Probes with a NULL key
    or no earlier fact get NULLs.  Every probe row is kept, repeats included.
    """
    probe_cols = probes.columns
    value = F.struct(*[F.col(c) for c in [fact_time] + fact_values])
    f = facts.where(F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull()).select(
        F.col(fact_key).alias("_key"),
        F.col(fact_time).alias("_time"),
        F.lit(0).alias("_kind"),
        F.struct(*[F.col(c) for c in fact_order]).alias("_tie"),
        value.alias("_fact"),
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols],
    )
    p = probes.select(
        F.col(probe_key).alias("_key"),
        F.col(probe_time).alias("_time"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(f.schema["_tie"].dataType).alias("_tie"),
        F.lit(None).cast(value_type(facts, fact_time, fact_values)).alias("_fact"),
        *[F.col(c) for c in probe_cols],
    )
    both = f.unionByName(p)
    keyed = both.where(F.col("_key").isNotNull())
    seq = sequence.range_sequence(keyed, "_key", ["_time", "_kind", "_tie"])
    in_task = (
        Window.partitionBy("_pid", "_key").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = seq.withColumn("_seen", F.last("_fact", ignorenulls=True).over(in_task))
    # Last fact of each task with its key, carried forward over later tasks.
    tagged = F.when(F.col("_fact").isNotNull(), F.struct(F.col("_key").alias("k"), F.col("_fact").alias("f")))
    per_task = seq.groupBy("_pid").agg(F.max_by(tagged, F.when(tagged.isNotNull(), F.col("_pos"))).alias("_last"))
    carry = per_task.select(
        "_pid",
        F.last("_last", ignorenulls=True).over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry"),
    )
    joined = local.join(F.broadcast(carry), "_pid", "left")
    carried = F.when(F.col("_carry.k") == F.col("_key"), F.col("_carry.f"))
    matched = joined.where(F.col("_kind") == 1).select(
        *probe_cols, F.coalesce(F.col("_seen"), carried).alias("_seen")
    )
    unkeyed = both.where(F.col("_key").isNull() & (F.col("_kind") == 1)).select(
        *probe_cols, F.col("_fact").alias("_seen")
    )
    out = matched.unionByName(unkeyed)
    return out.select(*probe_cols, *[F.col(f"_seen.{c}").alias(c) for c in [fact_time] + fact_values])


def value_type(facts: DataFrame, fact_time: str, fact_values: list[str]):
    return facts.select(F.struct(*[F.col(c) for c in [fact_time] + fact_values]).alias("v")).schema["v"].dataType
