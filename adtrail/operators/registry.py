"""The ad registry as tables: due ads, priorities, outcomes and history.

The registry is a set of snapshots (``ads``) plus append-only tables
(``ad_groups``, ``ads_archive``, ``process_log``).  Every operator here is a
join, an aggregate or a window over whole tables; nothing walks rows on the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import timing
from adtrail.operators import ids, sequence

DEFAULT_AS_OF = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_REFRESH_HOURS = 24
UNLIMITED_K = 999_999

NEW, DELISTED, PARSED, BAD = 0, 1, 2, -1


def instant(value: dt.datetime | str, before: dt.timedelta = dt.timedelta(0)) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value - before).cast("timestamp")


def age_hours(as_of: dt.datetime | str) -> Column:
    """Whole hours (truncated) from the last status change to ``as_of``."""
    return timing.whole_hours(F.col("change_status_date"), instant(as_of))


def is_due(as_of: dt.datetime | str, refresh_hours: int) -> Column:
    """New, or parsed and more than ``refresh_hours`` whole hours old (0 or more).

    The age is a plain bound on the change date, which reaches the file scan.
    """
    if refresh_hours < 0:
        raise ValueError("refresh_hours must not be negative")
    latest = instant(as_of, dt.timedelta(hours=refresh_hours + 1))
    return (F.col("ad_status") == NEW) | ((F.col("ad_status") == PARSED) & (F.col("change_status_date") <= latest))


def ad_url() -> Column:
    return F.concat(F.col("source_id"), F.col("card_url"))


def due_ads(
    ads: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, refresh_hours: int = DEFAULT_REFRESH_HOURS
) -> DataFrame:
    """New ads, and parsed ads older than the refresh age."""
    return ads.where(is_due(as_of, refresh_hours)).select(
        "ads_id", ad_url().alias("url"), "ad_group_id", "ad_status", age_hours(as_of).alias("age_hours")
    )


def priority_score() -> Column:
    """status / (1 + age_hours); NULL (new ads) scores 0."""
    return F.coalesce(
        F.col("ad_status").cast("double") / (F.lit(1.0) + F.col("age_hours").cast("double")), F.lit(0.0)
    )


def top_k_by_score(candidates: DataFrame, k: int) -> DataFrame:
    """The k best (score, ads_id) rows, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k plus one merge of at
    most k rows per partition; the rank window then runs over those k rows.
    """
    k = UNLIMITED_K if k == 0 else k
    scored = candidates.withColumn("score", priority_score())
    best = scored.orderBy(F.col("score"), F.col("ads_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("score"), F.col("ads_id")))
    return best.select("ads_id", "url", "score", rank.cast("int").alias("rank"))


def top_priority_ads(
    ads: DataFrame, k: int = 10, as_of: dt.datetime | str = DEFAULT_AS_OF, refresh_hours: int = DEFAULT_REFRESH_HOURS
) -> DataFrame:
    return top_k_by_score(due_ads(ads, as_of, refresh_hours), k)


def sample_due_ads(
    ads: DataFrame,
    start_group: int,
    k: int = 10,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    refresh_hours: int = DEFAULT_REFRESH_HOURS,
) -> DataFrame:
    """From ``start_group`` onward, a block of max(10, k) due ads, then the best k."""
    k = UNLIMITED_K if k == 0 else k
    block = (
        due_ads(ads, as_of, refresh_hours)
        .where(F.col("ad_group_id") >= F.lit(start_group))
        .orderBy("ad_group_id", "ads_id")
        .limit(max(10, k))
    )
    return top_k_by_score(block, k)


def work_remaining(
    ads: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, refresh_hours: int = DEFAULT_REFRESH_HOURS
) -> DataFrame:
    """One row: whether any ad is due.  The scan stops at the first due ad."""
    first = ads.where(is_due(as_of, refresh_hours)).select(F.lit(1).alias("one")).limit(1)
    return first.agg((F.count(F.lit(1)) > 0).alias("remaining"))


def due_ads_age_buckets(due: DataFrame) -> DataFrame:
    h = F.col("age_hours")
    bucket = (
        F.when(h.isNull(), "new")
        .when(h <= 48, "25-48h")
        .when(h <= 168, "49-168h")
        .when(h <= 720, "169-720h")
        .otherwise(">720h")
    )
    return due.withColumn("bucket", bucket).groupBy("ad_status", "bucket").agg(
        F.count(F.lit(1)).alias("ads"), F.max("age_hours").alias("oldest_hours")
    )


# ------------------------------------------------------------ applying outcomes


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per ad: whether any outcome retires it, and its latest parsed outcome."""
    parsed = F.when(
        F.col("ad_status") == PARSED,
        F.struct(F.col("attempted_at"), F.col("process_log_id")),
    )
    return outcomes.groupBy("ads_id").agg(
        F.max(F.col("ad_status").isin(DELISTED, BAD)).alias("retire"),
        F.max(parsed).alias("parsed"),
    )


def retire_ads(ads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Ads without a delisted or bad-data outcome, unchanged."""
    dead = outcomes.where(F.col("ad_status").isin(DELISTED, BAD)).select("ads_id")
    return ads.join(dead, "ads_id", "left_anti").select(*schemas.ADS_COLUMNS)


def refresh_ads(ads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Ads with a parsed outcome get status 2 and that run and time."""
    latest = outcomes.where(F.col("ad_status") == PARSED).groupBy("ads_id").agg(
        F.max(F.struct("attempted_at", "process_log_id")).alias("parsed")
    )
    return _apply_parsed(ads.join(latest, "ads_id", "left"))


def _apply_parsed(joined: DataFrame) -> DataFrame:
    hit = F.col("parsed").isNotNull()
    return joined.select(
        "ads_id", "source_id", "card_url", "ad_group_id", "insert_process_log_id", "insert_date",
        F.when(hit, F.col("parsed.process_log_id")).otherwise(F.col("change_status_process_log_id"))
        .alias("change_status_process_log_id"),
        F.when(hit, F.lit(PARSED)).otherwise(F.col("ad_status")).cast("int").alias("ad_status"),
        F.when(hit, F.col("parsed.attempted_at")).otherwise(F.col("change_status_date"))
        .alias("change_status_date"),
    )


def next_snapshot(ads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Retire dead ads and refresh parsed ones in one join."""
    joined = ads.join(outcome_summary(outcomes), "ads_id", "left")
    kept = joined.where(~F.coalesce(F.col("retire"), F.lit(False)))
    return _apply_parsed(kept)


def archive_rows(ads: DataFrame, outcomes: DataFrame, archive: DataFrame) -> DataFrame:
    """One history row per outcome of a registered ad, with fresh row ids."""
    rows = outcomes.join(ads.drop("ad_status", "change_status_process_log_id", "change_status_date"), "ads_id")
    rows = rows.select(
        "ads_id", "source_id", "card_url", "ad_group_id", "insert_process_log_id", "insert_date",
        F.col("process_log_id").alias("change_status_process_log_id"),
        "ad_status",
        F.col("attempted_at").alias("change_status_date"),
    )
    numbered = ids.assign_ids(
        rows, "row_id", ["ads_id", "change_status_date", "change_status_process_log_id", "ad_status"],
        ids.max_id([(archive, "row_id")]),
    )
    return numbered.select(*schemas.ARCHIVE_COLUMNS)


# ------------------------------------------------------------ history reports


def latest_archive_row(archive: DataFrame) -> DataFrame:
    """Per ad, its archive row with the latest change (ties: larger row_id).

    A max over a struct led by (change_status_date, row_id): combined
    map-side, so an ad with a long history costs one row per task.
    """
    rest = ["row_id"] + [c for c in schemas.ADS_COLUMNS if c != "ads_id"]
    order = F.struct(
        F.col("change_status_date").alias("_d"), F.col("row_id").alias("_r"),
        *[F.col(c) for c in rest],
    )
    latest = archive.groupBy("ads_id").agg(F.max(order).alias("a"))
    return latest.select("ads_id", *[F.col(f"a.{c}").alias(c) for c in rest])


def archive_latest_status(ads: DataFrame, archive: DataFrame) -> DataFrame:
    """Upsert of the newest archive status per ad into a registry-shaped table."""
    latest = latest_archive_row(archive)
    a = latest.select([F.col(c).alias(f"a_{c}") for c in latest.columns])
    j = ads.join(a, ads["ads_id"] == a["a_ads_id"], "full_outer")
    exists = F.col("ads_id").isNotNull()
    newer = F.col("a_ads_id").isNotNull() & (
        F.col("change_status_date").isNull() | (F.col("change_status_date") < F.col("a_change_status_date"))
    )
    out = []
    for c in schemas.ADS_COLUMNS:
        if c in ("ad_status", "change_status_process_log_id", "change_status_date"):
            expr = F.when(~exists | newer, F.col(f"a_{c}")).otherwise(F.col(c))
        else:
            expr = F.when(exists, F.col(c)).otherwise(F.col(f"a_{c}"))
        out.append(expr.alias(c))
    return j.select(*out)


def ad_status_intervals(archive: DataFrame) -> DataFrame:
    """Status intervals per ad: each archive row lasts until the ad's next row.

    The next row is found with the range-partitioned scan in reverse time
    order, so an ad with a very long history is split over several tasks.
    """
    rows = archive.select(
        "row_id", "ads_id", "ad_status", "change_status_process_log_id", "change_status_date",
        (-F.unix_micros("change_status_date")).alias("_rev_t"), (-F.col("row_id")).alias("_rev_r"),
    )
    paired = sequence.previous_row(rows, "ads_id", ["_rev_t", "_rev_r"], ["change_status_date"])
    valid_to = F.col("_prev.change_status_date")
    return paired.select(
        "row_id", "ads_id", "ad_status", "change_status_process_log_id",
        F.col("change_status_date").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def listing_lifetimes(ads: DataFrame, archive: DataFrame) -> DataFrame:
    live = ads.select(
        "ads_id", "insert_date", "change_status_date", F.lit(0).alias("attempt"),
        F.lit(True).alias("live"), F.col("ad_status").alias("live_status"),
        F.lit(None).cast("struct<d:timestamp,r:bigint,s:int>").alias("hist"),
    )
    hist = archive.select(
        "ads_id", "insert_date", "change_status_date", F.lit(1).alias("attempt"),
        F.lit(False).alias("live"), F.lit(None).cast("int").alias("live_status"),
        F.struct(
            F.col("change_status_date").alias("d"), F.col("row_id").alias("r"), F.col("ad_status").alias("s")
        ).alias("hist"),
    )
    agg = live.unionByName(hist).groupBy("ads_id").agg(
        F.min("insert_date").alias("inserted"),
        F.max("change_status_date").alias("last_change"),
        F.sum("attempt").cast("bigint").alias("attempts"),
        F.max("live").alias("is_live"),
        F.max("live_status").alias("live_status"),
        F.max("hist").alias("hist"),
    )
    return agg.select(
        "ads_id", "inserted", "last_change", "attempts",
        (~F.col("is_live")).alias("retired"),
        F.when(F.col("is_live"), F.col("live_status")).otherwise(F.col("hist.s")).cast("int").alias("final_status"),
        timing.whole_hours(F.col("inserted"), F.col("last_change")).alias("lifetime_hours"),
    )


def new_ads_per_run(ads: DataFrame, archive: DataFrame, process_log: DataFrame) -> DataFrame:
    live = ads.select("ads_id", F.struct(F.lit(1).alias("p"), F.lit(0).cast("bigint").alias("r"),
                                         F.col("insert_process_log_id").alias("run")).alias("src"),
                      F.lit(True).alias("live"))
    hist = archive.select("ads_id", F.struct(F.lit(0).alias("p"), F.col("row_id").alias("r"),
                                             F.col("insert_process_log_id").alias("run")).alias("src"),
                          F.lit(False).alias("live"))
    per_ad = live.unionByName(hist).groupBy("ads_id").agg(
        F.max("src").alias("src"), F.max("live").alias("live")
    )
    per_run = per_ad.groupBy(F.col("src.run").alias("insert_process_log_id")).agg(
        F.count(F.lit(1)).alias("ads"),
        F.count_if(F.col("live")).alias("live"),
        F.count_if(~F.col("live")).alias("retired"),
    )
    runs = process_log.select(F.col("process_log_id").alias("insert_process_log_id"),
                              F.col("start_date").alias("run_start"))
    return per_run.join(runs, "insert_process_log_id", "left").select(
        "insert_process_log_id", "run_start", "ads", "live", "retired"
    )


def scrape_outcomes_by_run(outcomes: DataFrame, process_log: DataFrame) -> DataFrame:
    agg = outcomes.groupBy("process_log_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("ads_id").alias("ads"),
        F.count_if(F.col("ad_status") == PARSED).alias("parsed"),
        F.count_if(F.col("ad_status") == DELISTED).alias("delisted"),
        F.count_if(F.col("ad_status") == BAD).alias("bad"),
    )
    runs = process_log.select("process_log_id", F.col("end_date"), F.lit(True).alias("known"))
    j = agg.join(runs, "process_log_id", "left")
    state = F.when(F.col("known").isNull(), "unknown").when(F.col("end_date").isNull(), "crashed").otherwise("finished")
    return j.select(
        "process_log_id", "attempts", "ads", "parsed", "delisted", "bad",
        (F.col("attempts") - F.col("ads")).alias("repeated"), state.alias("state"),
    )


def run_ledger(process_log: DataFrame) -> DataFrame:
    desc = F.lower(F.col("process_desc"))
    kind = F.when(desc.contains("finder"), "finder").when(desc.contains("scraper"), "scraper").otherwise("other")
    crashed = F.col("end_date").isNull()
    return process_log.select(
        "process_log_id", kind.alias("kind"), "user", "host", "start_date", "end_date",
        F.when(crashed, "crashed").otherwise("finished").alias("state"),
        F.when(~crashed, timing.whole_seconds(F.col("start_date"), F.col("end_date")))
        .cast("bigint").alias("duration_seconds"),
    )


def registry_integrity_check(
    ads: DataFrame, archive: DataFrame, groups: DataFrame, process_log: DataFrame
) -> DataFrame:
    """Broken references and duplicate URLs, one row per finding."""
    group_ids = groups.select(F.col("ad_group_id").alias("_ref")).distinct()
    run_ids = process_log.select(F.col("process_log_id").alias("_ref")).distinct()

    def missing(df: DataFrame, table: str, id_col: str, ref_col: str, refs: DataFrame, problem: str) -> DataFrame:
        rows = df.where(F.col(ref_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(ref_col).alias("_ref"))
        return rows.join(refs, "_ref", "left_anti").select(
            F.lit(table).alias("table"), "id", F.lit(problem).alias("problem")
        )

    dup_keys = ads.groupBy("source_id", "card_url").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    dups = ads.join(dup_keys.select("source_id", "card_url"), ["source_id", "card_url"]).select(
        F.lit("ads").alias("table"), F.col("ads_id").alias("id"), F.lit("duplicate_url").alias("problem")
    )
    parts = [
        missing(ads, "ads", "ads_id", "ad_group_id", group_ids, "missing_group"),
        missing(ads, "ads", "ads_id", "insert_process_log_id", run_ids, "missing_insert_run"),
        missing(ads, "ads", "ads_id", "change_status_process_log_id", run_ids, "missing_change_run"),
        dups,
        missing(archive, "ads_archive", "row_id", "ad_group_id", group_ids, "missing_group"),
        missing(archive, "ads_archive", "row_id", "change_status_process_log_id", run_ids, "missing_change_run"),
        missing(groups, "ad_groups", "ad_group_id", "process_log_id", run_ids, "missing_run"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", F.col("id").cast("bigint").alias("id"), "problem")
