"""Reports over parsed cards: latest observations, price changes, summaries,
duplicates and conflicts.

Aggregations rely on Spark's partial (map-side) aggregation, so a hot key such
as a stock number shared by a dealer group is combined inside each task before
the shuffle.  Consecutive observations of a listing come from a
range-partitioned ordered scan (``operators.sequence``), so even a listing with
a large share of all rows is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import timing, tokenize
from adtrail.operators import sequence

# Fields compared between consecutive observations, in report order.
CHANGE_FIELDS = [
    "price_primary", "price_history", "labels", "description", "comment",
    "location", "gallery", "options",
]

LATEST_FIELDS = ["card_id", "price_usd", "milage", "year", "vehicle"]


def distinct_observations(tokenized: DataFrame) -> DataFrame:
    """Drop exact repeats of a landed row (same file read twice).

    Identity is the landed row: every card field plus its file path.
    """
    return tokenized.dropDuplicates(["input_file_name"] + [f.name for f in schemas.CARD_FIELDS.fields])


def latest_observation(valid: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per listing url: its latest valid observation and how often it was seen.

    The latest row is the maximum of (scrap_date, file) as one struct, an
    aggregate that combines partially before the shuffle.  ``extra`` names
    more columns of the latest row to carry (appended at the end).
    """
    extra = [c for c in (extra or []) if c not in LATEST_FIELDS]
    rows = distinct_observations(valid.where(F.col("url").isNotNull()))
    order = F.struct(
        F.col("scrap_date"), F.col("input_file_name"), *[F.col(c) for c in LATEST_FIELDS + extra]
    )
    agg = rows.groupBy("url").agg(
        F.max(order).alias("latest"),
        F.count(F.lit(1)).alias("observations"),
        F.min("scrap_date").alias("first_seen"),
    )
    return agg.select(
        "url",
        F.col("latest.card_id").alias("card_id"),
        F.col("latest.scrap_date").alias("scrap_date"),
        F.col("latest.price_usd").alias("price_usd"),
        F.col("latest.milage").alias("milage"),
        F.col("latest.year").alias("year"),
        F.col("latest.vehicle").alias("vehicle"),
        "observations",
        "first_seen",
        *[F.col(f"latest.{c}").alias(c) for c in extra],
    )


def price_change_events(valid: DataFrame) -> DataFrame:
    """Every change of price between consecutive distinct valid observations.

    Consecutive rows come from a range-partitioned ordered scan, so a listing
    with very many observations is split over several tasks.
    """
    rows = distinct_observations(valid.where(F.col("url").isNotNull())).select(
        "url", "scrap_date", "input_file_name", "price_usd"
    )
    paired = sequence.previous_row(rows, "url", ["scrap_date", "input_file_name"], ["price_usd"])
    paired = paired.withColumn("prev_price", F.col("_prev.price_usd"))
    changed = paired.where(F.col("prev_price").isNotNull() & (F.col("price_usd") != F.col("prev_price")))
    change = (F.col("price_usd") - F.col("prev_price")).cast("decimal(11,0)")
    return changed.select(
        "url",
        "scrap_date",
        "prev_price",
        F.col("price_usd").alias("price"),
        change.alias("change"),
        (F.try_divide(change.cast("double"), F.col("prev_price").cast("double")) * F.lit(100.0)).alias("pct_change"),
    )


def observation_changes(cards: DataFrame) -> DataFrame:
    """Which raw fields changed between consecutive observations of a listing."""
    # Long texts are replaced by hashes before the first shuffle; the NULL flags keep NULL apart from any value.
    whole = F.xxhash64(*schemas.CARD_RECORD_COLUMNS, *[F.col(c).isNull() for c in schemas.CARD_RECORD_COLUMNS])
    rows = (
        cards.where(F.col("url").isNotNull())
        .select(
            "url", "scrap_date", "file_path", whole.alias("_row"),
            *[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in CHANGE_FIELDS],
        )
        .dropDuplicates(["url", "scrap_date", "file_path", "_row"])
        .drop("_row")
    )
    paired = sequence.previous_row(rows, "url", ["scrap_date", "file_path"], ["scrap_date"] + CHANGE_FIELDS)
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in CHANGE_FIELDS])
    )
    return paired.where(F.col("_prev").isNotNull()).select(
        "url", "scrap_date", F.col("_prev.scrap_date").alias("prev_scrap_date"), changed.alias("changed")
    )


def price_band_summary(valid: DataFrame) -> DataFrame:
    return valid.groupBy("year", "price_range").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct("url").alias("listings"),
        F.min("price_usd").alias("min_price"),
        F.max("price_usd").alias("max_price"),
        F.avg(F.col("price_usd").cast("double")).alias("avg_price"),
    )


def vehicle_model_stats(valid: DataFrame) -> DataFrame:
    miles = F.col("milage").try_cast("bigint")
    return valid.groupBy("vehicle").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct("url").alias("listings"),
        F.avg(F.col("price_usd").cast("double")).alias("avg_price"),
        F.avg(miles.cast("double")).alias("avg_miles"),
        F.max("year").alias("newest_year"),
        F.min("year").alias("oldest_year"),
    )


def approx_distinct_vins(tokenized: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct VINs per model year, estimated with a mergeable HLL sketch.

    The sketch keeps exact coupons while a group is small and switches to HLL
    registers beyond that, so memory per group stays bounded.
    """
    vin = F.when(F.col("VIN") != F.lit(""), F.col("VIN"))
    agg = tokenized.groupBy("year").agg(
        F.count(F.lit(1)).alias("cards"),
        F.hll_sketch_agg(vin, lg_config_k).alias("sketch"),
    )
    return agg.select(
        "year", "cards", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("approx_vins")
    )


def approx_price_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile price per body style (rank error ~1/accuracy)."""
    q = F.percentile_approx("price_usd", [0.5, 0.9], accuracy)
    agg = valid.groupBy("body").agg(F.count(F.lit(1)).alias("cards"), q.alias("q"))
    return agg.select(
        "body",
        "cards",
        F.col("q")[0].cast("decimal(10,0)").alias("p50"),
        F.col("q")[1].cast("decimal(10,0)").alias("p90"),
    )


def top_option_items(options: DataFrame, k: int = 5) -> DataFrame:
    """The k most common items per option category (ties by item)."""
    counts = options.where(F.col("item").isNotNull()).groupBy("category", "item").agg(
        F.count(F.lit(1)).alias("cards")
    )
    w = Window.partitionBy("category").orderBy(F.col("cards").desc(), F.col("item").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("category", "item", "cards", "rank")


def spec_grouping_sets(valid: DataFrame) -> DataFrame:
    """Counts by body > drive > transmission type with every prefix subtotal."""
    agg = valid.rollup("body", "drive", "transmission_type").agg(
        F.count(F.lit(1)).alias("cards"),
        F.avg(F.col("price_usd").cast("double")).alias("avg_price"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    )
    return agg.select(
        level.cast("int").alias("level"), "body", "drive", "transmission_type", "cards", "avg_price"
    )


def dealer_state(location: Column) -> Column:
    """Two-letter state after the last ', ' of the address, else NULL."""
    tail = F.when(F.instr(location, ", ") > 0, F.substring_index(location, ", ", -1))
    token = F.substring_index(tail, " ", 1)
    return F.when(token.rlike(r"^[A-Z]{2}\z"), token)


def dealer_location_stats(valid: DataFrame) -> DataFrame:
    return valid.withColumn("state", dealer_state(F.col("location"))).groupBy("state").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct("url").alias("listings"),
        F.count_distinct("location").alias("dealers"),
        F.avg(F.col("price_usd").cast("double")).alias("avg_price"),
    )


def exact_duplicate_observations(cards: DataFrame) -> DataFrame:
    """Groups of identical landed rows (NULL equals NULL), with their size."""
    groups = cards.groupBy(*schemas.CARD_RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("file_path", "card_id", "url", "scrap_date", "copies")


def vin_conflicts(cards: DataFrame) -> DataFrame:
    vin = tokenize.extract_vin("labels")
    agg = cards.withColumn("VIN", vin).where(F.col("VIN") != F.lit("")).groupBy("VIN").agg(
        F.count_distinct("url").alias("urls"),
        F.count_distinct("title").alias("titles"),
        F.count(F.lit(1)).alias("cards"),
        F.min("scrap_date").alias("first_seen"),
        F.max("scrap_date").alias("last_seen"),
    )
    return agg.where((F.col("urls") > 1) | (F.col("titles") > 1))


def card_id_collisions(cards: DataFrame) -> DataFrame:
    """Card ids used by two or more listings, with their share of all rows."""
    total = cards.agg(F.count(F.lit(1)).alias("total"))
    agg = (
        cards.where(F.col("card_id").isNotNull() & F.col("url").isNotNull())
        .groupBy("card_id")
        .agg(F.count_distinct("url").alias("listings"), F.count(F.lit(1)).alias("cards"))
        .where(F.col("listings") >= 2)
    )
    # ``total`` is a single-row aggregate, so the broadcast size is fixed.
    return agg.crossJoin(F.broadcast(total)).select(
        "card_id", "listings", "cards", (F.col("cards") / F.col("total")).cast("double").alias("share")
    )


def gallery_image_reuse(cards: DataFrame) -> DataFrame:
    """Images shown on two or more listings; cards counts rows showing it."""
    per_row = cards.where(F.col("url").isNotNull()).select(
        "url", F.explode(F.array_distinct("gallery")).alias("image_url")
    )
    agg = per_row.where(F.col("image_url").isNotNull()).groupBy("image_url").agg(
        F.count_distinct("url").alias("listings"), F.count(F.lit(1)).alias("cards")
    )
    return agg.where(F.col("listings") >= 2)


def run_folder_time(file_path: Column) -> Column:
    """The run folder after 'json/' (yyyy-MM-dd-HH-mm-ss, UTC) as a timestamp."""
    pattern = r"json/([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})-([0-9]{2})(/|$)"
    parts = [F.regexp_extract(file_path, pattern, i).try_cast("int") for i in range(1, 7)]
    return F.try_make_timestamp(*parts, timezone=F.lit("UTC"))


def landing_late_files(cards: DataFrame, max_hours: int = 24) -> DataFrame:
    rows = cards.select("file_path", "card_id", "scrap_date", run_folder_time(F.col("file_path")).alias("run_time"))
    late = rows.where(
        F.col("run_time").isNotNull()
        & (F.col("run_time") > F.col("scrap_date") + F.make_dt_interval(hours=F.lit(max_hours)))
    )
    return late.withColumn("lag_hours", timing.whole_hours(F.col("scrap_date"), F.col("run_time")))


def weekly_make_prices(valid: DataFrame) -> DataFrame:
    """Asking prices per make and UTC week (Monday start) of the scrape.

    Weeks come from 7-day event-time windows aligned to Mondays, so the
    result does not depend on the session time zone.
    """
    week = F.window("scrap_date", "7 days", startTime="4 days")
    make = F.substring_index(F.col("vehicle"), " ", 1)
    return (
        valid.where(F.col("scrap_date").isNotNull())
        .groupBy(week.start.alias("week_start"), make.alias("make"))
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count_distinct("url").alias("listings"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            F.avg(F.col("price_usd").cast("double")).alias("avg_price"),
        )
    )


def make_price_drops(valid: DataFrame) -> DataFrame:
    """Per make: listings, listings whose asking price ever dropped, and drop sizes.

    A listing's make is the first word of the vehicle of its latest valid
    observation; drops come from the consecutive-observation price changes.
    """
    latest = latest_observation(valid).select(
        "url", F.substring_index(F.col("vehicle"), " ", 1).alias("make")
    )
    drops = (
        price_change_events(valid)
        .where(F.col("change") < 0)
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("drops"), F.sum("pct_change").alias("pct_sum"))
    )
    per_url = latest.join(drops, "url", "left")
    return per_url.groupBy("make").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("drops").isNotNull()).alias("dropped_listings"),
        F.coalesce(F.sum("drops"), F.lit(0)).cast("bigint").alias("drops"),
        (F.sum("pct_sum") / F.sum("drops")).alias("avg_drop_pct"),
    ).withColumn("drop_share", F.col("dropped_listings").cast("double") / F.col("listings").cast("double"))
