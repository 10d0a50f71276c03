"""Market reports over valid cards: price trends, timelines and comparisons, and how often fields are filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions import timing
from adtrail.functions.tokenize import EN_DASH
from adtrail.operators import registry

CHECKED_FIELDS = [
    "gallery", "card_id", "url", "title", "price_primary", "price_history", "options", "vehicle_history",
    "comment", "location", "labels", "description",
]


def price_trend(valid: DataFrame) -> DataFrame:
    """Cards, listings and exact median price per vehicle and UTC week (Monday start)."""
    week = F.window("scrap_date", "7 days", startTime="4 days").start
    return (
        valid.where(F.col("scrap_date").isNotNull())
        .groupBy("vehicle", F.to_date(F.date_format(week, "yyyy-MM-dd")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count_distinct("url").alias("listings"),
            F.median(F.col("price_usd").cast("double")).alias("median_price"),
        )
    )


def against_market(valid: DataFrame) -> DataFrame:
    """Each listing's latest price beside the median of listings of the same vehicle and model year."""
    usable = valid.where(
        F.col("url").isNotNull() & F.col("scrap_date").isNotNull() & F.col("year").isNotNull() & F.col("vehicle").rlike(r"\S")
    )
    order = F.struct("scrap_date", "input_file_name", -F.col("price_usd"))
    newest = usable.groupBy("url").agg(F.max(order).alias("newest"))
    latest = (
        usable.join(newest, "url").where(order == F.col("newest"))
        .groupBy("url").agg(F.min(F.struct("title", "vehicle", "year", "price_usd", "scrap_date")).alias("row"))
        .select("url", "row.vehicle", "row.year", "row.price_usd", "row.scrap_date")
    )
    price = F.col("price_usd").cast("double")
    market = latest.groupBy("vehicle", "year").agg(F.count(F.lit(1)).alias("comparables"), F.median(price).alias("market_price"))
    below = F.try_divide(F.col("market_price") - price, F.col("market_price")) * F.lit(100.0)
    return latest.join(market, ["vehicle", "year"]).select(
        "url", "vehicle", "year", "price_usd", "scrap_date", "comparables", "market_price", below.alias("below_pct")
    )


def price_timeline(valid: DataFrame, history: DataFrame) -> DataFrame:
    """Every price of a listing by day, and whether the site stated it, a scrape saw it, or both.

    ``history`` has (url, date, price): the price-history entries of the cards.
    """
    stated = history.select("url", F.col("date").alias("price_date"), F.col("price").alias("price_usd"), F.lit(True).alias("stated"))
    seen_on = F.to_date(F.date_format("scrap_date", "yyyy-MM-dd"))
    observed = valid.select("url", seen_on.alias("price_date"), "price_usd", F.lit(False).alias("stated"))
    both = stated.unionByName(observed).dropna(subset=["url", "price_date", "price_usd"])
    return both.groupBy("url", "price_date", "price_usd").agg(
        F.bool_or("stated").alias("stated"), F.bool_or(~F.col("stated")).alias("observed")
    )


def field_fill(cards: DataFrame) -> DataFrame:
    """Per UTC scrape day and raw field: cards, cards where the field has a value, and their share."""

    def has_value(name: str):
        if cards.schema[name].dataType.typeName() == "array":
            return F.coalesce(F.size(name) > 0, F.lit(False))
        return F.coalesce(~F.trim(name).isin("", EN_DASH), F.lit(False))

    day = F.to_date(F.date_format("scrap_date", "yyyy-MM-dd")).alias("scrap_day")
    counts = cards.groupBy(day).agg(
        F.count(F.lit(1)).alias("cards"), *[F.count_if(has_value(name)).alias(name) for name in CHECKED_FIELDS]
    )
    rows = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("filled")) for name in CHECKED_FIELDS])
    return counts.select("scrap_day", "cards", F.inline(rows)).select(
        "scrap_day", "field", "cards", "filled", (F.col("filled") / F.col("cards")).alias("fill_rate")
    )


def inventory_turnover(cards: DataFrame, ads: DataFrame, archive: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Listings first seen and listings delisted, per dealer address and UTC week (Monday start).

    A listing belongs to the last address its cards state.  Delistings come from
    the archive and from scrape outcomes not archived yet; one that both report
    in the same week counts once.
    """
    located = F.when(F.col("location").rlike(r"\S"), F.struct((-F.unix_micros("scrap_date")).alias("age"), "location"))
    listings = cards.where(F.col("url").isNotNull() & F.col("scrap_date").isNotNull()).groupBy("url").agg(
        F.min("scrap_date").alias("first"), F.min(located)["location"].alias("dealer")
    )
    delisted = F.col("ad_status") == registry.DELISTED
    archived = archive.where(delisted).select(registry.ad_url().alias("url"), F.col("change_status_date").alias("at"))
    attempts = outcomes.where(delisted).select("ads_id", F.col("attempted_at").alias("at"))
    attempts = attempts.join(ads.select("ads_id", registry.ad_url().alias("url")), "ads_id").select("url", "at")
    gone = archived.unionByName(attempts).select("url", timing.week_start(F.col("at")).alias("week_start")).distinct()
    gone = gone.join(listings.select("url", "dealer"), "url").select("dealer", "week_start", F.lit(False).alias("arrived"))
    arrived = listings.select("dealer", timing.week_start(F.col("first")).alias("week_start"), F.lit(True).alias("arrived"))
    return arrived.unionByName(gone).groupBy("dealer", "week_start").agg(
        F.count_if("arrived").alias("first_seen"), F.count_if(~F.col("arrived")).alias("delisted")
    )
