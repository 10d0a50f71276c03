"""Card fields built from the raw page parts with native Spark expressions.

The DOM pass (``operators.pages``) yields texts and lists; here they become
the packed card strings (labels, description, price and vehicle history),
maps and arrays.  No Python runs in these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import text as text_fn
from adtrail.functions import tokenize
from adtrail.operators import pages

P = "parts"

# Spec keys a US listing must carry, in reporting order.
REQUIRED_SPECS = [
    "transmission", "engine", "fuel type", "mileage", "drivetrain", "exterior color", "interior color", "vin",
]
EN_DASH = "–"
NEXT_DATA_ADVERT = "$.props.initialState.advert.advert"
NEXT_DATA_SIMILAR = "$.props.initialState.advert.similarAdverts"


def _p(name: str) -> Column:
    return F.col(f"{P}.{name}")


def listing_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Listing pages of one site that have their main block (overview or card)."""
    return parsed.where((F.col("kind") == kind) & F.coalesce(_p("has_root"), F.lit(False)))


def spec_map() -> Column:
    """dt -> first dd text node; keys trimmed and lower-cased, last repeat wins."""
    pairs = F.transform(
        F.coalesce(_p("specs"), F.array()),
        lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"), e["value"].alias("value")),
    )
    return tokenize.last_wins_map(pairs)


def missing_specs(specs: Column) -> Column:
    required = F.array(*[F.lit(k) for k in REQUIRED_SPECS])
    return F.filter(required, lambda k: ~F.array_contains(F.map_keys(specs), k))


def spec(specs: Column, key: str) -> Column:
    return F.try_element_at(specs, F.lit(key))


def card_id_choice(specs: Column) -> tuple[Column, Column]:
    """Stock number, else VIN; a value counts unless '' or '-'."""
    stock = spec(specs, "stock #")
    vin = spec(specs, "vin")
    stock_ok = stock.isNotNull() & ~stock.isin("", "-")
    vin_ok = vin.isNotNull() & ~vin.isin("", "-")
    card_id = F.when(stock_ok, stock).when(vin_ok, vin)
    source = F.when(stock_ok, F.lit("stock")).when(vin_ok, F.lit("vin"))
    return card_id, source


def bodystyle() -> Column:
    return F.get_json_object(_p("badge_payload"), "$.bodystyle")


def _no_commas(c: Column) -> Column:
    return F.translate(c, ",", " ")


def us_description(specs: Column, title: Column, body: Column) -> Column:
    """'<word>, <transmission>, <engine>, <fuel>[ (<mpg> mpg)], <mileage> | <body>, <drive>, <color>'."""
    mpg = F.trim(spec(specs, "mpg"))
    mpg_part = F.when(
        mpg.isNull() | mpg.isin("", EN_DASH, f"0{EN_DASH}0"), F.lit("")
    ).otherwise(F.concat(F.lit(" ("), _no_commas(mpg), F.lit(" mpg)")))

    def v(key: str) -> Column:
        return _no_commas(spec(specs, key))

    return F.concat(
        _no_commas(F.substring_index(title, " ", 1)), F.lit(", "),
        v("transmission"), F.lit(", "), v("engine"), F.lit(", "), v("fuel type"), mpg_part, F.lit(", "),
        v("mileage"), F.lit(" | "), _no_commas(body), F.lit(", "), v("drivetrain"), F.lit(", "),
        v("exterior color"),
    )


def by_description() -> Column:
    return F.concat(_p("params"), F.lit(" | "), _p("description"))


def price_history_text() -> Column:
    """'d1: p1 | d2: p2 ' from three-cell rows; '' unless every row has three cells."""
    rows = _p("price_rows")
    packed = F.array_join(F.transform(rows, lambda r: F.concat(r[0], F.lit(": "), r[2], F.lit(" | "))), "")
    ok = rows.isNotNull() & (F.size(rows) > 0) & F.forall(rows, lambda r: F.size(r) == 3)
    return F.when(ok, packed.substr(F.lit(1), F.length(packed) - F.lit(2))).otherwise(F.lit(""))


def vehicle_history_text() -> Column:
    packed = F.array_join(
        F.transform(
            F.coalesce(_p("history"), F.array()),
            lambda e: F.concat(e["key"], F.lit(": "), F.array_join(e["nodes"], "|"), F.lit(" | ")),
        ),
        "",
    )
    trimmed = F.when(F.length(packed) >= 2, packed.substr(F.lit(1), F.length(packed) - F.lit(2))).otherwise(
        F.lit("")
    )
    return F.when(F.coalesce(_p("has_history"), F.lit(False)), trimmed).otherwise(F.lit(""))


def us_labels(specs: Column) -> Column:
    vin = spec(specs, "vin")
    badges = F.transform(F.coalesce(_p("badges"), F.array()), lambda b: b["text"])
    tail = F.when(
        vin.isNotNull(),
        F.concat(
            F.array(F.concat(F.lit("VIN: "), vin)),
            F.when(_p("has_warranty"), F.array(F.lit("Included warranty"))).otherwise(F.array().cast("array<string>")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.array_join(F.concat(badges, tail), "|")


def by_labels() -> Column:
    names = F.transform(
        F.coalesce(_p("badges"), F.array()),
        lambda b: F.when(b["kind"] == "badge--top", F.lit("Top")).otherwise(b["text"]),
    )
    return F.array_join(names, "|")


def comment_text() -> Column:
    joined = F.array_join(_p("comment_nodes"), "|")
    return F.coalesce(F.replace(joined, F.lit("\n"), F.lit("|")), F.lit(""))


def text_fields(site: str) -> dict[str, Column]:
    us = site == "US"
    return {
        "title": _p("title"),
        "price_primary": _p("price_primary"),
        "price_secondary": F.lit(None).cast("string") if us else _p("price_secondary"),
        "comment": comment_text(),
        "location": F.coalesce(_p("location"), F.lit("")),
        "exchange": F.lit(None).cast("string") if us else _p("exchange"),
    }


def us_options() -> Column:
    return F.coalesce(_p("groups"), F.array().cast(schemas.OPTIONS))


def embedded_state() -> dict[str, Column]:
    """BY page state: advert JSON, id, public URL, photos and properties.

    The whole script must parse; if any piece is missing all five are NULL.
    """
    state = F.try_parse_json(_p("next_data"))
    advert = F.try_variant_get(state, NEXT_DATA_ADVERT, "variant")
    cols = {
        "advert_id": F.try_variant_get(advert, "$.id", "bigint"),
        "public_url": F.try_variant_get(advert, "$.publicUrl", "string"),
        "advert": F.to_json(advert),
        "photos": F.to_json(F.try_variant_get(advert, "$.photos", "variant")),
        "properties": F.to_json(F.try_variant_get(advert, "$.properties", "variant")),
    }
    complete = None
    for c in cols.values():
        complete = c.isNotNull() if complete is None else (complete & c.isNotNull())
    return {name: F.when(complete, c) for name, c in cols.items()}


def similar_adverts() -> Column:
    state = F.try_parse_json(_p("next_data"))
    return F.try_variant_get(state, NEXT_DATA_SIMILAR, "array<struct<id:bigint,publicUrl:string>>")


def url_slug_columns(url: Column) -> dict[str, Column]:
    host = F.try_parse_url(url, F.lit("HOST"))
    path = F.try_parse_url(url, F.lit("PATH"))
    site = F.when((host == pages.US_HOST) & path.startswith("/vehicledetail/"), F.lit("US")).when(
        (host == pages.BY_HOST) & path.rlike("[0-9]$"), F.lit("BY")
    )
    base = F.when(site == "US", F.substring_index(url, "?", 1)).otherwise(url)
    slug = F.translate(base, "/.:", "---")
    return {
        "site": site,
        "slug": slug,
        "card_id": F.when(site == "BY", F.substring_index(slug, "-", -1)),
        "has_query": url.contains("?"),
    }


def us_cards(parsed: DataFrame) -> DataFrame:
    """US listing pages -> cards with the landed schema plus ``parse_error``."""
    rows = listing_rows(parsed, pages.US_LISTING)
    specs = spec_map()
    card_id, _ = card_id_choice(specs)
    body = bodystyle()
    staged = rows.select(
        "url", "fetched_at", card_id.alias("card_id"), specs.alias("specs"), body.alias("body"), P
    ).where(F.col("card_id").isNotNull())
    error = (
        _p("title").isNull() | _p("price_primary").isNull() | F.col("body").isNull()
        | (F.size(missing_specs(F.col("specs"))) > 0)
    )
    fields = {
        "title": _p("title"),
        "price_primary": _p("price_primary"),
        "price_history": price_history_text(),
        "options": us_options(),
        "vehicle_history": vehicle_history_text(),
        "comment": comment_text(),
        "location": F.coalesce(_p("location"), F.lit("")),
        "labels": us_labels(F.col("specs")),
        "description": us_description(F.col("specs"), _p("title"), F.col("body")),
        "gallery": F.coalesce(_p("gallery"), F.array().cast("array<string>")),
    }
    out = staged.withColumn("parse_error", error).select(
        "card_id", "url", "parse_error", "fetched_at",
        *[F.when(~F.col("parse_error"), c).alias(n) for n, c in fields.items()],
    )
    return out.select(
        *[f.name if f.name != "scrap_date" else F.col("fetched_at").alias("scrap_date") for f in schemas.CARD_FIELDS.fields],
        "parse_error",
    )


BY_REQUIRED = ["title", "price_primary", "price_secondary", "exchange", "params", "description"]


def by_card_errors(parsed: DataFrame) -> DataFrame:
    """BY listing pages with a card block that lacks a required part."""
    rows = listing_rows(parsed, pages.BY_LISTING)
    parts = [F.when(_p(name).isNull(), F.lit(name)) for name in BY_REQUIRED]
    parts.append(F.when(~F.coalesce(_p("has_options_wrap"), F.lit(False)), F.lit("options")))
    missing = F.array_compact(F.array(*parts))
    return rows.select("url", "fetched_at", missing.alias("missing")).where(F.size("missing") > 0)


def by_cards(parsed: DataFrame) -> DataFrame:
    """BY listing pages with every required block -> the BY card table."""
    rows = listing_rows(parsed, pages.BY_LISTING)
    complete = (
        _p("title").isNotNull() & _p("price_primary").isNotNull() & _p("price_secondary").isNotNull()
        & _p("exchange").isNotNull() & _p("params").isNotNull() & _p("description").isNotNull()
        & F.coalesce(_p("has_options_wrap"), F.lit(False))
    )
    ok = rows.where(complete)
    cols = url_slug_columns(F.col("url"))
    tf = text_fields("BY")
    plain = text_fn.plain_spaces
    return ok.select(
        cols["card_id"].alias("card_id"),
        plain(tf["title"]).alias("title"),
        plain(tf["price_primary"]).alias("price_primary"),
        plain(tf["price_secondary"]).alias("price_secondary"),
        plain(tf["location"]).alias("location"),
        plain(by_labels()).alias("labels"),
        plain(tf["comment"]).alias("comment"),
        plain(by_description()).alias("description"),
        plain(tf["exchange"]).alias("exchange"),
        F.col("fetched_at").alias("scrap_date"),
        F.col("url").alias("_url"),
        F.coalesce(_p("gallery"), F.array().cast("array<string>")).alias("_gallery"),
        F.coalesce(_p("groups"), F.array().cast(schemas.OPTIONS)).alias("_options"),
    )
