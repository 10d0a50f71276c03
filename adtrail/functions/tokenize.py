"""Column builders that parse the packed text fields of a card.

Every builder returns a native Spark ``Column``: the tokenizer runs in the JVM
with no Python per row (the few higher-order functions over short arrays run
interpreted inside the same stage).  All of them are safe with ANSI mode on
(``try_cast``, ``get``, ``try_element_at``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH = "–"

# '$' then 1-10 digits with a comma between every group of three.
PRICE_PATTERN = r"^\$([0-9]{1,3}(,[0-9]{3}){0,2}|[0-9](,[0-9]{3}){3})\z"

# Ordered transmission classes: the first substring hit wins.
TRANSMISSION_CLASSES = [
    ("IVT", ["IVT"]),
    ("CVT", ["CVT"]),
    ("DCT", ["DCT"]),
    ("DSG", ["DSG"]),
    ("Manual", ["Manual", "M/T"]),
    ("Automatic", ["Automatic", "A/T"]),
]

# Vehicle-history keys published as columns of the main table.
HISTORY_COLUMNS = {
    "one_owner": "1-owner vehicle",
    "accidents_or_damage": "Accidents or damage",
    "clean_title": "Clean title",
    "personal_use_only": "Personal use only",
}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def model_year(title: Column | str) -> Column:
    """First four characters of the title as an int when they are four digits."""
    head = F.substring(_c(title), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def vehicle_name(title: Column | str) -> Column:
    """Title from its sixth character on; '' for short titles, NULL for NULL."""
    return _c(title).substr(F.lit(6), F.lit(2147483647))


def parse_price(text: Column | str) -> Column:
    """'$19,995' -> 19995 as decimal(10,0); anything else -> NULL."""
    text = _c(text)
    digits = F.regexp_replace(text, "[$,]", "")
    return F.when(text.rlike(PRICE_PATTERN), digits.try_cast("decimal(10,0)"))


def price_range(price_usd: Column | str) -> Column:
    """10,000-wide price band such as '10000-19999', or 'Unknown'."""
    lo = (F.floor(_c(price_usd) / F.lit(10000)) * F.lit(10000)).cast("bigint")
    band = F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(9999)).cast("string"))
    return F.coalesce(band, F.lit("Unknown"))


def split_price_history(price_history: Column | str) -> Column:
    """Trimmed history split on ' | '; NULL when NULL or blank."""
    trimmed = F.trim(_c(price_history))
    return F.when(trimmed != F.lit(""), F.split(trimmed, r" \| "))


def label_flag(labels: Column | str, text: str) -> Column:
    """'Y' when labels contain ``text`` (case-sensitive), else 'N'."""
    return F.when(_c(labels).contains(text), F.lit("Y")).otherwise(F.lit("N"))


def extract_vin(labels: Column | str) -> Column:
    """Text after the first 'VIN: ' up to the next '|'; '' when absent."""
    return F.coalesce(F.regexp_extract(_c(labels), r"VIN: ([^|]*)", 1), F.lit(""))


def description_parts(description: Column | str) -> Column:
    """The description split on ', ' (read it with ``F.get``, 0-based)."""
    return F.split(_c(description), ", ")


def classify_transmission(transmission: Column | str) -> Column:
    """First case-sensitive class hit, else ''."""
    transmission = _c(transmission)
    out = None
    for label, needles in TRANSMISSION_CLASSES:
        cond = None
        for needle in needles:
            hit = transmission.contains(needle)
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(""))


def engine_volume(engine: Column | str) -> Column:
    """First number followed by an optional space and 'L', in cc; else NULL."""
    num = F.regexp_extract(_c(engine), r"([0-9]+(\.[0-9]+)?) ?L", 1)
    return F.round(num.try_cast("double") * F.lit(1000.0))


def fuel_name(part: Column) -> Column:
    return F.substring_index(part, " ", 1)


def fuel_economy(part: Column) -> Column:
    """Content of the final parenthesised text of the fuel part, else ''."""
    return F.coalesce(F.regexp_extract(part, r"\(([^(]*)\)\z", 1), F.lit(""))


def mileage_digits(part: Column) -> Column:
    """First digit run of the mileage part (before '|', spaces removed)."""
    before = F.replace(F.substring_index(part, "|", 1), F.lit(" "), F.lit(""))
    return F.coalesce(F.regexp_extract(before, "[0-9]+", 0), F.lit(""))


def body_style(part: Column) -> Column:
    """Text after ' | ' in the mileage part, NULL if absent."""
    at = F.locate(" | ", part)
    return F.when(at > 0, part.substr(at + F.lit(3), F.lit(2147483647)))


def history_pairs(vehicle_history: Column | str) -> Column:
    """'key: value | key: value ' -> array of (key, value), in text order."""
    pieces = F.split(F.trim(F.coalesce(_c(vehicle_history), F.lit(""))), r" \| ")
    return F.transform(
        F.filter(pieces, lambda p: F.instr(p, ": ") > 0),
        lambda p: F.struct(
            F.trim(F.substring_index(p, ": ", 1)).alias("key"),
            F.trim(p.substr(F.instr(p, ": ") + F.lit(2), F.lit(2147483647))).alias("value"),
        ),
    )


def last_wins_map(pairs: Column) -> Column:
    """Map from (key, value) pairs where a repeated key keeps its last value.

    In the reversed list a pair survives when its key first appears at its own
    position; the map is built from those pairs.  This compares every pair with
    all keys, so it is left out where no key is repeated or NULL.
    """
    keys = pairs["key"]
    repeated = F.size(F.array_distinct(F.array_compact(keys))) < F.size(keys)
    rev = F.reverse(pairs)
    rev_keys = F.transform(rev, lambda e: e["key"])
    kept = F.filter(rev, lambda e, i: F.array_position(rev_keys, e["key"]) == i + F.lit(1))
    return F.map_from_entries(F.when(repeated, F.reverse(kept)).otherwise(pairs))


def vehicle_history_map(vehicle_history: Column | str) -> Column:
    """'key: value | key: value ' -> map; the last value of a repeated key wins."""
    return last_wins_map(history_pairs(vehicle_history))


def archive_path(file_path: Column | str) -> Column:
    return F.replace(_c(file_path), F.lit("scrapped_data/"), F.lit("archived_data/"))


def title_price_columns(title: str = "title", price: str = "price_primary") -> dict[str, Column]:
    price_usd = parse_price(price)
    return {
        "year": model_year(title),
        "vehicle": vehicle_name(title),
        "price_usd": price_usd,
        "price_range": price_range(price_usd),
    }


def label_columns(labels: str = "labels") -> dict[str, Column]:
    return {
        "home_delivery": label_flag(labels, "Home Delivery"),
        "virtual_appointments": label_flag(labels, "Virtual Appointments"),
        "included_warranty": label_flag(labels, "Included warranty"),
        "VIN": extract_vin(labels),
    }


def description_columns(description: str = "description", parts: Column | None = None) -> dict[str, Column]:
    """Columns parsed from the description; all NULL for a NULL description.

    ``parts`` is a column that already holds its :func:`description_parts`.
    """
    parts = description_parts(description) if parts is None else parts
    transmission = F.get(parts, 1)
    engine = F.get(parts, 2)
    fuel_part = F.get(parts, 3)
    mileage_part = F.get(parts, 4)
    present = F.col(description).isNotNull()
    cols = {
        "transmission": transmission,
        "transmission_type": classify_transmission(transmission),
        "engine": engine,
        "engine_vol": engine_volume(engine),
        "fuel": fuel_name(fuel_part),
        "mpg": fuel_economy(fuel_part),
        "milage": mileage_digits(mileage_part),
        "milage_unit": F.lit("mi."),
        "body": body_style(mileage_part),
        "drive": F.get(parts, 5),
        "color": F.get(parts, 6),
    }
    return {name: F.when(present, col) for name, col in cols.items()}


def history_columns(
    price_history: str = "price_history",
    vehicle_history: str = "vehicle_history",
    file_path: str = "file_path",
    pairs: Column | None = None,
) -> dict[str, Column]:
    """Columns parsed from both histories; ``pairs`` is a column that already holds the :func:`history_pairs`."""
    return {
        "price_history_split": split_price_history(price_history),
        "vehicle_history_map": vehicle_history_map(vehicle_history) if pairs is None else last_wins_map(pairs),
        "source_file_name": archive_path(file_path),
    }
