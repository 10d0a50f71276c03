"""Card table operators: tokenizing, validity, and the published tables.

All of these are narrow transformations (projections, filters, generators):
none shuffles, so they run as one scan-to-write stage per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import quality, tokenize

AUDIT = ["scrap_date", "source_id", "dl_loaded_date"]


def tokenize_cards(cards: DataFrame) -> DataFrame:
    """The wide typed record: raw fields, lineage and every parsed column.

    ``cards`` carries the card fields plus ``input_file_name``, ``source_id``
    and ``dl_loaded_date`` (see ``sources.cards.add_lineage``).  One row in,
    one row out.
    """
    # Columns of their own, so that each text is split once and not again for every column parsed from it.
    cards = cards.withColumns(
        {"description_parts": tokenize.description_parts("description"), "history_pairs": tokenize.history_pairs("vehicle_history")}
    )
    parsed = {}
    parsed.update(tokenize.title_price_columns())
    parsed.update(tokenize.label_columns())
    parsed.update(tokenize.description_columns(parts=F.col("description_parts")))
    parsed.update(tokenize.history_columns(file_path="input_file_name", pairs=F.col("history_pairs")))
    return cards.withColumns(parsed).select(*schemas.TOKENIZED_COLUMNS)


def valid_cards(tokenized: DataFrame) -> DataFrame:
    """Cards passing the validity rule (repeats kept)."""
    return tokenized.where(quality.is_valid())


def rejected_cards(tokenized: DataFrame) -> DataFrame:
    """Cards failing the rule, with the list of failed checks; the exact complement."""
    return tokenized.where(~quality.is_valid()).select(
        "input_file_name", "card_id", "scrap_date", quality.rejection_reasons().alias("reasons")
    )


def card_direct(cards: DataFrame) -> DataFrame:
    """The raw layer: card fields and lineage, unchanged."""
    return cards.select(*schemas.DIRECT_COLUMNS)


def card_main(valid: DataFrame) -> DataFrame:
    """Main typed table from valid tokenized cards."""
    history = {name: F.try_element_at("vehicle_history_map", F.lit(key)) for name, key in tokenize.HISTORY_COLUMNS.items()}
    return valid.withColumns(history).select(*schemas.MAIN_COLUMNS)


def card_options(valid: DataFrame) -> DataFrame:
    """One row per option item: groups, then items (inner generators)."""
    groups = valid.select("card_id", F.inline("options"), *AUDIT)
    return groups.select("card_id", "category", F.explode("items").alias("item"), *AUDIT)


def card_info(valid: DataFrame) -> DataFrame:
    return valid.select("card_id", "url", "source_file_name", *AUDIT)


def card_gallery(valid: DataFrame) -> DataFrame:
    """One row per gallery image, numbered from 0."""
    return valid.select(
        "card_id", F.posexplode("gallery").alias("num", "url"), *AUDIT
    ).select("card_id", "num", "url", *AUDIT)


def card_price_history(valid: DataFrame) -> DataFrame:
    """One row per history entry; a malformed date or price becomes NULL."""
    entries = valid.select("card_id", F.explode("price_history_split").alias("entry"), *AUDIT)
    date_text = F.substring_index("entry", ": ", 1)
    at = F.instr("entry", ": ")
    price_text = F.when(at > 0, F.col("entry").substr(at + F.lit(2), F.lit(2147483647)))
    return entries.select(
        "card_id",
        two_digit_year_date(date_text).alias("date"),
        tokenize.parse_price(price_text).alias("price"),
        *AUDIT,
    )


def two_digit_year_date(text) -> F.Column:
    """'M/d/yy' as a date in 2000-2099; NULL unless it is a real date."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
    iso = F.regexp_replace(text, pattern, "20$3-$1-$2")
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), iso.try_cast("date"))
