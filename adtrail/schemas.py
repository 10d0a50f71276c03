"""Fixed schemas of the card and registry tables."""

from __future__ import annotations

from pyspark.sql import types as T

OPTION_GROUP = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
OPTIONS = T.ArrayType(OPTION_GROUP)
GALLERY = T.ArrayType(T.StringType())

# The 13 card fields every landed card carries, in landing order.
CARD_FIELDS = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price_primary", T.StringType()),
        T.StructField("price_history", T.StringType()),
        T.StructField("options", OPTIONS),
        T.StructField("vehicle_history", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("gallery", GALLERY),
        T.StructField("scrap_date", T.TimestampType()),
    ]
)

# A card as stored in the card record table: the card fields plus its file.
CARD_RECORD = T.StructType([T.StructField("file_path", T.StringType())] + list(CARD_FIELDS.fields))

CARD_RECORD_COLUMNS = [f.name for f in CARD_RECORD.fields]

# Raw (direct) layer column order.
DIRECT_COLUMNS = [
    "card_id", "title", "price_primary", "price_history", "location", "labels",
    "description", "vehicle_history", "comment", "options", "gallery", "url",
    "scrap_date", "source_id", "dl_loaded_date", "input_file_name",
]

# Main typed table column order.
MAIN_COLUMNS = [
    "card_id", "vehicle", "year", "price_usd", "location", "home_delivery",
    "virtual_appointments", "included_warranty", "VIN", "transmission",
    "transmission_type", "engine", "engine_vol", "fuel", "mpg", "milage",
    "milage_unit", "body", "drive", "color", "one_owner", "accidents_or_damage",
    "clean_title", "personal_use_only", "comment", "scrap_date", "source_id",
    "dl_loaded_date",
]

# Wide tokenized record column order.
TOKENIZED_COLUMNS = [
    "card_id", "title", "vehicle", "year", "price_range", "price_primary",
    "price_usd", "price_history", "price_history_split", "location", "labels",
    "home_delivery", "virtual_appointments", "included_warranty", "VIN",
    "description", "transmission", "transmission_type", "engine", "engine_vol",
    "fuel", "mpg", "milage", "milage_unit", "body", "drive", "color", "comment",
    "vehicle_history", "vehicle_history_map", "options", "gallery", "url",
    "scrap_date", "source_id", "dl_loaded_date", "input_file_name",
    "source_file_name",
]

REGISTRY_ADS = T.StructType(
    [
        T.StructField("ads_id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("card_url", T.StringType()),
        T.StructField("ad_group_id", T.LongType()),
        T.StructField("insert_process_log_id", T.LongType()),
        T.StructField("insert_date", T.TimestampType()),
        T.StructField("change_status_process_log_id", T.LongType()),
        T.StructField("ad_status", T.IntegerType()),
        T.StructField("change_status_date", T.TimestampType()),
    ]
)
ADS_COLUMNS = [f.name for f in REGISTRY_ADS.fields]
ARCHIVE_COLUMNS = ["row_id"] + ADS_COLUMNS
