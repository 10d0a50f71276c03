"""Card parsing and publishing jobs over the landed card table.

Each public function takes a session and the folder holding the input tables
and returns a DataFrame.  Jobs that write (the batch ETL, round trips) write
under a fresh folder of the session's checkpoint root and return what they
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import text, tokenize
from adtrail.operators import analytics, market, quarantine, tables
from adtrail.plans import batch_etl
from adtrail.session import work_path
from adtrail.sources import cards as card_source
from adtrail.sources import sinks

# A repeatable load stamp for ``dl_loaded_date``; pass ``None`` for the clock.
DEFAULT_LOAD_TIME = "2023-07-01 00:00:00"
DEFAULT_RUN = "2023-07-01-00-00-00"
SOURCE_ID = card_source.DEFAULT_SOURCE_ID

TimeLike = dt.datetime | str | None


def landed_cards(
    spark: SparkSession, tables_dir: str, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Card records with lineage columns."""
    raw = card_source.read_card_records(spark, tables_dir)
    return card_source.add_lineage(raw, source_id, load_time)


def tokenized_cards(
    spark: SparkSession, tables_dir: str, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """The wide parsed record of every card record, with lineage."""
    return tables.tokenize_cards(landed_cards(spark, tables_dir, source_id, load_time))


def valid_tokenized(
    spark: SparkSession, tables_dir: str, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Parsed cards that pass the validity rule (repeats kept)."""
    return tables.valid_cards(tokenized_cards(spark, tables_dir, source_id, load_time))


# ---------------------------------------------------------------- parsing


def parse_title_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model year, vehicle, whole-dollar price and price band of each card."""
    cards = card_source.read_card_records(spark, tables_dir)
    cols = tokenize.title_price_columns()
    return cards.select(
        "file_path", "title", cols["year"].alias("year"), cols["vehicle"].alias("vehicle"),
        "price_primary", cols["price_usd"].alias("price_usd"), cols["price_range"].alias("price_range"),
    )


def parse_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badge flags and VIN of each card."""
    cards = card_source.read_card_records(spark, tables_dir)
    cols = tokenize.label_columns()
    return cards.select("file_path", "labels", *[c.alias(n) for n, c in cols.items()])


def parse_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transmission, engine, fuel, economy, mileage, body, drive and color."""
    cards = card_source.read_card_records(spark, tables_dir)
    cols = tokenize.description_columns()
    order = [
        "transmission", "transmission_type", "engine", "engine_vol", "fuel", "mpg",
        "milage", "milage_unit", "body", "drive", "color",
    ]
    return cards.select("file_path", "description", *[cols[n].alias(n) for n in order])


def parse_history_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-history entries, vehicle-history map and archive path."""
    cards = card_source.read_card_records(spark, tables_dir)
    cols = tokenize.history_columns()
    return cards.select("file_path", *[c.alias(n) for n, c in cols.items()])


def card_tokenized_intermediate(
    spark: SparkSession, tables_dir: str, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """The wide typed record of every landed card."""
    return tokenized_cards(spark, tables_dir, source_id, load_time)


def normalize_special_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string value, nested ones included, with special spaces made plain."""
    cards = card_source.read_card_records(spark, tables_dir)
    return text.normalize_spaces(cards)


# ---------------------------------------------------------------- tables


def card_direct_table(
    spark: SparkSession, tables_dir: str, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """The raw layer, written as Parquet and read back."""
    path = work_path(spark, "card_direct")
    sinks.write_table(tables.card_direct(landed_cards(spark, tables_dir, source_id, load_time)), path)
    return sinks.read_table(spark, path)


def rejected_cards(spark: SparkSession, tables_dir: str, root: str | None = None, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Write cards failing validation, with their reasons, to the bad-data table in ``root`` (default: a new folder)."""
    path = batch_etl.run_folder(batch_etl.table_paths(root or work_path(spark, "rejected_cards"))[batch_etl.BAD_DATA], run_id)
    sinks.write_table(tables.rejected_cards(tokenized_cards(spark, tables_dir)), path)
    return sinks.read_table(spark, path)


def card_main_table(
    spark: SparkSession, tables_dir: str, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """The main typed table of valid cards."""
    return tables.card_main(valid_tokenized(spark, tables_dir, source_id, load_time))


def card_options_table(
    spark: SparkSession, tables_dir: str, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """One row per option item of each valid card."""
    return tables.card_options(valid_tokenized(spark, tables_dir, source_id, load_time))


def card_info_table(
    spark: SparkSession, tables_dir: str, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Listing URL and archive path of each valid card."""
    return tables.card_info(valid_tokenized(spark, tables_dir, source_id, load_time))


def card_gallery_table(
    spark: SparkSession, tables_dir: str, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """One row per gallery image of each valid card, numbered from 0."""
    return tables.card_gallery(valid_tokenized(spark, tables_dir, source_id, load_time))


def card_price_history_table(
    spark: SparkSession, tables_dir: str, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """One row per past price entry of each valid card, as date and price."""
    return tables.card_price_history(valid_tokenized(spark, tables_dir, source_id, load_time))


def file_dispositions(spark: SparkSession, tables_dir: str, root: str | None = None, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Archive-or-bad-data decision for every landed file.

    Decisions are appended to the table in ``root`` (default: a new folder), and
    files that an earlier run decided there are skipped.
    """
    root = root or work_path(spark, "file_dispositions")
    decided = batch_etl.read_decisions(spark, root, exclude_run=run_id)
    fresh = quarantine.skip_decided(tokenized_cards(spark, tables_dir), decided, "input_file_name")
    batch_etl.record_dispositions(fresh, root, run_id)
    return batch_etl.read_decisions(spark, root).drop("load_id", "landed")


# ---------------------------------------------------------------- round trips


def csv_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw layer written as headed CSV (nested columns as JSON) and read back."""
    direct = tables.card_direct(landed_cards(spark, tables_dir))
    path = work_path(spark, "card_direct_csv")
    sinks.write_csv_table(direct, path)
    return sinks.read_csv_table(spark, path, direct.schema)


def card_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main table plus price band, in year=/price_range= folders, read back."""
    valid = valid_tokenized(spark, tables_dir)
    main = tables.card_main(valid).withColumn(
        "price_range", tokenize.price_range(F.col("price_usd"))
    )
    path = work_path(spark, "card_main_partitioned")
    sinks.write_table(main, path, partition_by=["year", "price_range"])
    back = sinks.read_table(spark, path, schema=main.schema)
    return back.select(*main.columns)


def land_cards_json(spark: SparkSession, tables_dir: str, run: str = "2023-07-01-00-00-00") -> DataFrame:
    """Cards landed as JSON Lines under run=/year=/price_range=, read back."""
    from adtrail.operators import landing

    cards = card_source.read_card_records(spark, tables_dir)
    path = work_path(spark, "landed_cards")
    landing.land_cards_json(cards, path, run)
    return landing.read_landed_cards(spark, path)


# ---------------------------------------------------------------- reports


def latest_card_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid observation of each listing, with how often it was seen."""
    return analytics.latest_observation(valid_tokenized(spark, tables_dir))


def listing_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median asking price per vehicle and week."""
    return market.price_trend(valid_tokenized(spark, tables_dir))


def price_against_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's latest price compared with its market."""
    return market.against_market(valid_tokenized(spark, tables_dir))


def listing_price_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stated and observed prices of each listing by day."""
    valid = valid_tokenized(spark, tables_dir)
    history = tables.card_price_history(valid.withColumn("card_id", F.col("url"))).withColumnRenamed("card_id", "url")
    return market.price_timeline(valid, history)


def field_fill_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each raw card field is filled, per scrape day."""
    return market.field_fill(card_source.read_card_records(spark, tables_dir))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes between consecutive distinct valid observations of a listing."""
    return analytics.price_change_events(valid_tokenized(spark, tables_dir))


def price_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cards and their prices per model year and 10,000-dollar band."""
    return analytics.price_band_summary(valid_tokenized(spark, tables_dir))


def vehicle_model_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, mean price and mean mileage of valid cards per vehicle text."""
    return analytics.vehicle_model_stats(valid_tokenized(spark, tables_dir))


def approx_distinct_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct VINs per model year (HLL sketches)."""
    return analytics.approx_distinct_vins(tokenized_cards(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile price per body style."""
    return analytics.approx_price_quantiles(valid_tokenized(spark, tables_dir))


def top_option_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most common option items of each category among valid cards."""
    return analytics.top_option_items(tables.card_options(valid_tokenized(spark, tables_dir)))


def spec_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cards by body, drive and transmission type with prefix subtotals."""
    return analytics.spec_grouping_sets(valid_tokenized(spark, tables_dir))


def dealer_location_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cards, listings, dealers and mean price per dealer state."""
    return analytics.dealer_location_stats(valid_tokenized(spark, tables_dir))


def exact_duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical landed rows, such as a file read twice."""
    return analytics.exact_duplicate_observations(card_source.read_card_records(spark, tables_dir))


def vin_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs seen on more than one listing URL or under more than one title."""
    return analytics.vin_conflicts(card_source.read_card_records(spark, tables_dir))


def card_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card ids shared by several listings, with their share of all rows."""
    return analytics.card_id_collisions(card_source.read_card_records(spark, tables_dir))


def gallery_image_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images shown on more than one listing (stock photos, copied ads)."""
    return analytics.gallery_image_reuse(card_source.read_card_records(spark, tables_dir))


def observation_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fields that changed between consecutive observations of a listing."""
    return analytics.observation_changes(card_source.read_card_records(spark, tables_dir))


def weekly_make_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make and week: valid cards, listings and asking-price range and mean."""
    return analytics.weekly_make_prices(valid_tokenized(spark, tables_dir))


def make_price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make: how many listings cut their asking price, how often and by how much."""
    return analytics.make_price_drops(valid_tokenized(spark, tables_dir))


def landing_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card files landed in a run folder more than a day after the scrape."""
    return analytics.landing_late_files(card_source.read_card_records(spark, tables_dir))


# ---------------------------------------------------------------- batch job


def card_batch_etl(
    spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, source_id: str = SOURCE_ID, load_time: TimeLike = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Run the whole batch job into a fresh folder and return its main table."""
    from adtrail import schemas

    root = work_path(spark, "card_batch_etl")
    cards = card_source.read_card_records(spark, tables_dir)
    batch_etl.run_batch_etl(spark, cards, root, run_id, source_id, load_time)
    return batch_etl.read_output(spark, root, "card_tokenized").select(*schemas.MAIN_COLUMNS)


def card_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw card files -> typed cards; corrupt files quarantined, good cards landed."""
    from adtrail.operators import landing

    files = card_source.read_table(spark, tables_dir, "card_files")
    parsed = card_source.parse_card_files(files)
    root = work_path(spark, "card_file_ingest")
    sinks.write_table(parsed, root + "/parsed")
    parsed = sinks.read_table(spark, root + "/parsed")
    sinks.write_table(parsed.where(F.col("corrupt")).select("file_path"), root + "/corrupt_files")
    good = parsed.where(~F.col("corrupt")).drop("corrupt")
    landing.land_cards_json(good, root + "/landed", run="ingest")
    return parsed


# ---------------------------------------------------------------- models and state


def price_prediction_model(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """Held-out listings with their price and the model's prediction."""
    from adtrail.operators import model

    return model.train_and_predict(valid_tokenized(spark, tables_dir), seed)


def load_key() -> F.Column:
    """A load of cards: the month of the run folder they landed in."""
    run = analytics.run_folder_time(F.col("input_file_name"))
    return F.coalesce(F.date_format(run, "yyyy-MM"), F.lit("unknown"))


def card_current_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each monthly load of valid cards into a url-keyed current-state table.

    Cards are parsed once and stored by load.  Each merge then reads its own load,
    appends the rows it has not seen and writes a new version of the state.
    """
    from adtrail.operators import upsert

    root = work_path(spark, "card_current_state")
    sinks.write_table(valid_tokenized(spark, tables_dir).withColumn("load", load_key()), root + "/loads", partition_by=["load"])
    valid = sinks.read_table(spark, root + "/loads").withColumn("load", F.col("load").cast("string"))
    loads = sorted(row["load"] for row in valid.select("load").distinct().collect())
    current, _ = upsert.empty_state(spark)
    for version, load in enumerate(loads, start=1):
        current = upsert.merge_into(spark, root, version, valid.where(F.col("load") == load).drop("load"))
    return upsert.current_view(current)


def preview_output_tables(
    spark: SparkSession, tables_dir: str, names: list[str] | None = None, n: int = 20, debug: bool = True
) -> DataFrame:
    """Show chosen output tables untruncated (debug mode) and report their sizes."""
    from adtrail.operators import preview

    tokenized = tokenized_cards(spark, tables_dir)
    valid = tables.valid_cards(tokenized)
    outputs = {
        "card_direct": tables.card_direct(landed_cards(spark, tables_dir)),
        "card_tokenized": tables.card_main(valid).withColumn("price_range", tokenize.price_range(F.col("price_usd"))),
        "card_options": tables.card_options(valid),
        "card_info": tables.card_info(valid),
        "card_gallery": tables.card_gallery(valid),
        "card_price_history": tables.card_price_history(valid),
        "bad_data": tables.rejected_cards(tokenized),
    }
    return preview.preview_tables(spark, outputs, names, n, debug)
