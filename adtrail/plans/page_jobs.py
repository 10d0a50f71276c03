"""Jobs over stored pages: links, cards, spec sheets and the BY site tables.

Pages are parsed once per job by the DOM pass; every query below is a
projection, generator or join over the resulting parts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import text as text_fn
from adtrail.operators import extract, graph, landing, pages, quarantine, registry, search
from adtrail.plans import batch_etl, card_jobs, registry_jobs
from adtrail.session import work_path, written
from adtrail.sources import cards as card_source
from adtrail.sources import registry_store, sinks

P = extract.P


def stored_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored HTTP responses table."""
    return card_source.read_table(spark, tables_dir, "fetched_pages")


LISTINGS = [pages.US_LISTING, pages.BY_LISTING]
RESULTS = [pages.US_RESULTS, pages.BY_RESULTS]


def parsed_pages(spark: SparkSession, tables_dir: str, kinds: list[str] | None = None) -> DataFrame:
    """Stored pages of the given kinds with their parsed parts."""
    return pages.with_page_parts(stored_pages(spark, tables_dir), kinds=kinds)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages of both sites that have their main block, with parts."""
    parsed = parsed_pages(spark, tables_dir, LISTINGS)
    return parsed.where(
        F.col("kind").isin(pages.US_LISTING, pages.BY_LISTING) & F.coalesce(F.col(f"{P}.has_root"), F.lit(False))
    )


def extract_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing URLs of each stored results page, in page order."""
    parsed = parsed_pages(spark, tables_dir, RESULTS)
    origin = F.concat(
        F.try_parse_url("url", F.lit("PROTOCOL")), F.lit("://"), F.try_parse_url("url", F.lit("HOST"))
    )
    links = parsed.select(
        F.col("url").alias("page_url"), "fetched_at", origin.alias("origin"),
        F.posexplode(F.col(f"{P}.links")).alias("pos", "href"),
    )
    absolute = F.when(F.col("href").startswith("/"), F.concat("origin", "href")).otherwise(F.col("href"))
    return links.select("page_url", "fetched_at", F.col("pos").cast("int").alias("pos"), absolute.alias("url"))


def by_site_search_coverage(spark: SparkSession, tables_dir: str, max_year: int = 2023) -> DataFrame:
    """How far the BY site's search grid is crawled, and the next page of each band."""
    parsed = parsed_pages(spark, tables_dir, [pages.BY_RESULTS])
    usable = parsed.where(F.col(P).isNotNull())
    return search.by_site_coverage(usable.select("url", F.size(F.col(f"{P}.links")).alias("links")), max_year)


def extract_spec_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spec sheet map and missing required specs of each US listing page."""
    rows = extract.listing_rows(parsed_pages(spark, tables_dir, [pages.US_LISTING]), pages.US_LISTING)
    specs = rows.select("url", "fetched_at", extract.spec_map().alias("specs"))
    return specs.withColumn("missing", extract.missing_specs(F.col("specs")))


def resolve_card_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card id of each US listing page: stock number, else VIN."""
    rows = extract.listing_rows(parsed_pages(spark, tables_dir, [pages.US_LISTING]), pages.US_LISTING)
    card_id, source = extract.card_id_choice(extract.spec_map())
    out = rows.select("url", "fetched_at", card_id.alias("card_id"), source.alias("source"))
    return out.where(F.col("card_id").isNotNull())


def compose_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed description text of each listing page of both sites."""
    rows = _listings(spark, tables_dir)
    specs = extract.spec_map()
    desc = F.when(
        F.col("kind") == pages.US_LISTING,
        extract.us_description(specs, F.col(f"{P}.title"), extract.bodystyle()),
    ).otherwise(extract.by_description())
    return rows.select("url", "fetched_at", desc.alias("description"))


def extract_gallery_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gallery image URLs of each listing page, in page order."""
    rows = _listings(spark, tables_dir)
    return rows.select(
        "url", "fetched_at", F.coalesce(F.col(f"{P}.gallery"), F.array().cast("array<string>")).alias("gallery")
    )


def extract_option_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Option groups (category and items) of each listing page."""
    rows = _listings(spark, tables_dir)
    return rows.select("url", "fetched_at", extract.us_options().alias("options"))


def extract_price_history_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed 'date: price | ...' text of each US listing page."""
    rows = extract.listing_rows(parsed_pages(spark, tables_dir, [pages.US_LISTING]), pages.US_LISTING)
    return rows.select("url", "fetched_at", extract.price_history_text().alias("price_history"))


def extract_vehicle_history_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed 'key: value | ...' text of each US listing page."""
    rows = extract.listing_rows(parsed_pages(spark, tables_dir, [pages.US_LISTING]), pages.US_LISTING)
    return rows.select("url", "fetched_at", extract.vehicle_history_text().alias("vehicle_history"))


def extract_badge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pipe-joined badges, VIN and warranty marker of each listing page."""
    rows = _listings(spark, tables_dir)
    labels = F.when(F.col("kind") == pages.US_LISTING, extract.us_labels(extract.spec_map())).otherwise(
        extract.by_labels()
    )
    return rows.select("url", "fetched_at", labels.alias("labels"))


def extract_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, prices, comment, location and exchange text of each listing page."""
    rows = _listings(spark, tables_dir)
    us, by = extract.text_fields("US"), extract.text_fields("BY")
    is_us = F.col("kind") == pages.US_LISTING
    return rows.select(
        "url", "fetched_at", *[F.when(is_us, us[n]).otherwise(by[n]).alias(n) for n in us]
    )


def extract_embedded_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BY page state (advert, photos, properties) and the US body style."""
    rows = _listings(spark, tables_dir)
    state = extract.embedded_state()
    is_by = F.col("kind") == pages.BY_LISTING
    return rows.select(
        "url", "fetched_at",
        *[F.when(is_by, c).alias(n) for n, c in state.items()],
        F.when(~is_by, extract.bodystyle()).alias("bodystyle"),
    )


def similar_ad_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per similar-ad entry of each BY page with a valid state."""
    rows = extract.listing_rows(parsed_pages(spark, tables_dir, [pages.BY_LISTING]), pages.BY_LISTING)
    state = extract.embedded_state()
    with_id = rows.select(
        F.col("url").alias("page_url"), "fetched_at", state["advert_id"].alias("id"),
        extract.similar_adverts().alias("similar"),
    ).where(F.col("id").isNotNull())
    edges = with_id.select("page_url", "fetched_at", "id", F.explode("similar").alias("s"))
    return edges.select(
        "page_url", "fetched_at", "id",
        F.col("s.id").alias("similar_id"), F.col("s.publicUrl").alias("similar_url"),
    )


def similar_ad_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the similar-ad graph (links undirected)."""
    edges = similar_ad_edges(spark, tables_dir).select(F.col("id").alias("src"), F.col("similar_id").alias("dst"))
    return graph.connected_components(edges.where(F.col("dst").isNotNull()))


def url_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-name slug, site card id and query-string flag of each listing URL."""
    pages_df = stored_pages(spark, tables_dir)
    cols = extract.url_slug_columns(F.col("url"))
    out = pages_df.select("url", "fetched_at", *[c.alias(n) for n, c in cols.items()])
    return out.where(F.col("site").isNotNull())


def extract_us_cards(spark: SparkSession, tables_dir: str, run: str = "2023-07-01-00-00-00") -> DataFrame:
    """US listing pages -> cards (+ parse_error); good cards are landed as JSON Lines."""
    cards = extract.us_cards(parsed_pages(spark, tables_dir, [pages.US_LISTING]))
    cards = written(cards, "extracted_cards")
    land_us_cards(cards.where(~F.col("parse_error")), work_path(spark, "extracted_cards-landed"), run)
    return cards


def land_us_cards(cards: DataFrame, root: str, run: str) -> None:
    """Land the run's cards as JSON Lines, each under the file name its URL gives."""
    slug = extract.url_slug_columns(F.col("url"))["slug"]
    path = F.concat(F.lit(f"scrapped_data/autolot/json/{run}/"), slug, F.lit(".json"))
    landing.land_cards_json(cards.withColumn("file_path", path), root, run)


def us_crawl_to_tables(
    spark: SparkSession, tables_dir: str, source_id: str = card_source.DEFAULT_SOURCE_ID,
    load_time: card_jobs.TimeLike = card_jobs.DEFAULT_LOAD_TIME,
) -> DataFrame:
    """The US site end to end: stored listing pages to the published card tables; returns the main one."""
    root = work_path(spark, "us_crawl")
    run_us_crawl(spark, stored_pages(spark, tables_dir), root, card_jobs.DEFAULT_RUN, source_id, load_time)
    return batch_etl.read_output(spark, root, "card_tokenized").select(*schemas.MAIN_COLUMNS)


def page_file(fetched_at: F.Column) -> F.Column:
    """The landing path of a page's card, from its URL and fetch time."""
    slug = extract.url_slug_columns(F.col("url"))["slug"]
    fetched = F.unix_micros(fetched_at).cast("string")
    return F.concat(F.concat_ws("/", F.lit("scrapped_data/autolot/json"), fetched, slug), F.lit(".json"))


def run_us_crawl(
    spark: SparkSession, stored: DataFrame, root: str, run: str, source_id: str, load_time: card_jobs.TimeLike
) -> None:
    """Parse pages, land their cards, set faulty pages aside and run the batch job on the cards.

    A card's file name comes from its page's URL and fetch time, so a page has
    one place whatever the run.  Pages that an earlier run landed or set aside
    are not even parsed again.
    """
    stored = quarantine.skip_decided(
        stored.withColumn("file_path", page_file(F.col("fetched_at"))), batch_etl.read_decisions(spark, root, exclude_run=run)
    ).drop("file_path")
    bad_pages = os.path.join(root, "bad_pages")
    faulty = batch_etl.read_loads(spark, bad_pages, exclude_run=run)
    if faulty is not None:
        stored = stored.join(faulty.select("url", F.col("scrap_date").alias("fetched_at")), ["url", "fetched_at"], "left_anti")
    cards = written(extract.us_cards(pages.with_page_parts(stored, kinds=[pages.US_LISTING])), "us_cards")
    usable = ~F.col("parse_error") & F.coalesce(F.col("title").rlike(r"\S"), F.lit(False))
    sinks.write_table(cards.where(~usable).select("url", "scrap_date"), batch_etl.run_folder(bad_pages, run))
    path = page_file(F.col("scrap_date"))
    good = text_fn.normalize_spaces(cards.where(usable).drop("parse_error").withColumn("file_path", path))
    landing.land_cards_json(good, os.path.join(root, "landed"), run)
    batch_etl.run_batch_etl(spark, good, root, run, source_id, load_time)


# ------------------------------------------------------------ BY site


def by_site_tables(cards: DataFrame) -> dict[str, DataFrame]:
    """The BY card table and its URL, gallery and options side tables."""
    base = ["card_id", "title", "price_primary", "price_secondary", "location", "labels", "comment",
            "description", "exchange", "scrap_date"]
    urls = cards.select("card_id", F.col("_url").alias("url"), "scrap_date")
    gallery = cards.select("card_id", F.posexplode("_gallery").alias("pos", "url"), "scrap_date").select(
        "card_id", (F.col("pos") + 1).cast("int").alias("ind"), "url", "scrap_date"
    )
    groups = cards.select("card_id", F.inline("_options"), "scrap_date")
    options = groups.select(
        "card_id", text_fn.plain_spaces(F.col("category")).alias("category"),
        F.explode("items").alias("item"), "scrap_date",
    ).select("card_id", "category", text_fn.plain_spaces(F.col("item")).alias("item"), "scrap_date")
    return {"card": cards.select(*base), "card_url": urls, "card_gallery": gallery, "card_options": options}


def by_site_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete BY listing pages as cards, with their URL, gallery and options."""
    return extract.by_cards(parsed_pages(spark, tables_dir, [pages.BY_LISTING]))


def by_site_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BY pages whose card block misses a required part (reported, not fatal)."""
    return extract.by_card_errors(parsed_pages(spark, tables_dir, [pages.BY_LISTING]))


def by_site_crawl(spark: SparkSession, tables_dir: str, run: str = "2023-07-01-00-00-00") -> DataFrame:
    """Parse BY pages once, write the four BY tables as headed CSV; return the card table.

    The parsed parts are written once; the four tables and the list of faulty
    pages are made from that copy.
    """
    root = work_path(spark, "by_site")
    parts = written(parsed_pages(spark, tables_dir, [pages.BY_LISTING]), "by_site_parts")
    tables = by_site_tables(extract.by_cards(parts))
    for name, df in tables.items():
        sinks.write_csv_table(df, os.path.join(root, name, f"run={run}"))
    sinks.write_table(extract.by_card_errors(parts), os.path.join(root, "errors", f"run={run}"))
    card = tables["card"]
    return sinks.read_csv_table(spark, os.path.join(root, "card", f"run={run}"), card.schema)


def whole_number(text) -> F.Column:
    """Digits of a price text ('156 071 р.', '≈ 52 000 $') as a number; NULL if none."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def by_site_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BY listings with their primary (roubles) and secondary (dollars) prices as numbers."""
    cards = by_site_cards(spark, tables_dir)
    return cards.select(
        "card_id", F.col("_url").alias("url"), "scrap_date",
        whole_number(F.col("price_primary")).alias("price_byn"),
        whole_number(F.col("price_secondary")).alias("price_usd"),
    )


def by_site_card_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The BY site's id-to-URL table."""
    return by_site_tables(by_site_cards(spark, tables_dir))["card_url"]


def by_site_gallery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per gallery image of each BY card, numbered from 1."""
    return by_site_tables(by_site_cards(spark, tables_dir))["card_gallery"]


def by_site_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per option item of each BY card, special spaces normalised."""
    return by_site_tables(by_site_cards(spark, tables_dir))["card_options"]


# ------------------------------------------------------------ scrape outcomes


def classify_scrape_outcomes(
    spark: SparkSession, tables_dir: str, as_of: registry_jobs.TimeLike = registry_jobs.AS_OF,
    refresh_hours: int = registry_jobs.REFRESH_HOURS,
) -> DataFrame:
    """New status of each due ad from its latest stored page."""
    due = registry.due_ads(card_source.read_table(spark, tables_dir, "ads"), as_of, refresh_hours)
    return read_due_pages(due, stored_pages(spark, tables_dir))[0].drop("url")


def read_due_pages(due: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ads_id, url, ad_status) of the due ads whose latest stored page tells their status, and those pages' cards."""
    wanted = due.where(~F.col("url").contains("?")).select("url").distinct()
    candidates = stored.join(wanted, "url", "left_semi")
    # The newest fetch is found without its HTML, which then stays where it was read.
    newest = candidates.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    latest = candidates.join(newest, ["url", "fetched_at"]).withColumn("has_html", F.col("html").isNotNull())
    read = written(
        pages.with_page_parts(latest, keep=["url", "http_status", "fetched_at", "has_html"]).dropDuplicates(["url"]),
        "latest_pages",
    )
    cards = extract.us_cards(read.where(F.col("kind") == pages.US_LISTING))
    parsed = cards.select(
        "url", F.lit(True).alias("has_card"), "parse_error", "title", "price_primary"
    )
    j = due.join(read.select("url", "http_status", "has_html"), "url", "left")
    j = j.join(parsed, "url", "left")
    whole = F.regexp_replace(F.col("price_primary"), "[$,]", "").rlike(r"^[0-9]+\z")
    status = (
        F.when(F.col("url").contains("?"), F.lit(1))
        .when(F.col("http_status").isNull(), F.lit(None))
        .when(F.col("http_status").isin(404, 410), F.lit(1))
        .when((F.col("http_status") != 200) | ~F.col("has_html"), F.lit(None))
        .when(F.col("has_card").isNull(), F.lit(1))
        .when(F.col("parse_error") | ~F.col("title").rlike(r"\S") | ~F.coalesce(whole, F.lit(False)), F.lit(-1))
        .otherwise(F.lit(2))
    )
    out = j.select("ads_id", "url", status.cast("int").alias("ad_status"))
    return out.where(F.col("ad_status").isNotNull()), cards


def scraper_run(
    spark: SparkSession, tables_dir: str, as_of: registry_jobs.TimeLike = registry_jobs.AS_OF,
    refresh_hours: int = registry_jobs.REFRESH_HOURS,
) -> DataFrame:
    """Read the stored pages of all due ads, land their cards and return the next registry snapshot."""
    ads, archive, log = (card_source.read_table(spark, tables_dir, name) for name in ("ads", "ads_archive", "process_log"))
    root = work_path(spark, "scraper_run")
    run_scraper(spark, ads, stored_pages(spark, tables_dir), archive, log, root, as_of, refresh_hours)
    return registry_store.AdsTable(spark, root).read()


def run_scraper(
    spark: SparkSession,
    ads: DataFrame,
    stored: DataFrame,
    archive: DataFrame,
    process_log: DataFrame,
    root: str,
    as_of: registry_jobs.TimeLike,
    refresh_hours: int,
    run_id: int | None = None,
) -> dict[str, str]:
    """The scraper job over stored pages; cards, archive rows and snapshot go to folders of this run, which a retry replaces."""
    run_id = run_id or registry_jobs.next_run_id(process_log)
    started = dt.datetime.now(dt.timezone.utc)
    registry_store.RunLedger(spark, os.path.join(root, "process_log")).open(run_id, "scraper run", started)
    found, cards = read_due_pages(registry.due_ads(ads, as_of, refresh_hours), stored)
    found = written(found, "page_outcomes")
    parsed = found.where(F.col("ad_status") == registry.PARSED)
    land_us_cards(cards.join(parsed, "url", "left_semi"), os.path.join(root, "cards"), str(run_id))
    outcomes = found.select(
        "ads_id", F.lit(run_id).cast("bigint").alias("process_log_id"), "ad_status", registry.instant(as_of).alias("attempted_at")
    )
    return registry_jobs.run_scraper_registry(spark, ads, outcomes, archive, process_log, root, run_id, started)
