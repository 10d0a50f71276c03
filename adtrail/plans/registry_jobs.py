"""Registry and search-coverage jobs over the registry tables.

Each public function of ``(spark, tables_dir)`` reads the registry tables from
``tables_dir`` and returns a DataFrame.  The two crawler jobs (finder and
scraper) also write their outputs under a fresh folder of the checkpoint root:
new snapshot versions, appended groups and archive rows, and ledger events.
"""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.operators import asof, market, registry, search
from adtrail.plans import card_jobs
from adtrail.session import work_path
from adtrail.sources import cards as card_source
from adtrail.sources import registry_store, sinks

AS_OF = registry.DEFAULT_AS_OF
REFRESH_HOURS = registry.DEFAULT_REFRESH_HOURS
FIRST_RUN = 1
PAGE_KEY = ["process_log_id", "year", "price_min", "page_num"]

TimeLike = dt.datetime | str


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the registry folder."""
    return card_source.read_table(spark, tables_dir, name)


# ------------------------------------------------------------ due work


def due_ads(spark: SparkSession, tables_dir: str, as_of: TimeLike = AS_OF, refresh_hours: int = REFRESH_HOURS) -> DataFrame:
    """Ads due for (re)scraping at ``as_of``."""
    return registry.due_ads(_t(spark, tables_dir, "ads"), as_of, refresh_hours)


def top_priority_ads(
    spark: SparkSession, tables_dir: str, k: int = 10, as_of: TimeLike = AS_OF, refresh_hours: int = REFRESH_HOURS
) -> DataFrame:
    """The k due ads to scrape first: new ads, then the stalest parsed ones."""
    return registry.top_priority_ads(_t(spark, tables_dir, "ads"), k, as_of, refresh_hours)


def draw_start_group(spark: SparkSession, groups: DataFrame, seed: int) -> int:
    """A seeded random group id below the largest one (a one-row aggregate)."""
    top = groups.agg(F.max("ad_group_id")).first()[0] or 0
    return int(random.Random(seed).random() * top)


def sample_due_ads(
    spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 7, start_group: int | None = None,
    as_of: TimeLike = AS_OF, refresh_hours: int = REFRESH_HOURS,
) -> DataFrame:
    """From ``start_group`` (default: a seeded random one): a block of due ads, then the k best."""
    if start_group is None:
        start_group = draw_start_group(spark, _t(spark, tables_dir, "ad_groups"), seed)
    return registry.sample_due_ads(_t(spark, tables_dir, "ads"), start_group, k, as_of, refresh_hours)


def work_remaining(spark: SparkSession, tables_dir: str, as_of: TimeLike = AS_OF, refresh_hours: int = REFRESH_HOURS) -> DataFrame:
    """Whether any registered ad is due."""
    return registry.work_remaining(_t(spark, tables_dir, "ads"), as_of, refresh_hours)


def due_ads_age_buckets(
    spark: SparkSession, tables_dir: str, as_of: TimeLike = AS_OF, refresh_hours: int = REFRESH_HOURS
) -> DataFrame:
    """Due ads counted by status and age since the last status change."""
    return registry.due_ads_age_buckets(due_ads(spark, tables_dir, as_of, refresh_hours))


# ------------------------------------------------------------ outcomes


def retire_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads without a delisted or bad-data outcome."""
    return registry.retire_ads(_t(spark, tables_dir, "ads"), _t(spark, tables_dir, "scrape_outcomes"))


def refresh_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads with their latest parsed outcome applied (status 2, run, time)."""
    return registry.refresh_ads(_t(spark, tables_dir, "ads"), _t(spark, tables_dir, "scrape_outcomes"))


def append_archive(ads: DataFrame, outcomes: DataFrame, archive: DataFrame, root: str, run_id: int) -> str:
    """Append the outcomes' archive rows in the run's own folder, which a retry replaces; returns the folder."""
    path = os.path.join(root, "ads_archive", f"run={run_id}")
    sinks.write_table(registry.archive_rows(ads, outcomes, archive), path)
    return path


def archive_ads(spark: SparkSession, tables_dir: str, root: str | None = None, run_id: int = FIRST_RUN) -> DataFrame:
    """Append one archive row per outcome of a registered ad, with fresh row ids; returns the new rows.

    The archive table lies in ``root`` (default: a new folder).
    """
    path = append_archive(
        _t(spark, tables_dir, "ads"), _t(spark, tables_dir, "scrape_outcomes"), _t(spark, tables_dir, "ads_archive"),
        root or work_path(spark, "archive_ads"), run_id,
    )
    return sinks.read_table(spark, path)


def next_run_id(process_log: DataFrame) -> int:
    """One above the largest run id (a one-row aggregate)."""
    return int(process_log.agg(F.coalesce(F.max("process_log_id"), F.lit(0))).first()[0]) + 1


# ------------------------------------------------------------ history


def archive_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the archive's newest status per ad into a new version of the ads table."""
    merged = registry.archive_latest_status(_t(spark, tables_dir, "ads"), _t(spark, tables_dir, "ads_archive"))
    path = os.path.join(work_path(spark, "ads_merged"), "version=1")
    sinks.write_table(merged, path)
    return sinks.read_table(spark, path)


def ad_status_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status intervals per ad from its archive rows."""
    return registry.ad_status_intervals(_t(spark, tables_dir, "ads_archive"))


def listing_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad ever registered: first registration, last change, attempts, retired."""
    return registry.listing_lifetimes(_t(spark, tables_dir, "ads"), _t(spark, tables_dir, "ads_archive"))


def new_ads_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads registered by each finder run, live and retired."""
    return registry.new_ads_per_run(
        _t(spark, tables_dir, "ads"), _t(spark, tables_dir, "ads_archive"), _t(spark, tables_dir, "process_log")
    )


def scrape_outcomes_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scraper run's attempts and outcomes, with repeats and run state."""
    return registry.scrape_outcomes_by_run(_t(spark, tables_dir, "scrape_outcomes"), _t(spark, tables_dir, "process_log"))


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run with its kind, timing, duration and state."""
    return registry.run_ledger(_t(spark, tables_dir, "process_log"))


def registry_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken references and duplicate URLs in the registry tables."""
    return registry.registry_integrity_check(
        _t(spark, tables_dir, "ads"), _t(spark, tables_dir, "ads_archive"),
        _t(spark, tables_dir, "ad_groups"), _t(spark, tables_dir, "process_log"),
    )


def registry_round_trip(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Store the four registry tables and return ``ads`` as loaded back."""
    root = work_path(spark, "registry_store")
    store = registry_store.RegistryStore(spark, root, fmt)
    store.save({name: _t(spark, tables_dir, name) for name in registry_store.REGISTRY_TABLES})
    return store.load("ads")


# ------------------------------------------------------------ cards and registry


def cards_to_registry_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings seen in cards versus registered ads, matched by full URL."""
    cards = card_source.read_card_records(spark, tables_dir).where(F.col("url").isNotNull())
    seen = cards.groupBy("url").agg(F.count(F.lit(1)).alias("cards"), F.max("scrap_date").alias("last_scrap"))
    ads = _t(spark, tables_dir, "ads")
    registered = ads.groupBy(registry.ad_url().alias("url")).agg(
        F.min("ads_id").alias("ads_id"), (F.count(F.lit(1)) > 1).alias("registered_twice")
    )
    j = seen.join(registered, "url", "full_outer")
    return j.select(
        "url", "ads_id",
        F.coalesce(F.col("registered_twice"), F.lit(False)).alias("registered_twice"),
        F.coalesce(F.col("cards"), F.lit(0)).cast("bigint").alias("cards"),
        "last_scrap",
    )


def dealer_inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dealer address and week: listings first seen and listings delisted."""
    return market.inventory_turnover(
        card_source.read_card_records(spark, tables_dir), _t(spark, tables_dir, "ads"),
        _t(spark, tables_dir, "ads_archive"), _t(spark, tables_dir, "scrape_outcomes"),
    )


def price_at_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scrape attempt with the latest valid price seen at or before it."""
    outcomes = _t(spark, tables_dir, "scrape_outcomes")
    ads = _t(spark, tables_dir, "ads").select("ads_id", registry.ad_url().alias("url"))
    probes = outcomes.join(ads, "ads_id", "left").select(
        "ads_id", "process_log_id", "attempted_at", "ad_status", "url"
    )
    valid = card_jobs.valid_tokenized(spark, tables_dir).select(
        "url", "scrap_date", "input_file_name", "price_usd"
    )
    out = asof.asof_latest(
        probes, "url", "attempted_at", valid, "url", "scrap_date", ["input_file_name"], ["price_usd"]
    )
    return out.select("ads_id", "process_log_id", "attempted_at", "ad_status", "scrap_date", "price_usd")


# ------------------------------------------------------------ search coverage


def prune_search_grid(spark: SparkSession, tables_dir: str, max_year: int = 2023) -> DataFrame:
    """State of every US search-grid cell from the fetched results pages."""
    grid = search.search_grid(spark, max_year=max_year)
    return search.prune_search_grid(grid, _t(spark, tables_dir, "search_results"))


def pending_search_urls(spark: SparkSession, tables_dir: str, max_year: int = 2023) -> DataFrame:
    """URLs of the US results pages still to be fetched."""
    return search.pending_urls(prune_search_grid(spark, tables_dir, max_year))


def search_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cells, cells left and percent done of the search grid."""
    return search.search_progress(prune_search_grid(spark, tables_dir))


def crawl_coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Done, skipped and pending grid cells per model year."""
    return search.crawl_coverage_by_year(prune_search_grid(spark, tables_dir))


def append_groups(pages: DataFrame, groups: DataFrame, root: str, run_id: int) -> DataFrame:
    """Append one group per non-empty page in the run's own folder; returns the new groups."""
    path = os.path.join(root, "ad_groups", f"run={run_id}")
    sinks.write_table(search.record_ad_groups(pages, groups), path)
    return sinks.read_table(pages.sparkSession, path)


def append_new_ads(
    results: DataFrame, ads: DataFrame, archive: DataFrame, groups: DataFrame, root: str, run_id: int
) -> DataFrame:
    """Append URLs that ``ads`` does not hold yet, each linked to the group of the page it was first found on."""
    new_ads = search.register_new_ads(results, ads, archive)
    page_groups = groups.groupBy(*PAGE_KEY, "insert_date").agg(F.min("ad_group_id").alias("ad_group_id"))
    page_groups = page_groups.withColumnRenamed("process_log_id", "insert_process_log_id")
    page = ["year", "price_min", "page_num", "insert_process_log_id", "insert_date"]
    path = os.path.join(root, "new_ads", f"run={run_id}")
    sinks.write_table(new_ads.join(page_groups, page, "left").select(*new_ads.columns, "ad_group_id"), path)
    return sinks.read_table(results.sparkSession, path)


def record_ad_groups(spark: SparkSession, tables_dir: str, root: str | None = None, run_id: int = FIRST_RUN) -> DataFrame:
    """Append one new ad group per non-empty results page to the groups in ``root`` (default: a new folder)."""
    root = root or work_path(spark, "record_ad_groups")
    return append_groups(_t(spark, tables_dir, "search_results"), _t(spark, tables_dir, "ad_groups"), root, run_id)


def register_new_ads(spark: SparkSession, tables_dir: str, root: str | None = None, run_id: int = FIRST_RUN) -> DataFrame:
    """Append listing URLs from results pages not yet in the registry, linked to their pages' new groups."""
    root = root or work_path(spark, "register_new_ads")
    results = _t(spark, tables_dir, "search_results")
    groups = append_groups(results, _t(spark, tables_dir, "ad_groups"), root, run_id)
    ads, archive = _t(spark, tables_dir, "ads"), _t(spark, tables_dir, "ads_archive")
    return append_new_ads(results, ads, archive, groups, root, run_id).drop("ad_group_id")

