"""Search coverage: the (year, price band, page) grid and its progress.

The grid is generated from ``spark.range`` arithmetic (no cross join), and
states come from aggregates of the results pages, so the work grows with the
results table, not with a driver loop over pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import ids

US_SITE = "https://www.autolot.example"
PAGE_SIZE = 100
PENDING, SKIPPED, DONE = 0, 1, 2


def search_grid(
    spark: SparkSession,
    max_year: int = 2023,
    min_year: int = 1900,
    max_price: int = 500_000,
    price_step: int = 10_000,
    pages: int = 100,
) -> DataFrame:
    """Every (year, price_min, page_num) cell of the search grid."""
    bands = max_price // price_step + 1
    years = max_year - min_year + 1
    cells = spark.range(years * bands * pages)
    return cells.select(
        (F.lit(min_year) + (F.col("id") / F.lit(bands * pages)).cast("int")).cast("int").alias("year"),
        ((F.col("id") / F.lit(pages)).cast("bigint") % F.lit(bands) * F.lit(price_step)).cast("int").alias("price_min"),
        (F.col("id") % F.lit(pages) + F.lit(1)).cast("int").alias("page_num"),
    )


BY_SITE = "https://cars.avtoplac.example"

# Search URL formats of the two sites: year, band start, band end, page.
SEARCH_URL_FORMATS = {
    "US": "/shopping/results/?list_price_max=%2$d&list_price_min=%1$d&page=%3$d&page_size=100&year_max=%4$d&year_min=%4$d",
    "BY": "/filter?year[min]=%4$d&price_usd[min]=%1$d&page=%3$d",
}
# Grid extents per site: first model year, last band start, pages per band.
GRID_EXTENTS = {"US": (1900, 500_000, 100), "BY": (1901, 490_000, 499)}


def site_grid(spark: SparkSession, site: str = "US", max_year: int = 2023) -> DataFrame:
    min_year, max_price, pages = GRID_EXTENTS[site]
    return search_grid(spark, max_year=max_year, min_year=min_year, max_price=max_price, pages=pages)


def search_urls(grid: DataFrame, site: str = "US", base: str | None = None) -> DataFrame:
    """The results-page URL of each cell (one year, one band, one page)."""
    base = base or (US_SITE if site == "US" else BY_SITE)
    url = F.format_string(
        base + SEARCH_URL_FORMATS[site],
        F.col("price_min"), F.col("price_min") + F.lit(9999), F.col("page_num"), F.col("year"),
    )
    return grid.withColumn("url", url)


def prune_search_grid(grid: DataFrame, results: DataFrame) -> DataFrame:
    """State of each cell: 2 done, 1 skipped (past the end of its band), 0 pending."""
    ok = results.where(F.col("http_status") == 200).select(
        "year", "price_min", "page_num", F.coalesce(F.size("links"), F.lit(0)).alias("n")
    )
    ok = ok.withColumn("n", F.when(F.col("n") < 0, 0).otherwise(F.col("n")))
    ok = ok.join(grid, ["year", "price_min", "page_num"], "left_semi")
    cutoff_at = F.when(F.col("n") == 0, F.col("page_num")).when(
        F.col("n") < PAGE_SIZE, F.col("page_num") + F.lit(1)
    )
    cutoffs = ok.groupBy("year", "price_min").agg(F.min(cutoff_at).alias("cutoff"))
    done = ok.where(F.col("n") > 0).select("year", "price_min", "page_num").distinct().withColumn("done", F.lit(True))
    j = grid.join(done, ["year", "price_min", "page_num"], "left").join(cutoffs, ["year", "price_min"], "left")
    state = (
        F.when(F.col("done"), F.lit(DONE))
        .when(F.col("cutoff").isNotNull() & (F.col("page_num") >= F.col("cutoff")), F.lit(SKIPPED))
        .otherwise(F.lit(PENDING))
    )
    return j.select("year", "price_min", "page_num", state.cast("int").alias("state"))


def pending_urls(states: DataFrame, site: str = "US") -> DataFrame:
    """The results pages still to be fetched, with the URL to request."""
    pending = states.where(F.col("state") == PENDING)
    return search_urls(pending, site).select("year", "price_min", "page_num", "url")


def by_site_coverage(fetched: DataFrame, max_year: int = 2023) -> DataFrame:
    """Done, skipped and pending pages of every year and price band of the BY grid, and the next page to fetch.

    ``fetched`` has (url, links): one row per stored results page.  An empty
    page ends its band; only fetched cells are joined, the rest is arithmetic.
    """
    min_year, max_price, pages = GRID_EXTENTS["BY"]
    part = lambda name: F.regexp_extract("url", rf"[?&]{name}=([0-9]{{1,9}})(?:&|#|\z)", 1).try_cast("int")
    cells = fetched.select(
        part(r"year\[min\]").alias("year"), part(r"price_usd\[min\]").alias("price_min"), part("page").alias("page"), "links"
    ).where(F.col("page").between(1, pages))
    fetched_cells = cells.groupBy("year", "price_min", "page").agg(
        F.max(F.col("links") > 0).alias("done"), F.min(F.col("links") > 0).alias("never_empty")
    )
    bands = fetched_cells.groupBy("year", "price_min").agg(
        F.min(F.when(~F.col("never_empty"), F.col("page"))).alias("cutoff"),
        F.collect_list(F.when(F.col("done"), F.col("page"))).alias("done_pages"),  # at most one entry per page number
    )
    every = search_grid(fetched.sparkSession, max_year, min_year, max_price, pages=1).select("year", "price_min")
    last = F.coalesce(F.col("cutoff") - 1, F.lit(pages))
    done_pages = F.coalesce("done_pages", F.array().cast("array<int>"))
    open_pages = F.when(last > 0, F.array_except(F.sequence(F.lit(1), last), done_pages)).otherwise(F.array().cast("array<int>"))
    done, pending = F.size(done_pages), F.size("open_pages")
    counted = every.join(bands, ["year", "price_min"], "left").withColumn("open_pages", open_pages)
    return counted.select(
        "year", "price_min", done.cast("bigint").alias("done"), (F.lit(pages) - done - pending).cast("bigint").alias("skipped"),
        pending.cast("bigint").alias("pending"), F.array_min("open_pages").alias("next_page"),
    )


def search_progress(states: DataFrame) -> DataFrame:
    agg = states.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("state") == PENDING).alias("left"))
    pct = (F.col("total") - F.col("left")).cast("decimal(38,10)") * F.lit(100) / F.col("total").cast("decimal(38,10)")
    return agg.select("total", "left", F.round(pct, 3).cast("double").alias("pct"))


def crawl_coverage_by_year(states: DataFrame) -> DataFrame:
    agg = states.groupBy("year").agg(
        F.count_if(F.col("state") == DONE).alias("done"),
        F.count_if(F.col("state") == SKIPPED).alias("skipped"),
        F.count_if(F.col("state") == PENDING).alias("pending"),
        F.count(F.lit(1)).alias("cells"),
    )
    return agg.select(
        "year", "done", "skipped", "pending",
        ((F.col("done") + F.col("skipped")).cast("double") / F.col("cells").cast("double") * F.lit(100.0))
        .alias("pct_finished"),
    )


def nonempty_pages(results: DataFrame) -> DataFrame:
    return results.where((F.col("http_status") == 200) & (F.coalesce(F.size("links"), F.lit(0)) > 0))


def record_ad_groups(results: DataFrame, groups: DataFrame) -> DataFrame:
    """One new ad group per non-empty results page, ids above the current maximum."""
    pages = nonempty_pages(results).select(
        "price_min", F.lit(PAGE_SIZE).alias("page_size"), "year", "page_num", "process_log_id",
        F.col("fetched_at").alias("insert_date"),
    )
    numbered = ids.assign_ids(
        pages, "ad_group_id", ["process_log_id", "year", "price_min", "page_num", "insert_date"],
        ids.max_id([(groups, "ad_group_id")]),
    )
    return numbered.select("ad_group_id", "price_min", "page_size", "year", "page_num", "process_log_id", "insert_date")


def register_new_ads(results: DataFrame, ads: DataFrame, archive: DataFrame, site: str = US_SITE) -> DataFrame:
    """Listing URLs not yet registered for ``site``, as new ads with status 0.

    Each URL keeps the earliest page it was found on (a min over a struct,
    combined map-side), and ids are assigned above ads and archive.
    """
    links = results.where(F.col("http_status") == 200).select(
        "process_log_id", "year", "price_min", "page_num", "fetched_at", F.explode("links").alias("link")
    )
    links = links.where(F.col("link").startswith(site)).withColumn(
        "card_url", F.col("link").substr(F.lit(len(site) + 1), F.lit(2147483647))
    )
    first = links.groupBy("card_url").agg(
        F.min(F.struct("fetched_at", "process_log_id", "year", "price_min", "page_num")).alias("p")
    )
    known = ads.where(F.col("source_id") == F.lit(site)).select("card_url")
    fresh = first.join(known, "card_url", "left_anti")
    numbered = ids.assign_ids(fresh, "ads_id", ["card_url"], ids.max_id([(ads, "ads_id"), (archive, "ads_id")]))
    return numbered.select(
        "ads_id",
        F.lit(site).alias("source_id"),
        "card_url",
        F.col("p.year").alias("year"),
        F.col("p.price_min").alias("price_min"),
        F.col("p.page_num").alias("page_num"),
        F.col("p.process_log_id").alias("insert_process_log_id"),
        F.col("p.fetched_at").alias("insert_date"),
        F.lit(0).cast("int").alias("ad_status"),
        F.lit(None).cast("bigint").alias("change_status_process_log_id"),
        F.lit(None).cast("timestamp").alias("change_status_date"),
    )
