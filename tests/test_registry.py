"""Registry rules on small tables built here, plus rerun and retry behaviour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.operators import ids, registry, search
from adtrail.plans import registry_jobs
from adtrail.sources import cards as card_source
from adtrail.sources import registry_store

UTC = dt.timezone.utc
AS_OF = dt.datetime(2023, 7, 1, tzinfo=UTC)
SITE = "https://www.autolot.example"
ARCHIVE_DDL = "row_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.REGISTRY_ADS.fields)


def ads_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.REGISTRY_ADS)


def ad(ads_id, status, age_h=None, url=None, group=1):
    change = None if age_h is None else AS_OF - dt.timedelta(hours=age_h)
    return (ads_id, SITE, url or f"/vehicledetail/{ads_id}/", group, 1, AS_OF - dt.timedelta(days=30),
            None if change is None else 2, status, change)


def test_due_rule_and_priority(spark):
    rows = [ad(1, 0), ad(2, 2, 24 + 59 / 60), ad(3, 2, 25), ad(4, 2, 99), ad(5, 2, 39), ad(6, 2, None), ad(7, 1, 500)]
    ads = ads_frame(spark, rows)
    due = {r.ads_id: r.age_hours for r in registry.due_ads(ads, AS_OF).collect()}
    assert due == {1: None, 3: 25, 4: 99, 5: 39}
    top = [(r.ads_id, round(r.score, 4), r.rank) for r in registry.top_priority_ads(ads, k=0, as_of=AS_OF).collect()]
    assert sorted(top, key=lambda t: t[2]) == [(1, 0.0, 1), (4, 0.02, 2), (5, 0.05, 3), (3, 0.0769, 4)]
    assert registry.work_remaining(ads, AS_OF).first().remaining is True
    assert registry.work_remaining(ads.where("ads_id = 7"), AS_OF).first().remaining is False
    assert registry.work_remaining(ads.limit(0), AS_OF).first().remaining is False


def test_sample_due_ads_block(spark):
    rows = [ad(i, 0, group=i // 5) for i in range(1, 40)]
    ads = ads_frame(spark, rows)
    got = [r.ads_id for r in registry.sample_due_ads(ads, start_group=3, k=2, as_of=AS_OF).orderBy("rank").collect()]
    assert got == [15, 16]
    assert registry.sample_due_ads(ads, start_group=100, k=2, as_of=AS_OF).count() == 0


def test_outcomes_retire_refresh_archive(spark):
    ads = ads_frame(spark, [ad(1, 0), ad(2, 2, 30), ad(3, 0)])
    t = AS_OF
    outcomes = spark.createDataFrame(
        [(1, 9, 2, t), (1, 10, 2, t), (2, 9, 1, t), (3, 9, -1, t), (99, 9, 2, t)],
        "ads_id bigint, process_log_id bigint, ad_status int, attempted_at timestamp",
    )
    archive = spark.createDataFrame([(500,) + ad(7, 2, 10)], ARCHIVE_DDL)
    snap = registry.next_snapshot(ads, outcomes).collect()
    assert [(r.ads_id, r.ad_status, r.change_status_process_log_id) for r in snap] == [(1, 2, 10)]
    assert sorted(r.ads_id for r in registry.retire_ads(ads, outcomes).collect()) == [1]
    refreshed = {r.ads_id: r.ad_status for r in registry.refresh_ads(ads, outcomes).collect()}
    assert refreshed == {1: 2, 2: 2, 3: 0}
    rows = registry.archive_rows(ads, outcomes, archive).collect()
    assert len(rows) == 4 and len({r.row_id for r in rows}) == 4 and min(r.row_id for r in rows) > 500
    assert sorted(r.ad_status for r in rows) == [-1, 1, 2, 2]


def test_ids_are_distinct_and_above_mark(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    start = spark.createDataFrame([(1234,)], "hwm bigint")
    out = ids.assign_ids(df, "new_id", ["k", "v"], start, buckets=16)
    got = [r.new_id for r in out.collect()]
    assert len(got) == 5000 and len(set(got)) == 5000 and min(got) == 1235 and max(got) == 1234 + 5000
    again = sorted((r.k, r.v, r.new_id) for r in ids.assign_ids(df, "new_id", ["k", "v"], start, buckets=16).collect())
    assert again == sorted((r.k, r.v, r.new_id) for r in out.collect())


def test_prune_grid_rules(spark):
    grid = search.search_grid(spark, max_year=2001, min_year=2000, max_price=10000, pages=6)
    results = spark.createDataFrame(
        [(1, 2000, 0, 3, 200, ["x"] * 40, AS_OF),
         (1, 2000, 10000, 3, 200, [], AS_OF),
         (1, 2001, 0, 1, 200, ["x"] * 100, AS_OF),
         (1, 2001, 0, 2, 503, None, AS_OF),
         (1, 2001, 10000, 2, 200, None, AS_OF)],
        "process_log_id bigint, year int, price_min int, page_num int, http_status int, links array<string>, "
        "fetched_at timestamp",
    )
    st = {(r.year, r.price_min, r.page_num): r.state for r in search.prune_search_grid(grid, results).collect()}
    assert [st[(2000, 0, p)] for p in range(1, 7)] == [0, 0, 2, 1, 1, 1]
    assert [st[(2000, 10000, p)] for p in range(1, 7)] == [0, 0, 1, 1, 1, 1]
    assert [st[(2001, 0, p)] for p in range(1, 7)] == [2, 0, 0, 0, 0, 0]
    assert [st[(2001, 10000, p)] for p in range(1, 7)] == [0, 1, 1, 1, 1, 1]
    prog = search.search_progress(search.prune_search_grid(grid, results)).first()
    assert (prog.total, prog.left) == (24, 10) and prog.pct == round(14 / 24 * 100, 3)


def test_register_new_ads_dedupes_and_is_idempotent(spark):
    ads = ads_frame(spark, [ad(1, 0, url="/vehicledetail/1/")])
    archive = spark.createDataFrame([], ARCHIVE_DDL)
    links = [SITE + "/vehicledetail/1/", SITE + "/vehicledetail/2/", SITE + "/vehicledetail/2/",
             "https://elsewhere/vehicledetail/3/", SITE + "/VEHICLEDETAIL/2/"]
    results = spark.createDataFrame(
        [(5, 2020, 0, 1, 200, links, AS_OF), (4, 2020, 0, 2, 200, [SITE + "/vehicledetail/2/"], AS_OF)],
        "process_log_id bigint, year int, price_min int, page_num int, http_status int, links array<string>, "
        "fetched_at timestamp",
    )
    new = search.register_new_ads(results, ads, archive).collect()
    assert sorted(r.card_url for r in new) == ["/VEHICLEDETAIL/2/", "/vehicledetail/2/"]
    two = [r for r in new if r.card_url == "/vehicledetail/2/"][0]
    assert (two.insert_process_log_id, two.page_num, two.ad_status) == (4, 2, 0)
    assert min(r.ads_id for r in new) > 1
    grown = ads.unionByName(
        spark.createDataFrame([tuple(r.asDict().get(c) for c in schemas.ADS_COLUMNS) for r in new],
                              schemas.REGISTRY_ADS))
    assert search.register_new_ads(results, grown, archive).count() == 0


def test_due_ads_are_found_by_a_bound_on_the_change_date(spark, tmp_path):
    hours = [0, 23.99, 24, 24.99, 25, 25.01, 400]
    rows = [(i, "s", "/c", 1, None, AS_OF, None, 2, AS_OF - dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    rows += [(10, "s", "/c", 1, None, AS_OF, None, 2, None), (11, "s", "/c", 1, None, AS_OF, None, 0, None)]
    spark.createDataFrame(rows, schemas.REGISTRY_ADS).write.parquet(str(tmp_path / "ads"))
    due = registry.due_ads(spark.read.parquet(str(tmp_path / "ads")), AS_OF, 24)
    assert sorted(r.ads_id for r in due.collect()) == [4, 5, 6, 11]
    plan = due._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(change_status_date" in plan


def test_archive_merge_twice_changes_nothing(spark, sf001):
    ads = card_source.read_table(spark, sf001, "ads")
    archive = card_source.read_table(spark, sf001, "ads_archive")
    once = registry.archive_latest_status(ads, archive)
    twice = registry.archive_latest_status(once, archive)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert once.count() == once.select("ads_id").distinct().count()


def test_record_ad_groups_one_per_nonempty_page(spark, sf001):
    results = card_source.read_table(spark, sf001, "search_results")
    groups = card_source.read_table(spark, sf001, "ad_groups")
    new = registry_jobs.record_ad_groups(spark, sf001).collect()
    pages = results.where("http_status = 200 and size(links) > 0").count()
    top = groups.agg(F.max("ad_group_id")).first()[0]
    assert len(new) == pages and len({r.ad_group_id for r in new}) == pages
    assert all(r.ad_group_id > top and r.page_size == 100 for r in new)


def test_search_grids_and_urls(spark):
    assert search.site_grid(spark, "US", 2023).count() == 124 * 51 * 100
    assert search.site_grid(spark, "BY", 2023).count() == 123 * 50 * 499
    cell = search.site_grid(spark, "BY", 2023).where("year = 2020 and price_min = 20000 and page_num = 3")
    url = search.search_urls(cell, "BY").first().url
    assert url == "https://cars.avtoplac.example/filter?year[min]=2020&price_usd[min]=20000&page=3"
    url = search.search_urls(cell, "US").first().url
    assert "list_price_max=29999&list_price_min=20000" in url and "page=3" in url and "year_min=2020" in url


def test_run_ledger_events_fold_into_one_row(spark, tmp_path):
    ledger = registry_store.RunLedger(spark, str(tmp_path / "ledger"))
    ledger.open(7, "finder run", AS_OF)
    assert ledger.view().first().end_date is None
    ledger.close(7, "finder run", AS_OF, AS_OF + dt.timedelta(minutes=5))
    rows = ledger.view().collect()
    assert len(rows) == 1 and rows[0].end_date == dt.datetime(2023, 7, 1, 0, 5)
