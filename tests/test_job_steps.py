"""Steps that the jobs take beside the rows they return: appended tables, retries, reruns and parameters."""

from __future__ import annotations

import datetime as dt

from adtrail.operators import market, registry
from adtrail.plans import batch_etl, card_jobs, registry_jobs
from adtrail.sources import cards as card_source

UTC = dt.timezone.utc
AS_OF = registry_jobs.AS_OF


def rows(df):
    return sorted(map(repr, df.collect()))


def test_inventory_turnover_by_hand(spark):
    at = lambda day, hour=0: dt.datetime(2023, 6, day, hour, tzinfo=UTC)  # 5 and 12 June 2023 are Mondays
    cards = spark.createDataFrame(
        [("s/a", at(4, 23), "Old Road 1"), ("s/a", at(6), "New Road 2"), ("s/a", at(7), " "), ("s/b", at(5), "New Road 2"),
         ("s/c", at(5), None), ("s/d", None, "New Road 2"), (None, at(5), "New Road 2")],
        "url string, scrap_date timestamp, location string",
    )
    ads = spark.createDataFrame([(1, "s", "/a"), (2, "s", "/b"), (3, "s", "/x")], "ads_id bigint, source_id string, card_url string")
    archive = spark.createDataFrame(
        [("s", "/a", 1, at(12)), ("s", "/a", 2, at(20)), ("s", "/x", 1, at(12))],
        "source_id string, card_url string, ad_status int, change_status_date timestamp",
    )
    outcomes = spark.createDataFrame(
        [(1, 1, at(13)), (1, 1, at(19)), (2, 1, at(18, 23)), (3, 1, at(12)), (9, 1, at(12))],
        "ads_id bigint, ad_status int, attempted_at timestamp",
    )
    got = {(r.dealer, r.week_start.isoformat()): (r.first_seen, r.delisted) for r in market.inventory_turnover(cards, ads, archive, outcomes).collect()}
    assert got == {
        ("New Road 2", "2023-05-29"): (1, 0), ("New Road 2", "2023-06-05"): (1, 0), ("New Road 2", "2023-06-12"): (0, 2),
        ("New Road 2", "2023-06-19"): (0, 1), (None, "2023-06-05"): (1, 0),
    }


def test_dispositions_are_kept_and_not_decided_again(spark, sf001, tmp_path):
    first = card_jobs.file_dispositions(spark, sf001, str(tmp_path), "run-1")
    before = rows(first)
    again = card_jobs.file_dispositions(spark, sf001, str(tmp_path), "run-2")
    assert rows(again) == before and len(before) > 0
    decided = batch_etl.read_decisions(spark, str(tmp_path))
    assert decided.where("load_id = 'run-2'").count() == 0


def test_rejected_cards_reach_the_bad_data_table(spark, sf001, tmp_path):
    rejected = card_jobs.rejected_cards(spark, sf001, str(tmp_path))
    assert rows(spark.read.parquet(str(tmp_path / "bad_data")).drop("load_id")) == rows(rejected)


def test_archive_retry_replaces_its_rows(spark, sf001, tmp_path):
    for _ in range(2):
        appended = registry_jobs.archive_ads(spark, sf001, str(tmp_path), run_id=9)
    assert spark.read.parquet(str(tmp_path / "ads_archive")).count() == appended.count() > 0


def test_new_ads_belong_to_their_pages_new_group(spark, sf001, tmp_path):
    registry_jobs.register_new_ads(spark, sf001, str(tmp_path))
    ads, groups = (spark.read.parquet(str(tmp_path / name)) for name in ("new_ads", "ad_groups"))
    linked = ads.join(groups, ["ad_group_id", "year", "price_min", "page_num"])
    assert linked.count() == ads.count() > 0


def test_due_ads_take_time_and_age(spark, sf001):
    early = dt.datetime(2000, 1, 1, tzinfo=UTC)
    assert {r.ad_status for r in registry_jobs.due_ads(spark, sf001, as_of=early).collect()} <= {registry.NEW}
    assert registry_jobs.due_ads(spark, sf001, refresh_hours=10**6).where("ad_status = 2").count() == 0
    lineage = card_jobs.card_direct_table(spark, sf001, source_id="other").select("source_id").distinct().collect()
    assert [r.source_id for r in lineage] == ["other"]
