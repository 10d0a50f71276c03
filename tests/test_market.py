"""Market reports, search coverage and reading faults, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtrail.functions import html_dom, tokenize
from adtrail.operators import analytics, market, search, tables
from adtrail.plans import batch_etl, card_jobs
from adtrail.sources import cards as card_source
from adtrail.sources import sinks
from adtrail.streaming import card_stream, intake

VALID = "url string, vehicle string, year int, price_usd decimal(10,0), scrap_date timestamp, input_file_name string, title string"


def at(day, hour=0):
    return dt.datetime(2023, 5, day, hour)


@pytest.fixture(scope="module")
def valid(spark):
    rows = [
        ("a", "Oda Pim", 2020, Decimal(100), at(1), "f1", "t"),
        ("a", "Oda Pim", 2020, Decimal(80), at(2), "f2", "t"),
        ("b", "Oda Pim", 2020, Decimal(120), at(7), "f3", "t"),
        ("c", "Oda Pim", 2020, Decimal(160), at(8), "f4", "t"),
        ("d", "Oda Pim", 2021, Decimal(0), at(8), "f5", "t"),
        ("d", "Oda Pim", 2021, Decimal(0), at(8), "f5", "t"),
    ]
    return spark.createDataFrame(rows, VALID)


def test_price_trend(valid):
    got = {(r.vehicle, r.week_start): (r.cards, r.listings, r.median_price) for r in market.price_trend(valid).collect()}
    assert got == {("Oda Pim", dt.date(2023, 5, 1)): (3, 2, 100.0), ("Oda Pim", dt.date(2023, 5, 8)): (3, 2, 0.0)}


def test_price_against_market(valid):
    got = {r.url: (r.price_usd, r.comparables, r.market_price, r.below_pct) for r in market.against_market(valid).collect()}
    assert got["a"] == (Decimal(80), 3, 120.0, pytest.approx(100 / 3))
    assert got["b"][3] == 0.0 and got["c"][3] == pytest.approx(-100 / 3)
    assert got["d"] == (Decimal(0), 1, 0.0, None)


def test_price_timeline(spark, valid):
    history = spark.createDataFrame(
        [("a", dt.date(2023, 5, 1), Decimal(100)), ("a", dt.date(2023, 4, 1), Decimal(130)), ("a", None, Decimal(1))],
        "url string, date date, price decimal(10,0)",
    )
    got = {(r.price_date, r.price_usd): (r.stated, r.observed) for r in market.price_timeline(valid, history).where("url = 'a'").collect()}
    assert got == {
        (dt.date(2023, 5, 1), 100): (True, True), (dt.date(2023, 4, 1), 130): (True, False), (dt.date(2023, 5, 2), 80): (False, True),
    }


def test_by_site_coverage(spark):
    url = "https://cars.avtoplac.example/filter?year[min]=2020&price_usd[min]=10000&page={}"
    rows = [(url.format(1), 20), (url.format(2), 0), (url.format(2), 3), (url.format(5), 0), (url.format(900), 1), ("x?page=1", 4)]
    got = search.by_site_coverage(spark.createDataFrame(rows, "url string, links int"))
    assert got.count() == 123 * 50
    row = got.where("year = 2020 and price_min = 10000").first()
    # Page 2 was also fetched empty, so the band ends there; it stays done.
    assert (row.done, row.skipped, row.pending, row.next_page) == (2, 497, 0, None)
    assert got.where("year = 1999 and price_min = 0").first()[2:] == (0, 0, 499, 1)


def test_change_from_a_free_car_has_no_percentage(spark, sf001):
    base = tables.valid_cards(card_jobs.tokenized_cards(spark, sf001)).where("url is not null").limit(1)
    price = lambda day, value: base.withColumns(
        {"url": F.lit("u"), "scrap_date": F.lit(at(day)), "price_usd": F.lit(value).cast("decimal(10,0)")}
    )
    row = analytics.price_change_events(price(1, 0).unionByName(price(2, 50))).first()
    assert (row.change, row.pct_change) == (50, None)


def test_text_after_an_object_is_corrupt(spark):
    texts = ["{'url': 'u'}", "{'url': 'u'} trailing", "{'url': 'u'}{'url': 'v'}", "{'url': 'u'}, {'url': 'v'}", "{'url': 'u'}\n"]
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "file_path string, text string")
    got = {r.file_path: (r.corrupt, r.url) for r in card_source.parse_card_files(files).collect()}
    assert got == {"0": (False, "u"), "1": (True, None), "2": (True, None), "3": (True, None), "4": (False, "u")}


def test_price_allows_nothing_after_it(spark):
    df = spark.createDataFrame([("$5,000\n",), ("$5,000",)], "p string")
    assert [r[0] for r in df.select(tokenize.parse_price(F.col("p"))).collect()] == [None, Decimal(5000)]


def test_text_with_an_angle_bracket_is_one_node():
    page = html_dom.parse("<p>Miles < 50k, price <20k</p><p>a<!-- note -->b</p>")
    assert [p.text_nodes() for p in html_dom.select(page, "p")] == [["Miles < 50k, price <20k"], ["a", "b"]]


def test_rows_without_end_tags_do_not_nest():
    page = html_dom.parse("<table><tr><td>1<td>2<tr><td>3<td>4</table>")
    assert [[c.text() for c in row.children] for row in html_dom.select(page, "tr")] == [["1", "2"], ["3", "4"]]


def test_late_rows_are_counted_and_repeats_found(spark, sf001, tmp_path):
    """One landed file per month, the newest month first."""
    cards = card_source.read_card_records(spark, sf001)
    landing = str(tmp_path / "landing")
    months = [r[0] for r in cards.select(F.date_format("scrap_date", "yyyy-MM").alias("m")).distinct().orderBy(F.desc("m")).collect()]
    for month in months:
        own = F.date_format("scrap_date", "yyyy-MM").eqNullSafe(F.lit(month))
        cards.where(own).coalesce(1).write.mode("append").parquet(landing)
    stream = lambda: card_stream.stream_json_cards(spark, landing, max_files=1)
    card_stream.run_to_completion(intake.start_daily_intake(stream(), str(tmp_path / "days"), str(tmp_path / "c1")))
    counted = intake.daily_intake_table(spark, str(tmp_path / "days")).agg(F.sum("cards")).first()[0]
    assert counted == cards.where("scrap_date is not null").count()
    card_stream.run_to_completion(intake.start_dedup(stream(), str(tmp_path / "rows"), str(tmp_path / "c2")))
    assert sinks.read_table(spark, str(tmp_path / "rows")).count() == cards.distinct().count()


def test_a_run_that_broke_off_leaves_no_doubled_rows(spark, sf001, tmp_path, monkeypatch):
    cards = card_source.read_card_records(spark, sf001)
    root = str(tmp_path / "etl")

    def broken(*_):
        raise RuntimeError("made-up failure before the decisions are written")

    with monkeypatch.context() as patched:
        patched.setattr(batch_etl.quarantine, "file_dispositions", broken)
        with pytest.raises(RuntimeError):
            batch_etl.run_batch_etl(spark, cards, root, "run1")
    batch_etl.run_batch_etl(spark, cards, root, "run2")
    assert batch_etl.read_output(spark, root, "card_direct").count() == cards.count()


def test_preview_reports_table_sizes(spark, sf001):
    rows = card_jobs.preview_output_tables(spark, sf001, names=["card_info"], n=5, debug=False).collect()
    assert len(rows) == 1
