"""Golden rows for the card tokenizer, validity rule and side tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import quality, tokenize
from adtrail.operators import tables
from adtrail.sources import cards as card_source

UTC = dt.timezone.utc


def one(spark, value, col, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("out")).first()["out"]


def test_title_and_price(spark):
    cols = tokenize.title_price_columns("t", "p")
    df = spark.createDataFrame(
        [("2021 Morvan Tarn GT", "$17,350"), ("New Oda Pim", "$995"), ("2020", "$10,000"),
         (None, "Not Priced"), ("1999 X", "$19995"), ("2001 Y", "$19,995.50"), ("2001 Z", "$1,234,567,890"),
         ("2001 Z", "$12,345,678,901"), ("2001 Z", "$ 1,000"), ("2001 Z", "$5,000\n")],
        "t string, p string",
    )
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in cols.items()]).collect()]
    assert got == [
        (2021, "Morvan Tarn GT", Decimal(17350), "10000-19999"),
        (None, "da Pim", Decimal(995), "0-9999"),
        (2020, "", Decimal(10000), "10000-19999"),
        (None, None, None, "Unknown"),
        (1999, "X", None, "Unknown"),
        (2001, "Y", None, "Unknown"),
        (2001, "Z", Decimal(1234567890), "1234560000-1234569999"),
        (2001, "Z", None, "Unknown"),
        (2001, "Z", None, "Unknown"),
        (2001, "Z", None, "Unknown"),
    ]


def test_labels(spark):
    cols = tokenize.label_columns("l")
    df = spark.createDataFrame(
        [("Fair Deal | $120 under|Home Delivery|Virtual Appointments|VIN: 9XXTEST00AA000042|"
          "Included warranty",), (None,), ("home delivery|VIN: ",), ("VIN: A|VIN: B",)],
        "l string",
    )
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in cols.items()]).collect()]
    assert got == [("Y", "Y", "Y", "9XXTEST00AA000042"), ("N", "N", "N", ""), ("N", "N", "N", ""),
                   ("N", "N", "N", "A")]


def test_description(spark):
    cols = tokenize.description_columns("d")
    df = spark.createDataFrame(
        [("2023, Automatic, 3.8L V6 24V GDI DOHC, Gasoline, 7 mi. | pickup truck, Rear-wheel Drive, Tactical Green",),
         ("2020, Automatic CVT, 1.25L I4, Gasoline (30–40 mpg), 12 345 mi. | SUV, AWD, Red",),
         ("2020, Manual",), (None,), ("2019, 6-Speed M/T, Electric, E85 Flex Fuel, – | SUV, –, Blue",),
         ("2018, automatic, 2.0 L I4, Gas, 5 mi.",)],
        "d string",
    )
    order = ["transmission", "transmission_type", "engine", "engine_vol", "fuel", "mpg", "milage", "milage_unit",
             "body", "drive", "color"]
    got = [tuple(r) for r in df.select(*[cols[n].alias(n) for n in order]).collect()]
    assert got[0] == ("Automatic", "Automatic", "3.8L V6 24V GDI DOHC", 3800.0, "Gasoline", "", "7", "mi.",
                      "pickup truck", "Rear-wheel Drive", "Tactical Green")
    assert got[1] == ("Automatic CVT", "CVT", "1.25L I4", 1250.0, "Gasoline", "30–40 mpg", "12345", "mi.",
                      "SUV", "AWD", "Red")
    assert got[2] == ("Manual", "Manual", None, None, None, "", "", "mi.", None, None, None)
    assert got[3] == (None,) * 11
    assert got[4] == ("6-Speed M/T", "Manual", "Electric", None, "E85", "", "", "mi.", "SUV", "–", "Blue")
    assert got[5][1] == "" and got[5][3] == 2000.0 and got[5][8] is None


def test_history_fields(spark):
    cols = tokenize.history_columns("ph", "vh", "fp")
    df = spark.createDataFrame(
        [("1/05/23: $14,250 | 2/11/23: $13,900 ", "Clean title: Yes | 1-owner vehicle: No ", "scrapped_data/a/x"),
         ("  ", "A: x | A: y | junk | B: z: w ", "scrapped_data/b/scrapped_data/"),
         (None, None, "c")],
        "ph string, vh string, fp string",
    )
    got = [tuple(r) for r in df.select(*[c.alias(n) for n, c in cols.items()]).collect()]
    assert got[0] == (["1/05/23: $14,250", "2/11/23: $13,900"], {"Clean title": "Yes", "1-owner vehicle": "No"},
                      "archived_data/a/x")
    assert got[1] == (None, {"A": "y", "B": "z: w"}, "archived_data/b/archived_data/")
    assert got[2] == (None, {}, "c")


def _cards(spark, rows):
    df = spark.createDataFrame(rows, schemas.CARD_RECORD)
    return tables.tokenize_cards(card_source.add_lineage(df, "autolot", "2023-07-01 00:00:00"))


def _card(**kw):
    base = dict(
        file_path="scrapped_data/autolot/json/2023-03-01-00-00-00/2020/price_10000-19999/a.json",
        card_id="S1", url="https://www.autolot.example/vehicledetail/1/", title="2020 Make Model",
        price_primary="$19,995", price_history="2/21/23: $22,987 | 2/30/23: Call ",
        options=[{"category": "Safety", "items": ["ABS", None]}, {"category": "Empty", "items": []}],
        vehicle_history="Clean title: Yes | 1-owner vehicle: No ", comment="", location="1 Main St, Town, CA 90000",
        labels="Hot Car|VIN: V1", description="2020, Automatic, 2.0L I4, Gasoline, 10 mi. | SUV, AWD, Red",
        gallery=["a.jpg", None, "a.jpg"], scrap_date=dt.datetime(2023, 3, 1, 1, tzinfo=UTC),
    )
    base.update(kw)
    return tuple(base[f] for f in schemas.CARD_RECORD_COLUMNS)


def test_validity_and_reasons(spark):
    rows = [
        _card(),
        _card(description="2020, Automatic, 2.0L I4, Gasoline, 10 mi. | SUV, –, Red"),
        _card(description="2020, Automatic, 2.0L I4, Gasoline, 10 mi. | SUV, -, Red"),
        _card(description="2020, Manual"),
        _card(card_id="  ", price_primary="Not Priced"),
        _card(description=None),
    ]
    tok = _cards(spark, rows)
    flags = [r[0] for r in tok.select(quality.is_valid()).collect()]
    assert flags == [True, False, True, False, False, False]
    reasons = [r[0] for r in tables.rejected_cards(tok).select("reasons").collect()]
    assert reasons == [
        ["drive"],
        ["engine", "drive", "milage"],
        ["card_id", "price_usd"],
        ["transmission", "engine", "drive", "milage"],
    ]
    assert tables.valid_cards(tok).count() + tables.rejected_cards(tok).count() == len(rows)


def test_side_tables(spark):
    tok = _cards(spark, [_card(), _card()])
    valid = tables.valid_cards(tok)
    main = tables.card_main(valid).first()
    assert (main.one_owner, main.clean_title, main.accidents_or_damage) == ("No", "Yes", None)
    opts = sorted((r.category, str(r.item)) for r in tables.card_options(valid).collect())
    assert opts == [("Safety", "ABS"), ("Safety", "ABS"), ("Safety", "None"), ("Safety", "None")]
    gal = sorted((r.num, str(r.url)) for r in tables.card_gallery(valid).collect())
    assert gal == [(0, "a.jpg"), (0, "a.jpg"), (1, "None"), (1, "None"), (2, "a.jpg"), (2, "a.jpg")]
    hist = sorted((str(r.date), str(r.price)) for r in tables.card_price_history(valid).collect())
    assert hist == [("2023-02-21", "22987"), ("2023-02-21", "22987"), ("None", "None"), ("None", "None")]
    info = tables.card_info(valid).first()
    assert info.source_file_name.startswith("archived_data/")


def test_tokenizer_plan_has_no_python_and_no_shuffle(spark, sf001):
    raw = card_source.read_card_records(spark, sf001)
    main = tables.card_main(tables.valid_cards(tables.tokenize_cards(card_source.add_lineage(raw))))
    plan = main._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_each_text_is_split_once(spark, sf001):
    raw = card_source.read_card_records(spark, sf001)
    plan = tables.tokenize_cards(card_source.add_lineage(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(description#") == 1
    assert plan.count("split(trim(coalesce(vehicle_history#") == 1


def test_last_value_of_a_repeated_key_wins(spark):
    rows = [([("a", "1"), ("b", "2")],), ([("a", "1"), ("b", "2"), ("a", None)],), ([("a", "1"), (None, "2")],), ([],), (None,)]
    df = spark.createDataFrame(rows, "pairs array<struct<key: string, value: string>>")
    got = [r[0] for r in df.select(tokenize.last_wins_map(F.col("pairs"))).collect()]
    assert got == [{"a": "1", "b": "2"}, {"b": "2", "a": None}, {"a": "1"}, {}, None]


def test_ansi_off_gives_same_rows(spark, sf001):
    from adtrail.plans import card_jobs

    before = sorted(map(tuple, card_jobs.card_main_table(spark, sf001).drop("dl_loaded_date").collect()), key=str)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = sorted(map(tuple, card_jobs.card_main_table(spark, sf001).drop("dl_loaded_date").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert before == after


def test_elapsed_hours_ignore_daylight_saving(spark):
    from adtrail.functions import timing

    df = spark.createDataFrame(
        [(dt.datetime(2023, 3, 11, 12, tzinfo=UTC), dt.datetime(2023, 3, 12, 12, tzinfo=UTC)),
         (dt.datetime(2023, 3, 12, 12, tzinfo=UTC), dt.datetime(2023, 3, 11, 12, 30, tzinfo=UTC))],
        "a timestamp, b timestamp",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in df.select(timing.whole_hours(F.col("a"), F.col("b")),
                                          timing.whole_seconds(F.col("a"), F.col("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(24, 86400), (-23, -84600)]
