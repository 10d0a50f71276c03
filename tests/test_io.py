"""Sinks and readers: round trips with awkward values, and raw card files."""

from __future__ import annotations

import ast
import datetime as dt

from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.plans import card_jobs
from adtrail.sources import cards as card_source
from adtrail.sources import registry_store, sinks

UTC = dt.timezone.utc


def awkward_cards(spark):
    base = dict(
        file_path="scrapped_data/x/a.json", card_id="S1", url="https://www.autolot.example/vehicledetail/1/",
        title='2020 "Quoted" Car, with comma', price_primary="$1,000", price_history="",
        options=[{"category": "Комфорт", "items": ["Люк", None, ""]}], vehicle_history="a: b | c: d ",
        comment="line one\nline two, \"quoted\" | pipe", location="", labels=None,
        description="2020, Automatic", gallery=[], scrap_date=dt.datetime(2023, 3, 1, 1, 2, 3, 456789, tzinfo=UTC),
    )
    other = dict(base, card_id=None, options=None, gallery=None, comment="  lead and trail  ", title="")
    rows = [tuple(r[c] for c in schemas.CARD_RECORD_COLUMNS) for r in (base, other, base)]
    return spark.createDataFrame(rows, schemas.CARD_RECORD)


def as_set(df):
    return sorted(map(repr, df.collect()))


def test_csv_round_trip_keeps_everything(spark, tmp_path):
    direct = card_source.add_lineage(awkward_cards(spark), "autolot", "2023-07-01 00:00:00")
    sinks.write_csv_table(direct, str(tmp_path / "csv"))
    back = sinks.read_csv_table(spark, str(tmp_path / "csv"), direct.schema)
    assert as_set(back) == as_set(direct)


def test_registry_round_trip(spark, sf001):
    back = registry_store.RegistryStore(spark, str(spark.conf.get("spark.checkpoint.dir")) + "/reg-test")
    tables = {n: card_source.read_table(spark, sf001, n) for n in registry_store.REGISTRY_TABLES}
    back.save(tables)
    for name, df in tables.items():
        assert as_set(back.load(name)) == as_set(df)


def test_registry_round_trip_through_embedded_database(spark, sf001):
    # An in-memory Derby database inside this JVM: no server, no port.
    store = registry_store.RegistryStore(
        spark, "jdbc:derby:memory:registry_test;create=true", "jdbc",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    tables = {n: card_source.read_table(spark, sf001, n) for n in registry_store.REGISTRY_TABLES}
    store.save(tables)
    for name, df in tables.items():
        for parts in (1, 3):
            assert as_set(store.load(name, partitions=parts).select(*df.columns)) == as_set(df)


def test_card_file_ingest_matches_python_literal_reading(spark, sf001):
    files = card_source.read_table(spark, sf001, "card_files")
    parsed = {r.file_path + r.text: r for r in
              card_source.parse_card_files(files).join(files.select("file_path", "text"), "file_path").collect()}
    for key, row in parsed.items():
        text = row.text
        if any(bad in text for bad in ("None", "True", "False", "\\x")) or not text.rstrip().endswith("}"):
            continue
        obj = ast.literal_eval(text)
        assert not row.corrupt
        for field in ("card_id", "url", "title", "price_primary", "comment", "labels", "description"):
            assert getattr(row, field) == obj.get(field)
        assert row.gallery == obj.get("gallery")
        if obj.get("scrap_date"):
            assert row.scrap_date.strftime("%Y-%m-%d %H:%M:%S") == obj["scrap_date"]


def test_card_file_ingest_flags_corrupt_text(spark):
    # Made-up file bodies for the test: one clean, three unreadable.
    files = spark.createDataFrame(
        [("a", "{'card_id': 'X', 'url': 'u', 'extra': 1, 'scrap_date': '2023-03-01 10:00:00'}"),
         ("b", "{'card_id': None}"), ("c", "{'card_id': 'a\\xad'}"), ("d", "{'card_id': 'cut")],
        "file_path string, text string",
    )
    got = {r.file_path: r for r in card_source.parse_card_files(files).collect()}
    assert not got["a"].corrupt and got["a"].card_id == "X" and got["a"].title is None
    assert got["a"].scrap_date == dt.datetime(2023, 3, 1, 10)
    assert all(got[k].corrupt and got[k].card_id is None for k in "bcd")


def test_partitioned_main_table_reads_back(spark, sf001):
    back = card_jobs.card_partitioned_write(spark, sf001)
    main = card_jobs.card_main_table(spark, sf001).withColumn("price_range", F.lit(None))
    assert back.count() == main.count()


def test_scan_json_cards_reads_single_quoted_files(spark, tmp_path):
    # Made-up landed files for the test: one clean, one holding None, one cut off.
    folder = tmp_path / "scrapped_data" / "2023-03-01-00-00-00" / "2020" / "price_10000-19999"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text(
        "{'card_id': 'S1', 'title': '2020 A', 'json': {'x': 1},\n 'gallery': ['g'], "
        "'options': [{'category': 'c', 'items': ['i']}], 'scrap_date': '2023-03-01 10:00:00'}", encoding="utf-8")
    (folder / "b.json").write_text("{'card_id': None, 'title': 'x'}", encoding="utf-8")
    (folder / "c.json").write_text("{'card_id': 'S3', 'title': 'cut", encoding="utf-8")
    got = {r.file_path.rsplit("/", 1)[-1]: r for r in
           card_source.scan_json_cards(spark, str(tmp_path / "scrapped_data" / "*" / "*" / "*" / "*.json")).collect()}
    assert sorted(got) == ["a.json", "b.json", "c.json"]
    a = got["a.json"]
    assert (a.card_id, a.title, a.gallery, a.corrupt) == ("S1", "2020 A", ["g"], False)
    assert a.scrap_date == dt.datetime(2023, 3, 1, 10) and a.url is None
    assert got["b.json"].corrupt and got["c.json"].corrupt and got["b.json"].title is None


def test_partitioned_overwrite_replaces_only_written_folders(spark, tmp_path):
    df = spark.createDataFrame([(2020, "a", 1), (2021, "b", 2)], "year int, band string, v int")
    path = str(tmp_path / "parts")
    sinks.write_table(df, path, partition_by=["year", "band"])
    sinks.write_table(spark.createDataFrame([(2021, "b", 3)], "year int, band string, v int"), path,
                      partition_by=["year", "band"])
    back = sorted(tuple(r) for r in sinks.read_table(spark, path).select("year", "band", "v").collect())
    assert back == [(2020, "a", 1), (2021, "b", 3)]


def test_large_csv_tables_lie_in_several_files(spark, tmp_path):
    """A CSV file with line breaks in its values is read by one task, so its size is bounded."""
    path = str(tmp_path / "csv")
    rows = spark.range(45_000).selectExpr("id", "concat('a\\n', id) as text").coalesce(1)
    sinks.write_csv_table(rows, path)
    back = sinks.read_csv_table(spark, path, rows.schema)
    assert len(back.inputFiles()) == 3 and back.exceptAll(rows).count() == 0 and back.count() == 45_000
