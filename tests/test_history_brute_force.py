"""History columns and the wide record against plain-Python versions of the rules."""

from __future__ import annotations

from adtrail.plans import card_jobs


def split_history(text):
    if text is None or text.strip(" ") == "":
        return None
    return text.strip(" ").split(" | ")


def history_map(text):
    out = {}
    for piece in (text or "").strip(" ").split(" | "):
        if ": " not in piece:
            continue
        key, value = piece.split(": ", 1)
        out[key.strip(" ")] = value.strip(" ")
    return out


def test_history_fields_match_python(spark, odd):
    rows = card_jobs.card_tokenized_intermediate(spark, odd).select(
        "input_file_name", "price_history", "vehicle_history", "price_history_split", "vehicle_history_map",
        "source_file_name",
    ).collect()
    assert len(rows) == card_jobs.card_source.read_card_records(spark, odd).count()
    for r in rows:
        assert r.price_history_split == split_history(r.price_history)
        assert r.vehicle_history_map == history_map(r.vehicle_history)
        assert r.source_file_name == r.input_file_name.replace("scrapped_data/", "archived_data/")


def test_wide_record_agrees_with_the_parse_queries(spark, odd):
    wide = card_jobs.card_tokenized_intermediate(spark, odd)
    assert wide.count() == card_jobs.card_source.read_card_records(spark, odd).count()
    checks = {
        "parse_title_price": ["year", "vehicle", "price_usd", "price_range"],
        "parse_labels": ["home_delivery", "virtual_appointments", "included_warranty", "VIN"],
        "parse_description": ["transmission", "transmission_type", "engine", "engine_vol", "fuel", "mpg",
                              "milage", "milage_unit", "body", "drive", "color"],
    }
    for query, cols in checks.items():
        part = getattr(card_jobs, query)(spark, odd).withColumnRenamed("file_path", "input_file_name")
        left = sorted(map(repr, wide.select("input_file_name", *cols).collect()))
        right = sorted(map(repr, part.select("input_file_name", *cols).collect()))
        assert left == right, query
