"""Property checks: composing a description and parsing it back, table sizes, plans."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions import tokenize
from adtrail.operators import extract, tables
from adtrail.plans import card_jobs, registry_jobs

WORD = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-./", min_size=1,
               max_size=8)
VALUE = st.lists(WORD, min_size=1, max_size=3).map(" ".join)
RECORD = st.fixed_dictionaries(
    {
        "year": st.integers(1990, 2024).map(str),
        "transmission": VALUE, "engine": VALUE, "fuel": VALUE,
        "mpg": st.one_of(st.just(""), st.just("–"), st.just("0–0"), st.tuples(
            st.integers(1, 60), st.integers(1, 60)).map(lambda t: f"{t[0]}–{t[1]}")),
        "miles": st.integers(0, 999999), "body": VALUE, "drive": VALUE, "color": VALUE,
    }
)
SPEC = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=15))
def test_compose_then_parse_returns_the_parts(spark, records):
    rows = []
    for r in records:
        specs = {"transmission": r["transmission"], "engine": r["engine"], "fuel type": r["fuel"],
                 "mpg": r["mpg"], "mileage": f"{r['miles']:,} mi.", "drivetrain": r["drive"],
                 "exterior color": r["color"]}
        rows.append((r["year"] + " Some Car", specs, r["body"]))
    df = spark.createDataFrame(rows, "title string, specs map<string,string>, body string")
    composed = df.select(extract.us_description(F.col("specs"), F.col("title"), F.col("body")).alias("d"))
    cols = tokenize.description_columns("d")
    parsed = composed.select(*[c.alias(n) for n, c in cols.items()]).collect()
    for r, p in zip(records, parsed):
        assert (p.transmission, p.engine, p.drive, p.color, p.body) == (
            r["transmission"], r["engine"], r["drive"], r["color"], r["body"])
        assert p.fuel == r["fuel"].split(" ")[0]
        assert p.milage == str(r["miles"])
        want_mpg = "" if r["mpg"] in ("", "–", "0–0") else r["mpg"] + " mpg"
        assert p.mpg == want_mpg


def test_side_table_sizes_equal_array_sizes(spark, sf001):
    valid = card_jobs.valid_tokenized(spark, sf001)
    sizes = valid.agg(
        F.sum(F.coalesce(F.size("gallery"), F.lit(0)) * (F.size("gallery") > 0).cast("int")).alias("g"),
        F.sum(F.coalesce(F.size("price_history_split"), F.lit(0))
              * (F.size("price_history_split") > 0).cast("int")).alias("h"),
        F.sum(F.aggregate(F.coalesce("options", F.array().cast("array<struct<category:string,items:array<string>>>")),
                          F.lit(0), lambda acc, g: acc + F.greatest(F.coalesce(F.size(g["items"]), F.lit(0)),
                                                                      F.lit(0)))).alias("o"),
    ).first()
    assert tables.card_gallery(valid).count() == sizes.g
    assert tables.card_price_history(valid).count() == sizes.h
    assert tables.card_options(valid).count() == sizes.o


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_tables_do_not_shuffle(spark, sf001):
    # Read without spreading small inputs, so the plan shows the operators alone.
    from adtrail.sources import cards as card_source

    raw = card_source.read_card_records(spark, sf001)
    tokenized = tables.tokenize_cards(card_source.add_lineage(raw, "autolot", card_jobs.DEFAULT_LOAD_TIME))
    valid = tables.valid_cards(tokenized)
    frames = {
        "options": tables.card_options(valid), "info": tables.card_info(valid), "gallery": tables.card_gallery(valid),
        "price_history": tables.card_price_history(valid), "rejected": tables.rejected_cards(tokenized),
        "main": tables.card_main(valid), "tokenized": tokenized, "direct": tables.card_direct(tokenized),
    }
    for name, df in frames.items():
        plan = _plan(df)
        assert "Exchange" not in plan, name
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_registry_and_search_plans_stay_in_the_jvm(spark, sf001):
    for name in ["due_ads", "top_priority_ads", "retire_ads", "refresh_ads", "archive_ads", "listing_lifetimes",
                 "register_new_ads", "record_ad_groups", "prune_search_grid", "price_at_attempt"]:
        plan = _plan(getattr(registry_jobs, name)(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_parquet_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(registry_jobs.due_ads(spark, sf001))
    assert "insert_date" not in plan.split("ReadSchema")[-1].split("\n")[0]
    plan = _plan(card_jobs.parse_labels(spark, sf001))
    assert "comment" not in plan.split("ReadSchema")[-1].split("\n")[0]
