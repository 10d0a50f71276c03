"""Row normalisation so Spark and DuckDB results compare as plain values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "card_records", "card_files", "fetched_pages", "process_log", "ad_groups", "ads",
    "ads_archive", "search_results", "scrape_outcomes",
]


def norm(value, maps_sorted=True):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        if maps_sorted:
            # A Spark map.
            return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
        # A DuckDB struct: field values in declaration order.
        return tuple(norm(v, maps_sorted) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, maps_sorted) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(sql: str, tables_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    got_cols = rel.columns
    idx = [got_cols.index(c) for c in columns]
    out = Counter()
    for row in rel.fetchall():
        out[tuple(norm(row[i], maps_sorted=False) for i in idx)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 3) -> str:
    only_a = [str(x)[:400] for x in list((a - b).items())[:limit]]
    only_b = [str(x)[:400] for x in list((b - a).items())[:limit]]
    return f"only spark: {only_a}\nonly duckdb: {only_b}"
