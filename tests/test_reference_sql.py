"""Every query that has a DuckDB statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from adtrail.plans import card_jobs, page_jobs, reference_sql, registry_jobs, stream_jobs
from rows import diff, duck_rows, spark_rows

MODULES = [card_jobs, registry_jobs, page_jobs, stream_jobs]
STATEMENTS = reference_sql.all_reference_sql()
# Rows tied on (url, scrap_date, file_path) but differing elsewhere have no
# defined order, so "the previous row" is open for them on the odd tables.
OPEN_ORDER_ON_ODD = {"observation_changes"}


def query_function(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_duckdb(spark, name, folder, request):
    if folder == "odd" and name in OPEN_ORDER_ON_ODD:
        pytest.skip("order of fully tied rows is open")
    func = query_function(name)
    assert func is not None, f"no query function for {name}"
    tables = request.getfixturevalue(folder)
    df = func(spark, tables)
    got = spark_rows(df)
    want = duck_rows(STATEMENTS[name], tables, df.columns)
    assert got == want, diff(got, want)
