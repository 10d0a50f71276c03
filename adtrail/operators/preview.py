"""Debug previews of output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def preview_tables(
    spark: SparkSession,
    outputs: dict[str, DataFrame],
    names: list[str] | None = None,
    n: int = 20,
    debug: bool = True,
) -> DataFrame:
    """Print the first ``n`` rows of each chosen table untruncated when ``debug``.

    ``names`` of None, empty or ``["*"]`` selects every table.  Returns one
    row per chosen table with its row count and how many rows were shown.
    """
    chosen = list(outputs) if not names or names == ["*"] else [x for x in names if x in outputs]
    report = []
    for name in chosen:
        df = outputs[name]
        rows = df.count()
        if debug:
            print(f"== {name}")
            df.show(n, truncate=False)
        report.append((name, rows, min(n, rows) if debug else 0))
    return spark.createDataFrame(report, "table string, rows bigint, shown int")
