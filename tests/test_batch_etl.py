"""The batch job: all tables, reruns that add nothing, retries that replace, table choice."""

from __future__ import annotations

import os

from adtrail.plans import batch_etl, card_jobs
from adtrail.sources import cards as card_source
from adtrail.sources import sinks


def counts(spark, root, names):
    return {n: batch_etl.read_output(spark, root, n).count() for n in names}


def test_rerun_adds_nothing_and_retry_replaces(spark, sf001, tmp_path):
    cards = card_source.read_card_records(spark, sf001)
    root = str(tmp_path / "etl")
    batch_etl.run_batch_etl(spark, cards, root, "r1", load_time=card_jobs.DEFAULT_LOAD_TIME)
    names = ["card_direct", "card_tokenized", "card_options", "card_info", "card_gallery", "card_price_history",
             "bad_data", "file_dispositions"]
    first = counts(spark, root, names)
    assert first["card_direct"] == cards.count()
    assert first["card_tokenized"] + first["bad_data"] == cards.count()
    assert first["file_dispositions"] == cards.select("file_path").distinct().count()
    batch_etl.run_batch_etl(spark, cards, root, "r2", load_time=card_jobs.DEFAULT_LOAD_TIME)
    assert counts(spark, root, names) == first
    batch_etl.run_batch_etl(spark, cards, root, "r1", load_time=card_jobs.DEFAULT_LOAD_TIME)
    assert counts(spark, root, names) == first
    main = batch_etl.read_output(spark, root, "card_tokenized").drop("load_id")
    assert sorted(map(repr, main.collect())) == sorted(map(repr, card_jobs.card_main_table(spark, sf001).collect()))


def test_chosen_tables_and_csv_output(spark, sf001, tmp_path):
    cards = card_source.read_card_records(spark, sf001)
    root = str(tmp_path / "etl")
    batch_etl.run_batch_etl(spark, cards, root, "r1", load_time=card_jobs.DEFAULT_LOAD_TIME,
                            wanted=("card_info",), fmt="csv")
    written = set(os.listdir(root))
    assert {"card_direct", "card_info", "bad_data", "file_dispositions"} <= written
    assert "card_options" not in written and "card_gallery" not in written
    info = sinks.read_csv_table(spark, os.path.join(root, "card_info", "load_id=r1"),
                                card_jobs.card_info_table(spark, sf001).schema)
    assert sorted(map(repr, info.collect())) == sorted(map(repr, card_jobs.card_info_table(spark, sf001).collect()))
