"""The card stream equals the batch job for any grouping of files into batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.plans import card_jobs
from adtrail.sources import cards as card_source
from adtrail.streaming import card_stream, intake


def land_in_files(spark, sf001, folder, parts):
    cards = card_source.read_card_records(spark, sf001)
    cards.repartition(parts, "file_path").write.mode("append").parquet(folder)
    return cards


def main_rows(df):
    return sorted(map(repr, df.select(*schemas.MAIN_COLUMNS).collect()))


def test_stream_equals_batch_with_small_batches_and_replay(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_files(spark, sf001, landing, 6)
    out = card_stream.StreamOutputs(str(tmp_path / "out"), str(tmp_path / "warehouse"))
    stream = card_stream.stream_json_cards(spark, landing, max_files=2)
    q = card_stream.start_card_stream(stream, out, str(tmp_path / "ck"), load_time=card_jobs.DEFAULT_LOAD_TIME,
                                      available_now=True)
    card_stream.run_to_completion(q)
    batch = card_jobs.card_main_table(spark, sf001)
    streamed = card_stream.stream_main_table(spark, out)
    assert streamed.select("batch_id").distinct().count() >= 3
    assert main_rows(streamed) == main_rows(batch)
    counts = card_stream.stream_batch_counts(spark, out).agg(F.sum("records"), F.sum("rejected")).first()
    total = card_source.read_card_records(spark, sf001).count()
    assert counts[0] == batch.count() and counts[0] + counts[1] == total
    # Replaying a batch replaces its own output instead of adding to it.
    replay = spark.read.parquet(landing)
    for _ in range(2):
        card_stream.process_batch(replay, 99, out, load_time=card_jobs.DEFAULT_LOAD_TIME)
    again = card_stream.read_stream_table(spark, out, "card_tokenized").where("batch_id = 99")
    assert main_rows(again) == main_rows(batch)
    # The warehouse keeps one load per batch although batch 99 loaded twice.
    wh = card_stream.warehouse_rows(spark, out.warehouse)
    assert wh.where("batch_id = 99").count() == batch.count()
    assert wh.where("batch_id != 99").count() == batch.count()


def test_restart_resumes_without_loss_or_duplicates(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    cards = card_source.read_card_records(spark, sf001)
    early = F.coalesce(F.col("scrap_date") < F.lit("2023-05-01").cast("timestamp"), F.lit(True))
    cards.where(early).repartition(3).write.parquet(landing)
    out = card_stream.StreamOutputs(str(tmp_path / "out"))
    ck = str(tmp_path / "ck")
    q = card_stream.start_card_stream(card_stream.stream_json_cards(spark, landing, max_files=1), out, ck,
                                      load_time=card_jobs.DEFAULT_LOAD_TIME, available_now=True)
    card_stream.run_to_completion(q)
    cards.where(~early).repartition(3).write.mode("append").parquet(landing)
    q = card_stream.start_card_stream(card_stream.stream_json_cards(spark, landing, max_files=1), out, ck,
                                      load_time=card_jobs.DEFAULT_LOAD_TIME, available_now=True)
    card_stream.run_to_completion(q)
    assert main_rows(card_stream.stream_main_table(spark, out)) == main_rows(card_jobs.card_main_table(spark, sf001))


def test_dispositions_over_batches_match_batch(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_files(spark, sf001, landing, 4)
    out = card_stream.StreamOutputs(str(tmp_path / "out"))
    q = card_stream.start_card_stream(card_stream.stream_json_cards(spark, landing, max_files=1), out,
                                      str(tmp_path / "ck"), load_time=card_jobs.DEFAULT_LOAD_TIME, available_now=True)
    card_stream.run_to_completion(q)
    streamed = {(r.file_path, r.action, r.target) for r in card_stream.stream_dispositions(spark, out).collect()}
    batch = {(r.file_path, r.action, r.target) for r in card_jobs.file_dispositions(spark, sf001).collect()}
    assert streamed == batch


def test_dedup_and_daily_intake_streams(spark, sf001, tmp_path):
    # Each month lands in a file of its own.
    landing = str(tmp_path / "landing")
    cards = card_source.read_card_records(spark, sf001)
    month = F.coalesce(F.month("scrap_date"), F.lit(0))
    for m in sorted(r[0] for r in cards.select(month).distinct().collect()):
        cards.where(month == m).coalesce(1).write.mode("append").parquet(landing)
    q = intake.start_dedup(card_stream.stream_json_cards(spark, landing, max_files=1), str(tmp_path / "rows"),
                           str(tmp_path / "ck1"))
    card_stream.run_to_completion(q)
    assert spark.read.parquet(str(tmp_path / "rows")).count() == cards.dropDuplicates().count()
    q = intake.start_daily_intake(card_stream.stream_json_cards(spark, landing, max_files=1),
                                  str(tmp_path / "days"), str(tmp_path / "ck2"))
    card_stream.run_to_completion(q)
    days = intake.daily_intake_table(spark, str(tmp_path / "days"))
    assert days.agg(F.sum("cards")).first()[0] == cards.where(F.col("scrap_date").isNotNull()).count()


def test_compaction_changes_files_only(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_files(spark, sf001, landing, 5)
    out = card_stream.StreamOutputs(str(tmp_path / "out"))
    stream = card_stream.stream_json_cards(spark, landing, max_files=1)
    card_stream.run_to_completion(card_stream.start_card_stream(stream, out, str(tmp_path / "ck"), available_now=True))
    rows = lambda: {name: sorted(map(repr, card_stream.read_stream_table(spark, out, name).collect())) for name in card_stream.TABLES}
    before = rows()
    merged = card_stream.compact(spark, out)
    assert set(merged.values()) == {len(before["batch_counts"])} and rows() == before
    assert len(card_stream.read_stream_table(spark, out, "card_gallery").inputFiles()) < merged["card_gallery"]
    assert set(card_stream.compact(spark, out).values()) == {0} and rows() == before


def test_backlog_is_taken_by_size(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    land_in_files(spark, sf001, landing, 5)

    def batches(name, max_bytes):
        out = card_stream.StreamOutputs(str(tmp_path / name))
        stream = card_stream.stream_json_cards(spark, landing, max_files=1, max_bytes=max_bytes)
        card_stream.run_to_completion(card_stream.start_card_stream(stream, out, str(tmp_path / (name + "-ck")), available_now=True))
        return card_stream.stream_batch_counts(spark, out).count()

    assert batches("large", 1 << 30) == 1 and batches("small", 1) == 5
