"""Streaming jobs over a folder of files that grows between runs: results equal the batch
jobs over all rows, and a stop and restart neither loses nor repeats a row."""

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from fieldbook.plans import ads, settlements, vitals
from fieldbook.sources.schemas import IMPRESSIONS
from fieldbook.streaming import impressions as impression_streams
from fieldbook.streaming import settlements as settlement_streams
from fieldbook.streaming import tables
from fieldbook.streaming import vitals as vitals_streams
from tests.support import same_rows, scale_dir

TABLES = ["settlements", "observations", "impressions", "campaigns", "merchants", "patients"]


def split_copy(src_dir, dst_dir, name, parts, sort_by=None):
    """Copy a raw table as a folder of ``parts`` files in row order (or sorted), oldest first."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        files.append((path, chunk))
    return files


def write_files(files):
    for path, chunk in files:
        pq.write_table(chunk, path)
        time.sleep(0.05)


@pytest.fixture(scope="module")
def growing_dir(tmp_path_factory):
    src = scale_dir("sf0.001")
    dst = str(tmp_path_factory.mktemp("stream-input"))
    staged = {name: split_copy(src, dst, name, 4) for name in TABLES}
    return dst, staged


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_streams_resume_without_loss_or_repeats(spark, growing_dir):
    base, staged = growing_dir
    for name in ("campaigns", "merchants", "patients"):
        write_files(staged[name])
    for name in ("settlements", "observations", "impressions"):
        write_files(staged[name][:2])

    first = settlement_streams.run_ingest(spark, base).count()
    vitals_streams.run_latest(spark, base)
    impression_streams.run_summary(spark, base)
    assert 0 < first

    for name in ("settlements", "observations", "impressions"):
        write_files(staged[name][2:])

    ingested = settlement_streams.run_ingest(spark, base)
    ok, msg = same_rows(collect(ingested), collect(settlements.settlement_load(spark, base)))
    assert ok, msg
    assert ingested.count() > first

    latest = vitals_streams.run_latest(spark, base)
    ok, msg = same_rows(collect(latest), collect(vitals.latest_per_patient(spark, base).drop("row_num")))
    assert ok, msg

    summary = impression_streams.run_summary(spark, base)
    expected = ads.campaign_performance(ads.load_impressions(spark, base), ads.load_campaigns(spark, base))
    ok, msg = same_rows(collect(summary), collect(expected))
    assert ok, msg

    again = settlement_streams.run_ingest(spark, base)
    assert again.count() == ingested.count()


@pytest.mark.parametrize("parts,runs,newest_first", [(1, 1, False), (8, 3, True), (40, 2, False)])
def test_windows_count_every_row_in_any_order_of_files(spark, tmp_path, parts, runs, newest_first):
    """Rows far later than the allowance count too, over one or several runs and file orders."""
    base = str(tmp_path)
    files = split_copy(scale_dir("sf0.001"), base, "impressions", parts)
    files = files[::-1] if newest_first else files
    step = -(-len(files) // runs)
    for start in range(0, len(files), step):
        write_files(files[start : start + step])
        drain = impression_streams.start_windows(spark, base, max_files_per_trigger=7)
        drain.awaitTermination()
        if start == 0 and runs > 1:
            impression_streams.compact_windows(spark, base)
    windows = collect(impression_streams.run_windows(spark, base))
    impressions = ads.load_impressions(spark, base)
    ok, msg = same_rows(windows, collect(impression_streams.hourly_windows(impressions)))
    assert ok, msg
    assert sum(row[3] for row in windows) == impressions.filter("delivery_status = 'DELIVERED'").count()


def test_late_rows_correct_published_windows(spark, tmp_path):
    """A window is published 4 days after its end; rows that come later still change it. A batch
    that is written twice counts once."""
    # made-up impressions for the test
    day = dt.datetime(2025, 3, 1, 10, 30)
    table = str(tmp_path / "table")

    def store(batch_id, *impressions):
        rows = [(str(i), "C", time, 5.0, 10.0, spend, "N", status) for i, (time, spend, status) in enumerate(impressions)]
        tables.add_batches(table)(impression_streams._window_parts(spark.createDataFrame(rows, IMPRESSIONS)), batch_id)

    def published():
        return sorted((row.window_start.day, row.impression_count, row.total_spend) for row in impression_streams.closed_windows(spark, "", table).collect())

    store(0, (day, 1.0, "DELIVERED"), (day + dt.timedelta(days=4), 2.0, "DELIVERED"))
    assert published() == []
    for _ in range(2):
        store(1, (day + dt.timedelta(days=4, minutes=31), None, "FAILED"))
    assert published() == [(1, 1, 1.0)]
    late = (day + dt.timedelta(minutes=5), 4.0, "DELIVERED"), (day - dt.timedelta(hours=2), None, "DELIVERED")
    for _ in range(2):
        store(2, *late)
    counts = {(row.window_start.hour, row.impression_count, row.total_spend) for row in impression_streams.closed_windows(spark, "", table).collect()}
    assert counts == {(10, 2, 5.0), (8, 1, None)}


def test_latest_over_many_small_batches(spark, tmp_path):
    """One file per micro-batch: late readings replace the stored row only when they win."""
    src = scale_dir("sf0.001")
    base = str(tmp_path / "in")
    for name, parts in (("observations", 5), ("patients", 1)):
        write_files(split_copy(src, base, name, parts))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "cp")
    query = vitals_streams.start_latest(spark, base, table, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 5
    got = collect(vitals_streams.latest_table(spark, base, table))
    ok, msg = same_rows(got, collect(vitals.latest_per_patient(spark, base).drop("row_num")))
    assert ok, msg


def test_compaction_keeps_current_rows(spark, tmp_path):
    """After a snapshot, reads start from it and still see later changes."""
    src = scale_dir("sf0.001")
    base = str(tmp_path / "in")
    staged = split_copy(src, base, "observations", 3)
    write_files(split_copy(src, base, "patients", 1))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "cp")
    write_files(staged[:2])
    vitals_streams.start_latest(spark, base, table, checkpoint).awaitTermination()
    first = vitals_streams.compact_latest(spark, base, table)
    assert first and vitals_streams.compact_latest(spark, base, table) == first
    write_files(staged[2:])
    vitals_streams.start_latest(spark, base, table, checkpoint).awaitTermination()
    got = collect(vitals_streams.latest_table(spark, base, table))
    ok, msg = same_rows(got, collect(vitals.latest_per_patient(spark, base).drop("row_num")))
    assert ok, msg
    second = vitals_streams.compact_latest(spark, base, table)
    assert second != first
    ok, msg = same_rows(collect(vitals_streams.latest_table(spark, base, table)), got)
    assert ok, msg


def test_continuous_ingest_then_stop(spark, tmp_path):
    """A long-running ingest (one micro-batch per second) catches up and can be stopped."""
    src = scale_dir("sf0.001")
    base = str(tmp_path / "in")
    for name, parts in (("settlements", 3), ("merchants", 1)):
        write_files(split_copy(src, base, name, parts))
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "cp")
    query = settlement_streams.start_ingest(
        spark, base, table, checkpoint, available_now=False, max_files_per_trigger=1, interval="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = collect(settlement_streams.ingested_table(spark, base, table))
    ok, msg = same_rows(got, collect(settlements.settlement_load(spark, base)))
    assert ok, msg
