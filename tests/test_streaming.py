"""The continuous sync as a long-running query gives the same index as a one-shot run."""

from __future__ import annotations

from reelsync.plans.sync import SyncTargets
from reelsync.session import new_run_folder
from reelsync.sources.catalog import load_source, read_table
from reelsync.streaming.feed import feed_path, read_feed, run_available, unseen_changes
from reelsync.streaming.reports import touched_films
from reelsync.streaming.sync import continuous_sync, run_continuous_sync
from tests.conftest import data_dir


def test_processing_time_trigger_converges(spark):
    root = data_dir("sf0.01")
    run = new_run_folder(spark, "test_long_running")
    targets = SyncTargets.under(spark, run)
    query = run_continuous_sync(spark, root, feed_path(root), targets, f"{run}/checkpoint", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.exception() is None
    got, want = targets.index.current(), continuous_sync(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compact_state_gives_the_same_changes(spark):
    """Redeliveries in the same and in later batches, over several blocks of ids; every row is made up for the test."""
    run = new_run_folder(spark, "test_unseen")
    when = "timestamp'2021-10-31 00:30:00.000001+00:00'"
    ids = [range(0, 70_000), range(60_000, 140_000), [5, 5, -1, -1, 2**62 + 1, 2**62 + 1, 2**62, None, None], [None, -1, 139_999, 140_000]]
    query = None
    for number, some in enumerate(ids):
        rows = spark.createDataFrame([(i,) for i in some], "change_id long")
        rows.selectExpr("change_id", "'person' source", "'p' entity_id", f"{when} modified", f"{when} committed").write.parquet(f"{run}/feed/part={number}")
        changes = unseen_changes(read_feed(spark, f"{run}/feed/*"))
        query = run_available(changes.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint")
    out = spark.read.parquet(f"{run}/out")
    assert sorted((row[0] for row in out.select("change_id").collect()), key=lambda i: (i is None, i)) == [-1, *range(140_001), 2**62, 2**62 + 1, None]
    assert out.where(f"modified = {when} and committed = {when}").count() == out.count()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 6


def test_only_links_of_changed_entities_are_checked_for_repeats(spark):
    root = data_dir("sf0.001")
    found = touched_films(read_table(spark, root, "content_changes"), load_source(spark, root))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    repeats = [line for line in plan if "Aggregate [person_id" in line or "Aggregate [genre_id" in line]
    assert len(repeats) == 2 and all("first#" in line for line in repeats)
