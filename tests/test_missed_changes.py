"""Films left stale by late changes, and an index taken back, on rows written by hand."""

from __future__ import annotations

from reelsync.functions.timefmt import ts_literal
from reelsync.operators.index_dump import rollback_writes, versions_at
from reelsync.sources.catalog import SCHEMAS, load_source
from reelsync.streaming.reports import replayed_changes, stale_films
from tests.fixture import ts, write_catalogue


def at(hour: int, minute: int = 0):
    return ts(2021, 6, 20, hour, minute)


# Made up for the test. Each row: change id, source, changed row, change time, and arrival in the feed.
CHANGES = [
    (1, "person", "p4", at(9), at(9, 1)),
    (2, "person", "p1", at(8), at(9, 20)),  # behind the watermark of 9:00: missed for f1 and f4
    (2, "person", "p1", at(8), at(9, 50)),  # the same change, delivered again
    (3, "person", "p1", at(9), at(9, 40)),  # at the watermark: missed too
    (4, "filmwork", "f4", at(10), at(10, 1)),  # seen, so f4 is whole again
    (5, "filmwork", "f5", at(11), at(11)),
    (6, "filmwork", "f5", at(10), at(11)),  # the same cycle, so no watermark stands above it yet
    (7, "filmwork", "f9", at(7), at(12)),  # a film that doesn't exist
]


def test_only_what_nothing_mended_is_stale(spark):
    src = load_source(spark, write_catalogue(spark))
    feed = spark.createDataFrame(CHANGES, SCHEMAS["content_changes"])
    rows = {row["film_id"]: row for row in stale_films(replayed_changes(feed), src).collect()}
    assert set(rows) == {"f1"}
    assert (rows["f1"]["missed"], rows["f1"]["lookback_seconds"]) == (2, 3600)
    assert stale_films(replayed_changes(feed), src).where(f"stale_since = timestamp'{at(9, 30)}'").count() == 1


def test_index_taken_back(spark):
    dump = [("kept", "{}", at(1)), ("kept", "{}", at(5)), ("changed", "not JSON", at(1)), ("changed", "not JSON", at(1)),
            ("changed", "{}", at(5)), ("added", "{}", at(5)), ("old", "{}", at(1))]
    dump = spark.createDataFrame(dump, "doc_id string, body string, indexed_at timestamp")
    writes = {row["doc_id"]: (row["action"], row["body"]) for row in rollback_writes(versions_at(dump, ts_literal(at(2)))).collect()}
    assert writes == {"changed": ("index", "not JSON"), "added": ("delete", None)}
    assert rollback_writes(versions_at(dump, ts_literal(at(5)))).count() == 0
