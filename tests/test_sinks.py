"""Sinks: bulk export round trip, delivery retries, keyed write-back, JDBC, upsert laws."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from reelsync.operators import nesting
from reelsync.plans import catalogue, delivery
from reelsync.retry import keep_trying
from reelsync.sinks import bulk, relational
from reelsync.sinks.index import DocumentIndex
from reelsync.sources.catalog import load_source
from reelsync.sources.jdbc import read_jdbc
from tests.fixture import write_catalogue


def test_bulk_export_parses_back_to_documents(spark):
    folder = write_catalogue(spark)
    exported = catalogue.bulk_export(spark, folder).collect()
    docs = {r["id"]: r.asDict(recursive=True) for r in catalogue.valid_documents(spark, folder).collect()}
    assert sorted(r["_id"] for r in exported) == sorted(docs)
    for row in exported:
        assert (row["_index"], row["_type"]) == ("movies", "_doc")
        source = json.loads(row["_source"])
        assert list(source) == list(nesting.DOCUMENT_FIELDS)
        assert source == docs[row["_id"]]


def _actions(spark, count):
    return spark.range(count).select(F.concat_ws("\n", F.lit('{"index":{}}'), F.col("id").cast("string")).alias("value"))


def test_delivery_retries_lost_connections(spark):
    def flaky():
        state = {"failures": 0}

        def send(actions):
            # the first two attempts of every batch lose their connection
            if state["failures"] < 2:
                state["failures"] += 1
                raise ConnectionError("connection reset")
            state["failures"] = 0
            return [200] * len(actions)
        return send

    report = bulk.deliver(_actions(spark, 250), flaky, batch_size=100, parallelism=1, sleep=lambda s: None).collect()
    assert sorted(r["actions"] for r in report) == [50, 100, 100]
    assert sum(r["delivered"] for r in report) == 250
    assert all(r["attempts"] == 3 for r in report)
    total = bulk.summary(spark.createDataFrame(report, bulk.REPORT_DDL)).first()
    assert (total["delivered"], total["failed"]) == (250, 0)


def test_busy_actions_are_sent_again_and_refused_ones_reported(spark):
    def picky():
        seen = set()

        def send(actions):
            statuses = [400 if a.endswith("7") else 429 if a.endswith("3") and a not in seen else 201 for a in actions]
            seen.update(actions)
            return statuses
        return send

    report = bulk.deliver(_actions(spark, 10), picky, parallelism=1, sleep=lambda s: None).cache()
    row = report.first()
    assert (row["actions"], row["delivered"], row["attempts"]) == (10, 9, 2)
    assert [(r["action"].split("\n")[1], r["status"]) for r in bulk.refused_actions(report).collect()] == [("7", 400)]


def test_an_error_that_a_retry_cannot_cure_fails_at_once():
    calls = []

    def full_disk():
        calls.append(1)
        raise OSError("no space left")
    with pytest.raises(OSError):
        keep_trying(full_disk, sleep=calls.append)
    assert calls == [1]


def test_refused_actions_fail_the_delivery_job(spark):
    with pytest.raises(RuntimeError, match="refused"):
        delivery.bulk_delivery(spark, write_catalogue(spark), transport=lambda: lambda actions: [400] * len(actions))


def test_batches_are_written_below_a_uri(spark, tmp_path):
    total = bulk.summary(bulk.write_batches(_actions(spark, 250).coalesce(1), f"file://{tmp_path}/out", 100)).first()
    assert (total["batches"], total["actions"], total["failed"]) == (3, 250, 0)
    assert len(list((tmp_path / "out").glob("part-*"))) == 1


def test_bulk_delivery_job_delivers_every_valid_document(spark):
    folder = write_catalogue(spark)
    summary = delivery.bulk_delivery(spark, folder).first()
    assert summary["delivered"] == summary["actions"] == catalogue.valid_documents(spark, folder).count()


def test_keyed_updates_report_rows_affected(spark):
    table = spark.createDataFrame([("a", " x "), ("b", "y")], "id string, title string")
    updates = spark.createDataFrame([("a", "x"), ("zz", "q")], "id string, title string")
    updated, report = relational.apply_keyed_updates(table, updates, "id")
    assert sorted(map(tuple, updated.collect())) == [("a", "x"), ("b", "y")]
    assert sorted(map(tuple, report.collect())) == [("a", 1), ("zz", 0)]


def test_keyed_updates_take_one_change_per_key(spark):
    table = spark.createDataFrame([("a", " x "), ("a", "y"), ("b", "z")], "id string, title string")
    updates = spark.createDataFrame([("a", "w"), ("a", "x"), ("a", "x")], "id string, title string")
    updated, report = relational.apply_keyed_updates(table, updates, "id")
    assert sorted(map(tuple, updated.collect())) == [("a", "x"), ("a", "x"), ("b", "z")]
    assert sorted(map(tuple, report.collect())) == [("a", 2)]


def test_write_back_job_matches_brute_force(spark):
    from tests.fixture import CREATED, write_catalogue
    # made-up titles: blanks around them, Unicode spaces, a repeated row, NULL and blank-only titles
    titles = [("f1", "  Star Road "), ("f1", "  Star Road "), ("f2", "Clean"), ("f3", None),
              ("f4", "\u3000Wide\t"), ("f5", "   "), ("f6", " b "), ("f6", " a "), ("f7", "Inner  blanks")]
    films = [(i, t, "Made up", 5.0, "movie", CREATED, CREATED) for i, t in titles]
    got = sorted(map(tuple, delivery.relational_write_back(spark, write_catalogue(spark, films=films)).collect()))
    changes = {}
    for fid, title in titles:
        if title is not None and title.strip() != title:
            changes.setdefault(fid, set()).add(title.strip())
    want = sorted((fid, max(new), sum(1 for i, _ in titles if i == fid)) for fid, new in changes.items())
    assert got == want


def test_jdbc_round_trip_in_embedded_database(spark):
    url = "jdbc:derby:memory:reelsync_test;create=true"
    films = spark.createDataFrame([(i, f"film {i}") for i in range(100)], "id int, title string")
    relational.write_jdbc(films, url, "FILMS", mode="overwrite")
    back = read_jdbc(spark, url, "FILMS", schema="ID int, TITLE string", partition_column="ID",
                     lower_bound=0, upper_bound=100, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in films.collect())


def test_upsert_replaces_whole_and_replay_changes_nothing(spark):
    index = DocumentIndex(spark, tempfile.mkdtemp(prefix="index-"))
    src = load_source(spark, write_catalogue(spark))
    docs = nesting.film_documents(src).where(F.col("imdb_rating").isNotNull())
    index.upsert(docs)
    changed = docs.where(F.col("id") == "f1").withColumn("title", F.lit("New title"))
    index.upsert(changed)
    current = {r["id"]: r for r in index.current().collect()}
    assert current["f1"]["title"] == "New title" and current["f2"]["title"] == "Звёздный путь"
    index.upsert(changed)
    again = index.current()
    assert again.exceptAll(index.current()).count() == 0 and again.count() == len(current)
    index.compact()
    assert index.current().exceptAll(again).count() == 0
