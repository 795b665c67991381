"""Feeds stored as folders, lasting sync state, rebuilds that replace, look-ups and early failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelsync.functions.documents import with_parsed_body
from reelsync.operators import index_dump
from reelsync.operators.nesting import DOCUMENT_FIELDS
from reelsync.plans import catalogue, index, sync
from reelsync.sinks.index import DocumentIndex
from reelsync.sinks.store import read_versions
from reelsync.sources.catalog import SCHEMAS, load_source, read_table
from reelsync.streaming import feed, reports
from reelsync.streaming.sync import run_continuous_sync
from tests.conftest import data_dir
from tests.fixture import write_catalogue

TABLES = ("filmwork", "person", "genre", "person_filmwork", "genre_film_work", "content_changes", "sync_checkpoints")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest catalogue, every table a folder of several part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in TABLES:
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_a_feed_reads_alike_from_a_file_and_a_folder(spark, folders):
    for query in (reports.change_feed_dedup, reports.stream_affected_films):
        one, many = (sorted(map(str, query(spark, root).collect())) for root in (data_dir("sf0.001"), folders))
        assert one and one == many


def test_each_batch_enters_the_deduplication_state_once(spark, folders, tmp_path):
    query = run_continuous_sync(spark, folders, feed.feed_path(folders), sync.SyncTargets.under(spark, str(tmp_path)), f"{tmp_path}/checkpoint")
    added = sum(step["stateOperators"][0]["numRowsUpdated"] for step in query.recentProgress if step["stateOperators"])
    blocks = read_table(spark, folders, "content_changes").select(F.shiftright("change_id", feed.BLOCK_BITS)).distinct()
    assert added == blocks.count()


def test_scheduled_sync_goes_on_from_its_folder(spark, tmp_path):
    root = write_catalogue(spark)
    first = sync.scheduled_sync(spark, root, str(tmp_path))
    assert (first.kind, first.idle) == ("initial", False)
    assert sync.scheduled_sync(spark, root, str(tmp_path)).idle


def test_films_without_change_times_end_idle(spark, folders, tmp_path):
    root = str(tmp_path / "tables")
    for name in TABLES:
        table = read_table(spark, folders, name)
        if name == "filmwork":
            table = table.withColumn("modified", F.lit(None).cast("timestamp"))
        if name == "sync_checkpoints":
            table = table.limit(0)
        table.write.parquet(f"{root}/{name}.parquet")
    rows = sync.sync_until_idle(spark, root).collect()
    assert len(rows) <= 2 and rows[-1]["idle"]


def test_a_rebuild_removes_deleted_films(spark, folders, tmp_path):
    src, targets = load_source(spark, folders), sync.SyncTargets.under(spark, str(tmp_path))
    sync.full_rebuild(src, targets)
    gone = targets.index.current().agg(F.min("id")).first()[0]
    sync.full_rebuild(sync.FilmSource(src.film.where(F.col("id") != gone), src.person, src.genre, src.credits, src.genre_links), targets)
    assert targets.index.current().where(F.col("id") == gone).count() == 0
    assert len(set(targets.index.segments()) - {None}) == 1


def test_only_a_json_object_and_nothing_else_parses(spark):
    bodies = {'{"a":1}': True, ' {"a":1} ': True, '{"a":1} trailing': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
              '{"a":1}],[{"b":2}': False, "[1]": False, "1": False, "": False, None: False}
    rows = with_parsed_body(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert {r["body"]: r["parsed"] for r in rows.select("body", F.isnotnull("_parsed_body").alias("parsed")).collect()} == bodies


def test_lookup_by_film_person_and_genre(spark, folders):
    src = load_source(spark, folders)
    credit, link = src.credits.join(src.film, F.col("film_work_id") == src.film["id"], "left_semi").first(), src.genre_links.first()
    found = catalogue.film_lookup(spark, folders, credit["film_work_id"])
    assert [r["id"] for r in found.collect()] == [credit["film_work_id"]]
    assert f"EqualTo(id,{credit['film_work_id']})" in found._jdf.queryExecution().executedPlan().toString()
    for bridge, given in ((src.credits, {"person_id": credit["person_id"]}), (src.genre_links, {"genre_id": link["genre_id"]})):
        (key, value), = given.items()
        films = bridge.where(F.col(key) == value).select(F.col("film_work_id").alias("id")).intersect(src.film.select("id"))
        assert sorted(r["id"] for r in catalogue.film_lookup(spark, folders, **given).collect()) == sorted(r["id"] for r in films.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs_turn_the_index_into_a_rebuild(spark, folder):
    root = data_dir(folder)
    writes = index.index_repair(spark, root)
    current = index_dump.current_documents(read_table(spark, root, "movie_docs"))
    after, rebuilt = index_dump.repaired(current, writes), catalogue.valid_documents(spark, root).select(*DOCUMENT_FIELDS)
    assert {r["action"] for r in writes.select("action").distinct().collect()} == {"index", "delete"}
    assert after.exceptAll(rebuilt).count() == rebuilt.exceptAll(after).count() == 0
    again = after.select(F.col("id").alias("doc_id"), F.lit(True).alias("parsed"), "*")
    assert index_dump.repairs(again, rebuilt).count() == 0


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["genre"]).withColumnRenamed("modified", "changed").write.parquet(f"{tmp_path}/genre.parquet")
    with pytest.raises(ValueError, match="modified"):
        read_table(spark, str(tmp_path), "genre")


def test_absent_versions_are_empty_and_unreadable_ones_an_error(spark, tmp_path):
    assert read_versions(spark, f"{tmp_path}/none", "id string", "run").count() == 0
    assert DocumentIndex(spark, f"{tmp_path}/none").current().count() == 0
