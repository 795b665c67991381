"""Golden documents and sync scenarios on the six-film catalogue."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelsync.operators import changes, nesting, ordering
from reelsync.plans import catalogue, sync
from reelsync.plans.sync import SyncInterrupted, SyncTargets
from reelsync.sources.catalog import load_source
from reelsync.spec import INITIAL_FLOOR
from tests.fixture import CREATED, EXPECTED, FILMS, GENRE_LINKS, ts, write_catalogue


@pytest.fixture(scope="module")
def catalogue_dir(spark):
    return write_catalogue(spark)


def docs_by_id(df):
    return {r["id"]: r for r in df.collect()}


def check_document(row, expected):
    assert row["genre"] == expected["genre"]
    assert row["director"] == expected["director"]
    assert row["actors_names"] == expected["actors_names"]
    assert [a["id"] for a in row["actors"]] == expected["actor_ids"]
    assert [a["name"] for a in row["actors"]] == expected["actors_names"]
    assert row["writers_names"] == expected["writers_names"]
    assert [w["id"] for w in row["writers"]] == expected["writer_ids"]


def test_initial_load_documents(spark, catalogue_dir):
    src = load_source(spark, catalogue_dir)
    targets = SyncTargets.fresh(spark, "test_initial")
    result = sync.initial_load(src, targets)
    docs = docs_by_id(sync.written_documents(targets, result))
    assert set(docs) == {"f1", "f2", "f3", "f6"}  # f4 rejected, f5 on the floor
    for film_id, expected in EXPECTED.items():
        check_document(docs[film_id], expected)
    assert docs["f2"]["description"] is None
    assert (result.loaded, result.rejected) == (4, 1)
    rejects = targets.quarantine.all().collect()
    assert [(r["id"], r["errors"]) for r in rejects] == [("f4", ["missing:imdb_rating"])]
    assert targets.state.current() == {"filmwork": ts(2021, 6, 19), "person": ts(2021, 6, 21),
                                       "genre": ts(2021, 6, 22)}


def test_unknown_role_and_namesakes_kept(spark, catalogue_dir):
    nested = {r["id"]: r for r in nesting.nested_film_rows(load_source(spark, catalogue_dir)).collect()}
    roles = [(p["person_id"], p["person_role"]) for p in nested["f2"]["persons"]]
    assert roles == [("p2", "director"), ("p4", "producer")]
    assert [p["person_id"] for p in nested["f1"]["persons"]] == ["p1", "p2", "p2", "p3", "p4"]


def test_pages_of_two_keep_ties(spark, catalogue_dir):
    film = load_source(spark, catalogue_dir).film
    pages = ordering.paged(ordering.changed_films(film, INITIAL_FLOOR), 2)
    got = sorted((r["page"], r["position"], r["id"]) for r in pages.collect())
    assert got == [(1, 1, "f1"), (1, 2, "f2"), (2, 1, "f3"), (2, 2, "f4"), (3, 1, "f6")]
    first = ordering.keyset_page(film, INITIAL_FLOOR, "", 2).collect()
    assert [r["id"] for r in sorted(first, key=lambda r: r["rank"])] == ["f5", "f1"]  # f5 sits on the cursor
    after_tie = ordering.keyset_page(film, ts(2021, 6, 17), "f2", 2).collect()
    assert [r["id"] for r in sorted(after_tie, key=lambda r: r["rank"])] == ["f3", "f4"]


def test_person_change_rebuilds_whole_documents(spark, catalogue_dir):
    src = load_source(spark, catalogue_dir)
    changed = [r["id"] for r in changes.changed_rows(src.person, ts(2021, 6, 19)).collect()]
    assert sorted(changed) == ["p2", "p5"]
    fan = {r["film_id"]: r["changed_people"] for r in changes.person_fanout(src, ts(2021, 6, 19)).collect()}
    assert fan == {"f1": 1, "f2": 1, "f5": 1}
    targets = SyncTargets.fresh(spark, "test_person")
    result = sync.refresh(src, targets, {"filmwork": ts(2021, 6, 19), "person": ts(2021, 6, 19),
                                         "genre": ts(2021, 6, 22)}, ("person",))
    docs = docs_by_id(sync.written_documents(targets, result))
    assert set(docs) == {"f1", "f2", "f5"}
    check_document(docs["f1"], EXPECTED["f1"])


def test_genre_change_keeps_all_genres(spark, catalogue_dir):
    src = load_source(spark, catalogue_dir)
    targets = SyncTargets.fresh(spark, "test_genre")
    result = sync.refresh(src, targets, {"genre": ts(2021, 6, 19)}, ("genre",))
    docs = docs_by_id(sync.written_documents(targets, result))
    assert set(docs) == {"f1"}
    assert docs["f1"]["genre"] == ["Drama", "Sci-Fi"]
    assert [r["id"] for r in targets.quarantine.all().collect()] == ["f4"]


def test_union_of_causes_lists_each_film_once(spark, catalogue_dir):
    src = load_source(spark, catalogue_dir)
    wm = ts(2021, 6, 18)
    iv = changes.Intervals.from_state({"filmwork": wm, "person": wm, "genre": wm}, changes.capture_maxima(src))
    rows = changes.affected_films(src, iv).collect()
    assert sorted(r["film_id"] for r in rows) == ["f1", "f2", "f4", "f5", "f6"]
    causes = {r["film_id"]: (r["by_film"], r["by_person"], r["by_genre"]) for r in rows}
    assert causes["f1"] == (False, True, True) and causes["f6"] == (True, False, False)


def test_cycle_advances_watermarks_then_idles(spark, catalogue_dir):
    src = load_source(spark, catalogue_dir)
    targets = SyncTargets.fresh(spark, "test_cycle")
    wm = ts(2021, 6, 18)
    targets.state.commit({"filmwork": wm, "person": wm, "genre": wm})
    first = sync.sync_cycle(src, targets)
    assert not first.idle
    assert targets.state.current() == {"filmwork": ts(2021, 6, 19), "person": ts(2021, 6, 21),
                                       "genre": ts(2021, 6, 22)}
    assert sync.sync_cycle(src, targets).idle


def test_failed_write_commits_nothing_and_rerun_matches(spark, catalogue_dir):
    src = load_source(spark, catalogue_dir)
    wm = {"filmwork": ts(2021, 6, 18), "person": ts(2021, 6, 18), "genre": ts(2021, 6, 18)}
    failing = SyncTargets.fresh(spark, "test_fail")
    failing.state.commit(wm)
    with pytest.raises(SyncInterrupted):
        sync.sync_cycle(src, failing, fail_after_part=True)
    assert failing.state.current() == wm
    rerun = sync.sync_cycle(src, failing)
    clean = SyncTargets.fresh(spark, "test_clean")
    clean.state.commit(wm)
    undisturbed = sync.sync_cycle(src, clean)
    assert failing.state.current() == clean.state.current()
    got = failing.index.current().join(rerun.affected, "id", "left_semi")
    want = sync.written_documents(clean, undisturbed)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    before = failing.index.current()
    sync.sync_cycle(src, failing, saved=wm)
    assert failing.index.current().exceptAll(before).count() == 0


def test_many_films_sharing_one_timestamp_and_genre(spark):
    stamp = ts(2021, 7, 1)
    films = list(FILMS) + [(f"n{i:03d}", f"New {i}", None, 5.0, "movie", CREATED, stamp) for i in range(250)]
    links = list(GENRE_LINKS) + [(f"n{i:03d}", "g1") for i in range(250)]
    folder = write_catalogue(spark, films=films, genre_links=links)
    src = load_source(spark, folder)
    pages = ordering.paged(ordering.changed_films(src.film, INITIAL_FLOOR), 100)
    assert pages.count() == 255 and pages.select("id").distinct().count() == 255
    targets = SyncTargets.fresh(spark, "test_many")
    assert sync.initial_load(src, targets).loaded == 254
    refreshed = sync.refresh(src, targets, {"genre": ts(2021, 6, 15)}, ("genre",))
    assert sync.written_documents(targets, refreshed).where(F.col("id").startswith("n")).count() == 250


@pytest.mark.parametrize("marker", ["", "False", "None", "garbage"])
def test_marker_texts_read_as_no_watermark(spark, marker):
    saved = [("last_modif_films", marker, ts(2021, 7, 1)), ("last_modif_pers", "2021-06-16 10:00:00+00:00",
                                                            ts(2021, 7, 1))]
    folder = write_catalogue(spark, checkpoints=saved)
    state = {r["state_key"]: r for r in catalogue.checkpoint_state(spark, folder).collect()}
    assert state["last_modif_films"]["watermark"] is None
    assert state["last_modif_pers"]["watermark"] is not None


def test_empty_tables_give_no_documents(spark):
    folder = write_catalogue(spark, films=[], people=[], genres=[], credits=[], genre_links=[])
    assert catalogue.film_documents(spark, folder).count() == 0
    assert sync.initial_load_job(spark, folder).count() == 0
    marks = {r["source"]: r["watermark"] for r in catalogue.source_watermarks(spark, folder).collect()}
    assert marks == {"filmwork": None, "person": None, "genre": None}


def test_films_without_change_times_are_not_loaded(spark):
    """A first load finds no film, saves the other watermarks, and the next cycle is idle."""
    src = load_source(spark, write_catalogue(spark, films=[(*film[:-1], None) for film in FILMS]))
    targets = SyncTargets.fresh(spark, "test_no_change_times")
    result = sync.sync_cycle(src, targets, {"person": ts(2021, 6, 1), "genre": ts(2021, 6, 1)})
    assert (result.kind, result.idle, sync.written_documents(targets, result).count()) == ("initial", False, 0)
    assert sync.sync_cycle(src, targets).idle
