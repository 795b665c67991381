"""Deleted films and edited links found between two snapshots of the six-film catalogue."""

from __future__ import annotations

import pytest

from reelsync.operators.nesting import film_documents
from reelsync.operators.snapshots import differing_buckets, film_states
from reelsync.operators.validation import accepted, with_errors
from reelsync.plans.sync import SyncTargets, sync_snapshot
from reelsync.sources.catalog import load_source
from tests.fixture import CREDITS, FILMS, GENRE_LINKS, write_catalogue


@pytest.fixture(scope="module")
def sources(spark):
    """The catalogue, and what is left of it: f3 and the invalid f4 deleted, f1 without its director, f2 in another genre."""
    links = [link for link in GENRE_LINKS if link[0] != "f2"] + [("f2", "g2")]
    later = write_catalogue(spark, films=[f for f in FILMS if f[0] not in ("f3", "f4")], credits=[c for c in CREDITS if c[2] != "director" or c[0] != "f1"],
                            genre_links=links)
    return load_source(spark, write_catalogue(spark)), load_source(spark, later)


def test_only_changed_films_are_written(spark, sources):
    before, after = sources
    targets = SyncTargets.fresh(spark, "test_snapshots")
    first = {row["id"]: row["action"] for row in sync_snapshot(before, targets).collect()}
    assert first == {film: "index" for film in ("f1", "f2", "f3", "f5", "f6")}
    writes = {row["id"]: row for row in sync_snapshot(after, targets).collect()}
    assert {film: row["action"] for film, row in writes.items()} == {"f1": "index", "f2": "index", "f3": "delete"}
    assert (writes["f1"]["director"], writes["f2"]["genre"], writes["f3"]["title"]) == ([], ["Drama"], None)
    want = accepted(with_errors(film_documents(after)))
    got = targets.index.current()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert sync_snapshot(after, targets).count() == 0


def test_order_and_repeats_of_links_change_no_digest(spark, sources):
    before, after = sources
    again = load_source(spark, write_catalogue(spark, credits=CREDITS[::-1] + CREDITS[:3], genre_links=GENRE_LINKS[::-1] + GENRE_LINKS[:1]))
    assert differing_buckets(film_states(before), film_states(again)) == []
    films = {row["bucket"] for row in film_states(before).where("id in ('f1', 'f2', 'f3', 'f4')").collect()}
    assert set(differing_buckets(film_states(before), film_states(after))) == films
