"""Counts of delivered and rejected documents."""

from __future__ import annotations

from dataclasses import replace

from reelsync.operators.validation import with_errors
from reelsync.plans import sync
from reelsync.sources.catalog import load_source
from tests.fixture import write_catalogue
from tests.test_search_names import documents


def test_documents_are_counted_as_they_are_written(spark, tmp_path):
    """One pass for the index and one for the quarantine, none for their counts."""
    seen = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    rated = documents(spark, {f"film {i}": f"title {i}" if i % 3 else None for i in range(30)}).fillna({"imdb_rating": 5.0})
    ids = rated.select("id", "title", "imdb_rating")
    staged = with_errors(ids.mapInPandas(counted, ids.schema).join(rated.drop("title", "imdb_rating").hint("broadcast"), "id"))
    targets = sync.SyncTargets.under(spark, str(tmp_path))
    assert sync.deliver(staged, targets) == (20, 10)
    assert seen.value == 2 * 30
    assert sync.deliver(staged, targets) == (20, 10)
    assert targets.index.current().count() == 20 and targets.quarantine.all().count() == 2 * 10


def test_nothing_to_deliver(spark, tmp_path):
    source = load_source(spark, write_catalogue(spark))
    targets = sync.SyncTargets.under(spark, str(tmp_path))
    for films in (source.film.where("id = 'nowhere'"), source.film.where("false")):
        for keys in (films, None):
            empty = replace(source, film=films) if keys is None else source
            result = sync.run_load(empty, targets, keys, {}, "refresh")
            assert (result.loaded, result.rejected) == (0, 0)
