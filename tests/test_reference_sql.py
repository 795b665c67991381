"""Every query with a plain-SQL statement returns exactly what DuckDB computes from it.

Runs on the sf0.01 tables and on the small tables with NULLs, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from reelsync.plans import catalogue, index, reference_sql, sync
from reelsync.streaming import delivery, reports, sync as streaming_sync
from tests.conftest import duck, duck_rows, same_rows, spark_rows

QUERIES = {
    "film_documents": catalogue.film_documents,
    "nested_film_rows": catalogue.nested_film_rows,
    "role_name_map": catalogue.role_name_map,
    "typed_validation": catalogue.typed_validation,
    "reject_reasons": catalogue.reject_reasons,
    "film_credit_summary": catalogue.film_credit_summary,
    "film_lookup": catalogue.film_lookup,
    "linked_film_lookup": catalogue.linked_film_lookup,
    "refresh_plan": catalogue.refresh_plan,
    "source_extract": catalogue.source_extract,
    "titles_sorted": catalogue.titles_sorted,
    "source_watermarks": catalogue.source_watermarks,
    "checkpoint_state": catalogue.checkpoint_state,
    "checkpoint_format": catalogue.checkpoint_format,
    "staleness_check": catalogue.staleness_check,
    "changed_person_keys": catalogue.changed_person_keys,
    "changed_genre_keys": catalogue.changed_genre_keys,
    "person_fanout": catalogue.person_fanout,
    "genre_fanout": catalogue.genre_fanout,
    "affected_films": catalogue.affected_films,
    "changed_key_counts": catalogue.changed_key_counts,
    "modified_since_films": catalogue.modified_since_films,
    "change_order": catalogue.change_order,
    "oldest_changed_films": catalogue.oldest_changed_films,
    "keyset_page": catalogue.keyset_page,
    "paged_extract": catalogue.paged_extract,
    "batch_cursor": catalogue.batch_cursor,
    "dangling_links": catalogue.dangling_links,
    "duplicate_links": catalogue.duplicate_links,
    "namesakes": catalogue.namesakes,
    "unknown_roles": catalogue.unknown_roles,
    "genre_name_conflicts": catalogue.genre_name_conflicts,
    "person_filmography": catalogue.person_filmography,
    "genre_film_counts": catalogue.genre_film_counts,
    "person_credit_counts": catalogue.person_credit_counts,
    "rating_by_genre": catalogue.rating_by_genre,
    "initial_load": sync.initial_load_job,
    "load_counts": sync.load_counts,
    "incremental_film_load": sync.incremental_film_load,
    "person_refresh": sync.person_refresh,
    "genre_refresh": sync.genre_refresh,
    "sync_cycle": sync.sync_cycle_job,
    "full_rebuild": sync.full_rebuild_job,
    "resume_after_failure": sync.resume_after_failure,
    "index_version_history": index.index_version_history,
    "index_lag": index.index_lag,
    "index_rollback": index.index_rollback,
    "missed_film_updates": reports.missed_film_updates,
    "cycle_report": sync.cycle_report,
    "late_changes": reports.late_changes,
    "change_feed_dedup": reports.change_feed_dedup,
    "latest_change_per_entity": reports.latest_change_per_entity,
    "stream_source_watermarks": reports.stream_source_watermarks,
    "changes_per_interval": reports.changes_per_interval,
    "stream_affected_films": reports.stream_affected_films,
    "continuous_sync": streaming_sync.continuous_sync,
    "stream_index_delivery": delivery.stream_index_delivery,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, name, folder):
    from tests.conftest import data_dir
    root = data_dir(folder)
    columns, want = duck_rows(duck(root), reference_sql(name))
    got = spark_rows(QUERIES[name](spark, root), columns)
    ok, why = same_rows(got, want)
    assert ok, f"{name} on {folder}: {why}"


@pytest.mark.parametrize("name", ["film_documents", "person_fanout", "genre_fanout", "dangling_links",
                                  "person_credit_counts", "stream_affected_films", "sync_cycle"])
def test_shuffled_joins_match_sql(spark, name):
    """The same results when no dimension is small enough to be broadcast."""
    from tests.conftest import data_dir
    root = data_dir("sf0.01")
    columns, want = duck_rows(duck(root), reference_sql(name))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = spark_rows(QUERIES[name](spark, root), columns)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    ok, why = same_rows(got, want)
    assert ok, f"{name} (shuffled): {why}"


@pytest.mark.parametrize("name", ["dangling_links", "duplicate_links", "source_extract"])
def test_null_references_match_sql(spark, name):
    """NULL ids in the film table and in both bridges: a NULL reference matches no row."""
    from tests.fixture import CREATED, CREDITS, FILMS, GENRE_LINKS, write_catalogue
    # made-up rows with missing keys, one of them repeated
    films = FILMS + [(None, "No key", "Made up", 1.0, "movie", CREATED, CREATED)]
    credits = CREDITS + [(None, "p1", "actor"), ("f1", None, "actor"), (None, None, None), (None, None, None)]
    links = GENRE_LINKS + [(None, "g1"), ("f2", None), ("f2", None)]
    root = write_catalogue(spark, films=films, credits=credits, genre_links=links)
    columns, want = duck_rows(duck(root), reference_sql(name))
    got = spark_rows(QUERIES[name](spark, root), columns)
    ok, why = same_rows(got, want)
    assert ok, f"{name} with NULL references: {why}"
    if name == "dangling_links":
        flagged = {tuple(r["missing"]) for r in QUERIES[name](spark, root).collect()}
        assert ("film", "person") in flagged and ("genre",) in flagged
