"""Named catalogue queries: documents, validation, change detection, quality and profiles.

Each function takes a session and the folder holding the tables, and returns a
DataFrame.  Queries with side effects (quarantine, watermark table, extract) write
under a new run folder in the shared root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelsync.functions.documents import document_struct, to_json_text
from reelsync.operators import changes, nesting, ordering, profiles, quality, validation
from reelsync.session import new_run_folder
from reelsync.sinks.quarantine import Quarantine
from reelsync.sinks.store import write_version
from reelsync.sources.catalog import load_source, read_table
from reelsync.spec import DOC_TYPE, INDEX_NAME, INITIAL_FLOOR

UTC = _dt.timezone.utc

# Default interval starts of the change reports: the person watermark and an early genre
# watermark of the saved sync state.
DEFAULT_PERSON_SINCE = _dt.datetime(2021, 7, 15, 8, 30, tzinfo=UTC)
DEFAULT_GENRE_SINCE = _dt.datetime(2021, 6, 1, tzinfo=UTC)


# -- documents ---------------------------------------------------------------------------------

def film_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested search document per film, before validation."""
    return nesting.film_documents(load_source(spark, root))


def nested_film_rows(spark: SparkSession, root: str) -> DataFrame:
    """Film columns plus the nested credit records and genre names, one row per film."""
    return nesting.nested_film_rows(load_source(spark, root))


def role_name_map(spark: SparkSession, root: str) -> DataFrame:
    """Per film, a map from actor/writer/director to the credited names."""
    return nesting.role_name_map(load_source(spark, root))


def checked_documents(spark: SparkSession, root: str) -> DataFrame:
    return validation.with_errors(nesting.film_documents(load_source(spark, root)))


def valid_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents a full rebuild indexes: every film with a valid document."""
    return validation.accepted(checked_documents(spark, root))


def searchable_documents(spark: SparkSession, root: str) -> DataFrame:
    """``id, title, description`` of the valid documents, straight from the film rows."""
    film = load_source(spark, root).film
    return validation.valid_film_rows(film).select("id", "title", "description")


def credited_documents(spark: SparkSession, root: str) -> DataFrame:
    """``id`` and the credit fields of the valid documents (no genre branch is built)."""
    src = load_source(spark, root)
    return nesting.credit_lists(src, validation.valid_film_rows(src.film))


def rated_genre_documents(spark: SparkSession, root: str) -> DataFrame:
    """``id, imdb_rating, genre`` of the valid documents (no credits branch is built)."""
    src = load_source(spark, root)
    valid = validation.valid_film_rows(src.film)
    return (nesting.genre_lists(src, valid)
            .join(valid.select("id", F.col("rating").alias("imdb_rating")), "id"))


def typed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Failed document rules per film: ``id, valid, errors``."""
    return validation.typed_validation(nesting.film_documents(load_source(spark, root)))


def reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected documents with reasons and JSON payload, written to a quarantine table.

    Also writes the accepted/rejected counts of the run next to it.
    """
    run = new_run_folder(spark, "reject_quarantine")
    checked = checked_documents(spark, root)
    staged_version = write_version(checked, f"{run}/staging", "run")
    staged = spark.read.parquet(f"{run}/staging/run={staged_version}")
    quarantine = Quarantine(spark, f"{run}/quarantine")
    version = quarantine.write(validation.rejects(staged))
    counts = staged.agg(F.count_if(F.col("valid")).alias("accepted"),
                        F.count_if(~F.col("valid")).alias("rejected"))
    write_version(counts.coalesce(1), f"{run}/counts", "run")
    return quarantine.all().where(F.col("batch") == version).drop("batch")


def reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected films per failure reason."""
    return validation.reject_reasons(validation.rejects(checked_documents(spark, root)))


def bulk_actions(valid_docs: DataFrame) -> DataFrame:
    """Bulk index actions: ``_index, _type, _id, _source`` (JSON with all ten fields)."""
    return valid_docs.select(F.lit(INDEX_NAME).alias("_index"), F.lit(DOC_TYPE).alias("_type"),
                             F.col("id").alias("_id"), to_json_text(document_struct()).alias("_source"))


def ndjson_lines(actions: DataFrame) -> DataFrame:
    """Two bulk lines per action (metadata, then source) as one ``value`` text column."""
    meta = F.to_json(F.struct(F.struct(F.col("_index"), F.col("_type"), F.col("_id")).alias("index")))
    return actions.select(F.concat_ws("\n", meta, F.col("_source")).alias("value"))


def bulk_export(spark: SparkSession, root: str) -> DataFrame:
    """Valid documents as bulk index actions, written as newline-delimited action/source lines.

    Invalid documents go to the quarantine.  Returns the exported actions.
    """
    run = new_run_folder(spark, "bulk_export")
    checked = checked_documents(spark, root)
    version = write_version(checked, f"{run}/staging", "run")
    staged = spark.read.parquet(f"{run}/staging/run={version}")
    actions = bulk_actions(validation.accepted(staged))
    actions.write.parquet(f"{run}/actions")
    exported = spark.read.parquet(f"{run}/actions")
    ndjson_lines(exported).write.text(f"{run}/bulk")
    Quarantine(spark, f"{run}/quarantine").write(validation.rejects(staged))
    return exported


def film_lookup(spark: SparkSession, root: str, film_id: str | None = None, person_id: str | None = None,
                genre_id: str | None = None) -> DataFrame:
    """The current document plus ``valid`` of one film, or of each film of a person or genre; no date floor.

    Ids are matched exactly.  Without any id, looks up the film with the smallest id.
    """
    src = load_source(spark, root)
    if person_id is not None:
        scope = src.restrict(src.credits.where(F.col("person_id") == person_id).select(F.col("film_work_id").alias("id")))
    elif genre_id is not None:
        scope = src.restrict(src.genre_links.where(F.col("genre_id") == genre_id).select(F.col("film_work_id").alias("id")))
    else:
        scope = src.of_film(src.film.agg(F.min("id")).first()[0] if film_id is None else film_id)
    checked = validation.with_errors(nesting.film_documents(scope))
    return checked.select("id", "valid", *nesting.DOCUMENT_FIELDS[1:])


def linked_film_lookup(spark: SparkSession, root: str, person_name: str = "Unknown", genre_name: str = "Drama") -> DataFrame:
    """``kind, linked_id`` and the current document of every film linked to one person, and to one genre.

    Looks up the person and the genre with the smallest id among those of exactly that name;
    a name that nobody has gives no rows.
    """
    src = load_source(spark, root)
    person = src.person.where(F.col("full_name") == person_name).agg(F.min("id")).first()[0]
    genre = src.genre.where(F.col("name") == genre_name).agg(F.min("id")).first()[0]
    found = [film_lookup(spark, root, **{f"{kind}_id": "" if linked is None else linked})
             .select(F.lit(kind).alias("kind"), F.lit(linked).cast("string").alias("linked_id"), "*")
             .where(F.lit(linked is not None))
             for kind, linked in (("person", person), ("genre", genre))]
    return found[0].unionByName(found[1])


def titles_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Valid documents numbered by exact stored title (binary order), then id."""
    docs = searchable_documents(spark, root).select("id", "title")
    return ordering.global_sequence(docs, ["title", "id"]).select("seq", "id", "title")


def film_credit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct credited people per film and stored role, unknown roles included."""
    return profiles.film_credit_summary(load_source(spark, root))


# -- change detection --------------------------------------------------------------------------

def source_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Latest ``modified`` and row count of film, person and genre, stored as a table by source."""
    run = new_run_folder(spark, "source_watermarks")
    changes.source_watermarks(load_source(spark, root)).coalesce(1).write.parquet(f"{run}/watermarks")
    return spark.read.parquet(f"{run}/watermarks")


def checkpoint_state(spark: SparkSession, root: str) -> DataFrame:
    """Current saved sync state per key, parsed into a typed watermark."""
    return changes.saved_state(read_table(spark, root, "sync_checkpoints"))


def checkpoint_format(spark: SparkSession, root: str) -> DataFrame:
    """Source watermarks rendered as saved-state text that parses back exactly."""
    return changes.checkpoint_format(changes.source_watermarks(load_source(spark, root)))


def staleness_check(spark: SparkSession, root: str) -> DataFrame:
    """Per source: saved watermark, current maximum and whether a refresh is due."""
    saved = changes.saved_state(read_table(spark, root, "sync_checkpoints"))
    return changes.staleness(saved, changes.source_watermarks(load_source(spark, root)))


def refresh_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per 15-minute sync cycle: changed rows of each source, and films to rebuild."""
    return changes.refresh_plan(load_source(spark, root), read_table(spark, root, "content_changes"))


def changed_person_keys(spark: SparkSession, root: str, lo=DEFAULT_PERSON_SINCE, hi=None) -> DataFrame:
    """People modified in ``(lo, hi]``; ``hi`` defaults to the current maximum."""
    person = read_table(spark, root, "person")
    return changes.changed_rows(person, lo, hi).select("id", "modified")


def changed_genre_keys(spark: SparkSession, root: str, lo=DEFAULT_GENRE_SINCE, hi=None) -> DataFrame:
    """Genres modified in ``(lo, hi]``; ``hi`` defaults to the current maximum."""
    genre = read_table(spark, root, "genre")
    return changes.changed_rows(genre, lo, hi).select("id", "name", "modified")


def person_fanout(spark: SparkSession, root: str, lo=DEFAULT_PERSON_SINCE, hi=None) -> DataFrame:
    """Films crediting a person changed in ``(lo, hi]``, with how many such people."""
    return changes.person_fanout(load_source(spark, root), lo, hi)


def genre_fanout(spark: SparkSession, root: str, lo=DEFAULT_GENRE_SINCE, hi=None) -> DataFrame:
    """Films linked to a genre changed in ``(lo, hi]``, with how many such genres."""
    return changes.genre_fanout(load_source(spark, root), lo, hi)


def _state_and_maxima(spark: SparkSession, root: str):
    src = load_source(spark, root)
    saved = changes.saved_watermarks(read_table(spark, root, "sync_checkpoints"))
    return src, saved, changes.capture_maxima(src)


def affected_films(spark: SparkSession, root: str) -> DataFrame:
    """Films to rebuild since the saved state, each once, with the causes that apply."""
    src, saved, maxima = _state_and_maxima(spark, root)
    intervals = changes.Intervals.from_state(saved, maxima, skip_fresh=False)
    return changes.affected_films(src, intervals)


def changed_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Changed keys and affected films per source in the current interval."""
    src, saved, maxima = _state_and_maxima(spark, root)
    return changes.changed_key_counts(src, saved, maxima)


def modified_since_films(spark: SparkSession, root: str, lo=INITIAL_FLOOR, hi=None) -> DataFrame:
    """Film rows with ``lo < modified <= hi`` (``hi`` None = open), all columns."""
    film = read_table(spark, root, "filmwork")
    return film.where(changes.in_interval(F.col("modified"), lo, hi))


def change_order(spark: SparkSession, root: str, floor=INITIAL_FLOOR) -> DataFrame:
    """Films changed after ``floor`` numbered in (modified, id) order."""
    rows = ordering.changed_films(read_table(spark, root, "filmwork"), floor)
    return ordering.global_sequence(rows, ["modified", "id"]).select("seq", "id", "modified")


def oldest_changed_films(spark: SparkSession, root: str, floor=INITIAL_FLOOR, k: int = 100) -> DataFrame:
    """The ``k`` oldest films changed after ``floor``, ties broken by id."""
    rows = ordering.changed_films(read_table(spark, root, "filmwork"), floor)
    return ordering.first_k(rows, ["modified", "id"], k).select("rank", "id", "modified")


def keyset_page(spark: SparkSession, root: str, cursor_modified=INITIAL_FLOOR, cursor_id: str = "",
                k: int = 100) -> DataFrame:
    """The page of ``k`` changed films after cursor ``(cursor_modified, cursor_id)``."""
    return ordering.keyset_page(read_table(spark, root, "filmwork"), cursor_modified, cursor_id, k)


def paged_extract(spark: SparkSession, root: str, floor=INITIAL_FLOOR, k: int = 100) -> DataFrame:
    """Every film changed after ``floor`` with its keyset page number and position."""
    rows = ordering.changed_films(read_table(spark, root, "filmwork"), floor)
    return ordering.paged(rows, k)


def batch_cursor(spark: SparkSession, root: str, floor=INITIAL_FLOOR, k: int = 100) -> DataFrame:
    """Per page: the cursor to save (its last row, valid or not) and accepted/rejected counts."""
    src = load_source(spark, root)
    pages = ordering.paged(ordering.changed_films(src.film, floor), k)
    checked = validation.with_errors(nesting.film_documents(src.restrict(pages.select("id"))))
    joined = pages.join(checked.select("id", "valid"), "id")
    last = F.max_by(F.struct("modified", "id"), "position")
    return (joined.groupBy("page")
            .agg(last.alias("last"), F.count_if("valid").alias("accepted"),
                 F.count_if(~F.col("valid")).alias("rejected"))
            .select("page", F.col("last.modified").alias("cursor_modified"),
                    F.col("last.id").alias("cursor_id"), "accepted", "rejected"))


# -- source quality ----------------------------------------------------------------------------

def source_extract(spark: SparkSession, root: str) -> DataFrame:
    """Read the five source tables with declared schemas into one extract; per-table counts.

    Each table is written to its own folder first and every count is taken from that
    written extract, so all five describe one consistent read.
    """
    run = new_run_folder(spark, "source_extract")
    names = ("filmwork", "person", "genre", "person_filmwork", "genre_film_work")
    for name in names:
        read_table(spark, root, name).write.parquet(f"{run}/{name}.parquet")
    src = load_source(spark, run)
    q = quality.bridge_quality(src)
    tables = {"filmwork": src.film, "person": src.person, "genre": src.genre,
              "person_filmwork": src.credits, "genre_film_work": src.genre_links}
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("null_keys"))
             .select(F.lit(name).alias("table_name"), "rows", "null_keys") for name, df in tables.items()]
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    zero = F.lit(0).cast("long")
    return (stats.join(q["dangling"], "table_name", "left").join(q["duplicates"], "table_name", "left")
            .select("table_name", "rows", "null_keys",
                    F.coalesce("dangling", zero).alias("dangling"),
                    F.coalesce("duplicate_links", zero).alias("duplicate_links")))


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows pointing at a missing film, person or genre."""
    return quality.dangling_links(load_source(spark, root))


def duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    """Credits and genre links recorded more than once."""
    return quality.duplicate_links(load_source(spark, root))


def namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Normalised names shared by several people."""
    return quality.namesakes(read_table(spark, root, "person"))


def unknown_roles(spark: SparkSession, root: str) -> DataFrame:
    """Credit roles the documents ignore."""
    return quality.unknown_roles(read_table(spark, root, "person_filmwork"))


def genre_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Genre names that collide after case, blank and accent folding."""
    return quality.genre_name_conflicts(read_table(spark, root, "genre"))


# -- profiles ----------------------------------------------------------------------------------

def person_filmography(spark: SparkSession, root: str) -> DataFrame:
    """One document per person with their films per known role."""
    return profiles.person_filmography(load_source(spark, root))


def genre_film_counts(spark: SparkSession, root: str) -> DataFrame:
    """Existing films linked to each genre."""
    return profiles.genre_film_counts(load_source(spark, root))


def person_credit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Credits per person and stored role."""
    return profiles.person_credit_counts(load_source(spark, root))


def rating_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Rating statistics of valid documents per genre name."""
    return profiles.rating_by_genre(rated_genre_documents(spark, root))


