"""Nesting: one row per film with its credits and genre names, and the search document.

Plan shape (the main design decision): each many-to-many branch is aggregated to one
row per film *before* it meets the film table.  Joining films x credits x genres
first and de-duplicating afterwards multiplies rows per film (credits times genres);
aggregating each branch first keeps every intermediate at bridge size, and both
branch aggregates come out hash-partitioned on the film id, ready for the join to
the root.  Catalyst does not make this rewrite itself.

Ordering rules (lists are deterministic, compared in binary string order):
  * credits by (person id, name, role), NULL name/role last;
  * genre names ascending, NULL last; a film without genre links gets ``[NULL]``.
Spark orders NULL struct fields first, so sort keys carry explicit NULL flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelsync.sources.catalog import FilmSource
from reelsync.spec import ROLES

PERSON_RECORD = "struct<person_id:string,person_name:string,person_role:string>"
ID_NAME = "struct<id:string,name:string>"

DOCUMENT_FIELDS = ("id", "imdb_rating", "genre", "title", "description", "director",
                   "actors_names", "writers_names", "actors", "writers")

DOCUMENT_DDL = ("id string, imdb_rating double, genre array<string>, title string, "
                "description string, director array<string>, actors_names array<string>, "
                "writers_names array<string>, actors array<struct<id:string,name:string>>, "
                "writers array<struct<id:string,name:string>>")


def credited_people(src: FilmSource) -> DataFrame:
    """Credits whose person exists: ``film_work_id, person_id, person_name, person_role``."""
    credits = src.credits.select("film_work_id", "person_id", F.col("role").alias("person_role"))
    people = src.person.select(F.col("id").alias("person_id"), F.col("full_name").alias("person_name"))
    return credits.join(people, "person_id", "inner")


def linked_genre_names(src: FilmSource) -> DataFrame:
    """Genre links with the linked genre's name: ``film_work_id, name`` (NULL when dangling)."""
    links = src.genre_links.select("film_work_id", "genre_id")
    genres = src.genre.select(F.col("id").alias("genre_id"), "name")
    return links.join(genres, "genre_id", "left").select("film_work_id", "name")


def persons_branch(credited: DataFrame) -> DataFrame:
    """One row per film with its distinct credit records, sorted: ``id, persons``."""
    key = F.struct(
        F.col("person_id"),
        F.col("person_name").isNull().alias("name_null"), F.col("person_name"),
        F.col("person_role").isNull().alias("role_null"), F.col("person_role"))
    return (credited.groupBy("film_work_id")
            .agg(F.array_sort(F.collect_set(key)).alias("keys"))
            .select(F.col("film_work_id").alias("id"),
                    F.transform("keys", lambda k: F.struct(
                        k["person_id"].alias("person_id"),
                        k["person_name"].alias("person_name"),
                        k["person_role"].alias("person_role"))).alias("persons")))


def genres_branch(named_links: DataFrame) -> DataFrame:
    """One row per linked film with its distinct genre names, ascending, NULL last: ``id, genres``."""
    key = F.struct(F.col("name").isNull().alias("null_name"), F.col("name"))
    return (named_links.groupBy("film_work_id")
            .agg(F.array_sort(F.collect_set(key)).alias("keys"))
            .select(F.col("film_work_id").alias("id"),
                    F.transform("keys", lambda k: k["name"]).alias("genres")))


def nested_film_rows(src: FilmSource) -> DataFrame:
    """Film columns plus ``persons`` and ``genres``, one row per film row."""
    persons = src.of_wanted(persons_branch(credited_people(src)))
    genres = src.of_wanted(genres_branch(linked_genre_names(src)))
    film = src.film.select("id", "title", "description", "rating", "type", "created", "modified")
    return (film.join(persons, "id", "left").join(genres, "id", "left")
            .select(*film.columns,
                    F.coalesce("persons", F.array().cast(f"array<{PERSON_RECORD}>")).alias("persons"),
                    F.coalesce("genres", F.array(F.lit(None).cast("string"))).alias("genres")))


def role_records(persons: Column, role: str) -> Column:
    """Credit records of one role, exact and case-sensitive match."""
    return F.filter(persons, lambda p: p["person_role"] == F.lit(role))


def role_names(persons: Column, role: str) -> Column:
    return F.transform(role_records(persons, role), lambda p: p["person_name"])


def role_id_names(persons: Column, role: str) -> Column:
    return F.transform(role_records(persons, role),
                       lambda p: F.struct(p["person_id"].alias("id"), p["person_name"].alias("name")))


def to_documents(nested: DataFrame) -> DataFrame:
    """Shape nested film rows into search documents (ten fields, model order)."""
    p = F.col("persons")
    return nested.select(
        F.col("id"),
        F.col("rating").alias("imdb_rating"),
        F.col("genres").alias("genre"),
        F.col("title"),
        F.col("description"),
        role_names(p, "director").alias("director"),
        role_names(p, "actor").alias("actors_names"),
        role_names(p, "writer").alias("writers_names"),
        role_id_names(p, "actor").alias("actors"),
        role_id_names(p, "writer").alias("writers"),
    )


def film_documents(src: FilmSource) -> DataFrame:
    """One search document per film row, before validation."""
    return to_documents(nested_film_rows(src))


def credit_lists(src: FilmSource, film: DataFrame) -> DataFrame:
    """The five credit fields of the documents of ``film`` rows: ``id`` plus name and record lists.

    Only the credits branch is built, for jobs that need no genre names.
    """
    persons = persons_branch(credited_people(src))
    p = F.coalesce(F.col("persons"), F.array().cast(f"array<{PERSON_RECORD}>"))
    return film.select("id").join(persons, "id", "left").select(
        "id", role_names(p, "director").alias("director"), role_names(p, "actor").alias("actors_names"),
        role_names(p, "writer").alias("writers_names"), role_id_names(p, "actor").alias("actors"),
        role_id_names(p, "writer").alias("writers"))


def genre_lists(src: FilmSource, film: DataFrame) -> DataFrame:
    """The ``genre`` field of the documents of ``film`` rows: ``id, genre``."""
    genres = genres_branch(linked_genre_names(src))
    return film.select("id").join(genres, "id", "left").select(
        "id", F.coalesce("genres", F.array(F.lit(None).cast("string"))).alias("genre"))


def role_name_map(src: FilmSource) -> DataFrame:
    """Per film, a map from each known role to its credited names: ``id, roles``."""
    persons = persons_branch(credited_people(src))
    film = src.film.select("id")
    p = F.coalesce(F.col("persons"), F.array().cast(f"array<{PERSON_RECORD}>"))
    pairs = []
    for role in ROLES:
        pairs += [F.lit(role), role_names(p, role)]
    return film.join(persons, "id", "left").select("id", F.create_map(*pairs).alias("roles"))
