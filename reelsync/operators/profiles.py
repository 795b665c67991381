"""Catalogue profiles: inverse nesting per person, link counts and rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelsync.sources.catalog import FilmSource
from reelsync.spec import ROLES


def _existing_films(src: FilmSource) -> DataFrame:
    return src.film.select(F.col("id").alias("film_work_id"))


def _known_people(src: FilmSource) -> DataFrame:
    return src.person.select(F.col("id").alias("person_id"))


def person_filmography(src: FilmSource) -> DataFrame:
    """``id, full_name, actor_films, writer_films, director_films`` for every person.

    Credits are de-duplicated on (person, role, film) first, a shuffle balanced on all
    three columns, so the per-person collection only merges distinct films.
    """
    credits = (src.credits.where(F.col("role").isin(*ROLES))
               .select("person_id", "role", "film_work_id")
               .join(_existing_films(src), "film_work_id", "left_semi")
               .distinct())
    per_person = credits.groupBy(F.col("person_id").alias("id")).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("role") == r, F.col("film_work_id")))).alias(f"{r}_films")
        for r in ROLES])
    empty = F.array().cast("array<string>")
    return (src.person.select("id", "full_name").join(per_person, "id", "left")
            .select("id", "full_name",
                    *[F.coalesce(f"{r}_films", empty).alias(f"{r}_films") for r in ROLES]))


def genre_film_counts(src: FilmSource) -> DataFrame:
    """``genre_id, name, films``: distinct existing films linked to each genre (0 included)."""
    pairs = (src.genre_links.select("genre_id", "film_work_id")
             .join(_existing_films(src), "film_work_id", "left_semi").distinct())
    counts = pairs.groupBy("genre_id").agg(F.count(F.lit(1)).alias("films"))
    return (src.genre.select(F.col("id").alias("genre_id"), "name").join(counts, "genre_id", "left")
            .select("genre_id", "name", F.coalesce("films", F.lit(0).cast("long")).alias("films")))


def person_credit_counts(src: FilmSource) -> DataFrame:
    """``person_id, role, films, links`` over credits of existing people."""
    credits = src.credits.select("person_id", "role", "film_work_id").join(_known_people(src), "person_id", "left_semi")
    flagged = credits.join(_existing_films(src).withColumn("film_ok", F.lit(True)), "film_work_id", "left")
    return (flagged.groupBy("person_id", "role")
            .agg(F.countDistinct(F.when(F.col("film_ok"), F.col("film_work_id"))).alias("films"),
                 F.count(F.lit(1)).alias("links")))


def film_credit_summary(src: FilmSource) -> DataFrame:
    """``film_id, role, people, known``: distinct credited people per film and stored role."""
    credits = src.credits.select("film_work_id", "person_id", "role").join(_known_people(src), "person_id", "left_semi")
    credits = credits.join(_existing_films(src), "film_work_id", "left_semi")
    return (credits.groupBy(F.col("film_work_id").alias("film_id"), "role")
            .agg(F.countDistinct("person_id").alias("people"))
            .select("film_id", "role", "people",
                    F.coalesce(F.col("role").isin(*ROLES), F.lit(False)).alias("known")))


def rating_by_genre(valid_docs: DataFrame) -> DataFrame:
    """``genre, films, avg_rating, min_rating, max_rating`` over valid documents."""
    per_genre = valid_docs.select("id", "imdb_rating", F.explode("genre").alias("genre"))
    return (per_genre.groupBy("genre")
            .agg(F.countDistinct("id").alias("films"), F.avg("imdb_rating").alias("avg_rating"),
                 F.min("imdb_rating").alias("min_rating"), F.max("imdb_rating").alias("max_rating")))
