"""Declared schemas of the catalogue tables and readers that apply them.

Every table is read with its declared schema, after a check that its files hold all the
declared columns: Spark would otherwise read a renamed or missing column as NULL.  Only the
columns a plan uses reach the scan (Catalyst prunes the rest), and filters on ``modified``
are pushed into Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

# Source tables of the film catalogue and the side inputs of its sync, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "filmwork": "id string, title string, description string, rating double, type string, "
                "created timestamp, modified timestamp",
    "person": "id string, full_name string, created timestamp, modified timestamp",
    "genre": "id string, name string, description string, created timestamp, modified timestamp",
    "person_filmwork": "id string, film_work_id string, person_id string, role string, "
                       "created timestamp",
    "genre_film_work": "id string, film_work_id string, genre_id string, created timestamp",
    "content_changes": "change_id bigint, source string, entity_id string, "
                       "modified timestamp, committed timestamp",
    "movie_docs": "doc_id string, body string, indexed_at timestamp",
    "search_log": "search_id bigint, searched_at timestamp, kind string, query_text string",
    "sync_checkpoints": "state_key string, state_value string, saved_at timestamp",
}

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema; raises when it lacks a column."""
    path = table_path(root, name)
    missing = set(StructType.fromDDL(SCHEMAS[name]).names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class FilmSource:
    """The five relational tables a film document is built from."""

    film: DataFrame
    person: DataFrame
    genre: DataFrame
    credits: DataFrame
    genre_links: DataFrame
    wanted: DataFrame | None = None

    def of_film(self, film_id: str | None) -> "FilmSource":
        """Keep one film and its bridge rows, by a filter that reaches the table scans."""
        return replace(self, film=self.film.where(F.col("id") == F.lit(film_id)),
                       credits=self.credits.where(F.col("film_work_id") == F.lit(film_id)),
                       genre_links=self.genre_links.where(F.col("film_work_id") == F.lit(film_id)))

    def only(self, film_keys: DataFrame) -> "FilmSource":
        """Keep the films whose id is in ``film_keys(id)``, and have documents built for these alone.

        The bridges stay whole here: what is gathered per film meets the keys.  Spark moves that join down to the bridge
        rows when the keys are few enough to broadcast; otherwise it would only shuffle those rows once more.
        """
        keys = film_keys.select("id")
        return replace(self, film=self.film.join(keys, "id", "left_semi"), wanted=keys)

    def of_wanted(self, branch: DataFrame) -> DataFrame:
        """The rows of ``branch(id, ...)`` that belong to films to build."""
        return branch if self.wanted is None else branch.join(self.wanted, "id", "left_semi")

    def restrict(self, film_keys: DataFrame) -> "FilmSource":
        """Keep only films (and their bridge rows) whose id is in ``film_keys(id)``.

        Dimensions stay whole: a rebuilt document embeds every person and genre.
        """
        keys = film_keys.select("id")
        bridge_keys = keys.withColumnRenamed("id", "film_work_id")
        return FilmSource(
            film=self.film.join(keys, "id", "left_semi"),
            person=self.person,
            genre=self.genre,
            credits=self.credits.join(bridge_keys, "film_work_id", "left_semi"),
            genre_links=self.genre_links.join(bridge_keys, "film_work_id", "left_semi"),
        )


def load_source(spark: SparkSession, root: str) -> FilmSource:
    """Read the five catalogue tables under ``root`` with their declared schemas."""
    return FilmSource(
        film=read_table(spark, root, "filmwork"),
        person=read_table(spark, root, "person"),
        genre=read_table(spark, root, "genre"),
        credits=read_table(spark, root, "person_filmwork"),
        genre_links=read_table(spark, root, "genre_film_work"),
    )
