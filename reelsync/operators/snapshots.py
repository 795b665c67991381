"""Changes between two snapshots of the source that no ``modified`` time shows: deleted films and edited links.

A film's links are reduced to digests that don't depend on their order or on repeats: the hashes of its distinct links,
combined by exclusive or.  Films are dealt into buckets by a hash of their id, and a digest of each bucket says whether any
of its films differs.  Only differing buckets are compared film by film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelsync.operators.validation import valid_film_rows
from reelsync.sources.catalog import FilmSource

BUCKETS = 1024
STATE_DDL = "id string, valid boolean, people array<bigint>, genres array<bigint>, bucket int"


def _digest(columns: list) -> list:
    """Two independent 64-bit hashes of all rows of a group; NULLs count as values of their own."""
    values = [v for c in columns for v in (F.col(c).isNull(), F.col(c))]
    return [F.bit_xor(F.xxhash64(F.lit(seed), *values)) for seed in (1, 2)]


def _link_digests(bridge: DataFrame, columns: list, name: str) -> DataFrame:
    """``id`` and the digest of each film's distinct links."""
    distinct = bridge.select(F.col("film_work_id").alias("id"), *columns).distinct()
    return distinct.groupBy("id").agg(F.array(*_digest(columns)).alias(name))


def film_states(src: FilmSource, buckets: int = BUCKETS) -> DataFrame:
    """What the next comparison needs of each film: whether its document is valid, and its links' digests."""
    valid = valid_film_rows(src.film).select("id", F.lit(True).alias("valid"))
    people = _link_digests(src.credits, ["person_id", "role"], "people")
    genres = _link_digests(src.genre_links, ["genre_id"], "genres")
    films = src.film.select("id").join(valid, "id", "left").join(people, "id", "left").join(genres, "id", "left")
    return films.select("id", F.coalesce("valid", F.lit(False)).alias("valid"), "people", "genres",
                        F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket"))


def differing_buckets(before: DataFrame, after: DataFrame) -> list[int]:
    """Buckets in which any film was added, removed or linked otherwise."""
    def digests(states: DataFrame) -> DataFrame:
        return states.groupBy("bucket").agg(F.array(F.count(F.lit(1)), *_digest(["id", "people", "genres"])).alias("digest"))

    both = digests(before).withColumnRenamed("digest", "old").join(digests(after), "bucket", "full")
    return [row[0] for row in both.where(~F.col("old").eqNullSafe(F.col("digest"))).select("bucket").collect()]


def changed_films(before: DataFrame, after: DataFrame) -> DataFrame:
    """``id, gone, was_valid`` of films that only one snapshot has or whose links differ."""
    buckets = differing_buckets(before, after)
    old = before.where(F.col("bucket").isin(buckets)).select("id", F.col("valid").alias("was_valid"), F.struct("people", "genres").alias("old"))
    new = after.where(F.col("bucket").isin(buckets)).select("id", F.struct("people", "genres").alias("new"))
    differ = old.join(new, "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return differ.select("id", F.col("new").isNull().alias("gone"), F.coalesce("was_valid", F.lit(False)).alias("was_valid"))
