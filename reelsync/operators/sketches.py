"""Approximate answers for capacity planning and range checks (HyperLogLog++, quantile sketches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelsync.functions.timefmt import utc_date
from reelsync.operators.changes import Intervals, changed_rows
from reelsync.operators.quality import normalised_queries
from reelsync.sources.catalog import FilmSource

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch (relative rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000
PERCENTILES = (0.5, 0.9, 0.99)


def affected_estimate(src: FilmSource, intervals: Intervals) -> DataFrame:
    """``cause, estimate``: estimated distinct films affected per cause and overall.

    Skips the exact per-film grouping of the affected-film list: each cause's film ids
    feed a distinct-count sketch that merges partially on every task.
    """
    films = src.film.select(F.col("id").alias("film_id"))
    parts = []
    if intervals.film is not None:
        parts.append(changed_rows(src.film, *intervals.film).select(F.lit("filmwork").alias("cause"),
                                                                    F.col("id").alias("film_id")))
    for cause, iv, bridge, key, dim in (("person", intervals.person, "credits", "person_id", src.person),
                                        ("genre", intervals.genre, "genre_links", "genre_id", src.genre)):
        if iv is None:
            continue
        keys = changed_rows(dim, *iv).select(F.col("id").alias(key))
        links = getattr(src, bridge).select("film_work_id", key).join(keys, key, "left_semi")
        parts.append(links.select(F.lit(cause).alias("cause"), F.col("film_work_id").alias("film_id")))
    spark = src.film.sparkSession
    seed = spark.createDataFrame([(c, None) for c in ("filmwork", "person", "genre")],
                                 "cause string, film_id string")
    rows = seed
    for p in parts:
        rows = rows.unionByName(p.join(films, "film_id", "left_semi"))
    all_rows = rows.select(F.lit("all").alias("cause"), "film_id")
    return (rows.unionByName(all_rows).groupBy("cause")
            .agg(F.approx_count_distinct("film_id", DISTINCT_RSD).cast("double").alias("estimate")))


def heavy_hitters(credits: DataFrame, share: float = 0.01) -> DataFrame:
    """``person_id, est_rows, share``: people holding at least ``share`` of all credit rows.

    Counts are exact (partial aggregation per task, then a shuffle of one row per key
    and task), so a placeholder person holding a third of the rows costs no skew.
    """
    total = credits.count()
    counts = credits.groupBy("person_id").agg(F.count(F.lit(1)).alias("est_rows"))
    threshold = share * total
    return (counts.where(F.col("est_rows") >= F.lit(threshold))
            .select("person_id", "est_rows", (F.col("est_rows") / F.lit(float(max(total, 1)))).alias("share")))


def rating_percentiles(film: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """``p, value``: approximate percentiles of non-NULL ratings."""
    values = film.agg(F.percentile_approx("rating", list(percentiles), QUANTILE_ACCURACY).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in percentiles]), F.col("i") + 1).alias("p"), "value")


def distinct_queries_per_day(search_log: DataFrame) -> DataFrame:
    """``kind, day, estimate``: estimated distinct normalised queries per kind and UTC day."""
    return (normalised_queries(search_log).groupBy("kind", utc_date(F.col("searched_at")).alias("day"))
            .agg(F.approx_count_distinct("query", DISTINCT_RSD).cast("double").alias("estimate")))
