"""Change detection: watermarks, saved state, changed keys and their fan-out to films.

A *watermark* here is a saved high-water mark of a table's ``modified`` column (not
Spark's event-time watermark).  A cycle works on the half-open interval
``(lo, hi]``: ``lo`` is the saved watermark (NULL = no lower bound) and ``hi`` the
table maximum captured before any document is built, so changes committed while
the cycle runs fall into the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from reelsync.functions.timefmt import from_micros, parse_checkpoint, render_checkpoint, ts_literal
from reelsync.sources.catalog import FilmSource
from reelsync.spec import NO_WATERMARK_MARKERS, SOURCE_STATE_KEY, SOURCES, STATE_KEYS


def in_interval(ts: Column, lo=None, hi=None) -> Column:
    """``lo < ts <= hi``; a None bound is open; NULL ``ts`` never qualifies."""
    cond = ts.isNotNull()
    if lo is not None:
        cond = cond & (ts > ts_literal(lo))
    if hi is not None:
        cond = cond & (ts <= ts_literal(hi))
    return cond


def _source_tables(src: FilmSource) -> dict[str, DataFrame]:
    return {"filmwork": src.film, "person": src.person, "genre": src.genre}


def source_watermarks(src: FilmSource) -> DataFrame:
    """``source, watermark, rows``: the latest non-NULL ``modified`` and row count per source."""
    parts = [df.agg(F.max("modified").alias("watermark"), F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("source"), "watermark", "rows")
             for name, df in _source_tables(src).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def capture_maxima(src: FilmSource) -> dict:
    """``{source: max(modified)}`` evaluated now, before any document is read (3 values)."""
    rows = source_watermarks(src).select("source", F.unix_micros("watermark").alias("m")).collect()
    return {r["source"]: from_micros(r["m"]) for r in rows}


def checkpoint_format(watermarks: DataFrame) -> DataFrame:
    """``state_key, watermark, text``: watermarks rendered as saved-state text."""
    key = F.create_map(*[x for s in SOURCES for x in (F.lit(s), F.lit(SOURCE_STATE_KEY[s]))])
    return watermarks.select(key[F.col("source")].alias("state_key"), "watermark",
                             render_checkpoint(F.col("watermark")).alias("text"))


def saved_state(checkpoints: DataFrame) -> DataFrame:
    """``state_key, source, raw, saved_at, watermark``: newest saved value per key, parsed.

    Marker texts ('', 'False', 'None') and unparsable text read as no watermark.
    """
    latest = (checkpoints.groupBy("state_key")
              .agg(F.max_by("state_value", "saved_at").alias("raw"),
                   F.max("saved_at").alias("saved_at")))
    source = F.create_map(*[x for k, s in STATE_KEYS.items() for x in (F.lit(k), F.lit(s))])
    raw = F.col("raw")
    watermark = F.when(raw.isin(*NO_WATERMARK_MARKERS), F.lit(None).cast("timestamp")) \
        .otherwise(parse_checkpoint(raw))
    return latest.select("state_key", source[F.col("state_key")].alias("source"),
                         "raw", "saved_at", watermark.alias("watermark"))


def saved_watermarks(checkpoints: DataFrame) -> dict:
    """``{source: watermark or None}`` from the saved state (at most one row per key)."""
    rows = (saved_state(checkpoints).where(F.col("source").isNotNull())
            .select("source", F.unix_micros("watermark").alias("m")).collect())
    return {r["source"]: from_micros(r["m"]) for r in rows}


def staleness(saved: DataFrame, high: DataFrame) -> DataFrame:
    """``source, saved, high, stale``: a source is stale when ``high`` is set and above ``saved``."""
    sources = F.array(*[F.lit(s) for s in SOURCES])
    base = saved.sparkSession.range(1).select(F.explode(sources).alias("source"))
    s = saved.where(F.col("source").isNotNull()).select("source", F.col("watermark").alias("saved"))
    h = high.select("source", F.col("watermark").alias("high"))
    stale = F.col("high").isNotNull() & (F.col("saved").isNull() | (F.col("saved") < F.col("high")))
    return (base.join(s, "source", "left").join(h, "source", "left")
            .select("source", "saved", "high", F.coalesce(stale, F.lit(False)).alias("stale")))


def is_stale(saved, high) -> bool:
    return high is not None and (saved is None or saved < high)


def changed_rows(table: DataFrame, lo=None, hi=None) -> DataFrame:
    """Rows of a dimension or root table modified in ``(lo, hi]``."""
    return table.where(in_interval(F.col("modified"), lo, hi))


def fanout(bridge: DataFrame, other_key: str, changed_ids: DataFrame, film: DataFrame,
           count_name: str) -> DataFrame:
    """Films linked through ``bridge`` to a changed key: ``film_id, <count_name>``.

    Counts distinct changed keys per film; repeated links count once and dangling
    film ids are dropped.
    """
    keys = changed_ids.select(F.col("id").alias(other_key)).distinct()
    links = bridge.select("film_work_id", other_key).join(keys, other_key, "left_semi")
    per_film = (links.groupBy("film_work_id")
                .agg(F.countDistinct(other_key).alias(count_name))
                .withColumnRenamed("film_work_id", "film_id"))
    existing = film.select(F.col("id").alias("film_id"))
    return per_film.join(existing, "film_id", "left_semi")


def person_fanout(src: FilmSource, lo=None, hi=None) -> DataFrame:
    changed = changed_rows(src.person, lo, hi)
    return fanout(src.credits, "person_id", changed, src.film, "changed_people")


def genre_fanout(src: FilmSource, lo=None, hi=None) -> DataFrame:
    changed = changed_rows(src.genre, lo, hi)
    return fanout(src.genre_links, "genre_id", changed, src.film, "changed_genres")


@dataclass(frozen=True)
class Intervals:
    """Per-source ``(lo, hi]`` intervals of one cycle; a source set to None is skipped."""

    film: tuple | None
    person: tuple | None
    genre: tuple | None

    @staticmethod
    def from_state(saved: dict, maxima: dict, skip_fresh: bool = True) -> "Intervals":
        """Intervals from saved watermarks to captured maxima; fresh sources are skipped."""
        def one(source):
            lo, hi = saved.get(source), maxima.get(source)
            if skip_fresh and not is_stale(lo, hi):
                return None
            return (lo, hi)
        return Intervals(one("filmwork"), one("person"), one("genre"))

    def idle(self) -> bool:
        return self.film is None and self.person is None and self.genre is None


def affected_films(src: FilmSource, intervals: Intervals) -> DataFrame:
    """``film_id, by_film, by_person, by_genre``: each existing affected film once."""
    false = F.lit(False)
    parts = []
    if intervals.film is not None:
        direct = changed_rows(src.film, *intervals.film).select(F.col("id").alias("film_id"))
        parts.append(direct.select("film_id", F.lit(True).alias("by_film"),
                                   false.alias("by_person"), false.alias("by_genre")))
    if intervals.person is not None:
        parts.append(person_fanout(src, *intervals.person).select(
            "film_id", false.alias("by_film"), F.lit(True).alias("by_person"), false.alias("by_genre")))
    if intervals.genre is not None:
        parts.append(genre_fanout(src, *intervals.genre).select(
            "film_id", false.alias("by_film"), false.alias("by_person"), F.lit(True).alias("by_genre")))
    if not parts:
        return src.film.sparkSession.createDataFrame(
            [], "film_id string, by_film boolean, by_person boolean, by_genre boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("film_id").agg(*[F.max(c).alias(c) for c in ("by_film", "by_person", "by_genre")])


def changed_key_counts(src: FilmSource, saved: dict, maxima: dict) -> DataFrame:
    """``source, changed, affected_films`` for the current interval of every source."""
    intervals = {s: (saved.get(s), maxima.get(s)) for s in SOURCES}
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    film_changed = changed_rows(src.film, *intervals["filmwork"])
    parts = [
        film_changed.select(F.lit("filmwork").alias("source"), one.alias("changed"),
                            one.alias("affected_films")),
        changed_rows(src.person, *intervals["person"]).select(
            F.lit("person").alias("source"), one.alias("changed"), zero.alias("affected_films")),
        person_fanout(src, *intervals["person"]).select(
            F.lit("person").alias("source"), zero.alias("changed"), one.alias("affected_films")),
        changed_rows(src.genre, *intervals["genre"]).select(
            F.lit("genre").alias("source"), one.alias("changed"), zero.alias("affected_films")),
        genre_fanout(src, *intervals["genre"]).select(
            F.lit("genre").alias("source"), zero.alias("changed"), one.alias("affected_films")),
    ]
    seed = src.film.sparkSession.createDataFrame([(s, 0, 0) for s in SOURCES],
                                                 "source string, changed long, affected_films long")
    out = seed
    for p in parts:
        out = out.unionByName(p)
    return out.groupBy("source").agg(F.sum("changed").alias("changed"),
                                     F.sum("affected_films").alias("affected_films"))


def refresh_plan(src: FilmSource, feed: DataFrame, minutes: int = 15) -> DataFrame:
    """``cycle_end, films, persons, genres, films_rebuilt`` for sync cycles every ``minutes``.

    A change belongs to the first cycle that ends at or after its commit.  Changes of rows that
    no longer exist are left out, and so are cycles without any other.  Each row and each film
    counts once a cycle, however often it changed and whichever way it was reached.
    """
    committed = F.unix_micros("committed")
    end = F.timestamp_micros(committed + F.pmod(-committed, F.lit(minutes * 60_000_000)))
    logged = feed.select(end.alias("cycle_end"), "source", F.col("entity_id").alias("id")).distinct()
    film, person, genre = (logged.where(F.col("source") == source).join(table.select("id"), "id", "left_semi")
                           for source, table in _source_tables(src).items())

    def linked(bridge: str, key: str, changed: DataFrame) -> DataFrame:
        cycles = changed.groupBy(F.col("id").alias(key)).agg(F.collect_list("cycle_end").alias("cycles"))
        links = getattr(src, bridge).select("film_work_id", key).join(cycles, key)
        return (links.select(F.col("film_work_id").alias("id"), "cycles").join(src.film.select("id"), "id", "left_semi")
                .select(F.explode("cycles").alias("cycle_end"), "id"))

    reached = (film.select("cycle_end", "id").unionByName(linked("credits", "person_id", person))
               .unionByName(linked("genre_links", "genre_id", genre)).distinct()
               .groupBy("cycle_end").agg(F.count(F.lit(1)).alias("films_rebuilt")))
    counts = film.unionByName(person).unionByName(genre).groupBy("cycle_end").agg(
        *[F.count_if(F.col("source") == source).alias(name)
          for source, name in (("filmwork", "films"), ("person", "persons"), ("genre", "genres"))])
    return counts.join(reached, "cycle_end", "left").withColumn("films_rebuilt", F.coalesce("films_rebuilt", F.lit(0).cast("long")))
