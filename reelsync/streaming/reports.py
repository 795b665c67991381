"""Running reports over the change-feed stream."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelsync.session import new_run_folder
from reelsync.sources.catalog import FilmSource, load_source, read_table
from reelsync.spec import SYNC_INTERVAL
from reelsync.streaming.feed import (
    deduplicated, feed_path, kept, land_batches, latest_per_key, one_attempt_per_batch, read_feed, read_landed,
    run_available,
)
from reelsync.functions.timefmt import interval_end

FEED_TABLE = "content_changes"


def feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The feed table under ``root`` read as a stream."""
    return read_feed(spark, feed_path(root))


def _run(spark: SparkSession, stream: DataFrame, job: str, mode: str = "append"):
    run = new_run_folder(spark, job)
    writer = stream.writeStream.outputMode(mode).foreachBatch(land_batches(f"{run}/out"))
    run_available(writer, f"{run}/checkpoint")
    return run


def change_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every logged change once, deduplicated in the stream; all five columns."""
    stream = deduplicated(feed_stream(spark, root))
    run = new_run_folder(spark, "change_feed_dedup")
    writer = stream.writeStream.format("parquet").option("path", f"{run}/out")
    run_available(writer, f"{run}/checkpoint")
    return spark.read.schema(read_table(spark, root, FEED_TABLE).schema).parquet(f"{run}/out")


def latest_change_per_entity(spark: SparkSession, root: str) -> DataFrame:
    """Newest change time, newest commit time and change count of every changed row."""
    running = (deduplicated(feed_stream(spark, root)).groupBy("source", "entity_id")
               .agg(F.max("modified").alias("last_modified"), F.max("committed").alias("last_committed"),
                    F.count(F.lit(1)).alias("changes")))
    run = _run(spark, running, "latest_change_per_entity", "update")
    landed = read_landed(spark, f"{run}/out", "source string, entity_id string, last_modified timestamp, "
                                              "last_committed timestamp, changes long")
    return latest_per_key(landed, ["source", "entity_id"])


def stream_source_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Running high-water mark per source; late rows never lower it."""
    running = (deduplicated(feed_stream(spark, root)).groupBy("source")
               .agg(F.max("modified").alias("watermark"), F.max("committed").alias("last_committed"),
                    F.count(F.lit(1)).alias("changes")))
    run = _run(spark, running, "stream_source_watermarks", "update")
    landed = read_landed(spark, f"{run}/out",
                         "source string, watermark timestamp, last_committed timestamp, changes long")
    return latest_per_key(landed, ["source"])


def changes_per_interval(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes and entities per 15-minute window of feed arrival and source."""
    minutes = int(SYNC_INTERVAL.total_seconds() // 60)
    rows = deduplicated(feed_stream(spark, root)).select(
        F.window("committed", f"{minutes} minutes").start.alias("window_start"),
        "source", "entity_id", "change_id")
    run = _run(spark, rows, "changes_per_interval")
    landed = read_landed(spark, f"{run}/out",
                         "window_start timestamp, source string, entity_id string, change_id long")
    return (landed.groupBy("window_start", "source")
            .agg(F.countDistinct("change_id").alias("changes"), F.countDistinct("entity_id").alias("entities")))


def touched_films(changes: DataFrame, src: FilmSource) -> DataFrame:
    """``film_id, causes, first_committed``: existing films the given changes touch.

    A film change touches its own film; a person change every film crediting that
    person; a genre change every film linked to that genre.  Changes are first
    reduced to one row per changed entity (count and first commit); since a change
    belongs to exactly one entity, a film's causes are the sum over the distinct
    entities it links to, so no (film, change) pair list is ever built.
    """
    per_entity = (changes.groupBy("source", "entity_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("committed").alias("first")))
    parts = [per_entity.where(F.col("source") == "filmwork")
             .select(F.col("entity_id").alias("film_id"), "n", "first")]
    for source, bridge, key in (("person", "credits", "person_id"), ("genre", "genre_links", "genre_id")):
        keyed = per_entity.where(F.col("source") == source).select(F.col("entity_id").alias(key), "n", "first")
        links = getattr(src, bridge).select(key, F.col("film_work_id").alias("film_id"))
        # Repeated links go after the join, which leaves fewer rows and has dealt them out by entity already.
        parts.append(links.join(keyed, key, "inner").distinct()
                     .select("film_id", "n", "first"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    existing = src.film.select(F.col("id").alias("film_id"))
    return (out.join(existing, "film_id", "left_semi").groupBy("film_id")
            .agg(F.sum("n").alias("causes"), F.min("first").alias("first_committed")))


def stream_affected_films(spark: SparkSession, root: str) -> DataFrame:
    """Films whose documents the feed's changes require rebuilding, first commit and cause count."""
    stream = deduplicated(feed_stream(spark, root))
    run = new_run_folder(spark, "stream_affected_films")
    out = f"{run}/out"

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        with kept(batch):
            land_batches(out)(touched_films(batch, load_source(spark, root)), batch_id)

    run_available(stream.writeStream.foreachBatch(fan_out), f"{run}/checkpoint")
    landed = one_attempt_per_batch(
        read_landed(spark, out, "film_id string, causes long, first_committed timestamp"))
    return (landed.groupBy("film_id")
            .agg(F.min("first_committed").alias("first_committed"), F.sum("causes").alias("causes")))


def late_changes(spark: SparkSession, root: str, interval: _dt.timedelta = SYNC_INTERVAL) -> DataFrame:
    """Changes that reached the feed after the sync cycle that should have seen them."""
    feed = read_table(spark, root, FEED_TABLE).dropDuplicates(["change_id"])
    seconds = int(interval.total_seconds())
    late = interval_end(F.col("committed"), seconds) > interval_end(F.col("modified"), seconds)
    delay = F.floor((F.unix_micros("committed") - F.unix_micros("modified")) / F.lit(1_000_000)).cast("long")
    return feed.where(late).select("change_id", "source", "entity_id", "modified", "committed",
                                   delay.alias("delay_seconds"))


def replayed_changes(feed: DataFrame, interval: _dt.timedelta = SYNC_INTERVAL) -> DataFrame:
    """Each logged change with the sync cycle that it belongs to and its source's watermark before that cycle.

    ``source, entity_id, modified, cycle, watermark``.  The running watermark is taken over one row
    for each source and cycle, so it grows with time and not with the number of changes.
    """
    cycle = interval_end(F.col("committed"), int(interval.total_seconds()))
    changes = feed.dropDuplicates(["change_id"]).select("source", "entity_id", "modified", cycle.alias("cycle"))
    earlier = Window.partitionBy("source").orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
    cycles = changes.groupBy("source", "cycle").agg(F.max("modified").alias("newest"))
    return changes.join(cycles.select("source", "cycle", F.max("newest").over(earlier).alias("watermark")), ["source", "cycle"])


def stale_films(changes: DataFrame, src: FilmSource) -> DataFrame:
    """Films left stale by changes at or below the watermark: ``film_id, stale_since, missed, lookback_seconds``.

    A later change that a cycle does see rebuilds the whole document, which mends what was missed before.  So each
    changed row is first reduced to its last seen cycle and the missed changes after it, and only these
    are spread over the films it touches.
    """
    missed = F.coalesce(F.col("modified") <= F.col("watermark"), F.lit(False))
    behind = F.floor((F.unix_micros("watermark") - F.unix_micros("modified")) / F.lit(1_000_000)).cast("long")
    cycles = (changes.groupBy("source", "entity_id", "cycle")
              .agg(F.count_if(missed).alias("missed"), F.max(F.when(missed, behind)).alias("behind"), F.bool_or(~missed).alias("seen")))
    seen = F.max(F.when(F.col("seen"), F.col("cycle")))
    row = Window.partitionBy("source", "entity_id")
    open_ = F.col("last_seen").isNull() | (F.col("cycle") > F.col("last_seen"))
    # The last seen cycle stays as a row of its own: it may mend what other changes of the same film missed.
    left = cycles.withColumn("last_seen", seen.over(row)).where(open_ | (F.col("cycle") == F.col("last_seen")))
    links = [src.film.select(F.lit("filmwork").alias("source"), F.col("id").alias("entity_id"), F.col("id").alias("film_id"))]
    for source, bridge, key in (("person", src.credits, "person_id"), ("genre", src.genre_links, "genre_id")):
        links.append(bridge.select(F.lit(source).alias("source"), F.col(key).alias("entity_id"), F.col("film_work_id").alias("film_id")))
    touched = [left.join(part.distinct(), ["source", "entity_id"]) for part in links]
    films = touched[0].unionByName(touched[1]).unionByName(touched[2]).join(src.film.select(F.col("id").alias("film_id")), "film_id", "left_semi")
    return (films.withColumn("last_seen", F.max("last_seen").over(Window.partitionBy("film_id"))).where(open_)
            .groupBy("film_id").agg(F.min("cycle").alias("stale_since"), F.sum("missed").alias("missed"),
                                    F.max("behind").alias("lookback_seconds")))


def missed_film_updates(spark: SparkSession, root: str) -> DataFrame:
    """Films whose documents the scheduled sync leaves stale, because changes reached the feed behind its watermark."""
    return stale_films(replayed_changes(read_table(spark, root, FEED_TABLE)), load_source(spark, root))
