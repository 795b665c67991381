"""Batch sync jobs: initial load, incremental and dimension refreshes, full rebuild.

One cycle is a single plan: capture each source's maximum ``modified`` first, select
the affected films (changed directly, through a changed person or a changed genre),
rebuild their *whole* documents from the complete current tables, validate, and then

1. stage the validated documents (so documents, rejects and counts describe one read),
2. upsert the valid documents into the index (replay is idempotent),
3. write rejects with their reasons to the quarantine,
4. and only then commit the new watermarks.

A failure anywhere before step 4 commits nothing, so the next run repeats the cycle
from the last committed state; documents it already wrote are simply written again.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from reelsync.operators.changes import (
    Intervals, affected_films, capture_maxima, changed_rows, in_interval, saved_watermarks,
)
from reelsync.operators.nesting import DOCUMENT_DDL, DOCUMENT_FIELDS, film_documents
from reelsync.operators.snapshots import STATE_DDL, changed_films, film_states
from reelsync.operators.validation import accepted, rejects, with_errors
from reelsync.session import new_run_folder
from reelsync.sinks.index import DocumentIndex
from reelsync.sinks.quarantine import Quarantine
from reelsync.sinks.state import WatermarkStore
from reelsync.sinks.store import read_versions, write_version
from reelsync.sources.catalog import FilmSource, load_source, read_table
from reelsync.spec import INITIAL_FLOOR, SOURCES


class SyncInterrupted(RuntimeError):
    """Raised by an injected failure after part of the documents were written."""


@dataclass
class SyncTargets:
    """Where a sync writes: index, watermark state, quarantine, staging and reports."""

    index: DocumentIndex
    state: WatermarkStore
    quarantine: Quarantine
    staging_root: str
    report_root: str
    snapshot_root: str

    @staticmethod
    def under(spark: SparkSession, root: str) -> "SyncTargets":
        root = root.rstrip("/")
        return SyncTargets(DocumentIndex(spark, f"{root}/index"), WatermarkStore(spark, f"{root}/state"),
                           Quarantine(spark, f"{root}/quarantine"), f"{root}/staging", f"{root}/reports", f"{root}/snapshots")

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> "SyncTargets":
        return SyncTargets.under(spark, new_run_folder(spark, job))


@dataclass
class CycleResult:
    kind: str
    idle: bool
    loaded: int = 0
    rejected: int = 0
    changed: dict = field(default_factory=dict)
    maxima: dict = field(default_factory=dict)
    written: DataFrame | None = None
    affected: DataFrame | None = None


def stage_documents(src: FilmSource, film_keys: DataFrame | None, staging_root: str,
                    materialize_keys: bool = True) -> DataFrame:
    """Build and validate documents of ``film_keys(id)`` (all films when None); write and re-read them.

    With ``materialize_keys`` the key set is written first: it is then computed once
    (not once per table it meets, which matters when it comes out of fan-out
    joins) and its measured size lets the planner broadcast it when it is small.
    """
    spark = src.film.sparkSession
    scope = src
    if film_keys is not None and materialize_keys:
        key_version = write_version(film_keys.select("id").distinct(), f"{staging_root}/keys", "run")
        scope = src.only(spark.read.parquet(f"{staging_root}/keys/run={key_version}"))
    elif film_keys is not None:
        scope = src.only(film_keys)
    checked = with_errors(film_documents(scope))
    version = write_version(checked, f"{staging_root}/documents", "run")
    return spark.read.parquet(f"{staging_root}/documents/run={version}")


def deliver(staged: DataFrame, targets: SyncTargets, fail_after_part: bool = False,
            whole: bool = False) -> tuple[int, int]:
    """Upsert valid staged documents and quarantine rejects; returns (loaded, rejected).

    With ``whole`` the documents replace the index instead.
    """
    valid = accepted(staged)
    if fail_after_part:
        first_part = valid.where(F.abs(F.hash("id")) % 2 == 0)
        targets.index.upsert(first_part)
        raise SyncInterrupted("injected failure after part of the documents were written")
    # Both are counted as they are written, which spares a pass over the staged documents.
    loaded, rejected, rows = Observation(), Observation(), F.count(F.lit(1)).alias("rows")
    valid = valid.observe(loaded, rows)
    if whole:
        targets.index.replace(valid)
    else:
        targets.index.upsert(valid)
    targets.quarantine.write(rejects(staged).observe(rejected, rows))
    return loaded.get["rows"], rejected.get["rows"]


def _report(spark: SparkSession, targets: SyncTargets, result: CycleResult) -> None:
    row = [(result.kind, result.idle, result.loaded, result.rejected,
            result.changed.get("filmwork"), result.changed.get("person"), result.changed.get("genre"))]
    ddl = ("kind string, idle boolean, loaded long, rejected long, changed_films long, "
           "changed_people long, changed_genres long")
    write_version(spark.createDataFrame(row, ddl).coalesce(1), targets.report_root, "cycle")


def _changed_counts(src: FilmSource, intervals: Intervals) -> dict:
    """Changed keys per source in one job."""
    parts = [changed_rows(table, *iv).select(F.lit(source).alias("source"))
             for source, table, iv in (("filmwork", src.film, intervals.film),
                                       ("person", src.person, intervals.person),
                                       ("genre", src.genre, intervals.genre)) if iv is not None]
    out = {s: 0 for s in SOURCES}
    if parts:
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        out.update({r["source"]: r["n"] for r in union.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()})
    return out


def run_load(src: FilmSource, targets: SyncTargets, film_keys: DataFrame | None, commit: dict,
             kind: str, changed: dict | None = None, maxima: dict | None = None,
             fail_after_part: bool = False, materialize_keys: bool = True, whole: bool = False) -> CycleResult:
    """Stage, deliver, then commit ``commit`` as the new watermarks."""
    spark = src.film.sparkSession
    staged = stage_documents(src, film_keys, targets.staging_root, materialize_keys)
    loaded, rejected = deliver(staged, targets, fail_after_part, whole)
    targets.state.commit(commit)
    result = CycleResult(kind, False, loaded, rejected, changed or {}, maxima or {}, accepted(staged),
                         staged.select("id"))
    _report(spark, targets, result)
    return result


def initial_load(src: FilmSource, targets: SyncTargets, floor=INITIAL_FLOOR,
                 fail_after_part: bool = False) -> CycleResult:
    """First load: films after ``floor`` up to the captured film maximum; seeds all watermarks."""
    maxima = capture_maxima(src)
    keys = src.film.where(in_interval(F.col("modified"), floor, maxima.get("filmwork"))).select("id")
    return run_load(src, targets, keys, maxima, "initial", maxima=maxima, fail_after_part=fail_after_part,
                    materialize_keys=False)


def refresh(src: FilmSource, targets: SyncTargets, saved: dict, sources=SOURCES,
            fail_after_part: bool = False) -> CycleResult:
    """Rebuild films affected through ``sources`` since ``saved``; advance those watermarks."""
    maxima = capture_maxima(src)
    intervals = Intervals.from_state(saved, maxima)
    intervals = Intervals(*[getattr(intervals, a) if s in sources else None
                            for a, s in (("film", "filmwork"), ("person", "person"), ("genre", "genre"))])
    commit = {s: (maxima.get(s) if s in sources else saved.get(s)) for s in SOURCES}
    if intervals.idle():
        targets.state.commit(commit)
        result = CycleResult("refresh", True, maxima=maxima)
        _report(src.film.sparkSession, targets, result)
        return result
    keys = affected_films(src, intervals).select(F.col("film_id").alias("id"))
    return run_load(src, targets, keys, commit, "refresh", _changed_counts(src, intervals), maxima,
                    fail_after_part)


def sync_cycle(src: FilmSource, targets: SyncTargets, saved: dict | None = None,
               fail_after_part: bool = False) -> CycleResult:
    """One scheduled cycle from the committed state (or ``saved``) of ``targets``.

    Without a film watermark it is a first load, unless no source has changed.
    """
    state = targets.state.current() if saved is None else saved
    if state.get("filmwork") is None and not Intervals.from_state(state, capture_maxima(src)).idle():
        return initial_load(src, targets, fail_after_part=fail_after_part)
    return refresh(src, targets, state, SOURCES, fail_after_part)


def full_rebuild(src: FilmSource, targets: SyncTargets) -> CycleResult:
    """Replace the index by every film's document; watermarks reset to the maxima captured before reading."""
    maxima = capture_maxima(src)
    return run_load(src, targets, None, maxima, "rebuild", maxima=maxima, whole=True)


def sync_snapshot(src: FilmSource, targets: SyncTargets) -> DataFrame:
    """Carry what no change time shows, deleted films and edited links, from ``src`` into the index.

    Compares ``src`` with the snapshot of the last call on the same ``targets``; the first call indexes every film.
    Returns the writes: ``id, action`` (index or delete) and the document, whose fields are NULL for a deletion.
    Rejected documents are quarantined and keep any earlier document.  What the next call compares with is
    saved last, so a failed call is simply repeated.
    """
    spark, root = src.film.sparkSession, targets.staging_root
    staged = write_version(film_states(src), f"{root}/films", "run")
    now = spark.read.schema(STATE_DDL).parquet(f"{root}/films/run={staged}")
    saved = read_versions(spark, targets.snapshot_root, STATE_DDL, "snapshot")
    last = saved.agg(F.max("snapshot")).first()[0]
    version = write_version(changed_films(saved.where(F.col("snapshot") == last), now), f"{root}/changes", "run")
    changes = spark.read.parquet(f"{root}/changes/run={version}")
    documents = stage_documents(src, changes.where("not gone"), root)
    removed = changes.where("gone and was_valid").select("id")
    targets.index.write(accepted(documents), removed)
    targets.quarantine.write(rejects(documents))
    write_version(now, targets.snapshot_root, "snapshot")
    writes = accepted(documents).withColumn("action", F.lit("index"))
    return writes.unionByName(removed.withColumn("action", F.lit("delete")), allowMissingColumns=True).select("id", "action", *DOCUMENT_FIELDS[1:])


def written_documents(targets: SyncTargets, result: CycleResult) -> DataFrame:
    """Documents a cycle wrote (empty for an idle cycle)."""
    return targets.index.spark.createDataFrame([], DOCUMENT_DDL) if result.written is None else result.written


# ---------------------------------------------------------------------------------------------
# Named jobs over a folder of tables.  Each run writes under a new folder of the shared root,
# starting from the saved sync state of the catalogue.

UTC = _dt.timezone.utc

# Default interval starts of the single-source refresh jobs (saved states of earlier cycles).
DEFAULT_FILM_SINCE = _dt.datetime(2021, 7, 2, 11, 45, 10, 250000, tzinfo=UTC)
DEFAULT_PERSON_SINCE = _dt.datetime(2021, 7, 15, 8, 30, tzinfo=UTC)
DEFAULT_GENRE_SINCE = _dt.datetime(2021, 6, 22, tzinfo=UTC) - _dt.timedelta(seconds=1)


def _start(spark: SparkSession, root: str, job: str, seed: bool = False) -> tuple[FilmSource, SyncTargets, dict]:
    """Source tables, fresh targets and the saved state (also committed as their state when ``seed``)."""
    src = load_source(spark, root)
    targets = SyncTargets.fresh(spark, job)
    saved = saved_watermarks(read_table(spark, root, "sync_checkpoints"))
    if seed:
        targets.state.commit(saved)
    return src, targets, saved


def initial_load_job(spark: SparkSession, root: str) -> DataFrame:
    """First load of every film changed after the floor; returns the documents written."""
    src = load_source(spark, root)
    targets = SyncTargets.fresh(spark, "initial_load")
    return written_documents(targets, initial_load(src, targets))


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run summary of a first load: ``read, loaded, rejected, cutoff``."""
    src = load_source(spark, root)
    targets = SyncTargets.fresh(spark, "load_counts")
    result = initial_load(src, targets)
    cutoff = result.maxima.get("filmwork")
    return spark.createDataFrame(
        [(result.loaded + result.rejected, result.loaded, result.rejected, cutoff)],
        "read long, loaded long, rejected long, cutoff timestamp")


def _single_source(spark: SparkSession, root: str, job: str, source: str, lo) -> DataFrame:
    src, targets, saved = _start(spark, root, job)
    state = dict(saved)
    state[source] = lo
    return written_documents(targets, refresh(src, targets, state, (source,)))


def incremental_film_load(spark: SparkSession, root: str, lo=DEFAULT_FILM_SINCE) -> DataFrame:
    """Rebuild documents of films modified after ``lo``; advances the film watermark."""
    return _single_source(spark, root, "incremental_film_load", "filmwork", lo)


def person_refresh(spark: SparkSession, root: str, lo=DEFAULT_PERSON_SINCE) -> DataFrame:
    """Rebuild whole documents of films crediting a person changed after ``lo``."""
    return _single_source(spark, root, "person_refresh", "person", lo)


def genre_refresh(spark: SparkSession, root: str, lo=DEFAULT_GENRE_SINCE) -> DataFrame:
    """Rebuild whole documents of films linked to a genre changed after ``lo``."""
    return _single_source(spark, root, "genre_refresh", "genre", lo)


def sync_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled cycle from the saved state; returns the documents it indexed."""
    src, targets, saved = _start(spark, root, "sync_cycle")
    return written_documents(targets, sync_cycle(src, targets, saved))


def full_rebuild_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the whole index into a new folder; returns its documents."""
    src = load_source(spark, root)
    targets = SyncTargets.fresh(spark, "full_rebuild")
    return written_documents(targets, full_rebuild(src, targets))


def resume_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """A cycle fails after writing part of its documents, then is rerun.

    Returns the index after the rerun, restricted to the films the cycle affects.
    The failed run commits no watermark, so the rerun starts from the same state.
    """
    src, targets, saved = _start(spark, root, "resume_after_failure", seed=True)
    try:
        sync_cycle(src, targets, fail_after_part=True)
    except SyncInterrupted:
        pass
    committed = targets.state.current()
    if any(committed.get(s) != saved.get(s) for s in SOURCES):
        raise RuntimeError("a failed cycle must not commit watermarks")
    result = sync_cycle(src, targets)
    if result.affected is None:
        return written_documents(targets, result)
    # Few indexed documents, if any, are of other films: leaving those out spares a shuffle of all documents.
    others = targets.index.current().select("id").join(result.affected, "id", "left_anti")
    version = write_version(others, f"{targets.staging_root}/others", "run")
    return targets.index.current().join(spark.read.schema("id string").parquet(f"{targets.staging_root}/others/run={version}"), "id", "left_anti")


def cycle_report(spark: SparkSession, root: str) -> DataFrame:
    """Run one scheduled cycle from the saved state and return its report row.

    ``kind, idle, loaded, rejected, changed_films, changed_people, changed_genres``.
    """
    src, targets, saved = _start(spark, root, "cycle_report")
    sync_cycle(src, targets, saved)
    return spark.read.parquet(targets.report_root).drop("cycle")


def scheduled_sync(spark: SparkSession, root: str, state_folder: str) -> CycleResult:
    """One scheduled cycle whose index and watermarks last in ``state_folder``.

    Call it at every tick with the same folder: the first call loads the films, later ones
    what changed since the last, and a call on unchanged tables is idle.
    """
    return sync_cycle(load_source(spark, root), SyncTargets.under(spark, state_folder))


def sync_until_idle(spark: SparkSession, root: str) -> DataFrame:
    """Run cycles from the saved state until one finds nothing to do: ``cycle, loaded, rejected, idle``.

    Every cycle commits the maxima it has captured, so on tables that nobody changes the second is idle.
    """
    src, targets, saved = _start(spark, root, "sync_until_idle")
    result = sync_cycle(src, targets, saved)
    rows = [(1, result.loaded, result.rejected, result.idle)]
    while not result.idle:
        result = sync_cycle(src, targets)
        rows.append((len(rows) + 1, result.loaded, result.rejected, result.idle))
    return spark.createDataFrame(rows, "cycle long, loaded long, rejected long, idle boolean")
