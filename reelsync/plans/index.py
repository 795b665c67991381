"""Named queries over the index dump, and merges of rebuilt documents into it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelsync.functions.timefmt import ts_literal
from reelsync.operators import index_dump
from reelsync.operators.nesting import DOCUMENT_FIELDS
from reelsync.operators.validation import accepted, rejects
from reelsync.plans import sync
from reelsync.plans.catalogue import valid_documents
from reelsync.session import new_run_folder
from reelsync.sinks.store import write_version
from reelsync.sources.catalog import load_source, read_table

# Example moment to go back to.
DEFAULT_ROLLBACK_TO = _dt.datetime(2021, 7, 5, tzinfo=_dt.timezone.utc)


def _dump(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_docs")


def document_json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct index document version decoded into the document model."""
    return index_dump.decode(_dump(spark, root))


def current_index_documents(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each indexed id, decoded."""
    return index_dump.current_documents(_dump(spark, root)).drop("id")


def index_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions, copies and first/last write per indexed id."""
    return index_dump.version_history(_dump(spark, root))


def strict_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Index document versions that break the strict document model, with the problems."""
    return index_dump.strict_schema_check(_dump(spark, root))


def index_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Index against a rebuild from the source: missing, orphan, stale or same per id."""
    return index_dump.reconcile(index_dump.current_documents(_dump(spark, root)),
                                valid_documents(spark, root))


def index_repair(spark: SparkSession, root: str) -> DataFrame:
    """What must be written to the index so that it equals a rebuild from the source; see ``index_dump.repairs``.

    Writes those rows, the repaired index as a new version and the rejected documents to a new run folder.
    """
    run = new_run_folder(spark, "index_repair")
    targets = sync.SyncTargets.under(spark, run)
    staged = sync.stage_documents(load_source(spark, root), None, targets.staging_root)
    current = index_dump.current_documents(_dump(spark, root))
    index_dump.repairs(current, accepted(staged)).write.parquet(f"{run}/writes")
    writes = spark.read.parquet(f"{run}/writes")
    targets.index.replace(index_dump.repaired(current, writes))
    targets.quarantine.write(rejects(staged))
    return writes


def index_rollback(spark: SparkSession, root: str, moment: _dt.datetime = DEFAULT_ROLLBACK_TO) -> DataFrame:
    """What must be written to the index so that it holds again what it held at ``moment``.

    Writes those rows, the restored index and the sync state saved last by then to a new run folder.
    State keys saved only later are left out.
    """
    run, then = new_run_folder(spark, "index_rollback"), ts_literal(moment)
    index_dump.versions_at(_dump(spark, root), then).write.parquet(f"{run}/versions")
    versions = spark.read.parquet(f"{run}/versions")
    write_version(versions.where("indexed_at IS NOT NULL").drop("latest"), f"{run}/index", "version")
    saved = read_table(spark, root, "sync_checkpoints").where(F.col("saved_at") <= then)
    state = saved.groupBy("state_key").agg(F.max_by("state_value", "saved_at").alias("state_value"), F.max("saved_at").alias("saved_at"))
    write_version(state, f"{run}/state", "version")
    return index_dump.rollback_writes(versions)


def merged_index(spark: SparkSession, root: str) -> DataFrame:
    """Current index merged with one sync cycle's documents, written as a new document table."""
    new_docs = sync.sync_cycle_job(spark, root)
    merged = index_dump.merge_documents(index_dump.current_documents(_dump(spark, root)), new_docs)
    folder = f"{new_run_folder(spark, 'document_upsert')}/documents"
    merged.write.parquet(folder)
    return spark.read.parquet(folder)


def document_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the documents of a sync cycle into the current index by id: ``id, origin, ...``."""
    return merged_index(spark, root).select("id", "origin", *DOCUMENT_FIELDS[1:])


def convergence_check(spark: SparkSession, root: str) -> DataFrame:
    """Per id: whether the incrementally maintained index agrees with a full rebuild."""
    return index_dump.convergence(merged_index(spark, root), sync.full_rebuild_job(spark, root))


def index_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per film with a document in the index: how far the indexed version trails the film row.

    ``id, modified, indexed_at, behind, lag_seconds``: ``behind`` when the film changed after
    its newest indexed version was written; ``lag_seconds`` is that gap (0 when not behind).
    """
    newest = index_dump.newest_versions(_dump(spark, root)).select(F.col("doc_id").alias("id"), "indexed_at")
    film = read_table(spark, root, "filmwork").select("id", "modified")
    behind = F.coalesce(F.col("modified") > F.col("indexed_at"), F.lit(False))
    gap = F.floor((F.unix_micros("modified") - F.unix_micros("indexed_at")) / F.lit(1_000_000)).cast("long")
    return (film.join(newest, "id").select("id", "modified", "indexed_at", behind.alias("behind"),
                                           F.when(behind, gap).otherwise(F.lit(0).cast("long")).alias("lag_seconds")))
