"""Continuous sync: keep indexed documents current from the change-feed stream.

Each micro-batch of deduplicated changes is fanned out to the films it touches
(through the current bridge tables), and those films' whole documents are rebuilt
from the current tables, validated, upserted into the index and their rejects
quarantined.  A stream-static join would not re-emit a film when only a person or
genre changes, so the tables are re-read inside every batch instead.

Progress lives in the query checkpoint.  A batch that is replayed after a restart
rebuilds the same films again; the upsert makes that harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelsync.operators.validation import accepted, rejects
from reelsync.plans.sync import SyncTargets, stage_documents
from reelsync.session import new_run_folder
from reelsync.sources.catalog import load_source
from reelsync.streaming.feed import feed_path, kept, read_feed, run_available, unseen_changes
from reelsync.streaming.reports import touched_films


def rebuild_batch(spark: SparkSession, source_root: str, targets: SyncTargets):
    """``foreachBatch`` function rebuilding and upserting every film a batch of changes touches."""
    def rebuild(batch: DataFrame, batch_id: int) -> None:
        src = load_source(spark, source_root)
        with kept(batch):
            keys = touched_films(batch, src).select(F.col("film_id").alias("id"))
            staged = stage_documents(src, keys, targets.staging_root)
        targets.index.upsert(accepted(staged))
        targets.quarantine.write(rejects(staged))
    return rebuild


def run_continuous_sync(spark: SparkSession, source_root: str, feed_folder: str, targets: SyncTargets,
                        checkpoint: str, max_files_per_trigger: int | None = None, every: str | None = None):
    """Rebuild the documents every feed change touches, micro-batch by micro-batch.

    Without ``every`` it consumes what is available now and returns the finished
    query; run it again with the same ``checkpoint`` to continue where it stopped.
    With ``every`` (for example ``"15 minutes"``) it starts a long-running query with
    that processing-time trigger and returns it running.
    """
    stream = unseen_changes(read_feed(spark, feed_folder, max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(rebuild_batch(spark, source_root, targets))
    if every:
        return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
    return run_available(writer, checkpoint)


def continuous_sync(spark: SparkSession, root: str) -> DataFrame:
    """Documents indexed by consuming the whole change feed under ``root`` as a stream."""
    run = new_run_folder(spark, "continuous_sync")
    targets = SyncTargets.under(spark, run)
    run_continuous_sync(spark, root, feed_path(root), targets, f"{run}/checkpoint")
    return targets.index.current()
