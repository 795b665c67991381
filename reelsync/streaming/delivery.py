"""Deliver the change feed to the search index as bulk actions while it streams in.

Each micro-batch becomes one set of actions: the whole document of every film that its changes touch, and a deletion
for every changed film that is gone.  They are sent to a search service, or written as bulk files that another
process ships.  A micro-batch counts once it is named in the table of commits, which is written last.  One that
fails halfway is therefore repeated whole, and readers never see its first attempt.  Sending an action twice
is harmless, since each names its document's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelsync.operators.nesting import DOCUMENT_DDL, DOCUMENT_FIELDS
from reelsync.operators.validation import accepted, rejects
from reelsync.plans.catalogue import bulk_actions, ndjson_lines
from reelsync.plans.sync import stage_documents
from reelsync.session import new_run_folder
from reelsync.sinks import bulk
from reelsync.sinks.quarantine import Quarantine
from reelsync.sinks.store import read_versions, write_version
from reelsync.sources.catalog import load_source
from reelsync.spec import DOC_TYPE, INDEX_NAME
from reelsync.streaming.feed import (
    BATCH, batch_folder, feed_path, kept, latest_per_key, one_attempt_per_batch, read_feed, read_landed, run_available, unseen_changes,
)
from reelsync.streaming.reports import touched_films

WRITES_DDL = f"{DOCUMENT_DDL}, action string"


def deleted_films(changes: DataFrame, film: DataFrame) -> DataFrame:
    """``id`` of changed films that the film table no longer has."""
    changed = changes.where("source = 'filmwork'").select(F.col("entity_id").alias("id")).distinct()
    return changed.join(film.select("id"), "id", "left_anti")


def bulk_lines(writes: DataFrame) -> DataFrame:
    """The writes as bulk lines: an action with its document, or a deletion alone."""
    target = F.struct(F.lit(INDEX_NAME).alias("_index"), F.lit(DOC_TYPE).alias("_type"), F.col("id").alias("_id"))
    deletions = writes.where("action = 'delete'").select(F.to_json(F.struct(target.alias("delete"))).alias("value"))
    return ndjson_lines(bulk_actions(writes.where("action = 'index'"))).unionByName(deletions)


class Outbox:
    """What a stream has delivered, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.quarantine = Quarantine(spark, f"{self.root}/quarantine")

    def commits(self) -> DataFrame:
        """``batch, delivered`` of every delivered micro-batch attempt."""
        return read_versions(self.spark, f"{self.root}/commits", f"{BATCH} string, delivered long", "version").drop("version")

    def delivered(self) -> DataFrame:
        """The last action of each film: ``id, action`` and the document, whose fields are NULL for a deletion."""
        landed = read_landed(self.spark, f"{self.root}/writes", WRITES_DDL).join(F.broadcast(self.commits().select(BATCH)), BATCH, "left_semi")
        return latest_per_key(one_attempt_per_batch(landed), ["id"]).select("id", "action", *DOCUMENT_FIELDS[1:])

    def send(self, writes: DataFrame, batch_id: int, transport=None, **options) -> int:
        """Deliver the writes of a micro-batch and commit it; returns the number of actions.

        ``transport`` and ``options`` are those of ``sinks.bulk.deliver``, which tries again after a lost connection
        with growing waits.  An action that the service refuses fails the batch.
        """
        folder = batch_folder(f"{self.root}/writes", batch_id)
        name = folder.rsplit("=", 1)[1]
        writes.write.parquet(folder)
        staged = self.spark.read.schema(WRITES_DDL).parquet(folder)
        if transport is None:
            bulk.write_lines(bulk_lines(staged), f"{self.root}/bulk/{BATCH}={name}")
        else:
            bulk.deliver(bulk_lines(staged), transport, **options).write.parquet(f"{self.root}/reports/{BATCH}={name}")
            report = self.spark.read.parquet(f"{self.root}/reports/{BATCH}={name}")
            if refused := bulk.refused_actions(report).count():
                raise RuntimeError(f"the search service refused {refused} actions, kept in {self.root}/reports/{BATCH}={name}")
        count = staged.count()
        write_version(self.spark.createDataFrame([(name, count)], f"{BATCH} string, delivered long").coalesce(1), f"{self.root}/commits", "version")
        return count


def deliver_changes(spark: SparkSession, source_root: str, outbox: Outbox, transport=None, **options):
    """``foreachBatch`` function that delivers what a batch of changes alters in the index."""
    def deliver(batch: DataFrame, batch_id: int) -> None:
        src, staging = load_source(spark, source_root), f"{outbox.root}/staging"
        with kept(batch):
            films = touched_films(batch, src).select(F.col("film_id").alias("id"))
            documents = stage_documents(src, films, staging)
            gone = deleted_films(batch, src.film).withColumn("action", F.lit("delete"))
            writes = accepted(documents).withColumn("action", F.lit("index")).unionByName(gone, allowMissingColumns=True)
            outbox.quarantine.write(rejects(documents))
            outbox.send(writes, batch_id, transport, **options)
    return deliver


def run_index_delivery(spark: SparkSession, source_root: str, feed: str, outbox: Outbox, checkpoint: str,
                       max_files_per_trigger: int | None = None, transport=None, **options):
    """Deliver all changes available now; run it again with the same ``checkpoint`` to go on where it stopped."""
    stream = unseen_changes(read_feed(spark, feed, max_files_per_trigger))
    return run_available(stream.writeStream.foreachBatch(deliver_changes(spark, source_root, outbox, transport, **options)), checkpoint)


def stream_index_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The last bulk action of every film that the change feed touches, deletions included."""
    run = new_run_folder(spark, "stream_index_delivery")
    outbox = Outbox(spark, f"{run}/outbox")
    run_index_delivery(spark, root, feed_path(root), outbox, f"{run}/checkpoint")
    return outbox.delivered()
