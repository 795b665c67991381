"""Named delivery jobs: bulk delivery of the valid documents and keyed write-back to the film table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelsync.functions.text import strip
from reelsync.plans.catalogue import bulk_actions, ndjson_lines, valid_documents
from reelsync.session import new_run_folder
from reelsync.sinks import bulk, relational
from reelsync.sources.catalog import read_table


def bulk_delivery(spark: SparkSession, root: str, transport=None, parallelism: int | None = None) -> DataFrame:
    """Deliver every valid document as a bulk action, in batches; summary of the run.

    Without a transport Spark writes the batches to a folder under the run folder.  Actions that
    the search service refuses are written to the run folder's ``refused``, and the job raises.
    """
    run = new_run_folder(spark, "bulk_delivery")
    lines = ndjson_lines(bulk_actions(valid_documents(spark, root)))
    if transport is None:
        return bulk.summary(bulk.write_batches(lines, f"{run}/delivered"))
    bulk.deliver(lines, transport, parallelism=parallelism).write.parquet(f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    bulk.refused_actions(report).write.parquet(f"{run}/refused")
    total = bulk.summary(report)
    if failed := total.first()["failed"]:
        raise RuntimeError(f"the search service refused {failed} actions, kept in {run}/refused")
    return total


def title_cleanup(film: DataFrame) -> DataFrame:
    """Keyed changes that strip leading and trailing blanks from film titles: ``id, title``.

    One change per id: repeated film rows give one change, and an id whose rows would
    strip to different titles takes the greatest (the film table is keyed by id).
    """
    stripped = strip(F.col("title"))
    changes = film.where(F.col("title") != stripped).select("id", stripped.alias("title"))
    return relational.one_change_per_key(changes, "id")


def relational_write_back(spark: SparkSession, root: str) -> DataFrame:
    """Apply the title clean-up to the film table; report rows affected per change.

    The updated table is written as a new copy under the run folder (a JDBC target
    would take it through :func:`reelsync.sinks.relational.write_jdbc` into a staging
    table).  Returns ``id, title, rows_affected``, one row per changed id.
    """
    run = new_run_folder(spark, "relational_write_back")
    film = read_table(spark, root, "filmwork")
    changes = title_cleanup(film)
    changes.write.parquet(f"{run}/changes")
    staged = spark.read.parquet(f"{run}/changes")
    updated, report = relational.apply_keyed_updates(film, staged, "id")
    updated.write.parquet(f"{run}/filmwork.parquet")
    return staged.join(report, "id")
