"""Reading the change feed as a stream and landing micro-batch results.

The feed (``change_id, source, entity_id, modified, committed``) is append-only but
redelivers rows and delivers some late.  :func:`deduplicated` drops redeliveries with
streaming state keyed by ``change_id`` and no event-time watermark, so a redelivery
is removed however late it comes and no change is ever dropped for lateness.  That
state grows with the number of distinct changes; the RocksDB state store provider
(see ``reelsync.session.RECOMMENDED_CONF``) keeps it on local disk of the executors,
checkpointed with the query.  :func:`unseen_changes` gives the same rows with a state of a few
bits per change, for streams that run for years.

Micro-batch outputs are written by ``foreachBatch`` as one new folder per batch
attempt, named ``batch=<batch id>-<version>``.  A batch replayed after a restart
writes the same rows again, and every reader below is insensitive to that: keyed
results take one row per key from the newest batch, landed rows are combined with
distinct counts and extremes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelsync.sinks.store import new_version
from reelsync.sources.catalog import SCHEMAS

FEED_DDL = SCHEMAS["content_changes"]
BATCH = "batch"
# Change ids that share one entry of state: 2 to this power.
BLOCK_BITS = 16


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` (folders, or a glob of files) as a stream, with its declared schema."""
    reader = spark.readStream.schema(FEED_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def feed_path(root: str) -> str:
    """The feed table under ``root``, as a stream can read it.

    A stream's path must name a folder or be a glob; this glob matches just the table, whether it
    is one file or a folder of part files.
    """
    return f"{root.rstrip('/')}/content_changes.parque[t]"


@contextmanager
def kept(batch: DataFrame):
    """A micro-batch that is used several times, computed once: each use would run the stream's state again."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def deduplicated(feed: DataFrame) -> DataFrame:
    """Each logged change once (redeliveries share ``change_id`` and are identical)."""
    return feed.dropDuplicates(["change_id"])


def _first_seen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one block of change ids that no earlier row has delivered; the state has a bit for each id."""
    size = 1 << BLOCK_BITS
    seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)) if state.exists else np.zeros(size, np.uint8)
    for frame in frames:
        places = frame["change_id"].fillna(0).astype("int64") & (size - 1)  # NULL ids have a block of their own
        new = (seen[places] == 0) & ~places.duplicated().to_numpy()
        seen[places] = 1
        yield frame[new]
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def unseen_changes(feed: DataFrame) -> DataFrame:
    """The rows of :func:`deduplicated`, with a compressed bitmap for each block of change ids as state.

    A block takes at most 8 KB, and a few bytes once all its ids have come, so the state of a dense feed hardly grows.
    Times pass through Python as numbers, which no time zone alters.
    """
    times = ("modified", "committed")
    plain = feed.select("change_id", "source", "entity_id", *[F.unix_micros(name).alias(name) for name in times],
                        F.shiftright("change_id", BLOCK_BITS).alias("block"))
    found = plain.groupBy("block").applyInPandasWithState(
        _first_seen, plain.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return found.select("change_id", "source", "entity_id", *[F.timestamp_micros(name).alias(name) for name in times])


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id:012d}-{new_version()}"


def land_batches(root: str):
    """``foreachBatch`` function appending each micro-batch as a new folder under ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(batch_folder(root, batch_id))
    return write


def read_landed(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """All landed batches (with the batch folder name in ``batch``); empty when none."""
    from reelsync.sinks.store import read_versions
    return read_versions(spark, root, ddl, BATCH)


def latest_per_key(landed: DataFrame, keys: list[str]) -> DataFrame:
    """For keyed running results: the row of each key from the newest batch."""
    values = [c for c in landed.columns if c not in keys and c != BATCH]
    return (landed.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("v"))
            .select(*keys, "v.*"))


def run_available(query_writer, checkpoint: str):
    """Start a stream that consumes everything available now, wait for it, surface failures."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def one_attempt_per_batch(landed: DataFrame) -> DataFrame:
    """Rows of the newest attempt of every batch id (a replayed batch is counted once).

    The few batch names are sent to the rows: dealing rows out by batch would put a whole batch into one task.
    """
    batch_id = F.substring(F.col(BATCH), 1, 12)
    newest = (landed.select(BATCH).distinct().groupBy(batch_id.alias("batch_id"))
              .agg(F.max(BATCH).alias(BATCH)).select(BATCH))
    return landed.join(F.broadcast(newest), BATCH, "left_semi")
