"""Sync state: one watermark per source table, committed as a new version each cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelsync.functions.timefmt import from_micros
from reelsync.sinks.store import read_versions, write_version
from reelsync.spec import SOURCES

STATE_DDL = "source string, watermark timestamp"
COMMIT = "commit"


class WatermarkStore:
    """Per-source watermarks; the newest commit is the current state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commit(self, watermarks: dict) -> str:
        """Commit ``{source: datetime | None}`` for every source as one new version."""
        rows = [(s, watermarks.get(s)) for s in SOURCES]
        return write_version(self.spark.createDataFrame(rows, STATE_DDL).coalesce(1),
                             self.root, COMMIT)

    def history(self) -> DataFrame:
        return read_versions(self.spark, self.root, STATE_DDL, COMMIT)

    def current(self) -> dict:
        """``{source: watermark}`` of the newest commit; empty when nothing was committed."""
        latest = (self.history().groupBy("source")
                  .agg(F.max_by(F.unix_micros("watermark"), COMMIT).alias("micros")))
        return {r["source"]: from_micros(r["micros"]) for r in latest.collect()}
