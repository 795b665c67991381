"""Quarantine of rejected documents and run reports, each written as a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.sinks.store import read_versions, write_version

REJECT_DDL = "id string, errors array<string>, payload string"


class Quarantine:
    """Rejected documents with their reasons; one version per write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, rejected: DataFrame, version: str | None = None) -> str:
        return write_version(rejected.select("id", "errors", "payload"), self.root, "batch", version)

    def all(self) -> DataFrame:
        return read_versions(self.spark, self.root, REJECT_DDL, "batch")
