"""The term table of the search index, kept current by small additions.

Each write is a new version holding only the entries that changed, with a count of 0 for a removed one.  The newest
version that names an entry decides it, so repeating a write changes nothing.  :meth:`TermIndex.compact` folds all
versions into one; older ones stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelsync.sinks.store import read_versions, write_version

ENTRY = ["term", "field", "id"]
TERMS_DDL = "term string, field string, id string, tf long, whole boolean"


class TermIndex:
    """``term, field, id, tf`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> DataFrame:
        """The entries that hold now."""
        versions = read_versions(self.spark, self.root, TERMS_DDL, "version")
        start = versions.where("whole").agg(F.max("version")).first()[0]
        since = versions if start is None else versions.where(F.col("version") >= start)
        newest = since.groupBy(*ENTRY).agg(F.max_by("tf", "version").alias("tf"))
        return newest.where("tf > 0")

    def replace(self, terms: DataFrame) -> str:
        """Make ``terms`` the whole table."""
        return self._write(terms, True)

    def apply(self, changes: DataFrame) -> str:
        """Take over changes as ``operators.search.term_changes`` finds them."""
        return self._write(changes.withColumn("tf", F.col("new_tf")), False)

    def compact(self) -> str:
        return self.replace(self.current())

    def _write(self, terms: DataFrame, whole: bool) -> str:
        return write_version(terms.select(*ENTRY, "tf", F.lit(whole).alias("whole")), self.root, "version")
