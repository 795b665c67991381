"""Versioned folders: append-only tables whose newest committed version wins.

Each write goes to a new sub-folder ``<root>/<column>=<version>``.  Versions sort by
their name (UTC time, then a random suffix), and Spark's output committer only
publishes a folder's files when the write job commits, so a failed write leaves
nothing a reader picks up.  Nothing is ever overwritten in place: a reader is never
looking at a folder that a writer is replacing.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, column: str, version: str | None = None) -> str:
    """Write ``df`` as a new version under ``root``; returns the version name."""
    version = version or new_version()
    df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{root}/{column}={version}")
    return version


def read_versions(spark: SparkSession, root: str, ddl: str, column: str) -> DataFrame:
    """All committed versions under ``root`` with the version in ``column``; empty when none."""
    full = f"{ddl}, {column} string"
    try:
        return spark.read.schema(full).option("basePath", root).parquet(f"{root}/{column}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # unreadable is not the same as empty
            raise
        return spark.createDataFrame([], full)
