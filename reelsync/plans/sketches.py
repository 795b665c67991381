"""Named approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.operators import changes, sketches
from reelsync.sources.catalog import load_source, read_table


def approx_affected_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated films the next cycle rebuilds, per cause and overall."""
    src = load_source(spark, root)
    saved = changes.saved_watermarks(read_table(spark, root, "sync_checkpoints"))
    intervals = changes.Intervals.from_state(saved, changes.capture_maxima(src), skip_fresh=False)
    return sketches.affected_estimate(src, intervals)


def credit_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """People holding at least 1% of all credit rows."""
    return sketches.heavy_hitters(read_table(spark, root, "person_filmwork"))


def rating_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of film ratings."""
    return sketches.rating_percentiles(read_table(spark, root, "filmwork"))


def approx_distinct_queries(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct normalised queries per kind and UTC day."""
    return sketches.distinct_queries_per_day(read_table(spark, root, "search_log"))
