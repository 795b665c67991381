"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group is numbered in, so that a group with most of the rows still spreads over tasks.
PARTS = 256


def number_within(rows: DataFrame, group: str, keys: list[str], name: str) -> DataFrame:
    """Add `name`: 0, 1, 2, ... within each value of `group`.

    Each group is dealt into PARTS parts by a hash of `keys`. Rows are ranked inside their part, and
    each part starts where the parts before it end. Rows that agree in all `keys` are numbered in any
    order. A null group is a group of its own.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")
    dealt = rows.withColumn("_part", part)
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_of", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(group, "_part").orderBy(*keys)) - 1)
    same = ranked[group].eqNullSafe(starts["_group"]) & (ranked["_part"] == starts["_of"])
    return ranked.join(starts, same).select(*rows.columns, (F.col("_start") + F.col("_rank")).alias(name))
