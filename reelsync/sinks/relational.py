"""Writing back to a relational source: keyed updates and JDBC output.

Keyed updates are applied as a join (never row by row): the changes become a staged
table, the target rows matched by key take the new values, and a report tells how
many target rows each change affected (0 for a key the table does not hold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def one_change_per_key(updates: DataFrame, key: str) -> DataFrame:
    """``updates`` with one row per ``key``: the greatest change of each key."""
    changed = [c for c in updates.columns if c != key]
    return (updates.groupBy(key).agg(F.max(F.struct(*changed)).alias("_change"))
            .select(key, *[F.col("_change")[c].alias(c) for c in changed]))


def apply_keyed_updates(table: DataFrame, updates: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Set the columns of ``updates`` on the ``table`` rows with the same ``key``.

    ``updates`` holds ``key`` plus the columns to set.  A key given more than once
    takes its greatest change (compared as a struct of the set columns), so the
    result does not depend on row order.  Returns the updated table and a report
    ``key, rows_affected`` with one row per updated key.
    """
    changed = [c for c in updates.columns if c != key]
    updates = one_change_per_key(updates, key)
    staged = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in changed]).withColumn("_hit", F.lit(True))
    joined = table.join(staged, key, "left")
    updated = joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
        for c in table.columns])
    matched = table.join(updates.select(key), key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("rows_affected"))
    report = (updates.select(key).join(matched, key, "left")
              .select(key, F.coalesce("rows_affected", F.lit(0).cast("long")).alias("rows_affected")))
    return updated, report


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               batch_size: int = 1000, num_partitions: int | None = None) -> None:
    """Write ``df`` to a JDBC table, one connection per partition, inserts batched."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size)).mode(mode)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
