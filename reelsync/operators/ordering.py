"""Ordered reads: global sequence numbers, top-k, keyset pages and the paged extract.

A global ``row_number()`` without ``partitionBy`` moves every row into one task.
:func:`global_sequence` numbers rows in a distributed way instead: rows are
range-partitioned and sorted on the order key, each row gets its position inside
its partition, the (bounded, one row per partition) partition sizes give each
partition's offset, and a broadcast of those offsets yields the global number.
The numbered frame is checkpointed first so the partition layout the offsets were
computed from is the one that is read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window, functions as F

from reelsync.functions.timefmt import ts_literal
from reelsync.session import shared_root
from reelsync.spec import PAGE_SIZE

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _order_columns(order):
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_sequence(df: DataFrame, order: list, seq_name: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """``df`` plus ``seq_name``: 1-based position in ``order`` (which must be total)."""
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_columns(order)
    tagged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_rid", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright("_rid", _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = sorted((r["_part"], r["n"]) for r in tagged.groupBy(part.alias("_part"))
                   .agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for p, size in sizes:
        offsets.append((p, running))
        running += size
    if not offsets:
        return tagged.drop("_rid").withColumn(seq_name, F.lit(None).cast("long")).limit(0)
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    return (tagged.withColumn("_part", part).withColumn("_local", local)
            .join(F.broadcast(offset_df), "_part")
            .withColumn(seq_name, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_rid", "_part", "_local", "_offset"))


def first_k(df: DataFrame, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (total), numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its best k);
    the final numbering runs over at most k rows.
    """
    cols = _order_columns(order)
    top = df.orderBy(*cols).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*cols)).cast("long"))


def changed_films(film: DataFrame, floor: _dt.datetime) -> DataFrame:
    """Films with non-NULL ``modified`` after ``floor``: ``id, modified``."""
    return film.where(F.col("modified") > ts_literal(floor)).select("id", "modified")


def keyset_page(film: DataFrame, cursor_modified: _dt.datetime, cursor_id: str,
                k: int = PAGE_SIZE) -> DataFrame:
    """Next page after cursor ``(modified, id)``: ``rank, id, modified``; empty means done."""
    m = ts_literal(cursor_modified)
    after = (F.col("modified") > m) | ((F.col("modified") == m) & (F.col("id") > F.lit(cursor_id)))
    rows = film.where(F.col("modified").isNotNull() & after).select("id", "modified")
    return first_k(rows, ["modified", "id"], k).select("rank", "id", "modified")


def paged(rows: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Pages of ``k`` rows in (modified, id) order: ``id, page, position, modified``.

    Equal to repeating :func:`keyset_page` from the start until an empty page, in one job.
    """
    seq = global_sequence(rows.select("id", "modified"), ["modified", "id"])
    zero_based = F.col("seq") - F.lit(1)
    return seq.select("id", (F.floor(zero_based / F.lit(k)) + F.lit(1)).cast("long").alias("page"),
                      (zero_based % F.lit(k) + F.lit(1)).cast("long").alias("position"), "modified")
