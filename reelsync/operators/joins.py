"""Joins of a large fact/bridge table to a dimension keyed by a unique id.

One person (a placeholder record) or one genre may hold a large share of all bridge
rows, which a shuffle join would send to one task.  Such hot keys are found in one pass by
a heavy-hitter sketch; at most ``1 / hot_share`` keys can each hold ``hot_share`` of the
rows, so the list is bounded whatever the data size.  Fact rows of a hot key get a salt (a
hash of the row, modulo ``salts``) and the dimension row of each hot key is repeated once
per salt, so the join on (key, salt) spreads every hot key over ``salts`` tasks.  Cold
keys keep salt 0.  The sketch only decides how rows are spread, never which rows join.

Spark broadcasts the dimension where its size in bytes allows, as for any other join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A key holding at least this share of the fact rows is spread over several tasks.
DEFAULT_HOT_SHARE = 0.01
# Keys the heavy-hitter sketch keeps track of, for each key it may report.
TRACKED_PER_KEY = 100


def hot_keys(fact: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> list:
    """Non-NULL values of ``key`` holding about ``hot_share`` or more of its rows in ``fact``.

    Returns at most ``1 / hot_share`` values.
    """
    most = int(1 / hot_share)
    found = fact.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k({key}, {most}, {most * TRACKED_PER_KEY})").alias("top")).first()
    return [item["item"] for item in found["top"] or [] if item["count"] >= hot_share * found["total"]]


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str, keys: list, salts: int) -> DataFrame:
    """Shuffle join on (key, salt) with hot ``keys`` spread over ``salts`` salts."""
    hot = F.col(key).isin(keys)
    row_hash = F.hash(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn("_salt", F.when(hot, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn("_salt", F.explode(copies))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def hot_key_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                 hot_share: float = DEFAULT_HOT_SHARE, known_hot=None, salts: int | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` that stays balanced when a few keys dominate ``fact``.

    ``dim`` must be unique in ``key``.  ``how`` is one of inner, left, left_semi, left_anti.
    ``known_hot`` (a list, or a function returning one) passes hot keys found earlier, for
    example over the whole table ``fact`` was taken from, instead of scanning ``fact`` again.
    """
    if known_hot is None:
        keys = hot_keys(fact, key, hot_share)
    else:
        keys = known_hot() if callable(known_hot) else known_hot
    if not keys:
        return fact.join(dim, key, how)
    salts = salts or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_join(fact, dim, key, how, keys, max(2, salts))
