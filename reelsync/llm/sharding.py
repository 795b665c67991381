"""Dealing records into shards by weighted rendezvous hashing.

Every shard draws a waiting time for a record's key, exponentially distributed with the shard's weight as
its rate, and the record goes to the shard with the shortest. A shard's share of the records is its share of the
weights. A new shard only takes the records for which its own draw is the shortest, so no record moves
between old shards.

Nulls, ties and odd rows: a null key is a key like any other, so all its records share a shard; records that repeat a
key share it as well. A null text has no bytes. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.llm.numbering import number_within


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The shard's waiting time for the key, with its number for ties."""
    if weight <= 0:
        raise ValueError(f"shard {shard} has the weight {weight}; weights are above 0")
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that each key belongs to."""
    return F.array_min(F.array(*(_draw(key, shard, weight) for shard, weight in enumerate(weights))))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document: id, size, text_crc32, shard, slot and grown_shard.

    `size` is the text's UTF-8 bytes and 8 for the identifier; `slot` numbers a shard's documents from 0 without
    gaps; `grown_shard` is the document's place once another shard with the last one's weight is added.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    placed = docs.select(
        docs[id_column].alias("id"), (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(docs[id_column], weights).alias("shard"), shard_of(docs[id_column], [*weights, weights[-1]]).alias("grown_shard"),
    )
    return number_within(placed, "shard", ["id"], "slot")
