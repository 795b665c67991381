"""Properties of weighted rendezvous sharding."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from text_rows import texts_of
from reelsync.llm.sharding import assign_shards, shard_of


@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_places(request, table):
    docs = request.getfixturevalue(table)
    found = assign_shards(docs, [1.0] * 5).collect()
    want = sorted(repr((i, len(text.encode()) + 8, zlib.crc32(text.encode()))) for i, text in texts_of(docs))
    assert sorted(repr((row["id"], row["size"], row["text_crc32"])) for row in found) == want
    for shard in range(5):
        slots = sorted(row["slot"] for row in found if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(row["grown_shard"] in (row["shard"], 5) for row in found)
    by_id = {(row["id"], row["shard"], row["grown_shard"]) for row in found}
    assert len(by_id) == len({row["id"] for row in found})


def test_shares_follow_weights(spark):
    weights = [1.0, 2.0, 5.0]
    counts = {row["shard"]: row["count"] for row in spark.range(80_000).select(shard_of(F.col("id"), weights).alias("shard")).groupBy("shard").count().collect()}
    assert all(abs(counts[shard] / 10_000 - weight) < 0.1 for shard, weight in enumerate(weights))


def test_empty_table_and_wrong_weight(small_docs):
    assert assign_shards(small_docs.limit(0), [1.0, 1.0]).count() == 0
    with pytest.raises(ValueError, match="above 0"):
        shard_of(F.col("id"), [1.0, 0.0])
