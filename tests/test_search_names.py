"""Misspelt names against edit distances worked out for every pair, and reads and writes of the bucketed index."""

from __future__ import annotations

import random

from reelsync.operators.nesting import DOCUMENT_DDL, DOCUMENT_FIELDS
from reelsync.sinks.index import DocumentIndex


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def documents(spark, rows: dict):
    blank = {name: None for name in DOCUMENT_FIELDS}
    return spark.createDataFrame([tuple((blank | {"id": i, "title": title}).values()) for i, title in rows.items()], DOCUMENT_DDL)


def test_index_rewrites_touched_buckets_only(spark, tmp_path):
    index = DocumentIndex(spark, str(tmp_path / "index"), buckets=8)
    rows = {f"film {i}": "old" for i in range(60)}
    index.upsert(documents(spark, rows))
    before = index.segments()
    gone = spark.createDataFrame([("film 2",), ("nowhere",)], "id string")
    index.write(documents(spark, {"film 1": "new"}), gone)
    after = index.segments()
    assert 1 <= sum(a != b for a, b in zip(before, after, strict=True)) <= 3
    rows["film 1"] = "new"
    del rows["film 2"]
    assert {row["id"]: row["title"] for row in index.current().collect()} == rows
    assert "Exchange" not in index.current()._jdf.queryExecution().toString()
    index.write(documents(spark, {}), spark.createDataFrame([(i,) for i in rows], "id string"))
    assert index.current().count() == 0
