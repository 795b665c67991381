"""Text searches met block by block, against the same results worked out one by one."""

from __future__ import annotations

import math
import random

import pytest

from reelsync.operators import blocks

WORDS = "night harbor signal tide été".split()


@pytest.fixture
def small(spark, monkeypatch):
    """Made-up documents and searches of few words, in blocks and parts of a few rows."""
    monkeypatch.setattr(blocks, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(blocks, "PART_SEARCHES", 4)
    draw = random.Random(3)
    text = lambda most: " ".join(draw.choices(WORDS, k=draw.randint(0, most)))
    docs = [(f"d{i:02}", text(4), draw.choice([None, text(6)])) for i in range(70)]
    asked = [(i, "text", text(3)) for i in range(40)] + [(40, "text", None), (41, "text", "unheard night"), (42, "person", "night")]
    return (docs, asked, spark.createDataFrame(docs, "id string, title string, description string"),
            spark.createDataFrame(asked, "search_id long, kind string, query_text string"))


def test_only_the_best_leave_a_block(spark):
    """All documents match, and yet a block hands on no more than were asked for."""
    texts = spark.range(500).selectExpr("cast(id as string) as id", "array('night') as words")
    asked = spark.createDataFrame([(["night"], [1.0])], "qterms array<string>, idf array<double>")
    found = blocks.in_blocks(asked, texts, blocks.best_documents(5, 1.0, 1.2, 0.75), "qterms array<string>, id string, score double")
    assert sorted(row.id for row in found.collect()) == sorted(map(str, range(500)))[:5]
