"""The n-gram join against all pairs of small tables."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings, strategies as st

from reelsync.llm.ngram_join import Similarity, join_documents, product_links
from text_rows import texts_of


def shingles(text: str, width: int = 4) -> set:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}


def by_pairs(rows: list[tuple], percent: int = 85, width: int = 4) -> list[tuple]:
    """(id, size, component) by comparing every two documents; a null id is the largest."""
    sets, label = [shingles(text, width) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    least = lambda i: min((rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None), default=None)
    return sorted(((own, len(sets[i]), least(i)) for i, (own, _) in enumerate(rows)), key=repr)


def found(docs, **options) -> list[tuple]:
    return sorted((tuple(row) for row in join_documents(docs, **options).collect()), key=repr)


def test_equals_all_pairs_on_odd_rows(odd_docs):
    assert found(odd_docs) == by_pairs(texts_of(odd_docs))
    assert found(odd_docs.limit(0)) == []


def edited(seed: int, groups: int, copies: int) -> list[tuple]:
    """Made-up texts in groups of near copies, many of them just above or below the limit."""
    draw, rows = random.Random(seed), []
    for _ in range(groups):
        base = [draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(draw.choice([3, 5, 20, 60, 200]))]
        for _ in range(copies):
            words = base.copy()
            for _ in range(draw.randint(0, max(1, len(words) // 40))):
                words[draw.randrange(len(words))] = draw.choice(["x", "yy", "z"])
            rows.append((len(rows), " ".join(words)))
    return rows


def test_equals_all_pairs_near_the_limit(spark):
    rows = edited(1, 40, 8)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = by_pairs(rows)
    assert 40 < len({component for _, _, component in want}) < 300
    assert found(docs) == want
    assert found(docs, block=500) == want  # groups dealt into parts


def test_other_widths_and_limits(spark):
    rows = edited(2, 12, 6)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs, like=Similarity(2, 60)) == by_pairs(rows, 60, 2)


def test_equals_all_pairs_on_documents(small_docs):
    assert found(small_docs) == by_pairs(texts_of(small_docs))


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=80), st.sampled_from([50, 85, 100]))
def test_product_joins_what_all_pairs_join(sets, percent):
    sets = sorted(sets, key=len)
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    got = product_links(np.array([len(x) for x in sets]), np.array([y for x in sets for y in sorted(x)]), percent)
    assert got.tolist() == label


def test_very_long_text(spark):
    """A text of a million words beside one that differs in a few of them."""
    words = [str(i % 70_001) for i in range(1_000_000)]
    other = words.copy()
    other[::100_000] = ["changed"] * 10
    docs = spark.createDataFrame([(2, " ".join(words)), (1, " ".join(other)), (3, "short")], "doc_id long, text string")
    assert [row[2] for row in found(docs)] == [1, 1, 3]
