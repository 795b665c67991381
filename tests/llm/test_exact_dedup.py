"""Exact copies against grouping in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from text_rows import texts_of
from reelsync.llm import exact_dedup


def normal(text: str) -> str:
    return text.encode().lower().decode()


@pytest.mark.parametrize("sliced_from", [exact_dedup.SLICED_FROM, 2])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_groups(request, monkeypatch, table, keep, sliced_from):
    """The same groups come out whether or not frequent texts are sliced."""
    monkeypatch.setattr(exact_dedup, "SLICED_FROM", sliced_from)
    docs = request.getfixturevalue(table)
    groups = defaultdict(list)
    for i, text in texts_of(docs):
        groups[normal(text)].append(i)
    pick = min if keep == "smallest" else max
    want = []
    for text, ids in groups.items():
        best, left = pick((i for i in ids if i is not None), default=None), 1
        for i in ids:
            kept = left and i == best
            left -= kept
            want.append((i, best, len(ids), bool(kept), hashlib.sha256(text.encode()).hexdigest()))
    found = exact_dedup.find_copies(docs, keep=keep).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    stay = exact_dedup.drop_copies(docs, keep=keep)
    assert stay.schema == docs.schema
    assert sorted(map(repr, (row["doc_id"] for row in stay.collect()))) == sorted(repr(i) for i, *_, kept, _ in want if kept)


def test_empty_table_and_wrong_option(small_docs):
    none = small_docs.limit(0)
    assert exact_dedup.find_copies(none).count() == 0
    assert exact_dedup.drop_copies(none).count() == 0
    with pytest.raises(ValueError, match="smallest"):
        exact_dedup.find_copies(small_docs, keep="first")
