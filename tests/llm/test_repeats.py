"""Near copies and repeated passages against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from text_rows import texts_of
from reelsync.llm import simhash, substring_dedup


def brute_print(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    counts = Counter(bit for x in shingles for bit in range(64) if xxh64_intdigest(x, 42) >> bit & 1)
    return sum(1 << bit for bit, n in counts.items() if 2 * n > len(shingles))


def brute_sets(prints: list[int], radius: int) -> list[int]:
    """For each fingerprint, the place of the first one in its set."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if label[i] < label[j] and (a ^ b).bit_count() <= radius:
                    label[j], changed = label[i], True
    return label


@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_near_copies(request, table):
    docs = request.getfixturevalue(table)
    rows = sorted(texts_of(docs), key=lambda x: (x[0] is None, x[0] or 0))
    prints = [brute_print(text) for _, text in rows]
    label = brute_sets(prints, 3)
    want = sorted(repr((i, f"{p:016x}", rows[first][0])) for (i, _), p, first in zip(rows, prints, label, strict=True))
    assert sorted(map(repr, map(tuple, simhash.find_near_copies(docs).collect()))) == want
    stay = simhash.drop_near_copies(docs)
    assert stay.schema == docs.schema
    assert sorted(repr(row["doc_id"]) for row in stay.collect()) == sorted(repr(rows[i][0]) for i in set(label))


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_every_difference(radius):
    masks, pick = simhash.covering_masks(radius), np.random.default_rng(radius)
    for _ in range(3000):
        change = sum(1 << int(bit) for bit in pick.choice(64, radius, replace=False))
        assert any(not mask & change for mask in masks)


@pytest.mark.parametrize("count", [40, 6000])
def test_sets_in_small_and_large_buckets(count):
    """Fingerprints that share a bucket: compared with each other, or looked up at every change."""
    masks, pick = simhash.covering_masks(2), np.random.default_rng(count)
    free = [i for i in range(64) if not masks[0] >> i & 1][:22]
    prints = np.unique([sum(1 << free[b] for b in range(22) if x >> b & 1) for x in pick.choice(1 << 22, count, replace=False).tolist()]).astype(np.uint64).view(np.int64)
    prints.sort()
    a, b = simhash._linked(np.zeros(len(prints), int), prints & simhash._signed(masks[0]), prints, masks, 2)
    root = dict(zip(a.tolist(), b.tolist(), strict=True))
    near = [(x, y) for i, x in enumerate(prints.tolist()) for y in prints[i + 1 :][np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= 2].tolist()]
    label = {x: x for x in prints.tolist()}
    changed = True
    while changed:
        changed = False
        for x, y in near:
            low = min(label[x], label[y])
            if label[x] != low or label[y] != low:
                label[x] = label[y] = low
                changed = True
    assert {x: root.get(x, x) for x in label} == label


def test_long_chains_join(spark):
    n = 60
    links = spark.createDataFrame([(i + 1, i) for i in range(n)] + [(200, 150)], "a long, b long")
    assert sorted(map(tuple, simhash.join_links(links).collect())) == [(i, 0) for i in range(1, n + 1)] + [(200, 150)]


def brute_cut(rows, width):
    """(id, words, removed, kept text) of each row."""
    order = lambda i: float("inf") if i is None else i
    first = defaultdict(lambda: float("inf"))
    split = [(i, text.encode().split()) for i, text in rows]
    for i, words in split:
        for at in range(len(words) - width + 1):
            window = tuple(words[at : at + width])
            first[window] = min(first[window], order(i))
    for i, words in split:
        gone = set()
        for at in range(len(words) - width + 1):
            if first[tuple(words[at : at + width])] < order(i):
                gone.update(range(at, at + width))
        yield i, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()


@pytest.mark.parametrize("cell_bits", [11, 20])
@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_repeated_passages(request, table, cell_bits):
    """A sketch too small for the table still loses nothing."""
    docs = request.getfixturevalue(table)
    want = list(brute_cut(texts_of(docs), 13))
    found = substring_dedup.cut_repeats(docs, cell_bits=cell_bits).select("row.doc_id", "n_words", "n_removed", "kept_text")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert any(removed for _, _, removed, _ in want)
    stay = substring_dedup.without_repeats(docs, cell_bits=cell_bits)
    assert stay.schema == docs.schema
    assert sorted(repr(row["doc_id"]) for row in stay.collect()) == sorted(repr(i) for i, words, removed, _ in want if removed < words or not words)


def test_empty_table(small_docs):
    none = small_docs.limit(0)
    assert simhash.find_near_copies(none).count() == 0
    assert simhash.drop_near_copies(none).count() == 0
    assert substring_dedup.without_repeats(none, cell_bits=12).count() == 0
