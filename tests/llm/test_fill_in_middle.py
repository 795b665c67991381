"""Rearranged texts against slices of strings, and exact round trips."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given, strategies as st

from reelsync.llm import fill_in_middle
from reelsync.llm.fill_in_middle import Rates, exchange, rearrange_one, restore_one
from text_rows import texts_of


def by_slices(text: str, key) -> tuple:
    """The same by Python's own slices."""
    h = [int(sha256(f"1:{key}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_slices_and_restores(odd_docs):
    found = odd_docs.select("doc_id", "text", fill_in_middle.rearrange(odd_docs["text"], odd_docs["doc_id"]).alias("f"))
    rows = found.select("doc_id", "text", "f.*", fill_in_middle.restore(found["f.output"], found["f.form"]).alias("again")).collect()
    assert len(rows) == len(texts_of(odd_docs))
    for row in rows:
        text, key = row["text"] or "", "" if row["doc_id"] is None else row["doc_id"]
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == by_slices(text, key)
        assert row["again"] == text


def test_all_forms_occur_in_documents(small_docs):
    found = small_docs.select("doc_id", "text", fill_in_middle.rearrange(small_docs["text"], small_docs["doc_id"]).alias("f")).collect()
    assert {row["f"]["form"] for row in found} == {"plain", "psm", "spm"}
    assert all(tuple(row["f"]) == by_slices(row["text"] or "", row["doc_id"]) for row in found)


def test_very_long_text_and_an_empty_table(spark, odd_docs):
    text = "añb🙂" * 500_000
    for key in range(5):
        n, form, _, _, output = rearrange_one(text.encode(), str(key), 1, Rates())
        assert (n, form, output.decode()) == tuple(by_slices(text, key)[i] for i in (0, 1, 4))
        assert restore_one(output, form).decode() == text
    none = odd_docs.limit(0)
    assert none.select(fill_in_middle.rearrange(none["text"], none["doc_id"])).count() == 0


@given(st.text(), st.integers(0, 10**6), st.integers(0, 100), st.integers(0, 100))
def test_restores_any_text(text, key, rearranged, suffix_first):
    raw = text.encode("utf-8", "ignore")
    _, form, _, _, output = rearrange_one(raw, str(key), 1, Rates(rearranged, suffix_first))
    assert restore_one(output, form) == raw


@given(st.binary(), st.binary(), st.binary())
def test_exchange_keeps_the_order_in_each_block(start, left, right):
    buffer = bytearray(start + left + right)
    exchange(buffer, len(start), len(start) + len(left))
    assert buffer == start + right + left
