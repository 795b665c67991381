"""Token ids, packing and token files against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from text_rows import ODD_ROWS, texts_of
from reelsync.llm import byte_bpe, packing, token_files
from reelsync.llm.token_ids import WordIds
from reelsync.session import new_run_folder


@pytest.fixture(scope="module")
def word_path(tokenizers_folder):
    return os.path.join(tokenizers_folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def known(word_path):
    return WordIds(word_path)


@pytest.fixture(scope="module")
def whole(word_path):
    """Ids of a whole text from the library."""
    tokenizer = Tokenizer.from_file(word_path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def both_bpe(tokenizers_folder):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers_folder, "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.ByteBpe(ranks), tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_word_by_word(known, whole, small_docs):
    for text in [text or "" for _, text in [*ODD_ROWS, *texts_of(small_docs)]]:
        assert np.frombuffer(known.of(text.encode()), "<u4").tolist() == whole(text)[:-1]


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60))
def test_ids_of_any_text(known, whole, text):
    assert np.frombuffer(known.of(text.encode()), "<u4").tolist() == whole(text)[:-1]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(max_size=80) | st.text("ab \n'st", max_size=80), max_size=5))
def test_merge_replay_of_any_text(both_bpe, texts):
    own, library = both_bpe
    found = own.encode_batch(texts)
    assert found == [library.encode_ordinary(text) for text in texts]
    assert [own.decode(ids) for ids in found] == [text.encode() for text in texts]


@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_encoded_documents(request, table, both_bpe, tokenizers_folder):
    docs, library = request.getfixturevalue(table), both_bpe[1]
    want = []
    for i, text in texts_of(docs):
        ids = library.encode_ordinary(text)
        want.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    found = byte_bpe.encode_documents(docs, os.path.join(tokenizers_folder, "byte_bpe_multi_50k.tiktoken"), with_ids=False)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def fill(runs, capacity):
    """The sequences that a plan makes, as lists of (offset, length)."""
    sequences = defaultdict(list)
    for run in runs:
        for n in range(run.count):
            sequences[run.sequence + n // run.each].append((run.offset + n % run.each * run.length, run.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity
    return sequences


@settings(max_examples=200, deadline=None)
@given(counts=st.dictionaries(st.integers(1, 40), st.integers(0, 50), max_size=40))
def test_plan_places_every_piece(counts):
    runs = packing.plan_packing(counts, 40)
    placed = defaultdict(list)
    for run in runs:
        placed[run.length] += range(run.first, run.first + run.count)
    assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(n)) for k, n in counts.items() if n}
    sequences = fill(runs, 40)
    large = sorted(k for k, n in counts.items() if 3 * k > 40 for _ in range(n))
    pairs, low = 0, 0  # of these, at most two meet: the fewest sequences come from giving the longest the shortest that fits
    for high in range(len(large) - 1, -1, -1):
        if low < high and large[low] + large[high] <= 40:
            low, pairs = low + 1, pairs + 1
    least = max(-(-sum(k * n for k, n in counts.items()) // 40), len(large) - pairs)
    assert least <= len(sequences) <= 1.25 * least + 1


@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_packed_documents(request, table, word_path, whole):
    docs = request.getfixturevalue(table)
    pieces = packing.token_pieces(docs, word_path, 256, 1, with_ids=True)
    found = packing.pack(pieces, 256).collect()
    texts, rebuilt, rooms = defaultdict(list), defaultdict(list), defaultdict(list)
    for i, text in texts_of(docs):
        texts[i].append(whole(text))
    for row in found:
        assert zlib.crc32(row["ids"]) == row["ids_crc32"] and len(row["ids"]) == 4 * row["length"] and row["start"] == 256 * row["piece"]
        rooms[row["sequence_id"]].append((row["offset"], row["length"]))
        rebuilt[row["id"]].append((row["piece"], np.frombuffer(row["ids"], "<u4").tolist()))
    for i, own in texts.items():
        if len(own) == 1:
            assert [x for _, part in sorted(rebuilt[i]) for x in part] == own[0]
    for placed in rooms.values():
        ends = [sum(length for _, length in sorted(placed)[:n]) for n in range(len(placed))]
        assert [offset for offset, _ in sorted(placed)] == ends and ends[-1] + sorted(placed)[-1][1] <= 256


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.integers(0, 2**11 - 1), min_size=1, max_size=90), bits=st.sampled_from([11, 13, 16, 17, 31, 32]), data=st.data())
def test_bit_packing_round_trip(ids, bits, data):
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    payload = token_files.pack_ids(np.array(ids, "<u4"), bits)
    assert len(payload) == (len(ids) * bits + 7) // 8
    assert token_files.unpack_ids(payload, bits, start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_token_files_round_trip(request, spark, table, word_path, whole, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    docs = request.getfixturevalue(table)
    path = f"{new_run_folder(spark, 'token-files-test')}/blocks"
    token_files.write_token_files(docs, path, word_path, 1)
    found = sorted(token_files.read_documents(spark, path).collect(), key=lambda row: row["start"])
    assert sorted(repr((row["id"], np.frombuffer(row["ids"], "<u4").tolist())) for row in found) == sorted(repr((i, whole(text))) for i, text in texts_of(docs))
    ids = [-1 if row["id"] is None else row["id"] for row in found]
    assert ids == sorted(ids)
    starts = np.cumsum([0, *(row["n_tokens"] for row in found)])
    assert [row["start"] for row in found] == starts[:-1].tolist()
    assert all(zlib.crc32(row["ids"]) == row["ids_crc32"] for row in found)


def test_empty_table(spark, small_docs, word_path):
    none = small_docs.limit(0)
    assert packing.pack(packing.token_pieces(none, word_path, 64, 1), 64).count() == 0
    path = f"{new_run_folder(spark, 'token-files-test')}/blocks"
    token_files.write_token_files(none, path, word_path, 1)
    assert token_files.read_documents(spark, path).count() == 0
