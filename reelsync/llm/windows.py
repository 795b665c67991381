"""Hashes of all windows of neighbouring words, taken from a column's bytes at once.

A word's hash is the sum over its bytes of a random-looking 64-bit code times a power of an odd number that starts anew
with each word. A window's hash is a polynomial over those of its words. No word is ever a Python object, and a long text
is read in pieces, so memory follows the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together.
PIECE = 1 << 18
#: Bytes of text whose windows are taken together.
TOGETHER = 1 << 20
RATIO = 0x9E3779B97F4A7C13
STEPS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
MIX = np.uint64(0xD6E8FEB86659FD93)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all the others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


@cache
def _codes(number: int, fold_case: bool) -> np.ndarray:
    """A code for each byte; white space has none."""
    codes = np.random.default_rng(number).integers(1, 2**64 - 1, 256, np.uint64)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[SPACE] = 0
    return codes


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of RATIO and of its inverse modulo 2**64."""
    powers = []
    for ratio in (RATIO, pow(RATIO, -1, 1 << 64)):
        steps = np.full(n, ratio, np.uint64)
        steps[0] = 1
        powers.append(np.cumprod(steps, dtype=np.uint64))
    return powers[0], powers[1]


def _pieces(data: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Spans of about PIECE bytes that cut no word."""
    while start < end:
        size = PIECE
        while start + size < end and not len(spaces := np.flatnonzero(SPACE[data[start : start + size]])):
            size *= 2
        stop = end if start + size >= end else start + int(spaces[-1]) + 1
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array, fold_case: bool = False, hashes: int = 1) -> tuple[list[np.ndarray], np.ndarray]:
    """As many hashes of every word as asked for, and the number of words of each text; null counts as empty.

    Words lie between ASCII white space (0x20 and 0x09 to 0x0D). With `fold_case`, A-Z are taken as a-z.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else np.zeros(0, np.uint8)
    begins, found = [np.zeros(0, np.int64)], [[np.zeros(0, np.uint64)] for _ in range(hashes)]
    for start, stop in _pieces(data, int(bounds[0]), int(bounds[-1])):
        piece = data[start:stop]
        inside = ~SPACE[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        texts_here = bounds[np.searchsorted(bounds, start) : np.searchsorted(bounds, stop)] - start
        first[texts_here] = inside[texts_here]
        begin = np.flatnonzero(first)
        if len(begin):
            up, down = _powers(1 << (len(piece) - 1).bit_length() if len(piece) > PIECE else PIECE)
            for number, own in enumerate(found):
                sums = np.add.reduceat(_codes(number, fold_case)[piece] * up[: len(piece)], begin)
                own.append(mixed(sums * down[begin]))
            begins.append(begin + start)
    return [np.concatenate(own) for own in found], np.diff(np.searchsorted(np.concatenate(begins), bounds))


def window_hashes(words: list[np.ndarray], counts: np.ndarray, width: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of all windows of `width` words, each one's text (its place in the list) and first word (counted in the text)."""
    ends = np.cumsum(counts)
    row = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(row) - width + 1)
    whole = np.flatnonzero(row[:n] == row[width - 1 :][:n])
    found = []
    for codes, step in zip(words, STEPS, strict=False):
        sums = np.zeros(n, np.uint64)
        for i in range(width):
            sums *= step
            sums += codes[i : i + n]
        found.append(sums[whole])
    return found, row[whole], whole - (ends - counts)[row[whole]]


def slices(batch: pa.RecordBatch, column: int, most: int = TOGETHER) -> Iterator[pa.RecordBatch]:
    """A batch in parts of at most `most` bytes in a text column, or of one row."""
    ends, start = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop
