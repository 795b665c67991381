"""Fill-in-the-middle examples: a text's blocks rearranged, so that a model learns to write the middle from both sides.

Two cuts part a text into prefix, middle and suffix. With a sentinel before each, they stand in a bytearray in the text's
order. Both forms exchange two neighbouring blocks of it, which three reversals do in place:

* psm: `<P>`prefix, then [`<M>`middle][`<S>`suffix] exchanged;
* spm: [`<P>`prefix`<M>`middle][`<S>`suffix] exchanged.

The same reversals with the other block's length undo it, and without its sentinels the buffer is the text again.

What happens to a text depends on its key and its length alone: a digest of the key gives both cuts and the form, so the
same text is cut alike on any run and any cluster.

Nulls, ties and odd rows: a null text counts as empty. Empty texts and those that hold a sentinel stay plain. A null key
counts as an empty one. Equal rows get equal results. Cuts lie between code points, also in very long texts, of which a
few copies are in memory at a time.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsync.llm.text import each_utf8, give_back

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3
FIELDS = "n long, form string, prefix_chars long, middle_chars long, output string"


class Rates(NamedTuple):
    """Of 100 texts, how many are rearranged; and of 100 rearranged ones, how many begin with the suffix."""

    rearranged: int = 90
    suffix_first: int = 20


def exchange(buffer: bytearray, start: int, middle: int) -> None:
    """Exchange buffer[start:middle] with buffer[middle:], each kept in its order."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[start:middle], view[middle:], view[start:]):
        half = len(block) // 2
        left = block[:half].copy()
        block[:half] = block[: len(block) - half - 1 : -1]
        block[len(block) - half :] = left[::-1]


def _places(text: bytes, cuts: tuple[int, int]) -> tuple[int, int]:
    """The bytes at which the code points of these numbers start."""
    if text.isascii():
        return cuts
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return tuple(int(starts[cut]) if cut < len(starts) else len(text) for cut in cuts)


def rearrange_one(text: bytes, key: str, seed: int, rates: Rates) -> tuple[int, str, int | None, int | None, bytes]:
    """n, form, prefix_chars, middle_chars and output of one text."""
    n = len(text) if text.isascii() else len(text.decode())
    draws = sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, form, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or form % 100 >= rates.rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    a, b = _places(text, (low, high))
    buffer = bytearray(text)
    for place, mark in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        buffer[place:place] = mark
    suffix_first = order % 100 < rates.suffix_first
    exchange(buffer, 0 if suffix_first else a + MARK, b + 2 * MARK)
    return n, "spm" if suffix_first else "psm", low, high - low, bytes(buffer)


def restore_one(output: bytes, form: str) -> bytes:
    """The text that was rearranged."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        exchange(buffer, 0, output.index(PREFIX))
    else:
        exchange(buffer, output.index(SUFFIX), output.index(MIDDLE))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.index(mark)
        del buffer[place : place + MARK]
    return bytes(buffer)


def rearrange(text: Column, key: Column, seed: int = 1, rates: Rates = Rates()) -> Column:
    """A struct of n (code points), form (plain, psm or spm), prefix_chars, middle_chars (null if plain) and output."""

    def of(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = (rearrange_one(x, own or "", seed, rates) for x, own in zip(each_utf8(texts), keys.to_pylist(), strict=True))
        n, form, before, middle, output = zip(*rows, strict=True) if len(texts) else [()] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
        columns = [pa.array(x, kind) for x, kind in zip((n, form, before, middle), kinds, strict=True)]
        columns.append(pa.array(output, pa.binary()).cast(pa.string()))
        del output
        give_back()
        return pa.StructArray.from_arrays(columns, [field.split()[0] for field in FIELDS.split(", ")])

    return F.arrow_udf(of, FIELDS)(text, key.cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The texts that `rearrange` had been given."""

    def of(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        texts = (restore_one(x, own) for x, own in zip(each_utf8(outputs), forms.to_pylist(), strict=True))
        found = pa.array(texts, pa.binary(), size=len(outputs)).cast(pa.string())
        give_back()
        return found

    return F.arrow_udf(of, "string")(output, form)
