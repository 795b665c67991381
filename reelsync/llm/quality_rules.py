"""Quality rules: simple counts, and limits on how well a text compresses.

Repeated text compresses far better than prose, and random or encoded text far worse. zstandard's ratio of a text's
size to its compressed size rises with length, so BANDS holds limits for each length. A long text can hide a bad stretch,
so it is also judged in chunks of CHUNK bytes. The last chunk ends with the text and may overlap the one before it, so
every byte of a text longer than CHUNK is in a chunk.

Nulls, ties and odd rows: a null text has no words and is not kept. Repeated rows are judged alike. An
empty table gives an empty result, and further columns may have any name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from reelsync.llm.text import utf8

LEVEL = 3
#: Up to so many bytes, a text's ratio lies between these limits. Measured on prose in four languages, with room on both sides.
BANDS = [(128, 0.5, 2.0), (512, 0.9, 2.5), (2048, 1.2, 2.8), (8192, 1.35, 3.2), (32768, 1.4, 3.6), (float("inf"), 1.4, 4.0)]
CHUNK = 4096
CHUNK_BAND = (1.35, 3.4)
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
REPEATED_PERCENT = 50

FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, ratio double"


def repeat_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of `width` words that the text has twice or more."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    windows = ids[: len(ids) - width + 1]
    for i in range(1, width):  # numbered anew at each step, so that no product overflows
        _, windows = np.unique(windows * len(numbers) + ids[i : len(ids) - width + 1 + i], return_inverse=True)
    often = np.flatnonzero(np.bincount(windows)[windows] > 1)
    covered = np.zeros(len(ids), bool)
    for i in range(width):
        covered[often + i] = True
    return int(covered.sum())


def in_band(text: bytes, compressor: ZstdCompressor) -> tuple[float, bool]:
    """The whole text's ratio, and whether it and every chunk keep to their limits."""
    ratio = len(text) / len(compressor.compress(text))
    low, high = next((low, high) for most, low, high in BANDS if len(text) <= most)
    if not low <= ratio <= high:
        return ratio, False
    starts = [*range(0, len(text) - CHUNK, CHUNK), len(text) - CHUNK] if len(text) >= CHUNK else []
    for at in starts:
        if not CHUNK_BAND[0] <= CHUNK / len(compressor.compress(text[at : at + CHUNK])) <= CHUNK_BAND[1]:
            return ratio, False
    return ratio, True


def judge(text: Column) -> Column:
    """A struct with FIELDS for each text."""

    def each(texts: pa.Array) -> pa.Array:
        compressor, rows = ZstdCompressor(level=LEVEL), []
        for data in utf8(texts):
            words = data.split()
            lines = [line for line in data.split(b"\n") if line.split(None, 1)]
            repeated = repeat_words(words)
            failed = len(words) < LEAST_WORDS or 100 * repeated > REPEATED_PERCENT * len(words)
            ratio, fits = in_band(data, compressor)
            rows.append((
                len(words), len(b"".join(words).decode()), len(data) - len(data.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)), repeated, failed, fits and not failed, ratio,
            ))
        names = [field.split()[0] for field in FIELDS.split(", ")]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)

    return F.arrow_udf(each, FIELDS)(text)
