"""Column expressions and word splitting that the text operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character as it is.

    `lower` also changes letters outside ASCII, so it serves only texts without any.
    """
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty.

    `bytes.split()` cuts them at exactly the ASCII white space 0x09-0x0D and 0x20.
    """
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def each_utf8(column: pa.Array, together: int = 256) -> Iterator[bytes]:
    """The same texts one after another, with few of them in memory beside the column."""
    for start in range(0, len(column), together):
        yield from utf8(column.slice(start, together))


#: What a worker keeps for its later tasks of the same kind.
KEPT: dict[str, object] = {}


def make_room() -> None:
    """Give up what this worker keeps for tasks of another kind."""
    if KEPT:
        KEPT.clear()
        give_back()


def give_back() -> None:
    """Return freed memory to the system: a worker that waits for its next task would keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library has it
    if trim:
        trim(0)
