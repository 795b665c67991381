"""Vectors compressed to a code for each of their parts, the number of the nearest entry in that part's codebook.

Components become integers, so that sums and distances are exact and a code doesn't depend on how Spark dealt the rows.
Codebooks start as the parts of the smallest identifiers and are refined by rounds of k-means over all vectors; each task
hands on one row of sums for each entry.

To find the nearest entry, a task looks up the grid cell that a part lies in. For a new cell it works out the least and
the greatest distance between any point of the cell and each entry. An entry whose least distance is above the greatest
distance of another is never the nearest in that cell. The rest is remembered, and only these entries are compared exactly.

Nulls, ties and odd rows: vectors that are null, empty or hold a null, infinite or not-a-number component are left out, as are
those longer or shorter than the vector with the smallest identifier. Parts are filled up with zeros where the length can't be
divided. Components beyond LIMIT count as LIMIT. Of equally near entries the first one wins. Repeated rows get equal codes.
A table without usable vectors gives an empty result, and further columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: The greatest component, as an integer; squared distances of vectors with thousands of components fit 64 bits.
LIMIT = 1 << 24
#: Cells that a task remembers for each part; beyond that it starts afresh.
REMEMBERED = 1 << 16
#: Parts of vectors that are compared at once.
TOGETHER = 2048


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and position; `length` components of a vector make up all parts, each times `scale`."""

    entries: np.ndarray
    length: int
    scale: int

    def text(self) -> str:
        """All components in decimals, separated by commas."""
        return ",".join(map(str, self.entries.reshape(-1).tolist()))


class Cells:
    """The entries that may be the nearest to some point of a cell, for the cells met so far."""

    def __init__(self, entries: np.ndarray, width: int) -> None:
        self.entries, self.width = entries, width
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.nearest = np.zeros((0, len(self.entries)), bool)

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries no other one dominates."""
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        greatest = least.copy()
        for position, own in enumerate(self.entries.T):
            low, cell = np.unique(cells[:, position], return_inverse=True)
            low = low[:, None] * self.width
            high = low + self.width - 1
            least += (np.maximum(np.maximum(low - own, own - high), 0) ** 2)[cell]
            greatest += (np.maximum(high - own, own - low) ** 2)[cell]
        return least <= greatest.min(axis=1, keepdims=True)

    def _candidates(self, parts: np.ndarray) -> np.ndarray:
        cells = parts // self.width
        keys = [cell.tobytes() for cell in cells]
        if len(self.known) > REMEMBERED:
            self._forget()
        new = {key: i for i, key in enumerate(keys) if key not in self.known}
        if new:
            self.known |= {key: len(self.nearest) + i for i, key in enumerate(new)}
            self.nearest = np.concatenate([self.nearest, self._possible(cells[list(new.values())])])
        return self.nearest[[self.known[key] for key in keys]]

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, and its squared distance."""
        codes, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for start in range(0, len(parts), TOGETHER):
            own = parts[start : start + TOGETHER]
            row, entry = np.nonzero(self._candidates(own))
            apart = own[row] - self.entries[entry]
            distance = np.einsum("ij,ij->i", apart, apart)
            first = np.searchsorted(row, np.arange(len(own)))
            best = np.minimum.reduceat(distance, first)
            nearest = np.flatnonzero(distance == best[row])
            codes[start : start + len(own)] = entry[nearest[np.searchsorted(row[nearest], np.arange(len(own)))]]
            errors[start : start + len(own)] = best
        return codes, errors


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _integers(vectors: pa.Array, parts: int, length: int, scale: int) -> np.ndarray:
    """Components by vector, part and position."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), length)
    whole = np.clip(np.floor(values * scale), -LIMIT, LIMIT).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -length % parts))).reshape(len(vectors), parts, -1)


def _sums(vectors: DataFrame, books: Codebooks, cell: int) -> list:
    """For each part and entry in use: its number of vectors and the sums of their components."""
    parts, _, positions = books.entries.shape
    names = [f"s{i}" for i in range(positions)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(entries, cell) for entries in books.entries]
        sums, counts = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            whole = _integers(batch.column(0), parts, books.length, books.scale)
            for part, own in enumerate(cells):
                codes, _ = own.assign(whole[:, part])
                order = np.argsort(codes, kind="stable")
                entries, first, count = np.unique(codes[order], return_index=True, return_counts=True)
                if len(entries):
                    sums[part, entries] += np.add.reduceat(whole[order, part], first, axis=0)
                    counts[part, entries] += count
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["part", "entry", "n", *names])

    found = vectors.mapInArrow(add, ", ".join(f"{name} long" for name in ("part", "entry", "n", *names)))
    return found.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in ("n", *names))).collect()  # no more rows than entries


def fit(
    docs: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, cell: int = 48,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> Codebooks:
    """Codebooks for all usable vectors of a table; `cell` is the width of a grid cell in integers."""
    usable = docs.select(docs[id_column].alias("id"), docs[vector_column].cast("array<double>").alias("vector")).where(_usable(F.col("vector")))
    length = usable.orderBy("id", "vector").select(F.size("vector")).first()
    if length is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), 0, scale)
    length = length[0]
    vectors = usable.where(F.size("vector") == length)
    first = vectors.orderBy("id", "vector").limit(entries).select("vector").collect()
    start = _integers(pa.array([row[0] for row in first], pa.list_(pa.float64())), parts, length, scale)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)), length, scale)
    for _ in range(rounds):
        refined = books.entries.copy()
        for part, entry, n, *sums in _sums(vectors.select("vector"), books, cell):
            refined[part, entry] = np.array(sums, np.int64) // n
        books = Codebooks(refined, length, scale)
    return books


def encode(docs: DataFrame, books: Codebooks, cell: int = 48, vector_column: str = "embedding") -> DataFrame:
    """For each usable vector: row (all its columns), code (two hex digits a part, or four with over 256 entries) and error."""
    parts, count, _ = books.entries.shape
    kind = np.uint8 if count <= 256 else np.dtype(">u2")
    schema = StructType([StructField("code", StringType()), StructField("error", LongType())])
    known: list[Cells] = []

    def of(vectors: pa.Array) -> pa.Array:
        if not known:
            known.extend(Cells(entries, cell) for entries in books.entries)
        whole = _integers(vectors, parts, books.length, books.scale)
        found = [own.assign(whole[:, part]) for part, own in enumerate(known)]
        codes = np.stack([codes for codes, _ in found], axis=1).astype(kind)
        columns = [pa.array([own.tobytes().hex() for own in codes], pa.string()), pa.array(sum(errors for _, errors in found), pa.int64())]
        return pa.StructArray.from_arrays(columns, schema.names)

    vector = docs[vector_column].cast("array<double>")
    usable = docs.select(F.struct("*").alias("row"), vector.alias("vector")).where(_usable(F.col("vector")) & (F.size("vector") == books.length))
    return usable.select("row", F.arrow_udf(of, schema)("vector").alias("found")).select("row", "found.*")


def decode(code: Column, books: Codebooks) -> Column:
    """The vectors that codes stand for: the middle of each component's integer step."""
    parts, count, _ = books.entries.shape
    kind = np.uint8 if count <= 256 else np.dtype(">u2")

    def of(codes: pa.Array) -> pa.Array:
        numbers = np.frombuffer(b"".join(bytes.fromhex(own) for own in codes.to_pylist()), kind).reshape(-1, parts)
        whole = books.entries[np.arange(parts), numbers].reshape(len(codes), -1)[:, : books.length]
        return pa.array(list((whole + 0.5) / books.scale), pa.list_(pa.float64()))

    return F.arrow_udf(of, "array<double>")(code)
