"""Removal of passages that repeat across documents, with a count-min sketch before the exact pass.

A window is `width` consecutive words. First, every task counts its windows in a sparse count-min sketch; the sketches
are merged into one of a fixed size, whose estimates are never below the true counts. Then only windows
estimated to stand in more than one place are grouped exactly, by 81 bits of hash, and each word that lies in a window
which also starts in a document with a smaller identifier goes.

The sketch has two rows of 2**cell_bits cells, one bit each once merged: 64 MB by default. With many more windows
than cells it lets more unrepeated windows through to the exact pass, which costs time and disk but changes no result.

A task reports a window that several of its documents share for the one with the smallest identifier only, so a passage
that a third of all documents share has no more rows than tasks hand on. Texts are read by bytes, not by number, and only
documents that may lose something are shuffled with their texts.

Nulls, ties and odd rows: a null text has no words. A null identifier counts as the largest. Documents with equal
identifiers don't count as smaller than each other, and neither do repeats within a document. Texts of fewer words than
a window keep them all. An empty table gives an empty result, and further columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from reelsync.llm.membership import key_filter, may_hold
from reelsync.llm.text import each_utf8, give_back
from reelsync.llm.windows import slices, window_hashes, word_hashes
from reelsync.session import shared_root

#: Parts of a sketch row that are merged apart from each other.
PARTS = 256
#: Windows whose cells a task gathers before it hands on a sketch of them, and windows that it gathers with their places.
SKETCHED, GATHERED = 1 << 21, 1 << 19
#: Windows, by the sketch's count, in a range of hashes that is grouped at once.
RANGE = 1 << 20
#: The least number of ranges, as a power of two.
RANGE_BITS = 12
ROWS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))
#: Bits for a window's start, enough for any text that fits a row, and for the document's key; the rest is more of its hash.
START_BITS, KEY_BITS = 30, 17


def _cells(hashes: np.ndarray, cell_bits: int) -> list[np.ndarray]:
    """The cell of each window in each row of the sketch."""
    return [((hashes ^ (hashes >> np.uint64(31))) * row) >> np.uint64(64 - cell_bits) for row in ROWS]


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, and so on: those of higher bytes are nearly all zeros."""
    return ZstdCompressor(level=1).compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def _from_planes(planes: bytes) -> np.ndarray:
    """What `_planes` was given, if that was 8 bytes wide."""
    return np.ascontiguousarray(np.frombuffer(ZstdDecompressor().decompress(planes), np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def _steps(cells: np.ndarray, start: int) -> bytes:
    """Sorted cells as steps from one to the next."""
    return _planes(np.diff(cells, prepend=np.uint64(start)).astype("<u4"))


def _from_steps(steps: bytes) -> np.ndarray:
    """The cells, counted from the start of their part."""
    planes = np.frombuffer(ZstdDecompressor().decompress(steps), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").reshape(-1), dtype=np.int64)


def repeated_cells(docs: DataFrame, text_column: str, width: int, cell_bits: int) -> tuple[np.ndarray, int]:
    """The merged sketch, for each of its rows a bit for each cell that says whether its count is above one; and the number of windows."""
    in_part = (1 << cell_bits) // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's sparse sketches. A cell stands once or twice, as twice says all that is asked."""
        held: list[list[np.ndarray]] = []

        def out() -> Iterator[pa.RecordBatch]:
            parts, steps = [], []
            for row in range(len(ROWS)):
                cells = np.sort(np.concatenate([x[row] for x in held]))
                more = np.zeros(len(cells), bool)
                more[2:] = cells[2:] == cells[:-2]
                cells = cells[~more]
                bounds = np.searchsorted(cells, np.arange(PARTS + 1, dtype=np.uint64) * np.uint64(in_part))
                for part, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    if a < b:
                        parts.append(row * PARTS + part)
                        steps.append(_steps(cells[a:b], part * in_part))
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(steps, pa.binary())], ["part", "steps"])

        for batch in batches:
            for part in slices(batch, 0):
                (hashes,), row, _ = window_hashes(*word_hashes(part.column(0)), width)
                _, once = np.unique(hashes ^ (row.astype(np.uint64) * ROWS[1]), return_index=True)  # repeats within a document don't count
                held.append(_cells(hashes[once], cell_bits))
                if sum(len(x[0]) for x in held) >= SKETCHED:
                    yield from out()
                    held = []
        if held:
            yield from out()
        held = []
        give_back()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums, up to two, of the sketches' parts; each part meets in one task, sorted."""
        part, counts, windows = None, np.zeros(0, np.uint8), 0

        def out() -> Iterator[pa.RecordBatch]:
            if part is not None:
                bits = np.packbits(counts > 1, bitorder="little").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary()), pa.array([windows])], ["part", "bits", "windows"])

        for batch in batches:
            for own, steps in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != part:
                    yield from out()
                    part, counts, windows = own, np.zeros(in_part, np.uint8), 0
                cells = _from_steps(steps)
                windows += len(cells)
                twice = cells[1:][cells[1:] == cells[:-1]]
                counts[cells] = np.minimum(counts[cells] + 1, 2)
                counts[twice] = 2
        yield from out()

    sketches = docs.select(text_column).mapInArrow(count, "part int, steps binary")
    merged = sketches.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, bits binary, windows long")
    bits, windows = np.zeros((len(ROWS) * PARTS, in_part // 8), np.uint8), 0
    for row in merged.toLocalIterator():  # as many rows as there are parts, each of a fixed size
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        windows += row["windows"]
    return bits.reshape(len(ROWS), -1), windows // len(ROWS)


def _text_key(text: Column) -> Column:
    """Tells rows apart that share an identifier."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(1 << KEY_BITS))


def covered_windows(docs: DataFrame, id_column: str, text_column: str, width: int, cell_bits: int) -> DataFrame:
    """The windows that also start in a document with a smaller identifier: id, key, starts (4 bytes each), in several rows a document."""
    bits, total = repeated_cells(docs, text_column, width, cell_bits)
    sketch = docs.sparkSession.sparkContext.broadcast(bits)
    range_bits = np.uint64(max(RANGE_BITS, (total // RANGE).bit_length()))
    id_type = docs.schema[id_column].dataType
    packed = StructType([
        StructField("range", LongType()), StructField("hashes", BinaryType()), StructField("places", BinaryType()), StructField("ids", ArrayType(id_type)),
    ])
    found = StructType([StructField("id", id_type), StructField("key", LongType()), StructField("starts", BinaryType())])
    above, key_mask, start_mask = np.uint64(START_BITS + KEY_BITS), (1 << KEY_BITS) - 1, (1 << START_BITS) - 1

    def split(ids: pa.Array, hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of windows sorted by hash, those that stand first with the smallest identifier, and those covered by them."""
        rank = pc.rank(ids, null_placement="at_end", tiebreaker="min").to_numpy().astype(np.int64)
        order = np.lexsort((rank, places >> above, hashes))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(places[order] >> above) != 0)
        covered = rank[order] > rank[order[new]][np.cumsum(new) - 1]
        return order[~covered], order[covered]

    def by_document(ids: pa.Array, places: np.ndarray) -> list[pa.Array]:
        """The columns of `found` for covered windows."""
        rank = pc.rank(ids, null_placement="at_end", tiebreaker="min").to_numpy().astype(np.int64)
        key = (places >> np.uint64(START_BITS)).astype(np.int64) & key_mask
        order = np.lexsort((key, rank))
        first = np.flatnonzero((np.diff(rank[order], prepend=-1) != 0) | (np.diff(key[order], prepend=-1) != 0))
        starts = (places[order] & np.uint64(start_mask)).astype("<i4")
        each = [own.tobytes() for own in np.split(starts, first[1:])] if len(first) else []
        return [ids.take(pa.array(order[first])), pa.array(key[order[first]]), pa.array(each, pa.binary())]

    def pack(ids: pa.Array, hashes: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One row for each range of hashes; windows already known to be covered have rows of their own, without hashes."""
        stay, covered = split(ids, hashes, places)
        settled = by_document(ids.take(pa.array(covered)), places[covered])
        hashes, places, its = hashes[stay], places[stay], ids.take(pa.array(stay))
        ranges = hashes >> (np.uint64(64) - range_bits)
        first = np.flatnonzero(np.diff(ranges, prepend=np.uint64(1 << 63)))
        ends = np.append(first[1:], len(stay))
        blocks = [(_planes(np.diff(hashes[a:b], prepend=np.uint64(0))), _planes(places[a:b])) for a, b in zip(first, ends, strict=True)]
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(stay)), pa.int32()), its)
        yield pa.RecordBatch.from_arrays([pa.array(ranges[first].astype(np.int64)), *(pa.array(x, pa.binary()) for x in (zip(*blocks) if blocks else ([], []))), lists], packed.names)
        own, keys, starts = settled
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1), pa.int32()), own)
        yield pa.RecordBatch.from_arrays([pa.array(-1 - keys.to_numpy()), pa.nulls(len(own), pa.binary()), starts, lists], packed.names)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows estimated to be repeated."""
        held, windows = [], 0
        for batch in batches:
            for part in slices(batch, 1):
                (hashes, more), row, start = window_hashes(*word_hashes(part.column(1), hashes=2), width)
                often = np.ones(len(hashes), bool)
                for cells_often, cells in zip(sketch.value, _cells(hashes, cell_bits), strict=True):
                    often &= (cells_often[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                row = row[often]
                known = (part.column(2).to_numpy()[row] << START_BITS | start[often]).astype(np.uint64)
                held.append((part.column(0).take(pa.array(row)), hashes[often], more[often] >> above << above | known))
                windows += len(row)
                if windows >= GATHERED:
                    yield from pack(*gathered(held))
                    held, windows = [], 0
        if windows:
            yield from pack(*gathered(held))
        held = []
        give_back()

    def gathered(held: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids, hashes, places = zip(*held, strict=True)
        return pa.concat_arrays(ids), np.concatenate(hashes), np.concatenate(places)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by range."""
        held, current = [], None

        def out() -> Iterator[pa.RecordBatch]:
            if held:
                ids, hashes, places = gathered(held)
                _, covered = split(ids, hashes, places)
                yield pa.RecordBatch.from_arrays(by_document(ids.take(pa.array(covered)), places[covered]), found.names)

        for batch in batches:
            settled = batch.filter(pc.is_null(batch.column(1)))
            keys = -1 - settled.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([settled.column(3).flatten(), pa.array(keys), settled.column(2)], found.names)
            blocks = batch.filter(pc.is_valid(batch.column(1)))
            for i, (number, hashes, places) in enumerate(zip(*(blocks.column(c).to_pylist() for c in range(3)), strict=True)):
                if number != current:
                    yield from out()
                    held, current = [], number
                held.append((blocks.column(3).slice(i, 1).flatten(), np.cumsum(_from_planes(hashes), dtype=np.uint64), _from_planes(places)))
        yield from out()
        held = []
        give_back()

    keyed = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), _text_key(docs[text_column]).alias("key"))
    return keyed.mapInArrow(repeated, packed).repartition("range").sortWithinPartitions("range").mapInArrow(group, found)


def _removed(words: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Whether each word lies in one of the windows."""
    edges = np.zeros(words + width + 1, np.int64)
    starts = np.unique(starts)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.cumsum(edges)[:words] > 0


def cut_repeats(
    docs: DataFrame, width: int = 13, cell_bits: int = 28, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For each document: row (all its columns), n_words, n_removed and kept_text, the words that stay joined by single spaces."""

    def cut(texts: pa.Array, covered: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for text, starts in zip(each_utf8(texts), covered, strict=True):
            words = text.split()
            if starts.is_valid:
                gone = _removed(len(words), np.concatenate([np.frombuffer(x, "<i4") for x in starts.as_py()]), width)
                words, n = [word for word, out in zip(words, gone, strict=True) if not out], len(words)
            else:
                n = len(words)
            counts.append(n)
            removed.append(n - len(words))
            kept.append(b" ".join(words))
        columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        del kept, words
        give_back()
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])

    shared_root(docs.sparkSession)
    covered = covered_windows(docs, id_column, text_column, width, cell_bits)
    # of one document: no more than its words
    starts = covered.groupBy("id", "key").agg(F.collect_list("starts").alias("starts")).checkpoint()
    rows = docs.select(F.struct("*").alias("row"), docs[id_column].alias("own"), _text_key(docs[text_column]).alias("of"))
    some = docs.sparkSession.sparkContext.broadcast(key_filter(starts.select(F.xxhash64("id", "key").alias("key")), "key"))
    loses = F.arrow_udf(lambda keys: pa.array(may_hold(some.value, keys.to_numpy())), "boolean")
    rows = rows.withColumn("loses", loses(F.xxhash64("own", "of")))
    met = rows.where("loses").join(starts, rows["own"].eqNullSafe(starts["id"]) & (rows["of"] == starts["key"]), "left")
    whole = rows.where("not loses").select("row", F.lit(None).cast("array<binary>").alias("starts"))
    result = F.arrow_udf(cut, "n_words long, n_removed long, kept_text string")
    both = met.select("row", "starts").unionAll(whole)
    return both.select("row", result(F.col("row")[text_column], "starts").alias("cut")).select("row", "cut.*")


def without_repeats(docs: DataFrame, width: int = 13, cell_bits: int = 28, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with repeated passages cut out, all columns kept.

    A text that loses nothing stays as it is, white space included; a document that loses every word is dropped.
    """
    cut = cut_repeats(docs, width, cell_bits, id_column, text_column).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row")[text_column])
    return cut.select(*(text.alias(name) if name == text_column else F.col("row")[name].alias(name) for name in docs.columns))
