"""Packing documents into fixed-length training sequences, by large-item matching and best fit.

Sequences have room for `capacity` tokens. Documents are cut only where they are longer than that. Pieces above one
third of the capacity meet at most in pairs: from the longest down, each takes the longest partner that still
fits. Shorter pieces then go, longest first, to the fullest sequence with room for them.

Pieces of equal length are interchangeable, so the plan is made from the count of each length: at most `capacity`
numbers, however many documents there are. It says which ranks among the pieces of one length go to which
sequences, and a join gives each piece its place.

Nulls, ties and odd rows: a null text counts as empty, and an empty text still has its end token. Repeated
rows are pieces of their own. An empty table gives an empty result, and further columns may have any name.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from reelsync.llm.numbering import number_within
from reelsync.llm.text import each_utf8, give_back
from reelsync.llm.token_ids import word_ids


class Run(NamedTuple):
    """`count` pieces of one length, from rank `first` on: `each` a sequence, from `sequence` and `offset` on."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for `counts[length]` pieces of each length."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths are from 1 to {capacity}")
    left = {length: count for length, count in counts.items() if count}
    runs: list[Run] = []
    rooms: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences; sorted
    made = 0

    def place(length: int, number: int, each: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, counts[length] - left[length], number, each, sequence, offset))
        left[length] -= number

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for i, length in enumerate(large):
        for partner in large[i:]:
            if not left[length]:
                break
            if length + partner > capacity or not left[partner]:
                continue
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if not pairs:
                continue
            if partner == length:
                place(length, 2 * pairs, 2, made, 0)
            else:
                place(length, pairs, 1, made, 0)
                place(partner, pairs, 1, made, length)
            insort(rooms, (capacity - length - partner, made, pairs))
            made += pairs
        if left[length]:
            insort(rooms, (capacity - length, made, left[length]))
            number = left[length]
            place(length, number, 1, made, 0)
            made += number

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(rooms, (length,))
            if at == len(rooms):
                each = capacity // length
                new = -(-left[length] // each)
                rooms.append((capacity, made, new))
                made += new
            room, sequence, bins = rooms.pop(at)
            each = room // length
            full = min(bins, left[length] // each)
            if full:
                place(length, full * each, each, sequence, capacity - room)
                insort(rooms, (room - each * length, sequence, full))
            if full < bins:
                some = left[length]
                if some:
                    place(length, some, some, sequence + full, capacity - room)
                    insort(rooms, (room - some * length, sequence + full, 1))
                rest = bins - full - bool(some)
                if rest:
                    insort(rooms, (room, sequence + bins - rest, rest))
    return runs


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False
) -> DataFrame:
    """Each document's token ids and `end_id`, cut at `capacity`: id, piece, start, length, ids_crc32 and, if asked for, ids."""
    fields = [
        StructField("id", docs.schema[id_column].dataType), StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids_crc32", LongType()), *[StructField("ids", BinaryType())] * with_ids,
    ]
    step, end = 4 * capacity, end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path)
        for batch in batches:
            rows, pieces, starts, lengths, sums, parts = [], [], [], [], [], []
            for row, text in enumerate(each_utf8(batch.column(1))):
                ids = known.of(text) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        parts.append(part)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(parts, pa.binary())] * with_ids], [field.name for field in fields])
            give_back()

    return docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(cut, StructType(fields))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces with the columns id, piece and length.

    `pieces` is read three times; hand in a checkpoint or a written table where computing it is costly.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_packing(counts, capacity), "of long, first long, count long, each long, sequence long, at long"
    )
    own = pieces.select(F.struct("*").alias("row"), "id", "piece", "length")
    ranked = number_within(own, "length", ["id", "piece"], "rank")
    here = (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("count"))
    nth = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(plan), here).select(
        "row.*",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
    )
