"""Token-id files: each id in the fewest bits that the vocabulary needs.

The files hold blocks, one row each, in the order of the documents' identifiers:

    part, block    the block's place: parts in order, blocks from 0 within a part
    before         ids of the same part before this block
    doc_ids, ends  the block's documents, and where each one's ids end within the block
    bits           width of an id
    payload        the ids, each in `bits` bits, lowest bit first, without gaps

Since every id has the same width, the k-th id of a block starts at bit k * bits: `unpack` reads any span without
the ids before it. A block holds whole documents and closes at BLOCK_IDS ids.

The rows are written through Spark's Parquet writer, so they can go to any store that the cluster reaches, and a
task that is run again after a lost executor leaves no second copy.

Nulls, ties and odd rows: a null text counts as empty and has the end id alone. Null identifiers come
first. Rows that repeat an identifier follow each other, ordered by their text's checksum. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from reelsync.llm.text import utf8
from reelsync.llm.token_ids import vocabulary_size, word_ids

#: Ids after which a block closes.
BLOCK_IDS = 1 << 16
WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids in `bits` bits each."""
    if bits in WHOLE:
        return ids.astype(WHOLE[bits]).tobytes()
    every = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(every[:, :bits], bitorder="little").tobytes()


def unpack_ids(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from `start` up to `stop` of a block."""
    if bits in WHOLE:
        return np.frombuffer(payload, WHOLE[bits], stop - start, start * bits // 8).astype("<u4")
    first = start * bits // 8
    span = np.unpackbits(np.frombuffer(payload, np.uint8, (stop * bits + 7) // 8 - first, first), bitorder="little")
    span = span[start * bits - 8 * first :][: (stop - start) * bits].reshape(-1, bits)
    wide = np.zeros((stop - start, 32), np.uint8)
    wide[:, :bits] = span
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write the ids of all texts, each with `end_id` behind it, to a new folder at `path`."""
    bits = max(1, (vocabulary_size(tokenizer_path) - 1).bit_length())
    id_type = docs.schema[id_column].dataType
    end = end_id.to_bytes(4, "little")
    fields = [
        StructField("part", IntegerType()), StructField("block", IntegerType()), StructField("before", LongType()),
        StructField("doc_ids", ArrayType(id_type)), StructField("ends", ArrayType(LongType())),
        StructField("bits", IntegerType()), StructField("payload", BinaryType()),
    ]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = word_ids(tokenizer_path), TaskContext.get().partitionId()
        block = before = 0
        for batch in batches:
            first, held, ends = 0, [], []
            texts = utf8(batch.column(1))
            for row, text in enumerate(texts, 1):
                held.append(known.of(text) + end)
                ends.append((ends[-1] if ends else 0) + len(held[-1]) // 4)
                if ends[-1] >= BLOCK_IDS or row == len(texts):
                    payload = pack_ids(np.frombuffer(b"".join(held), "<u4"), bits)
                    doc_ids = pa.ListArray.from_arrays(pa.array([0, row - first], pa.int32()), batch.column(0).slice(first, row - first))
                    columns = [[part], [block], [before], None, [ends], [bits], [payload]]
                    kinds = [pa.int32(), pa.int32(), pa.int64(), None, pa.list_(pa.int64()), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids if kind is None else pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                        [field.name for field in fields],
                    )
                    block, before, first, held, ends = block + 1, before + ends[-1], row, [], []

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    order = [F.col("id"), F.crc32(F.col("text").cast("binary"))]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(blocks, StructType(fields)).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: id, start (ids of all documents before it), n_tokens, ids_crc32 and ids (4 bytes each)."""
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.element_at("ends", -1)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written part
    bases = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    fields = [
        StructField("id", id_type), StructField("start", LongType()), StructField("n_tokens", LongType()),
        StructField("ids_crc32", LongType()), StructField("ids", BinaryType()),
    ]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, ends, bits, payload = (batch.column(i)[row].as_py() for i in (0, 2, 3, 4))
                ids = unpack_ids(payload, bits, 0, ends[-1]).tobytes()
                starts = [0, *ends[:-1]]
                own = [ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1)[row].values, pa.array([start + a for a in starts], pa.int64()),
                        pa.array([b - a for a, b in zip(starts, ends, strict=True)], pa.int64()),
                        pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own, pa.binary()),
                    ],
                    [field.name for field in fields],
                )

    placed = blocks.join(F.broadcast(bases), "part")
    return placed.select((F.col("base") + F.col("before")).alias("start"), "doc_ids", "ends", "bits", "payload").mapInArrow(documents, StructType(fields))
