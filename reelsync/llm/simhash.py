"""Near-duplicates by SimHash fingerprints, found with covering locality-sensitive hashing.

A fingerprint has 64 bits; two texts are linked when theirs differ in at most `radius` bits. Each bit position gets a
non-zero vector of radius + 1 bits, and each non-zero vector v of that length makes a table whose key is the
fingerprint's bits at the positions whose vector has an odd product with v. Whichever `radius` positions two
fingerprints differ in, some v has an even product with all of them, so in that table the keys are equal: no linked pair is missed.

Documents with equal fingerprints go through the tables as one. In a bucket of a table, fingerprints are compared with each
other, or, where that is less work, looked up at every change of up to `radius` of the bits that the key leaves out. A bucket
hands on one link for each member of a linked set, not all pairs, and the sets of all tables are joined by repeatedly
pointing every fingerprint at its smallest neighbour.

Nulls, ties and odd rows: a null text counts as empty; texts without words have the fingerprint zero and are
linked like any others. A null identifier is never the smallest of a set unless all are null. Repeated rows are
linked to each other. An empty table gives an empty result, and further columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelsync.llm.text import each_utf8, give_back
from reelsync.session import shared_root

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxh64_intdigest(b" ".join(words), SEED)]
    else:
        line, starts, ends, at = b" ".join(words), [], [], 0
        for word in words:
            starts.append(at)
            at += len(word)
            ends.append(at)
            at += 1
        hashes = [xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :], strict=False)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    often = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(often, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of each text in a column."""

    def of(texts: pa.Array) -> pa.Array:
        found = pa.array([fingerprint(x, shingle) for x in each_utf8(texts)], pa.int64())
        give_back()
        return found

    return F.arrow_udf(of, "long")(text)


def covering_masks(radius: int) -> list[int]:
    """The bits that each table's key keeps."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    odd = lambda v: sum(1 << i for i, own in enumerate(vectors) if (own & v).bit_count() % 2)
    return [odd(v) for v in range(1, 2 ** (radius + 1))]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _join_sets(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Make label[i] the smallest member of i's set, with a[j] and b[j] in one set."""
    while True:
        a, b = label[a], label[b]
        differ = a != b
        if not differ.any():
            return
        a, b = a[differ], b[differ]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def _flips(mask: int, radius: int) -> Iterator[np.int64]:
    """Every change of 1 to `radius` of the bits that `mask` leaves out."""
    free = [_signed(1 << i) for i in range(BITS) if not mask >> i & 1]
    for n in range(1, radius + 1):
        for chosen in combinations(free, n):
            yield np.int64(sum(chosen) if len(chosen) == 1 else np.bitwise_xor.reduce(np.array(chosen, np.int64)))


def _linked(table: np.ndarray, key: np.ndarray, prints: np.ndarray, masks: list[int], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of whole buckets, sorted by table, key and fingerprint, that have a smaller one in their set; and that one."""
    n = len(prints)
    new = np.ones(n, bool)
    new[1:] = (table[1:] != table[:-1]) | (key[1:] != key[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, n))
    end = np.repeat(first + size, size)
    free = BITS - min(mask.bit_count() for mask in masks)
    most = sum(len(range(free)) ** k for k in range(1, radius + 1)) // 6  # about as many as there are changes to look up
    label = np.arange(n)
    at, step = np.flatnonzero(np.repeat((size > 1) & (size <= most), size)), 1
    while len(at := at[at + step < end[at]]):
        near = np.bitwise_count(prints[at] ^ prints[at + step]) <= radius
        _join_sets(label, at[near], at[near] + step)
        step += 1
    for start, count in zip(first[size > most], size[size > most], strict=True):
        own, joined = prints[start : start + count], np.arange(count)
        for change in _flips(masks[table[start]], radius):
            other = own ^ change
            place = np.minimum(np.searchsorted(own, other), count - 1)
            found = np.flatnonzero(own[place] == other)
            _join_sets(joined, found, place[found])
        label[start : start + count] = joined + start
    linked = np.flatnonzero(label != np.arange(n))
    return prints[linked], prints[label[linked]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b), a > b, that join all of the distinct fingerprints `print` within `radius` bits of each other."""
    masks = covering_masks(radius)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets arrive sorted; the last one of a batch waits for its rest."""
        held: list[list[np.ndarray]] = []

        def out() -> Iterator[pa.RecordBatch]:
            if held:
                found = _linked(*(np.concatenate(x) for x in zip(*held, strict=True)), masks, radius)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table, key, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            last = (table == table[-1]) & (key == key[-1])
            cut = len(last) - int(last.sum())
            if cut:
                held.append([x[:cut] for x in (table, key, value)])
                yield from out()
                held = []
            held.append([x[cut:] for x in (table, key, value)])
        yield from out()

    tables = F.array(*(F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("key")) for i, mask in enumerate(masks)))
    keyed = prints.select("print", F.explode(tables).alias("t")).select("t.table", "t.key", "print")
    return keyed.repartition("table", "key").sortWithinPartitions("table", "key", "print").mapInArrow(link, "a long, b long").distinct()


def join_links(links: DataFrame) -> DataFrame:
    """For each member of a linked set but its smallest: (a, b), with b the smallest.

    Two steps alternate until nothing changes: every neighbour above a node is pointed at the node's smallest
    neighbour, then every neighbour below it. Each round's links are checkpointed.
    """
    shared_root(links.sparkSession)
    smallest = lambda pairs: pairs.groupBy("a").agg(F.min("b").alias("least"))

    def above(links: DataFrame) -> DataFrame:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest(both).select("a", F.least("a", "least").alias("least"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()

    def below(links: DataFrame) -> DataFrame:
        least = smallest(links)
        moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()

    total = lambda links: links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = links.checkpoint()
    before, now = None, total(links)
    while now != before:
        links = below(above(links)).checkpoint()
        before, now = now, total(links)
    return links


def _sets(marks: DataFrame, radius: int) -> DataFrame:
    """For each distinct fingerprint `print` of (id, print): `root`, the smallest fingerprint of its set, and `first`, its smallest id."""
    prints = marks.groupBy("print").agg(F.min("id").alias("first"))
    links = join_links(near_links(prints.select("print"), radius))
    return prints.join(links, prints["print"] == links["a"], "left").select("print", "first", F.coalesce("b", "print").alias("root"))


def find_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document: id, fingerprint (16 hex digits) and component_id, the smallest id of its set."""
    shared_root(docs.sparkSession)
    marks = docs.select(docs[id_column].alias("id"), fingerprints(docs[text_column], shingle).alias("print")).checkpoint()
    sets = _sets(marks, radius)
    smallest = sets.groupBy("root").agg(F.min("first").alias("component_id"))
    of = sets.join(smallest, "root").select("print", "component_id")
    return marks.join(of, "print").select("id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with the smallest id of their set, one of each set, with all their columns."""
    shared_root(docs.sparkSession)
    marked = docs.select(F.struct("*").alias("row"), docs[id_column].alias("id"), fingerprints(docs[text_column], shingle).alias("print"))
    sets = _sets(marked.select("id", "print").checkpoint(), radius)
    # of equal ids in a set the one with the smaller fingerprint stays; a null id only where there is no other
    best = F.min(F.struct(F.isnull("first").alias("none"), "first", "print")).alias("best")
    chosen = sets.groupBy("root").agg(best).select(F.col("best.first").alias("chosen"), F.col("best.print").alias("of"))
    stay = marked.join(chosen, (marked["print"] == chosen["of"]) & marked["id"].eqNullSafe(chosen["chosen"]), "left_semi")
    once = Window.partitionBy("print", "id").orderBy("print")
    return stay.withColumn("nth", F.row_number().over(once)).where("nth = 1").select("row.*")
