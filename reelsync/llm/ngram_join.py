"""Documents joined by the Jaccard similarity of their word n-grams, as blocks of a sparse matrix product.

The matrix has a row for each distinct set of n-grams and a column for each n-gram. Its product with its own transpose holds
how many n-grams each two sets share. Only blocks of it are worked out that can hold a link:

1. A set of n n-grams lacks at most `spare(n)` of those of a partner. So the first `spare(n) + extra(n)` n-grams of both, in
   the order of their hashes, share `extra` of them at least. Sets with fewer n-grams that others have as well drop out.
2. Of those that stay, sets that share one of their rarest n-grams meet in a group. Every linked pair does.
3. Within a group, 64 rows at a time are multiplied with all others of a size that allows a link. The overlap counts give
   the links; sets known to be in one component aren't multiplied again. Large groups are dealt into blocks of bounded size,
   and every two blocks meet in a task of their own.

All counts are taken over all documents, and no pair of linked sets is missed. Sets are told apart by 64 bits of hash.

Nulls, ties and odd rows: null and empty texts have no n-grams and are linked with nothing. A text of fewer words than an
n-gram has one, all its words. Documents with equal sets are one row of the matrix, however many there are. A null identifier is
never the smallest of a component unless all are null. Repeated rows are linked to each other. An empty table gives an
empty result, and further columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from reelsync.llm.membership import key_filter, may_hold
from reelsync.llm.simhash import _join_sets, join_links
from reelsync.llm.windows import STEPS, mixed, slices, window_hashes, word_hashes
from reelsync.session import shared_root

#: Rows of the matrix that are multiplied at once.
ROWS = 64
#: Entries of the matrix in a block.
BLOCK = 1 << 21
#: Sets that a task remembers to have met; beyond that it starts afresh.
REMEMBERED = 1 << 20


class Similarity(NamedTuple):
    """Sets are linked if `percent` of the n-grams of both together are in each."""

    width: int = 4
    percent: int = 85

    def shared(self, n):
        """The fewest n-grams that a set of n shares with a partner; also the fewest that a partner has."""
        return -(-self.percent * n // 100)

    def spare(self, n):
        return n - self.shared(n)

    def extra(self, n):
        return self.spare(n) // 2 + 1


class Sets(NamedTuple):
    """The n-gram sets of some texts: all their members, sorted within each set, and each set's size and hash."""

    members: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray


def ngram_sets(texts: pa.Array, width: int) -> Sets:
    (words,), counts = word_hashes(texts, fold_case=True)
    (found,), row, _ = window_hashes([words], counts, width)
    starts = np.cumsum(counts) - counts
    for short in range(1, width):
        own = np.flatnonzero(counts == short)
        whole = np.zeros(len(own), np.uint64)
        for i in range(short):
            whole = whole * STEPS[0] + words[starts[own] + i]
        found, row = np.append(found, whole), np.append(row, own)
    found = mixed(found)
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    found, row = found[new], row[new]
    sizes = np.bincount(row, minlength=len(texts))
    hashes = np.zeros(len(texts), np.uint64)
    if len(row):
        hashes[sizes > 0] = np.add.reduceat(mixed(found + STEPS[1]), np.flatnonzero(np.diff(row, prepend=-1)))
    return Sets(found.view(np.int64), sizes, hashes.view(np.int64))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int64()))


def _marks(docs: DataFrame, like: Similarity) -> DataFrame:
    """For each document: id, key (a hash of the row), set, n, and the first n-grams of its set unless the task has met the set before."""
    fields = [("key", LongType()), ("set", LongType()), ("n", LongType()), ("first", ArrayType(LongType()))]
    schema = StructType([StructField("id", docs.schema["id"].dataType), *(StructField(name, kind) for name, kind in fields)])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for part in slices(batch, 2):
                sets = ngram_sets(part.column(2), like.width)
                if len(met) > REMEMBERED:
                    met.clear()
                new = np.array([not (own in met or met.add(own)) for own in sets.hashes.tolist()], bool)
                most = np.minimum(sets.sizes, like.spare(sets.sizes) + like.extra(sets.sizes)) * new
                place = np.arange(len(sets.members)) - np.repeat(np.cumsum(sets.sizes) - sets.sizes, sets.sizes)
                first = _lists(sets.members[place < np.repeat(most, sets.sizes)], most)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sets.hashes), pa.array(sets.sizes, pa.int64()), first], schema.names)

    return docs.select("id", "key", "text").mapInArrow(mark, schema)


def _meetings(marks: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Links (a, b) that join all sets which may be linked into groups."""
    ngrams = marks.select("set", F.explode("first").alias("ngram"))
    counts = ngrams.groupBy("ngram").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    # of one set: no more than a document's n-grams
    common = ngrams.join(counts, "ngram").groupBy("set").agg(F.array_sort(F.collect_set(F.struct("often", "ngram"))).alias("common"))
    smallest = F.ceil(F.col("n") * like.percent / 100)  # of all partners
    fewest = F.floor((smallest - F.ceil(smallest * like.percent / 100)) / 2) + 1
    rarest = F.slice("common", 1, (F.size("common") - fewest + 1).cast("int"))
    kept = common.join(sets, "set").where(F.size("common") >= fewest)
    chosen = kept.select("set", F.explode(rarest["ngram"]).alias("ngram")).checkpoint()
    heads = chosen.groupBy("ngram").agg(F.min("set").alias("head"))
    return chosen.join(heads, "ngram").where("set > head").select(F.col("set").alias("a"), F.col("head").alias("b")).distinct()


def _with_smallest(links: DataFrame) -> DataFrame:
    """(set, root) for all members of linked sets, the smallest too, from what `join_links` returns."""
    return links.unionAll(links.select("b", "b").distinct()).toDF("set", "root")


def _members(docs: DataFrame, keys: np.ndarray, width: int) -> DataFrame:
    """(set, n, ngrams) of the documents whose key may be in the filter `keys`."""
    filtered = docs.sparkSession.sparkContext.broadcast(keys)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(may_hold(filtered.value, batch.column(0).to_numpy())))
            for part in slices(chosen, 1):
                sets = ngram_sets(part.column(1), width)
                columns = [pa.array(sets.hashes), pa.array(sets.sizes, pa.int64()), _lists(sets.members, sets.sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["set", "n", "ngrams"])

    return docs.select("key", "text").mapInArrow(read, "set long, n long, ngrams array<long>")


def product_links(sizes: np.ndarray, ngrams: np.ndarray, percent: int) -> np.ndarray:
    """For each of some sets, the first one of its component; `ngrams` holds all their members one after another.

    Sets come in the order of their sizes.
    """
    _, column, count = np.unique(ngrams, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    row, column = row[count[column] > 1], column[count[column] > 1]
    starts = np.searchsorted(row, np.arange(len(sizes) + 1))
    label, at = np.arange(len(sizes)), np.zeros(len(count), np.int64)
    for first in range(0, len(sizes), ROWS):
        last = min(first + ROWS, len(sizes))
        others = np.arange(first + 1, np.searchsorted(sizes, sizes[last - 1] * 100 // percent, "right"))
        if (label[first:last] == label[first]).all():
            others = others[label[others] != label[first]]
        others = others[starts[others + 1] > starts[others]]
        own = slice(starts[first], starts[last])
        used = np.unique(column[own])
        at[used] = np.arange(1, len(used) + 1)
        block = np.zeros((len(used) + 1, last - first), np.uint8)
        block[at[column[own]], row[own] - first] = 1
        lengths = starts[others + 1] - starts[others]
        for some in np.split(others, np.flatnonzero(np.diff(np.cumsum(lengths) // BLOCK)) + 1):
            if not len(some):
                continue
            lengths = starts[some + 1] - starts[some]
            begin = np.cumsum(lengths) - lengths
            entries = np.arange(lengths.sum()) + np.repeat(starts[some] - begin, lengths)
            overlap = np.add.reduceat(block[at[column[entries]]], begin, axis=0, dtype=np.int64)
            both = sizes[some][:, None] + sizes[first:last] - overlap
            other, pivot = np.nonzero(100 * overlap >= percent * both)
            _join_sets(label, some[other], pivot + first)
        at[used] = 0
    return label


def _links(groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all linked sets of each group; its rows are (group, set, n, ngrams)."""

    def link(group: pa.Table) -> pa.Table:
        order = np.lexsort((group["set"].to_numpy(), group["n"].to_numpy()))
        group = group.take(pa.array(order)).combine_chunks()
        sets = group["set"].to_numpy()
        label = product_links(group["n"].to_numpy(), group["ngrams"].combine_chunks().flatten().to_numpy(), percent)
        ends = np.sort(np.stack([sets, sets[label]]), axis=0)
        return pa.table({"a": ends[1], "b": ends[0]}).filter(pa.array(ends[0] != ends[1]))

    return groups.groupBy("group").applyInArrow(link, "a long, b long").distinct()


def join_documents(
    docs: DataFrame, like: Similarity = Similarity(), block: int = BLOCK, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For each document: id, n_shingles (the size of its set) and component_id, the smallest id it is linked to, itself included."""
    shared_root(docs.sparkSession)
    own, text = docs[id_column], docs[text_column]
    docs = docs.select(own.alias("id"), F.xxhash64(own, text).alias("key"), text.alias("text"))
    marks = _marks(docs, like).checkpoint()
    sets = marks.groupBy("set").agg(F.min("key").alias("key"), F.max("n").alias("n"), F.min("id").alias("least"))
    met = _with_smallest(join_links(_meetings(marks, sets.select("set", "n"), like))).join(sets.drop("least"), "set").checkpoint()
    # a group with many n-grams is dealt into parts, of which every two meet
    dealt = met.join(met.groupBy("root").agg(F.ceil(F.sum("n") / block).alias("parts")), "root")
    part = F.pmod(F.xxhash64("set"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct("root", F.least(part, other), F.greatest(part, other)))
    dealt = dealt.select("set", F.explode(pairs).alias("group"))
    members = _members(docs, key_filter(met, "key"), like.width).dropDuplicates(["set"])
    links = join_links(_links(members.join(dealt, "set"), like.percent))
    by_set = sets.join(links, sets["set"] == links["a"], "left").select("set", "least", F.coalesce("b", "set").alias("root"))
    smallest = by_set.groupBy("root").agg(F.min("least").alias("component"))
    of = by_set.join(smallest, "root").select("set", "component")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return marks.join(of, "set").select("id", F.col("n").alias("n_shingles"), component.alias("component_id"))
