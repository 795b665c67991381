"""Exact de-duplication by sorting texts so that equal ones become neighbours.

Sampled splitters deal the documents into ranges of their normalised text (A-Z lower-cased). Each range
is sorted on disk where it does not fit in memory, and a text belongs to its neighbour's group when the
whole texts are equal. The ranges are cut on the text's two ends and its length, which cost little to
compute for the sampling pass; the sort compares whole texts.

Copies of one text share a range. Where such a range would hold a large part of the table, its documents are
sliced by identifier, each slice is grouped as above, and the slices' groups meet by SHA-256 digest.

Nulls, ties and odd rows: a null text counts as empty, so null and empty texts are copies of each other.
A null identifier loses against any other. Of rows that repeat text and identifier, any one stays. An
empty table gives an empty result, and further columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.llm.text import lower_ascii

#: Characters of each end of a text that ranges are cut on.
END = 48
#: A range key is sliced when this many documents share it, and only the MOST_SLICED most frequent ones.
SLICED_FROM = 4096
MOST_SLICED = 256
SLICES = 32


def _range_key(text: Column) -> list[Column]:
    return [lower_ascii(F.substring(text, 1, END)), F.octet_length(text), lower_ascii(F.substring(text, -END, END))]


def _frequent_keys(text: Column, docs: DataFrame) -> list[int]:
    """Hashes of the range keys that many documents share: MOST_SLICED at most."""
    counts = docs.groupBy(F.xxhash64(*_range_key(text)).alias("key")).count()
    top = counts.where(F.col("count") >= SLICED_FROM).orderBy(F.desc("count")).limit(MOST_SLICED)
    return [row["key"] for row in top.collect()]


def _grouped(docs: DataFrame, id_column: str, text_column: str, keep: str) -> tuple[DataFrame, DataFrame]:
    """Whole groups, and groups of slices: row, id, digest, slice, best (id), size and rank (1: the best row)."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(docs[text_column], F.lit(""))
    frequent = _frequent_keys(text, docs)
    sliced = F.xxhash64(*_range_key(text)).isin(frequent) if frequent else F.lit(False)
    slice_of = F.pmod(F.xxhash64(docs[id_column]), F.lit(SLICES)).cast("int")

    def group(part: DataFrame, *slice_column: Column) -> DataFrame:
        keys = [key.alias(f"key{i}") for i, key in enumerate([*_range_key(text), *slice_column])]
        names = [f"key{i}" for i in range(len(keys))]
        ranges = part.select(F.struct("*").alias("row"), docs[id_column].alias("id"), *keys).repartitionByRange(*names)
        ranges = ranges.withColumn("norm", lower_ascii(F.coalesce(F.col("row")[text_column], F.lit(""))))
        first = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
        ranked = Window.partitionBy(*names, "norm").orderBy(first)
        whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return ranges.select(
            "row", "id", (F.col(names[-1]) if slice_column else F.lit(0)).alias("slice"), F.sha2("norm", 256).alias("digest"),
            F.first("id").over(whole).alias("best"), F.count(F.lit(1)).over(whole).alias("size"),
            F.row_number().over(ranked).alias("rank"),
        )

    return group(docs.where(~sliced)), group(docs.where(sliced), slice_of)


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """For each document: id, keep_id (the identifier that stays of its group), group_size, kept, text_sha256."""
    whole, slices = _grouped(docs, id_column, text_column, keep)
    best = F.min if keep == "smallest" else F.max
    slices = slices.drop("row")
    totals = slices.groupBy("digest").agg(best("best").alias("best"), F.count(F.lit(1)).alias("size"))
    spread = totals.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    met = slices.drop("best", "size").join(spread, ["digest", "slice"])
    result = [
        F.col("id"), F.col("best").alias("keep_id"), F.col("size").alias("group_size"),
        ((F.col("rank") == 1) & F.col("id").eqNullSafe(F.col("best"))).alias("kept"), F.col("digest").alias("text_sha256"),
    ]
    return whole.select(*result).unionAll(met.select(*result))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents that stay, one of each group of equal texts, with all their columns."""
    whole, slices = _grouped(docs, id_column, text_column, keep)
    first = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    last = slices.where("rank = 1").withColumn("rank", F.row_number().over(Window.partitionBy("digest").orderBy(first)))
    return whole.where("rank = 1").select("row.*").unionAll(last.where("rank = 1").select("row.*"))
