"""Named jobs: one operator each, applied to a whole table of a folder of Parquet tables.

Each job takes a session and the folder, and returns one row per document or page. `tokenizers` names the
folder with the tokenizer files; it defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm import (
    byte_bpe, exact_dedup, fill_in_middle, html_text, ngram_join, packing, quality_classifier, quality_rules, sharding, simhash, substring_dedup,
    token_files, vector_codes,
)
from reelsync.session import new_run_folder, shared_root

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1
SEQUENCE = 4096
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring the classifier, and never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with the columns held_out, score and predicted behind their own, in a struct `row`."""
    weights = quality_classifier.fit(docs, labels.where(~_held_out(F.col("doc_id"))), "quality")
    scored = docs.select(F.struct("*").alias("row"), _held_out(docs["doc_id"]).alias("held_out"), quality_classifier.score(docs["text"], weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt from two thirds of the labelled ones."""
    scored = with_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("row.doc_id", "held_out", "score", "predicted")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and compression limits for each document, and whether it passes them."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", quality_rules.judge(docs["text"]).alias("found")).select("doc_id", "found.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, folder, "pages")
    found = pages.select("page_id", "url", html_text.main_text(pages["html"], html_text.fit(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z; the largest doc_id of each stays."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def pack_token_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Places for all documents' tokens in sequences of SEQUENCE tokens."""
    shared_root(docs.sparkSession)
    pieces = packing.token_pieces(docs, _tokenizer(WORD_TOKENIZER, tokenizers), SEQUENCE, END_ID)
    return packing.pack(pieces.checkpoint(), SEQUENCE).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into as few training sequences as the method finds."""
    return pack_token_pieces(_table(spark, folder, "documents"), tokenizers)


def byte_bpe_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each text's byte-level BPE ids, and of what they decode to."""
    docs = _table(spark, folder, "documents")
    return byte_bpe.encode_documents(docs, _tokenizer(BYTE_RANKS, tokenizers), with_ids=False).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages that an earlier document has are cut out."""
    cut = substring_dedup.cut_repeats(_table(spark, folder, "documents"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of documents whose SimHash fingerprints are near each other."""
    return simhash.find_near_copies(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def written_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids as bit-packed files under the session's shared folder, and read them back."""
    path = f"{new_run_folder(spark, 'token-ids')}/blocks"
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer(WORD_TOKENIZER, tokenizers), END_ID)
    return token_files.read_documents(spark, path).drop("ids").withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard out of SHARDS equal ones, by its doc_id, and its shard if there were one more."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), [1.0] * SHARDS)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each text rearranged for filling in its middle, and of the text restored from that."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", fill_in_middle.rearrange(docs["text"], docs["doc_id"]).alias("made"))
    restored = fill_in_middle.restore(F.col("made.output"), F.col("made.form"))
    return found.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
                        F.sha2("made.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each vector, how far it is off, and how far all vectors with the same label are."""
    shared_root(spark)
    vectors = _table(spark, folder, "embeddings")
    books = vector_codes.fit(vectors)
    found = vector_codes.encode(vectors, books).select("row.vec_id", "row.label", "code", "error").checkpoint()
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = F.sha2(F.lit(books.text()), 256).alias("codebooks_sha256")
    return found.join(by_label, found["label"].eqNullSafe(by_label["of"])).select("vec_id", "code", "error", "label_error", digest)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of documents linked by the word n-grams that they share."""
    return ngram_join.join_documents(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
