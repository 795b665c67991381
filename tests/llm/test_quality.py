"""The quality classifier on held-out rows, and the quality rules against plain counting."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from reelsync.llm import jobs, quality_classifier, quality_rules
from text_rows import texts_of


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([row["score"] for row in rows if row["quality"] == label] for label in (1, 0))
    assert sum(a > b for a in good for b in bad) / len(good) / len(bad) > 0.97
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5) for row in rows)


def test_scores_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (8, 0), (5, None), (None, 1), (99, 0), (15, 1)], "doc_id long, quality int")
    scored = jobs.with_quality(odd_docs, labels)
    assert scored.count() == odd_docs.count()
    assert scored.select("row.*").schema == odd_docs.schema
    empty = {row["score"] for row in scored.where("coalesce(trim(row.text), '') = ''").collect()}
    assert len(empty) == 1
    none = jobs.with_quality(odd_docs, labels.limit(0)).select("score").distinct().collect()
    assert [row["score"] for row in none] == [0.5]
    assert jobs.with_quality(odd_docs.limit(0), labels).count() == 0


def test_repetition_is_a_sign_of_its_own():
    known = quality_classifier._Runs()
    a, b = (set(quality_classifier.features(text, known).tolist()) for text in (b"ab ab ab ab", b"cd cd cd cd"))
    assert len(a & b) == 2  # the sign, and the pair of it


def brute_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {window for window, n in Counter(windows).items() if n > 1}
    repeated = len({i + j for i, window in enumerate(windows) if window in often for j in range(3)})
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, len(words) < 50 or 100 * repeated > 50 * len(words)


@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_counts(request, table):
    docs = request.getfixturevalue(table)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = docs.select("doc_id", quality_rules.judge(F.col("text")).alias("x")).select("doc_id", *(f"x.{name}" for name in names), "x.kept")
    rows = found.collect()
    assert sorted(repr(tuple(row)[:-1]) for row in rows) == sorted(repr((i, *brute_counts(text))) for i, text in texts_of(docs))
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert docs.limit(0).select(quality_rules.judge(F.col("text"))).count() == 0


def test_compression_limits():
    """Prose passes; repetition and encoded bytes, made up here, don't, be it in a stretch of a long text only."""
    pick, compressor = random.Random(3), ZstdCompressor(level=quality_rules.LEVEL)
    syllables = "the and ing er an on re en at ou ti es or ha st in".split()
    prose = " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(6000)).encode()
    noise = base64.b85encode(pick.randbytes(6000))
    fits = lambda text: quality_rules.in_band(text, compressor)[1]
    assert all(fits(prose[:n]) for n in (300, 2000, 9000, 30000))
    assert not fits(b"buy now " * 500) and not fits(noise)
    assert not fits(prose[:16384] + b"buy now " * 1024 + prose[16384:]) and not fits(prose[:16384] + noise + prose[16384:])
    for n in (4096, 12288):  # the stretch is the very end of the text, and shorter than a chunk
        assert fits(prose[:n]) and fits(prose[: n + 4000])
        assert not fits(prose[:n] + base64.b64encode(pick.randbytes(3000))) and not fits(prose[:n] + b"buy now " * 500)


def test_scoring_gives_up_what_other_tasks_left(spark, small_docs):
    """One worker first learns token ids, then scores, and at last says what it still keeps."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def learnt(texts):
        from reelsync.llm.token_ids import word_ids
        for text in texts.to_pylist():
            word_ids(path).of((text or "").encode())
        return texts

    def kept(scores):
        import pyarrow as pa
        from reelsync.llm.text import KEPT
        return pa.array([len(KEPT)] * len(scores), pa.int32())

    score = quality_classifier.score(F.arrow_udf(learnt, "string")("text"), np.zeros(quality_classifier.DIMENSIONS + 1))
    rows = small_docs.coalesce(1).select(F.arrow_udf(kept, "int")(score).alias("kept")).distinct().collect()
    assert [row["kept"] for row in rows] == [0]
