"""Rows for the text operators' tests."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Made up for the tests: copies, case variants, shared passages, odd white space, long, empty and null texts.
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
ODD_ROWS = [
    (1, "Alpha beta  gamma"), (2, "alpha BETA  gamma"), (3, "Alpha beta gamma"), (4, ""), (5, None), (6, " \n\t"), (7, "É été É"), (8, "é été é"),
    (9, f"start {PASSAGE} end"), (10, f"other\n{PASSAGE}\nrest of it"), (11, PASSAGE), (12, "word " * 3000), (13, "word " * 3000 + "more"),
    (14, "don't stop 123 *** naïve Ⅷ \x1cx y z ΣΑΣ İstanbul é"), (15, "<|endoftext|> ordinary"), (15, "<|endoftext|> ordinary"), (15, "same id, other text"),
    (None, "Alpha beta  gamma"), (None, "no id"), (16, "日本語のテキスト 🙂🙂 تجربة"),
]


def texts_of(docs: DataFrame) -> list[tuple]:
    return [(row["doc_id"], row["text"] or "") for row in docs.select("doc_id", "text").collect()]
