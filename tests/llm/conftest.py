"""Fixtures of the text operators' tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

from text_rows import ODD_ROWS


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """The odd rows, with further columns that bear names the operators use themselves."""
    rows = [(i, text, "en", n, 0.5, "x") for n, (i, text) in enumerate(ODD_ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, rank int, size double, row string").repartition(3)


@pytest.fixture(scope="session")
def small_docs(spark) -> DataFrame:
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    return os.environ["TOKENIZER_DIR"]
