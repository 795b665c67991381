"""JSON payloads and checkpoint text round-trip exactly."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reelsync.functions.timefmt import parse_checkpoint
from reelsync.plans import catalogue
from tests.conftest import _norm, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_payload_parses_back(spark, folder):
    root = data_dir(folder)
    docs = {r["id"]: r.asDict(recursive=True) for r in catalogue.film_documents(spark, root).collect()}
    rejected = catalogue.reject_quarantine(spark, root).collect()
    valid = {r["id"]: r["valid"] for r in catalogue.typed_validation(spark, root).collect()}
    assert sorted(r["id"] for r in rejected) == sorted(k for k, v in valid.items() if not v)
    for row in rejected:
        payload = json.loads(row["payload"])
        assert len(payload) == 10
        assert _norm(payload) == _norm(docs[row["id"]])
        assert row["errors"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checkpoint_text_parses_back(spark, folder):
    rendered = catalogue.checkpoint_format(spark, data_dir(folder))
    back = rendered.select("watermark", parse_checkpoint(F.col("text")).alias("parsed"), "text").collect()
    for r in back:
        assert r["parsed"] == r["watermark"]
        assert r["text"] is None or (r["text"].endswith("+00:00") and len(r["text"]) == 32)
