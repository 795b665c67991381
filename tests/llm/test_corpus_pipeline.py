"""The pipeline's stages on a small table with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # made up for the test: a null text, an empty one, a repeated row and a null identifier
    odd = spark.createDataFrame([(900, None, "en", None, None), (901, "", "en", "s", 0), (None, "some text", None, "s", 9)], docs.schema)
    docs = docs.unionAll(odd).unionAll(docs.limit(1))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names, name
        assert stage(spark, docs.limit(0), folder).count() == 0
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 100
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() > 100
