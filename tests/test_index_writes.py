"""How documents reach the files of the index."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelsync.operators.nesting import DOCUMENT_FIELDS
from reelsync.sinks.index import DocumentIndex
from tests.test_search_names import documents


def test_a_write_leaves_documents_in_their_tasks(spark, tmp_path):
    """Documents that come in several partitions add a file each to a bucket; compacting leaves one."""
    index = DocumentIndex(spark, str(tmp_path / "index"), buckets=1)
    files = lambda: len(index.current().inputFiles())
    index.replace(documents(spark, {f"film {i}": "new" for i in range(60)}).repartition(3))
    assert files() == 3
    index.compact()
    assert files() == 1 and index.current().count() == 60


def test_a_write_reads_documents_once_besides_their_ids(spark, tmp_path):
    """Which buckets they touch takes no further pass over them."""
    index = DocumentIndex(spark, str(tmp_path / "index"), buckets=4)
    index.replace(documents(spark, {f"film {i}": "old" for i in range(30)}))
    seen = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    new = documents(spark, {f"film {i}": "new" for i in range(20, 40)})
    index.upsert(new.select("id", "title").mapInPandas(counted, "id string, title string").select(
        *[F.col(name) if name in ("id", "title") else F.lit(None).cast(new.schema[name].dataType).alias(name) for name in DOCUMENT_FIELDS]))
    assert seen.value == 2 * 20
    assert {row["id"]: row["title"] for row in index.current().collect()} == {f"film {i}": "old" if i < 20 else "new" for i in range(40)}


def test_odd_ids_are_written_as_they_come(spark, tmp_path):
    """NULL ids never replace each other, a document given twice stays twice, and writing nothing changes nothing."""
    index = DocumentIndex(spark, str(tmp_path / "index"), buckets=4)
    index.replace(documents(spark, {None: "first", "a": "old", "b": "kept"}))
    twice = documents(spark, {None: "second", "a": "new"})
    index.upsert(twice.unionByName(twice.where("id = 'a'")))
    index.upsert(documents(spark, {}))
    held = sorted((row["id"] or "", row["title"]) for row in index.current().collect())
    assert held == [("", "first"), ("", "second"), ("a", "new"), ("a", "new"), ("b", "kept")]
