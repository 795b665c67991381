"""The document index, bucketed by a hash of the id.

Each bucket lies whole in the newest segment that touched it, and a manifest names that segment for every bucket.  A
read is therefore a plain scan, without a shuffle.  A write reads only the buckets its ids fall into, replaces or
removes those documents, and writes these buckets as a new segment; all others stay where they are.

The manifest is written last, so a failed write changes nothing for readers, and repeating a write gives the same
documents.  Earlier segments and manifests stay readable.  The index expects one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelsync.operators.nesting import DOCUMENT_DDL, DOCUMENT_FIELDS
from reelsync.sinks.store import new_version, read_versions, write_version

# Buckets of a new index: choose them so that a bucket is a few hundred MB.
BUCKETS = 16


class DocumentIndex:
    """Documents keyed by ``id`` under ``root``; ``buckets`` counts when the whole index is written."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def segments(self) -> list[str | None]:
        """The segment that holds each bucket; None for a bucket without documents."""
        manifests = read_versions(self.spark, f"{self.root}/manifest", "segments array<string>", "version")
        newest = manifests.orderBy(F.col("version").desc()).first()
        return newest["segments"] if newest else []

    def _read(self, segments: list[str | None], buckets) -> DataFrame:
        paths = [f"{self.root}/segment={segments[b]}/bucket={b}" for b in buckets if segments[b]]
        if not paths:
            return self.spark.createDataFrame([], DOCUMENT_DDL)
        return self.spark.read.schema(DOCUMENT_DDL).parquet(*paths)

    def current(self) -> DataFrame:
        """Every document, once."""
        segments = self.segments()
        return self._read(segments, range(len(segments)))

    def write(self, docs: DataFrame, removed: DataFrame | None = None) -> str:
        """Insert or replace ``docs`` and remove the documents of ``removed(id)``; returns the segment's name.

        An id in both is written.
        """
        held = self.segments()
        if not held:
            return self.replace(docs)
        segment, ids = new_version(), docs.select("id")
        # Written first: the new segment's folders then name the buckets that these documents touch.
        self._add(docs, segment, len(held))
        touched = self._filled(segment)
        if removed is not None:
            ids = ids.unionByName(removed.select("id"))
            touched |= {row[0] for row in removed.select(_bucket(len(held))).distinct().collect()}
        self._add(self._read(held, sorted(touched)).join(ids, "id", "left_anti"), segment, len(held))
        return self._commit(segment, held, touched)

    def upsert(self, docs: DataFrame) -> str:
        """Insert or replace ``docs`` by id."""
        return self.write(docs)

    def replace(self, docs: DataFrame) -> str:
        """Make ``docs`` the whole index; returns the new segment's name."""
        segment = new_version()
        self._add(docs, segment, self.buckets)
        return self._commit(segment, [None] * self.buckets, range(self.buckets))

    def compact(self) -> str:
        """Write all buckets to one segment of one file each, with the number of buckets this index was opened with."""
        return self.replace(self.current().repartition(_bucket(self.buckets)))

    def _add(self, docs: DataFrame, segment: str, buckets: int) -> None:
        """Write ``docs`` to the buckets of a new segment, beside what it holds already."""
        # Each task adds a file to its documents' buckets: gathering a bucket in one task would shuffle every document again.
        (docs.select(*DOCUMENT_FIELDS, _bucket(buckets).alias("bucket")).write.mode("append").partitionBy("bucket")
         .option("compression", "zstd").parquet(f"{self.root}/segment={segment}"))

    def _filled(self, segment: str) -> set[int]:
        """The buckets a segment holds documents of, by the names of its folders."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/segment={segment}")
        found = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)
        names = [status.getPath().getName() for status in found]
        return {int(name.removeprefix("bucket=")) for name in names if name.startswith("bucket=")}

    def _commit(self, segment: str, held: list[str | None], touched) -> str:
        """Make a new segment the one that holds the ``touched`` buckets."""
        filled = self._filled(segment)
        segments = [(segment if b in filled else None) if b in touched else held[b] for b in range(len(held))]
        manifest = self.spark.createDataFrame([(segments,)], "segments array<string>")
        write_version(manifest.coalesce(1), f"{self.root}/manifest", "version", segment)
        return segment


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
