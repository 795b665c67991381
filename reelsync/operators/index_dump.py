"""The index as last written: decode JSON bodies, pick current versions, compare with a rebuild."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from reelsync.functions.documents import decoded_fields, schema_problems, with_parsed_body
from reelsync.operators.nesting import DOCUMENT_FIELDS

CONTENT_FIELDS = DOCUMENT_FIELDS[1:]


def distinct_versions(dump: DataFrame) -> DataFrame:
    """One row per distinct dump row (rows equal in doc_id and indexed_at are copies)."""
    return dump.groupBy("doc_id", "indexed_at").agg(F.first("body").alias("body"))


def decode(dump: DataFrame) -> DataFrame:
    """``doc_id, indexed_at, parsed`` and the ten document fields decoded from ``body``."""
    return with_parsed_body(distinct_versions(dump)).select("doc_id", "indexed_at", *decoded_fields())


def newest_versions(dump: DataFrame) -> DataFrame:
    """``doc_id, indexed_at, body`` of the newest version per id (a pre-aggregated max_by)."""
    return (dump.groupBy("doc_id")
            .agg(F.max_by("body", "indexed_at").alias("body"), F.max("indexed_at").alias("indexed_at")))


def versions_at(dump: DataFrame, moment: Column) -> DataFrame:
    """``doc_id, indexed_at, body`` that the index held at ``moment``, and ``latest``, the body it holds now.

    The first two are NULL for an id that was added later.
    """
    then = F.when(F.col("indexed_at") <= moment, F.col("indexed_at"))
    return dump.groupBy("doc_id").agg(F.max(then).alias("held_at"), F.max_by("body", then).alias("held"),
                                      F.max_by("body", "indexed_at").alias("latest")).select(
        "doc_id", F.col("held_at").alias("indexed_at"), F.col("held").alias("body"), "latest")


def rollback_writes(versions: DataFrame) -> DataFrame:
    """The writes that take the index back to what ``versions_at`` found: ``doc_id, action, indexed_at, body``."""
    added = F.col("indexed_at").isNull()
    action = F.when(added, F.lit("delete")).otherwise(F.lit("index"))
    return (versions.where(added | ~F.col("body").eqNullSafe(F.col("latest")))
            .select("doc_id", action.alias("action"), "indexed_at", "body"))


def current_documents(dump: DataFrame) -> DataFrame:
    """The documents the index holds now: newest version per id, decoded."""
    return with_parsed_body(newest_versions(dump)).select("doc_id", "indexed_at", *decoded_fields())


def version_history(dump: DataFrame) -> DataFrame:
    """``doc_id, versions, copies, first_at, last_at`` per indexed id."""
    return dump.groupBy("doc_id").agg(
        F.countDistinct("indexed_at").alias("versions"), F.count(F.lit(1)).alias("copies"),
        F.min("indexed_at").alias("first_at"), F.max("indexed_at").alias("last_at"))


def strict_schema_check(dump: DataFrame) -> DataFrame:
    """``doc_id, indexed_at, problems`` for every distinct dump row that breaks the model.

    The problems are computed inside the de-duplicating aggregation, so the filter on
    them reads an aggregate result and cannot be pushed below it (which would
    re-evaluate the whole check, JSON parse included, inside the filter).
    """
    parsed = with_parsed_body(dump)
    checked = parsed.groupBy("doc_id", "indexed_at").agg(
        F.first(schema_problems(F.col("body"))).alias("problems"))
    return checked.where(F.size("problems") > 0)


def same_document(left: str, right: str, fields=DOCUMENT_FIELDS):
    """All ``fields`` equal between struct columns ``left`` and ``right`` (NULL equals NULL)."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}")) for f in fields])


def content_digest() -> Column:
    """SHA-256 of a document's content fields: equal for equal documents, and far smaller to shuffle.

    The JSON names every field, NULL ones too.  Adding 0.0 makes -0.0 and 0.0 alike, as they are to ``=``.
    """
    fields = [(F.col(name) + F.lit(0.0)).alias(name) if name == "imdb_rating" else F.col(name) for name in CONTENT_FIELDS]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256))


def reconcile(index_docs: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """``id, status``: missing (source only), orphan (index only), same or stale."""
    left = index_docs.select(F.col("doc_id").alias("id"),
                             F.struct("parsed", *DOCUMENT_FIELDS).alias("ix"))
    right = rebuilt.select("id", F.struct(*DOCUMENT_FIELDS).alias("rb"))
    joined = left.join(right, "id", "full")
    status = (F.when(F.col("ix").isNull(), F.lit("missing"))
              .when(F.col("rb").isNull(), F.lit("orphan"))
              .when(F.col("ix.parsed") & same_document("ix", "rb"), F.lit("same"))
              .otherwise(F.lit("stale")))
    return joined.select("id", status.alias("status"))


def repairs(index_docs: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The writes that turn the index into ``rebuilt``: ``id, action`` and the content fields.

    ``index`` writes a document that the index lacks or holds differently, ``delete`` (all other
    fields NULL) removes one that has no valid film any more.  Equal documents give no row.
    """
    left = index_docs.select(F.col("doc_id").alias("id"), F.struct("parsed", *DOCUMENT_FIELDS).alias("ix"))
    joined = left.join(rebuilt.select("id", F.struct(*DOCUMENT_FIELDS).alias("rb")), "id", "full")
    same = F.coalesce(F.col("ix.parsed") & same_document("ix", "rb"), F.lit(False))
    action = F.when(F.col("rb").isNull(), F.lit("delete")).otherwise(F.lit("index"))
    return joined.where(F.col("rb").isNull() | ~same).select("id", action.alias("action"), *[f"rb.{name}" for name in CONTENT_FIELDS])


def repaired(index_docs: DataFrame, writes: DataFrame) -> DataFrame:
    """The documents of the index after ``writes``."""
    kept = index_docs.withColumn("id", F.col("doc_id")).join(writes.select("id"), "id", "left_anti")
    return kept.select(*DOCUMENT_FIELDS).unionByName(writes.where("action = 'index'").select(*DOCUMENT_FIELDS))


def merge_documents(current: DataFrame, new_docs: DataFrame) -> DataFrame:
    """``id, origin`` plus content fields: new documents replace whole, others are kept."""
    new = new_docs.select("id", F.lit("new").alias("origin"), *CONTENT_FIELDS)
    kept = (current.select(F.col("doc_id").alias("id"), *CONTENT_FIELDS)
            .join(new_docs.select("id"), "id", "left_anti")
            .select("id", F.lit("kept").alias("origin"), *CONTENT_FIELDS))
    return new.unionByName(kept)


def convergence(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """``id, in_incremental, in_rebuild, agrees`` between an incrementally kept index and a rebuild."""
    left = merged.select("id", content_digest().alias("inc"))
    right = rebuilt.select("id", content_digest().alias("rb"))
    joined = left.join(right, "id", "full")
    agrees = F.coalesce(F.col("inc") == F.col("rb"), F.lit(False))
    return joined.select("id", F.col("inc").isNotNull().alias("in_incremental"),
                         F.col("rb").isNotNull().alias("in_rebuild"), agrees.alias("agrees"))
