"""Typed validation of documents and routing of rejects.

Every document field is required except ``description``.  Validation only adds an
``errors`` column (an array of rule codes, in a fixed order) and ``valid``; it never
drops rows, so accepted plus rejected always equals the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructType

from reelsync.functions.documents import document_struct, to_json_text
from reelsync.operators.nesting import DOCUMENT_DDL, DOCUMENT_FIELDS

# Required fields that can be NULL in a built document, in the order errors are listed.
NULLABLE_REQUIRED = ("imdb_rating", "title")


# Film column each of those document fields is copied from.
SOURCE_COLUMN = {"imdb_rating": "rating", "title": "title"}


def valid_film_rows(film: DataFrame) -> DataFrame:
    """Film rows whose documents pass validation, decided from the film columns alone.

    Every other required field is set by construction, so jobs that need only some
    document fields can skip building the rest.
    """
    cond = None
    for name in NULLABLE_REQUIRED:
        c = F.col(SOURCE_COLUMN[name]).isNotNull()
        cond = c if cond is None else cond & c
    return film.where(cond)


def with_errors(docs: DataFrame) -> DataFrame:
    """Add ``errors`` (failed rules, in order; empty when valid) and ``valid``."""
    errors = F.array_compact(F.array(*[
        F.when(F.col(name).isNull(), F.lit(f"missing:{name}")) for name in NULLABLE_REQUIRED]))
    return docs.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def typed_validation(docs: DataFrame) -> DataFrame:
    return with_errors(docs).select("id", "valid", "errors")


def accepted(checked: DataFrame) -> DataFrame:
    """Valid documents, ten fields."""
    return checked.where("valid").select(*DOCUMENT_FIELDS)


def rejects(checked: DataFrame) -> DataFrame:
    """Rejected documents for the quarantine: ``id, errors, payload`` (payload is JSON text)."""
    return checked.where(~F.col("valid")).select(
        "id", "errors", to_json_text(document_struct()).alias("payload"))


def schema_differences(actual: StructType, declared: StructType | None = None, prefix: str = "") -> list[str]:
    """Fields of ``actual`` the document model does not declare, as 'extra:PATH' codes.

    Compares nested structs (also inside arrays) by exact field name, so a frame that
    would silently lose fields on ``DataFrame.to(schema)`` is refused instead.
    """
    declared = declared or StructType.fromDDL(DOCUMENT_DDL)
    known = {f.name: f.dataType for f in declared.fields}
    problems = []
    for f in actual.fields:
        path = f"{prefix}{f.name}"
        if f.name not in known:
            problems.append(f"extra:{path}")
            continue
        a, d = f.dataType, known[f.name]
        while isinstance(a, ArrayType) and isinstance(d, ArrayType):
            a, d = a.elementType, d.elementType
        if isinstance(a, StructType) and isinstance(d, StructType):
            problems += schema_differences(a, d, f"{path}.")
    return sorted(problems)


def reject_reasons(rejected: DataFrame) -> DataFrame:
    """Rejected films per failure reason: ``error, films``."""
    return (rejected.select("id", F.explode("errors").alias("error"))
            .groupBy("error").agg(F.countDistinct("id").alias("films")))
