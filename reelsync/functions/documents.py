"""JSON form of a search document: encode for bulk payloads, decode and type-check index bodies.

Decoding uses Spark's VARIANT type, which keeps the JSON type of every value, so a
rating written as a string is told apart from a number (``from_json`` would coerce it).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from reelsync.operators.nesting import DOCUMENT_FIELDS

# Declared fields of an index document and the JSON type each must have.
STRING_FIELDS = ("id", "title", "description")
NUMBER_FIELDS = ("imdb_rating",)
STRING_LIST_FIELDS = ("genre", "director", "actors_names", "writers_names")
RECORD_LIST_FIELDS = ("actors", "writers")
RECORD_FIELDS = ("id", "name")
OPTIONAL_FIELDS = ("description",)

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def to_json_text(doc: Column) -> Column:
    """Encode a struct as JSON text, writing NULL fields as ``null`` rather than omitting them."""
    return F.to_json(doc, {"ignoreNullFields": "false"})


def document_struct() -> Column:
    return F.struct(*[F.col(f) for f in DOCUMENT_FIELDS])


def parsed_body(body: Column) -> Column:
    """Body as VARIANT when it is a JSON object and nothing else, else NULL.

    The parser stops after the first value, so the body is read as the first of exactly two
    elements of an array: text behind the object then breaks the array or adds elements.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]"))), "$", "array<variant>")
    first = F.get(items, F.lit(0))
    return F.when((F.size(items) == 2) & F.schema_of_variant(first).startswith("OBJECT"), first)


def field(v: Column, name: str) -> Column:
    """Raw VARIANT value of a top-level field (SQL NULL when absent)."""
    return F.try_variant_get(v, f'$["{name}"]', "variant")


def is_json_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_string(value: Column) -> Column:
    return _kind(value) == F.lit("STRING")


def _is_number(value: Column) -> Column:
    k = _kind(value)
    return k.isin(*_NUMBER_TYPES) | k.startswith("DECIMAL")


def _elements(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _is_string_list(value: Column) -> Column:
    items = _elements(value)
    return items.isNotNull() & F.forall(items, lambda e: is_json_null(e) | _is_string(e))


def _record_ok(e: Column) -> Column:
    ok = _kind(e).startswith("OBJECT")
    for name in RECORD_FIELDS:
        inner = field(e, name)
        ok = ok & (is_json_null(inner) | _is_string(inner))
    return ok


def _is_record_list(value: Column) -> Column:
    items = _elements(value)
    return items.isNotNull() & F.forall(items, lambda e: is_json_null(e) | _record_ok(e))


def well_typed(v: Column, name: str) -> Column:
    """True when field ``name`` is present, non-null and of its declared JSON type."""
    value = field(v, name)
    if name in STRING_FIELDS:
        check = _is_string(value)
    elif name in NUMBER_FIELDS:
        check = _is_number(value)
    elif name in STRING_LIST_FIELDS:
        check = _is_string_list(value)
    else:
        check = _is_record_list(value)
    return ~is_json_null(value) & F.coalesce(check, F.lit(False))


def typed_field(v: Column, name: str) -> Column:
    """Field ``name`` in the document model's type; NULL when absent, null or of the wrong type."""
    value = field(v, name)
    if name in STRING_FIELDS:
        out = F.try_variant_get(value, "$", "string")
    elif name in NUMBER_FIELDS:
        out = F.try_variant_get(value, "$", "double")
    elif name in STRING_LIST_FIELDS:
        out = F.try_variant_get(value, "$", "array<string>")
    else:
        out = F.transform(_elements(value), lambda e: F.when(~is_json_null(e), F.struct(
            F.try_variant_get(field(e, "id"), "$", "string").alias("id"),
            F.try_variant_get(field(e, "name"), "$", "string").alias("name"))))
    return F.when(well_typed(v, name), out)


PARSED = "_parsed_body"


def with_parsed_body(df, body: str = "body"):
    """Add the parsed body (VARIANT, NULL unless a JSON object) as a column, parsed once per row.

    Every decoding and checking expression below reads this column instead of
    parsing the text again.
    """
    return df.withColumn(PARSED, parsed_body(F.col(body)))


def decoded_fields(names=DOCUMENT_FIELDS) -> list[Column]:
    """``parsed`` flag plus every document field, read from the parsed body column."""
    v = F.col(PARSED)
    return [v.isNotNull().alias("parsed")] + [typed_field(v, n).alias(n) for n in names]


def schema_problems(body: Column) -> Column:
    """Sorted problem codes of one index body (parsed body column required); empty when it conforms.

    'syntax' alone when the body is not a JSON object; otherwise 'extra:NAME',
    'extra:actors.NAME' / 'extra:writers.NAME', 'missing:NAME' and 'type:NAME'.
    """
    v = F.col(PARSED)
    declared = F.array(*[F.lit(f) for f in DOCUMENT_FIELDS])
    top_extra = F.transform(F.array_except(F.json_object_keys(body), declared),
                            lambda k: F.concat(F.lit("extra:"), k))
    problems = [top_extra]
    for list_name in RECORD_LIST_FIELDS:
        items = _elements(field(v, list_name))
        keys = F.flatten(F.transform(
            F.filter(items, lambda e: _kind(e).startswith("OBJECT")),
            lambda e: F.coalesce(F.json_object_keys(F.to_json(e)), F.array().cast("array<string>"))))
        nested_extra = F.array_except(F.coalesce(keys, F.array().cast("array<string>")),
                                      F.array(*[F.lit(f) for f in RECORD_FIELDS]))
        problems.append(F.transform(nested_extra, lambda k: F.concat(F.lit(f"extra:{list_name}."), k)))
    flags = []
    for name in DOCUMENT_FIELDS:
        value = field(v, name)
        if name not in OPTIONAL_FIELDS:
            flags.append(F.when(is_json_null(value), F.lit(f"missing:{name}")))
        flags.append(F.when(~is_json_null(value) & ~well_typed(v, name), F.lit(f"type:{name}")))
    problems.append(F.array_compact(F.array(*flags)))
    merged = F.array_sort(F.array_distinct(F.concat(*problems)))
    return F.when(v.isNull(), F.array(F.lit("syntax"))).otherwise(merged)
