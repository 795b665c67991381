"""Decoding and strict checking of index bodies, on bodies written for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from reelsync.operators import index_dump
from reelsync.sources.catalog import SCHEMAS

AT = dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)

GOOD = {"id": "d1", "imdb_rating": 7.5, "genre": ["Drama", None], "title": "T", "description": None,
        "director": [], "actors_names": ["A"], "writers_names": [], "actors": [{"id": "p", "name": "A"}],
        "writers": []}

# Each body is made up for the test; the expected problems follow the strict model.
CASES = {
    "good": (json.dumps(GOOD), []),
    "no_description": (json.dumps({k: v for k, v in GOOD.items() if k != "description"}), []),
    "extra_top": (json.dumps({**GOOD, "rating": 1}), ["extra:rating"]),
    "extra_nested": (json.dumps({**GOOD, "actors": [{"id": "p", "name": "A", "role": "x"}]}),
                     ["extra:actors.role"]),
    "missing_title": (json.dumps({k: v for k, v in GOOD.items() if k != "title"}), ["missing:title"]),
    "null_title": (json.dumps({**GOOD, "title": None}), ["missing:title"]),
    "string_rating": (json.dumps({**GOOD, "imdb_rating": "7.5"}), ["type:imdb_rating"]),
    "number_title": (json.dumps({**GOOD, "title": 12}), ["type:title"]),
    "scalar_genre": (json.dumps({**GOOD, "genre": "Drama"}), ["type:genre"]),
    "cut_off": (json.dumps(GOOD)[:40], ["syntax"]),
    "array_body": ("[1, 2]", ["syntax"]),
    "case_matters": (json.dumps({**{k: v for k, v in GOOD.items() if k != "title"}, "Title": "T"}),
                     ["extra:Title", "missing:title"]),
}


@pytest.fixture(scope="module")
def dump(spark):
    rows = [(name, body, AT) for name, (body, _) in CASES.items()]
    rows.append(("good", CASES["good"][0], AT))  # an exact copy
    return spark.createDataFrame(rows, SCHEMAS["movie_docs"])


def test_strict_schema_problems(dump):
    got = {r["doc_id"]: r["problems"] for r in index_dump.strict_schema_check(dump).collect()}
    want = {name: problems for name, (_, problems) in CASES.items() if problems}
    assert got == want


def test_decode_keeps_types_and_flags_syntax(dump):
    rows = {r["doc_id"]: r for r in index_dump.decode(dump).collect()}
    assert len(rows) == len(CASES)
    assert rows["good"]["parsed"] and rows["good"]["imdb_rating"] == 7.5
    assert rows["good"]["genre"] == ["Drama", None]
    assert rows["good"]["actors"][0].asDict() == {"id": "p", "name": "A"}
    assert rows["string_rating"]["imdb_rating"] is None
    assert rows["number_title"]["title"] is None
    assert rows["extra_nested"]["actors"][0].asDict() == {"id": "p", "name": "A"}
    assert not rows["cut_off"]["parsed"] and rows["cut_off"]["id"] is None


def test_current_version_and_history(spark):
    older, newer = AT, AT + dt.timedelta(days=1)
    rows = [("d1", json.dumps({**GOOD, "title": "old"}), older), ("d1", json.dumps(GOOD), newer),
            ("d1", json.dumps(GOOD), newer)]
    dump = spark.createDataFrame(rows, SCHEMAS["movie_docs"])
    current = index_dump.current_documents(dump).collect()
    assert [(r["doc_id"], r["title"]) for r in current] == [("d1", "T")]
    history = index_dump.version_history(dump).collect()[0]
    assert (history["versions"], history["copies"]) == (2, 3)


def test_frame_schema_differences(spark):
    from pyspark.sql.types import StructType
    from reelsync.operators.nesting import DOCUMENT_DDL
    from reelsync.operators.validation import schema_differences
    declared = StructType.fromDDL(DOCUMENT_DDL)
    assert schema_differences(declared) == []
    wider = StructType.fromDDL(DOCUMENT_DDL.replace("actors array<struct<id:string,name:string>>",
                                                    "actors array<struct<id:string,name:string,role:string>>")
                               + ", rating double")
    assert schema_differences(wider) == ["extra:actors.role", "extra:rating"]
