"""Index jobs without a SQL statement, checked against a plain-Python decoding of the dump."""

from __future__ import annotations

import json

import pytest

from reelsync.operators.nesting import DOCUMENT_FIELDS
from reelsync.plans import index, reference_sql
from tests.conftest import _norm, data_dir, duck

STRINGS = ("id", "title", "description")
STRING_LISTS = ("genre", "director", "actors_names", "writers_names")


def decode_body(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None

    def typed(name):
        value = doc.get(name)
        if name in STRINGS:
            return value if isinstance(value, str) else None
        if name == "imdb_rating":
            return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
        if not isinstance(value, list):
            return None
        if name in STRING_LISTS:
            return value if all(v is None or isinstance(v, str) for v in value) else None
        out = []
        for v in value:
            if v is None:
                out.append(None)
                continue
            if not isinstance(v, dict) or any(v.get(k) is not None and not isinstance(v.get(k), str)
                                              for k in ("id", "name")):
                return None
            out.append({"id": v.get("id"), "name": v.get("name")})
        return out
    return {name: typed(name) for name in DOCUMENT_FIELDS}


def current_index(folder):
    rows = duck(folder).execute("select doc_id, body, indexed_at from movie_docs").fetchall()
    newest = {}
    for doc_id, body, at in rows:
        if doc_id not in newest or at > newest[doc_id][1]:
            newest[doc_id] = (body, at)
    return {doc_id: decode_body(body) for doc_id, (body, _) in newest.items()}


def rebuilt(folder):
    cur = duck(folder).execute(reference_sql("valid_documents"))
    cols = [d[0] for d in cur.description]
    return {r[0]: dict(zip(cols, r)) for r in cur.fetchall()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_matches_brute_force(spark, folder):
    root = data_dir(folder)
    ix, rb = current_index(root), rebuilt(root)
    want = {}
    for key in set(ix) | set(rb):
        if key not in ix:
            want[key] = "missing"
        elif key not in rb:
            want[key] = "orphan"
        elif ix[key] is not None and all(_norm(ix[key][f]) == _norm(rb[key][f]) for f in DOCUMENT_FIELDS):
            want[key] = "same"
        else:
            want[key] = "stale"
    got = {r["id"]: r["status"] for r in index.index_reconciliation(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, folder):
    root = data_dir(folder)
    rows = {(r["doc_id"], r["indexed_at"]): r for r in index.document_json_decode(spark, root).collect()}
    bodies = {}
    for doc_id, body, at in duck(root).execute("select doc_id, body, indexed_at from movie_docs").fetchall():
        bodies[(doc_id, at)] = body
    assert len(rows) == len(bodies)
    got_by_key = {(k[0], _norm(k[1])): v for k, v in rows.items()}
    for (doc_id, at), body in bodies.items():
        row = got_by_key[(doc_id, _norm(at))]
        expected = decode_body(body)
        assert row["parsed"] == (expected is not None)
        for f in DOCUMENT_FIELDS:
            assert _norm(row[f]) == _norm(None if expected is None else expected[f]), (doc_id, f)


def test_upsert_keeps_old_and_takes_new(spark):
    root = data_dir("sf0.01")
    ix = current_index(root)
    new_ids = {r["id"] for r in index.sync.sync_cycle_job(spark, root).select("id").collect()}
    merged = {r["id"]: r for r in index.document_upsert(spark, root).collect()}
    assert set(merged) == set(ix) | new_ids
    for key, row in merged.items():
        assert row["origin"] == ("new" if key in new_ids else "kept")
        if key not in new_ids:
            old = ix[key]
            for f in DOCUMENT_FIELDS[1:]:
                assert _norm(row[f]) == _norm(None if old is None else old[f])


DECLARED = set(DOCUMENT_FIELDS)


def problems_of(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return ["syntax"]
    if not isinstance(doc, dict):
        return ["syntax"]
    out = {f"extra:{k}" for k in doc if k not in DECLARED}
    for name in ("actors", "writers"):
        value = doc.get(name)
        if isinstance(value, list):
            for v in value:
                if isinstance(v, dict):
                    out |= {f"extra:{name}.{k}" for k in v if k not in ("id", "name")}
    typed = decode_body(body)
    for name in DOCUMENT_FIELDS:
        present = doc.get(name) is not None
        if not present and name != "description":
            out.add(f"missing:{name}")
        if present and typed[name] is None:
            out.add(f"type:{name}")
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_check_matches_brute_force(spark, folder):
    root = data_dir(folder)
    want = {}
    for doc_id, body, at in duck(root).execute("select doc_id, body, indexed_at from movie_docs").fetchall():
        p = problems_of(body)
        if p:
            want[(doc_id, _norm(at))] = p
    got = {(r["doc_id"], _norm(r["indexed_at"])): r["problems"]
           for r in index.strict_schema_check(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_documents_match_brute_force(spark, folder):
    root = data_dir(folder)
    want = current_index(root)
    got = {r["doc_id"]: r for r in index.current_index_documents(spark, root).collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        assert row["parsed"] == (want[key] is not None)
        for f in DOCUMENT_FIELDS[1:]:
            assert _norm(row[f]) == _norm(None if want[key] is None else want[key][f])
