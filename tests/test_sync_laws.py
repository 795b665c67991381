"""Laws of the sync jobs on the sf0.01 tables: idle after one cycle, convergence, BM25 by hand."""

from __future__ import annotations

import math
import re

from reelsync.operators.nesting import DOCUMENT_FIELDS
from reelsync.plans import index, sync
from tests.conftest import _norm, data_dir


def test_second_cycle_is_idle(spark):
    rows = sync.sync_until_idle(spark, data_dir("sf0.01")).orderBy("cycle").collect()
    assert [r["idle"] for r in rows] == [False, True]
    assert rows[1]["loaded"] == 0 and rows[0]["loaded"] > 0


def test_convergence_agrees_with_its_two_sides(spark):
    root = data_dir("sf0.01")
    merged = {r["id"]: r for r in index.document_upsert(spark, root).collect()}
    rebuilt = {r["id"]: r for r in sync.full_rebuild_job(spark, root).collect()}
    got = {r["id"]: r for r in index.convergence_check(spark, root).collect()}
    assert set(got) == set(merged) | set(rebuilt)
    for key, row in got.items():
        assert row["in_incremental"] == (key in merged) and row["in_rebuild"] == (key in rebuilt)
        same = key in merged and key in rebuilt and all(
            _norm(merged[key][f]) == _norm(rebuilt[key][f]) for f in DOCUMENT_FIELDS[1:])
        assert row["agrees"] == same
    # every document the cycle rebuilt agrees with the rebuild
    assert all(got[k]["agrees"] for k, r in merged.items() if r["origin"] == "new")
