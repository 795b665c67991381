"""Comparing the index with a rebuild."""

from __future__ import annotations

from reelsync.operators.index_dump import convergence
from tests.test_search_names import documents


def test_convergence_compares_small_digests(spark):
    """Documents made up for the test: equal, different, NULL against an empty text, and held on one side only."""
    held = {"same": "a", "changed": "a", "blank": None, "old": "a"}
    merged, rebuilt = documents(spark, held), documents(spark, {"same": "a", "changed": "b", "blank": "", "new": "a"})
    found = convergence(merged, rebuilt)
    assert {row["id"]: tuple(row)[1:] for row in found.collect()} == {
        "same": (True, True, True), "changed": (True, True, False), "blank": (True, True, False), "old": (True, False, False), "new": (False, True, False)}
    join = found._jdf.queryExecution().optimizedPlan().toString().split("Join FullOuter")[1]
    assert join.count("sha2(") == 2
