"""The skew-safe dimension join returns exactly what a plain join returns, whichever keys are salted."""

from __future__ import annotations

import pytest

from reelsync.operators import joins


@pytest.fixture(scope="module")
def tables(spark):
    # one hot key holding half of the rows, cold keys, a dangling key and a NULL key
    fact_rows = [(i, "hot") for i in range(500)] + [(1000 + i, f"k{i % 50}") for i in range(450)]
    fact_rows += [(2000, "dangling"), (2001, None)]
    fact = spark.createDataFrame(fact_rows, "row long, key string")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(50)], "key string, v string")
    return fact, dim


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("known", [None, [], ["hot", "k1"]])
def test_same_rows_as_plain_join(tables, how, known):
    fact, dim = tables
    got = joins.hot_key_join(fact, dim, "key", how, known_hot=known, salts=7)
    want = fact.join(dim, "key", how)
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def test_hot_keys_are_bounded_and_exact(tables):
    fact, _ = tables
    assert joins.hot_keys(fact, "key", 0.4) == ["hot"]
    assert len(joins.hot_keys(fact, "key", 0.01)) <= 100
