"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest

from reelsync.plans import catalogue, sketches
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_affected_estimate_within_five_percent(spark, folder):
    root = data_dir(folder)
    exact = {"filmwork": 0, "person": 0, "genre": 0, "all": 0}
    for r in catalogue.affected_films(spark, root).collect():
        exact["all"] += 1
        exact["filmwork"] += r["by_film"]
        exact["person"] += r["by_person"]
        exact["genre"] += r["by_genre"]
    est = {r["cause"]: r["estimate"] for r in sketches.approx_affected_count(spark, root).collect()}
    for cause, value in exact.items():
        if value == 0:
            assert est[cause] == 0
        else:
            assert abs(est[cause] - value) <= 0.05 * value, cause


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    n = con.execute("select count(*) from person_filmwork").fetchall()[0][0]
    counts = dict(con.execute("select person_id, count(*) from person_filmwork group by 1").fetchall())
    got = {r["person_id"]: r for r in sketches.credit_heavy_hitters(spark, root).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n for p in got)
    assert all(abs(r["est_rows"] - counts[p]) <= 0.001 * n for p, r in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_percentiles_rank_bounds(spark, folder):
    root = data_dir(folder)
    ratings = sorted(v for (v,) in duck(root).execute(
        "select rating from filmwork where rating is not null").fetchall())
    n = len(ratings)
    for r in sketches.rating_percentiles(spark, root).collect():
        p = r["p"]
        lo, hi = (p - 0.01) * n, (p + 0.01) * n
        ranks = [i + 1 for i, v in enumerate(ratings) if v == r["value"]]
        assert any(lo <= k <= hi for k in ranks), p


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_queries_within_five_percent(spark, folder):
    root = data_dir(folder)
    exact = dict(((k, d), c) for k, d, c in duck(root).execute(
        "select kind, cast(searched_at as date), count(distinct q) from (select kind, searched_at, "
        "trim(regexp_replace(lower(query_text), '\\s+', ' ', 'g')) as q from search_log) "
        "where q is not null and q <> '' group by 1, 2").fetchall())
    got = {(r["kind"], r["day"]): r["estimate"] for r in sketches.approx_distinct_queries(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
