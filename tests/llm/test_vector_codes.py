"""Vector codes against plain loops over all entries."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from hypothesis import given, strategies as st

from reelsync.llm import jobs, vector_codes
from reelsync.llm.vector_codes import Cells


def usable(rows: list[tuple]) -> list[tuple]:
    return sorted((i, v) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))


def by_loops(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """Codes and errors by id, and all entries."""
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in usable(rows)]
    size = len(whole[0][1]) // parts
    books = [[v[p * size : p * size + size] for _, v in whole[:entries]] for p in range(parts)]
    nearest = lambda part, own: min((sum((a - b) ** 2 for a, b in zip(own, e)), n) for n, e in enumerate(books[part]))
    for turn in range(rounds + 1):
        found = {i: [nearest(p, v[p * size : p * size + size]) for p in range(parts)] for i, v in whole}
        if turn == rounds:
            return {i: ("".join(f"{n:02x}" for _, n in own), sum(d for d, _ in own)) for i, own in found.items()}, books
        for p in range(parts):
            for n in range(len(books[p])):
                members = [v[p * size : p * size + size] for i, v in whole if found[i][p][1] == n]
                if members:
                    books[p][n] = [sum(x) // len(members) for x in zip(*members)]


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(0, 0.2, 8)], i % 3 or None) for i in range(200)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(50)]
    rows += [(-1, None, 1), (-2, [], 2), (-3, [float("nan")] * 8, None), (-4, [math.inf] * 8, 1), (-5, [None] * 8, 1), (300, [0.0] * 7 + [None], 2)]
    return rows, spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, row string").repartition(4)


def test_equals_loops(vectors):
    rows, table = vectors
    books = vector_codes.fit(table, parts=4, entries=16, rounds=3)
    codes, entries = by_loops(rows, 4, 16, 3)
    assert books.entries.tolist() == entries
    found = vector_codes.encode(table, books).select("row.vec_id", "code", "error").collect()
    assert {row[0]: (row[1], row[2]) for row in found} == codes
    assert len(found) == len(codes)


def test_decoded_vectors_are_as_far_off_as_stated(vectors):
    _, table = vectors
    books = vector_codes.fit(table, parts=2, entries=32)
    found = vector_codes.encode(table, books)
    for row in found.select("row.embedding", "error", vector_codes.decode(found["code"], books).alias("again")).collect():
        whole, again = np.floor(np.array(row[0]) * 1024), np.floor(np.array(row[2]) * 1024)
        assert int(((whole - again) ** 2).sum()) == row["error"]


def test_no_usable_vector_and_other_lengths(spark):
    schema = "vec_id long, embedding array<float>, label int"
    broken = spark.createDataFrame([(1, None, 1), (2, [None], 1)], schema)
    assert vector_codes.encode(broken, vector_codes.fit(broken)).count() == 0
    mixed = spark.createDataFrame([(1, [0.5] * 6, 1), (2, [0.5], 1), (3, [1e30] * 6, 1)], schema)
    found = vector_codes.encode(mixed, vector_codes.fit(mixed)).select("row.vec_id", "error").collect()
    assert [tuple(row) for row in found] == [(1, 0), (3, 0)]


def test_job_sums_errors_by_label(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    found = jobs.vector_code_errors(spark, folder).collect()
    labels = {row["vec_id"]: row["label"] for row in rows}
    total = {}
    for row in found:
        total[labels[row["vec_id"]]] = total.get(labels[row["vec_id"]], 0) + row["error"]
    assert len(found) == len(usable([tuple(row) for row in rows]))
    assert all(row["label_error"] == total[labels[row["vec_id"]]] for row in found)
    assert len({row["codebooks_sha256"] for row in found}) == 1


@given(st.integers(1, 300), st.integers(0, 10**6))
def test_cells_lose_no_nearest_entry(width, seed):
    draw = np.random.default_rng(seed)
    entries, parts = draw.integers(-200, 200, (20, 3)), draw.integers(-300, 300, (50, 3))
    codes, errors = Cells(entries, width).assign(parts)
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert codes.tolist() == distances.argmin(axis=1).tolist()
    assert errors.tolist() == distances.min(axis=1).tolist()
