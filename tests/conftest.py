"""Shared fixtures: one local Spark session, the table folders, and result comparison helpers."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import TimestampType

TABLES = ("filmwork", "person", "genre", "person_filmwork", "genre_film_work", "content_changes",
          "movie_docs", "search_log", "sync_checkpoints")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.10g}"))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame, columns: list[str]) -> list:
    """Rows of ``df`` in ``columns`` order; timestamps collected as UTC epoch micros."""
    cols = []
    for c in columns:
        if isinstance(df.schema[c].dataType, TimestampType):
            cols.append(F.unix_micros(c).alias(c))
        else:
            cols.append(F.col(c))
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(("ts", r[c]) if isinstance(df.schema[c].dataType, TimestampType) and r[c] is not None
                         else _norm(r[c]) for c in columns))
    return out


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def same_rows(got: list, want: list) -> tuple[bool, str]:
    g, w = sorted(got, key=repr), sorted(want, key=repr)
    if g == w:
        return True, ""
    extra = [r for r in g if r not in w][:3]
    missing = [r for r in w if r not in g][:3]
    return False, f"{len(g)} vs {len(w)} rows; unexpected {extra}; missing {missing}"
