"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("match_rows", "fixture_rows", "model_scores", "landed_files", "index_pages", "divisions",
          "odds_dictionary", "team_places", "places")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def multiset(rows) -> Counter:
    return Counter(_norm(tuple(r)) for r in rows)


def assert_same_rows(spark_rows, duck, limit: int = 5):
    a, b = multiset(spark_rows), multiset(duck)
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, (
        f"spark-only {sum(only_a.values())}: {list(only_a)[:limit]}\n"
        f"duckdb-only {sum(only_b.values())}: {list(only_b)[:limit]}"
    )
