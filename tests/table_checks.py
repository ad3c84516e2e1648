"""Test tables by name, and comparison of DataFrames with reference SQL run by DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(DATA_DIR, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, Decimal)):
        return Decimal(value).quantize(Decimal("0.000001"))
    if isinstance(value, float):
        return Decimal(repr(round(value, 6))).quantize(Decimal("0.000001"))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The DataFrame holds exactly the rows (as a multiset) of ``sql`` run by DuckDB over ``folder``."""
    got = normalized(df.collect())
    want = normalized(duck(folder).sql(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
