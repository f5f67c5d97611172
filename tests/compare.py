"""Helpers that compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from waybill.sources.schemas import ALL_DDL


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base_dir: str, sql: str, tables=tuple(ALL_DDL)) -> list[tuple]:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, ordered: bool = False) -> None:
    got = [tuple(r) for r in spark_rows]
    exp = [tuple(r) for r in expected_rows]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in exp]
        return
    g, e = normalise(got), normalise(exp)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} vs {len(exp)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
