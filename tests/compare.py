"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb
import pandas as pd

SOURCE_TABLES = ("season_batting", "season_advanced", "pay_records", "season_floors",
                 "batting_players", "advanced_players", "pay_players")


def reference_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _rows(df: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    out = []
    for rec in df[list(columns)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else str(v) if not isinstance(v, (int, float)) else v) for v in row)


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, key: Sequence[str], rel: float = 1e-9, abs_tol: float = 1e-9
) -> None:
    """Same columns (by name), same number of rows and equal values per key."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(actual.columns)
    idx = [cols.index(k) for k in key]
    a_rows = sorted(_rows(actual, cols), key=lambda r: _key([r[i] for i in idx]))
    e_rows = sorted(_rows(expected, cols), key=lambda r: _key([r[i] for i in idx]))
    for ra, re_ in zip(a_rows, e_rows):
        for name, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (name, ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (name, ra, re_)
            else:
                assert va == ve, (name, ra, re_)
