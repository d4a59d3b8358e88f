"""Comparison helpers for the tests."""

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "customer_segments", "purchase_summaries"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if not isinstance(value, (list, tuple)) and not hasattr(value, "__len__") or isinstance(value, str):
        try:
            if pd.isna(value):
                return None
        except (TypeError, ValueError):
            pass
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    if type(value) is datetime.date:
        return datetime.datetime.combine(value, datetime.time())
    if hasattr(value, "item") and not isinstance(value, str):
        value = value.item()
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9, ordered=False):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va is ve, (i, c, va, ve)
                if va is None:
                    continue
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (i, c, va, ve, ra, re_)
            else:
                if hasattr(va, "item"):
                    va = va.item()
                if hasattr(ve, "item"):
                    ve = ve.item()
                assert va == ve, (i, c, va, ve, ra, re_)
