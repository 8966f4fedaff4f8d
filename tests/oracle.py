"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = [
    "case_extract",
    "delivery_lines",
    "forecast_plan",
    "qc_rules",
    "zip_state",
    "vendor_calls",
    "case_outcomes",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return _canon(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v.quantize(decimal.Decimal("0.000001")).normalize())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_canon(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def assert_same(sdf: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered_by: str | None = None) -> int:
    """Assert equal multisets of rows (and equal column names); returns the row count."""
    expected = con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)
    actual = sdf.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    if ordered_by is not None:
        i = list(actual.columns).index(ordered_by)
        got = [r[i] for r in a if r[i] is not None]
        assert got == sorted(got, reverse=True), f"{ordered_by} is not in descending order"
    a_sorted, e_sorted = sorted(a, key=_key), sorted(e, key=_key)
    if a_sorted != e_sorted:
        extra = [r for r in a_sorted if r not in e_sorted][:5]
        missing = [r for r in e_sorted if r not in a_sorted][:5]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; extra {extra}; missing {missing}")
    return len(a)
