"""Helpers to compare a Spark result with a DuckDB result of expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["economies", "survey_forecasts", "series_catalog", "series_points", "bond_quotes",
          "gap_sheet_cells"]


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            # Compare instants as UTC text, independent of the session time zone.
            cols.append(F.date_format(F.to_utc_timestamp(F.col(f.name), F.current_timezone()),
                                      "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, str) and len(v) == 26 and v[10] == "T":
                v = pd.Timestamp(v).isoformat()
            vals.append(_norm(v))
        out.append(tuple(vals))
    return df.columns, out


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], columns: list[str],
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    float_cols = {i for i, _ in enumerate(columns)
                  if any(isinstance(r[i], float) for r in got + want)}
    key_cols = [i for i in range(len(columns)) if i not in float_cols]

    def key(row):
        return _sort_key(tuple(row[i] for i in key_cols) + tuple(
            None if row[i] is None else round(row[i], 6) for i in sorted(float_cols)))

    got_sorted = sorted(got, key=key)
    want_sorted = sorted(want, key=key)
    for g, w in zip(got_sorted, want_sorted):
        for i, name in enumerate(columns):
            a, b = g[i], w[i]
            if i in float_cols:
                if a is None or b is None:
                    assert a is None and b is None, f"{name}: {a} != {b} in {g} vs {w}"
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), \
                        f"{name}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{name}: {a!r} != {b!r} in {g} vs {w}"
