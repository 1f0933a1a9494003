"""Compare a Spark result with the reference SQL evaluated by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["party", "train_split", "party_txn", "feature_snapshot", "model_scores", "alert_history",
          "alert_suppression", "login_events", "feature_catalog", "feature_metadata", "feature_membership",
          "forest_trees"]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))
                                        and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols: list) -> list:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9):
    got = spark_df.toPandas()
    cols = list(expected.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}; have {list(got.columns)}"
    a = sorted(_rows(got, cols), key=_sort_key)
    b = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != expected {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {ra} vs {rb}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {ra} vs {rb}"
            else:
                if isinstance(x, dt.date) and isinstance(y, dt.date) and type(x) is not type(y):
                    x, y = str(x)[:10], str(y)[:10]
                assert x == y, f"{c}: {ra} vs {rb}"
