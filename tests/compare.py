"""Compare a Spark result with the same result stated in SQL for DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["doc_files", "lob_header", "lob_detail", "list_batches", "queue_samples", "sql_stats", "segments",
          "sysmetric", "db_settings", "dict_objects", "dict_constraints", "dict_comments", "term_searches"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = []
    for r in df.collect():
        rows.append(tuple(_norm_value(r[c]) for c in cols))
    return cols, rows


def assert_same(df, sql: str, base_dir: str, ordered: bool = False, rel: float = 1e-9) -> int:
    cols, got = spark_rows(df)
    con = duck(base_dir)
    pdf = con.execute(sql).df()
    assert list(pdf.columns) == cols, f"columns {list(pdf.columns)} != {cols}"
    want = rows_of(pdf.astype(object).where(pdf.notna(), None), cols)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
    return len(got)
