"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["flights", "flight_updates", "flight_kv_lines", "airport_lookup", "carrier_lookup", "flight_legs"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    # pandas turns NULL integers into NaN, so NaN and NULL compare equal here.
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if float(v).is_integer():
            return int(v)
        return round(v, 6) + 0.0
    if hasattr(v, "item") and not hasattr(v, "tolist") or type(v).__module__ == "numpy" and hasattr(v, "item") and getattr(v, "ndim", 0) == 0:
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if type(v).__name__ in ("date", "Timestamp", "datetime") else str(v)
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, sql: str, data_dir: str, skip: tuple[str, ...] = ()) -> tuple[int, int, list]:
    """Return (spark rows, duckdb rows, first mismatches) ignoring row order."""
    expected = duckdb_frame(sql, data_dir)
    got = spark_df.toPandas()
    cols = [c for c in got.columns if c not in skip]
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return len(got), len(expected), [("missing columns in SQL", missing)]
    a, b = rows(got, cols), rows(expected, cols)
    if a == b:
        return len(a), len(b), []
    sa, sb = set(a), set(b)
    return len(a), len(b), [("spark only", sorted(sa - sb, key=str)[:5]), ("sql only", sorted(sb - sa, key=str)[:5])]
