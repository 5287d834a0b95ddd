"""Helpers to compare a job's rows with an oracle's, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal

import pandas as pd

from moneyweave.sources.tables import table_path

ORACLE_TABLES = ("wallet_log", "user_log", "session_log", "session_directory", "currency_codes")


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    """Runs an oracle statement in DuckDB over a folder's tables, registered under their names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ORACLE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, int, float)):
        d = decimal.Decimal(str(v))
        return str(d.normalize()) if d == d else None
    if isinstance(v, dict):
        return tuple((name, _norm(value)) for name, value in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(r[c]) for c in columns) for r in df[columns].to_dict("records")]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def multiset_diff(left: pd.DataFrame, right: pd.DataFrame, columns: list[str]) -> tuple[list, list]:
    """Rows only in ``left`` and rows only in ``right``, counting repeats."""
    from collections import Counter

    a = Counter(normalized(left, columns))
    b = Counter(normalized(right, columns))
    return sorted((a - b).elements(), key=str), sorted((b - a).elements(), key=str)
