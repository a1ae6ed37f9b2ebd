"""Compare a Spark result with a DuckDB reference query over the same Parquet extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

EXTRACTS = ("customer_profiles", "bank_accounts", "txn_codes", "account_txns", "flat_ledger")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in EXTRACTS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        return decimal.Decimal(str(v)).normalize() if not isinstance(v, float) else decimal.Decimal(repr(v)).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """Spark DataFrame rows equal the DuckDB rows: same columns, same values, as a bag or in order."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
