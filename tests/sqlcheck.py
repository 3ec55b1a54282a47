"""Helpers to run a job and its DuckDB reference SQL over one tables folder and compare rows."""
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def duckdb_over(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def differences(df, con, sql: str) -> str | None:
    """None when the DataFrame and the SQL give the same columns and the same multiset of rows."""
    got = Counter(tuple(normalise(v) for v in r) for r in df.collect())
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    want = Counter(tuple(normalise(v) for v in r) for r in cur.fetchall())
    if names != df.columns:
        return f"columns {df.columns} != {names}"
    if got != want:
        return f"only ours: {list((got - want).items())[:3]}; only SQL: {list((want - got).items())[:3]}"
    return None
