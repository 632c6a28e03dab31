"""Row-set comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(df, data_dir: str, sql: str, digits: int = 9) -> tuple[bool, str]:
    """Compare as multisets of rows (column order by name); floats rounded to ``digits``."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    a = sorted((tuple(_norm(x, digits) for x in r) for r in got), key=_key)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=_key)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_spark = [x for x in sa - sb][:3]
    only_sql = [x for x in sb - sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_spark}; only sql: {only_sql}"
