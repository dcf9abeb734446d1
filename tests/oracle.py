"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb
from pyspark.sql import DataFrame

TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b", re.IGNORECASE)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in set(TABLE_NAME.findall(sql)):
        path = f"{folder}/{name}.parquet"
        try:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        except duckdb.IOException:
            continue
    return con.execute(sql).fetchall()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, float(f"{value:.9g}"))
    if isinstance(value, decimal.Decimal):
        return (2, float(f"{float(value):.9g}"))
    if isinstance(value, bool):
        return (3, int(value))
    if isinstance(value, int):
        return (2, float(value))
    if isinstance(value, (dt.datetime, dt.date)):
        return (4, value.isoformat())
    if isinstance(value, (list, tuple)):
        return (5, tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return (6, tuple(sorted((k, _norm(v)) for k, v in value.items())))
    return (7, str(value))


def normalized(rows) -> list[tuple]:
    out = []
    for row in rows:
        values = row.asDict(recursive=True).values() if hasattr(row, "asDict") else row
        out.append(tuple(_norm(v) for v in values))
    return sorted(out)


def assert_matches_sql(df: DataFrame, folder: str, sql: str, ordered: bool = False) -> int:
    """Asserts equal row multisets (or sequences when ``ordered``); returns the row count."""
    got = df.collect()
    want = duckdb_rows(folder, sql)
    if ordered:
        g = [tuple(_norm(v) for v in r.asDict(recursive=True).values()) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
        assert g == w, f"order differs: {str(g[:3])[:1000]} vs {str(w[:3])[:1000]}"
    else:
        g, w = normalized(got), normalized(want)
        assert len(g) == len(w), f"row counts differ: spark {len(g)} duckdb {len(w)}"
        diff = [(a, b) for a, b in zip(g, w) if a != b]
        assert not diff, f"{len(diff)} rows differ, first: {str(diff[:2])[:2000]}"
    return len(got)
