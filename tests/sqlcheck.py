"""Compare a Spark query result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import json
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("api_endpoints", "institutions", "fetch_runs", "auth_replies", "page_responses", "record_archive")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):  # Decimal
        return round(float(v), 9)
    return v


def canonical_json(text):
    """JSON text re-serialised with sorted keys and exact numbers, so two engines' texts compare."""
    if text is None:
        return None
    return json.dumps(_numbers(json.loads(text, parse_float=Decimal, parse_int=Decimal)), sort_keys=True)


def _numbers(v):
    """Numbers become tagged doubles, so 54 and 54.0 compare equal.

    DuckDB re-serialises JSON numbers through doubles, so the comparison is
    at double precision; exact digits of long decimals are tested apart.
    """
    if isinstance(v, Decimal):
        return {"#num": repr(float(v))}
    if isinstance(v, dict):
        return {k: _numbers(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_numbers(x) for x in v]
    return v


def spark_rows(df: DataFrame, cols: list[str], json_cols: tuple[str, ...] = (), double_cols: tuple[str, ...] = ()) -> Counter:
    sel = []
    for c in cols:
        t = df.schema[c].dataType
        sel.append(F.unix_micros(F.col(c)).alias(c) if isinstance(t, (T.TimestampType, T.TimestampNTZType)) else F.col(c))
    idx = [cols.index(c) for c in json_cols]
    dbl = [cols.index(c) for c in double_cols]
    return Counter(_norm(_canon(tuple(r), idx, dbl)) for r in df.select(*sel).collect())


def _canon(row: tuple, idx: list[int], doubles: list[int] = ()) -> tuple:
    row = tuple(float(v) if i in doubles and v is not None else v for i, v in enumerate(row))
    if not idx:
        return row
    return tuple(canonical_json(v) if i in idx else v for i, v in enumerate(row))


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, json_cols: tuple[str, ...] = (), double_cols: tuple[str, ...] = ()) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    exprs = [
        f'epoch_us("{c}") AS "{c}"' if str(t).startswith("TIMESTAMP") else f'"{c}"'
        for c, t in zip(cols, rel.types)
    ]
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    idx = [cols.index(c) for c in json_cols]
    dbl = [cols.index(c) for c in double_cols]
    return cols, Counter(_norm(_canon(tuple(r), idx, dbl)) for r in rows)


def assert_same(
    df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str,
    json_cols: tuple[str, ...] = (), double_cols: tuple[str, ...] = (),
) -> int:
    """Equal rows as multisets; ``double_cols`` compare at double precision (DuckDB reads JSON numbers as doubles)."""
    cols, want = duck_rows(con, sql, json_cols, double_cols)
    assert [c for c in cols if c not in df.columns] == [], f"missing columns {cols} vs {df.columns}"
    got = spark_rows(df, cols, json_cols, double_cols)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} extra, {sum((want - got).values())} missing\n"
                             f"extra: {extra}\nmissing: {missing}")
    return sum(want.values())
