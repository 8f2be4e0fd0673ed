"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "yellow_tripdata", "green_tripdata", "fhv_tripdata", "taxi_zones",
    "payment_type_lookup", "payment_lookup",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return (1, f"{float(v):.6g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (2, bytes(v).hex())
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def compare(df, con, sql: str) -> tuple[bool, str]:
    """Compare rows of ``df`` with the rows of ``sql``; returns (equal, message)."""
    a = rows_of_spark(df)
    b = rows_of_sql(con, sql)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark {only_a}; only sql {only_b}"
