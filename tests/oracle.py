"""Helpers that compare a Spark result with DuckDB's answer to reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TRIP_TABLES = ["yellow_tripdata", "green_tripdata", "taxi_zone_lookup", "payment_type_lookup",
               "landed_csv_lines", "device_activity", "device_day_totals"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TRIP_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else v))
                 for v in row)


def rows_match(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-6):
    """Compare two bags of rows, floats within a tolerance. Returns a message or None."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return f"column counts differ at row {i}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
            elif u != v:
                return f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
    return None


def assert_same(spark_df, con, sql, **tol):
    spark_rows = [tuple(r) for r in spark_df.collect()]
    duck_rows = con.execute(sql).fetchall()
    msg = rows_match(spark_rows, duck_rows, **tol)
    assert msg is None, msg
