"""Compare a Spark job with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

import eventide

SQL_DIR = Path(eventide.__file__).parent / "plans" / "sql"

TABLES = [
    "click_events", "click_messages", "rule_updates", "cart_actions",
    "sensor_readings", "sensor_placements", "sensor_lines", "sensor_csv", "text_lines",
]


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A non-UTC zone here checks that the statements do not depend on it.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, datetime.date):
        return _norm_value(pd.Timestamp(v))
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    rows = [tuple(_norm_value(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, con, sql: str) -> tuple[list[tuple], list[tuple]]:
    got = spark_df.toPandas()
    expect = con.execute(sql).df()
    cols = list(got.columns)
    assert list(expect.columns) == cols, (list(expect.columns), cols)
    return normalize(got, cols), normalize(expect, cols)
