"""Helpers that compare a Spark result with a reference SQL result run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["users", "doctors", "grouppermissions", "edi_facilities", "enc", "pmlist", "lablist", "labinterfaceinfo",
          "pmcodes", "labcodes", "interfacemappinglog", "interfacedashboardlogs", "interfacedashboardlogs_archive", "runrequests"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the Spark rows equal the SQL rows as multisets (same columns), else a description."""
    cols, expected = rows_of_sql(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = rows_of_spark(spark_df)
    a, b = sorted(got, key=_key), sorted(expected, key=_key)
    if a == b:
        return None
    sa, sb = set(got), set(expected)
    return (f"rows differ: spark {len(got)} vs sql {len(expected)}; only spark: {sorted(sa - sb, key=_key)[:limit]}; "
            f"only sql: {sorted(sb - sa, key=_key)[:limit]}")
