"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["payment_history_17", "payment_history_18", "products", "payment_messages", "paying_methods"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"{float(v):.9g}"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().isoformat(sep=" ")
    return str(v)


def canonical(rows) -> list[tuple]:
    return sorted(tuple(_cell(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), canonical([tuple(r) for r in rows])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, canonical(cur.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets with equal column names, else a short description."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} vs duckdb {dcols}"
    if srows == drows:
        return None
    s, d = set(srows), set(drows)
    only_s = sorted(s - d)[:limit]
    only_d = sorted(d - s)[:limit]
    return (
        f"{len(srows)} spark rows vs {len(drows)} duckdb rows; "
        f"only in spark: {only_s}; only in duckdb: {only_d}"
    )
