"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["shop_orders", "order_items", "order_payments", "buyers", "products", "sellers", "category_names", "product_costs"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff(spark_df, data_dir: str, sql: str, rel: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as messages (empty when equal)."""
    cols = spark_df.columns
    s_rows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    d_cols, d_raw = duckdb_rows(data_dir, sql)
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        return [f"columns differ: spark {cols} sql {d_cols}"]
    d_rows = sorted((tuple(_norm(v) for v in r) for r in d_raw), key=_key)
    if len(s_rows) != len(d_rows):
        return [f"row count differs: spark {len(s_rows)} sql {len(d_rows)}"]
    problems = []
    for a, b in zip(s_rows, d_rows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= limit:
                break
    return problems
