"""Compare a Spark result with reference SQL run by DuckDB over the same raw tables.

Rows are compared as an order-insensitive multiset after normalising types: decimals to two
places, doubles to nine significant digits, instants to naive UTC.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "ledgerloom" / "plans" / "sql"

TABLES = (
    "ordermaster orderlines distributors catalog_skus catalog_products catalog_bundles "
    "store_products price_rules store_customers store_orders store_order_lines store_transactions "
    "store_order_changes ordermaster_changes"
).split()


def reference_sql(name: str) -> str | None:
    p = SQL_DIR / f"{name}.sql"
    return p.read_text() if p.exists() else None


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, int):
        return v
    return v


def compare(spark_df, root: str, sql: str, max_show: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    cols, ref = duckdb_rows(root, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    got = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in ref)
    if got != want:
        extra = list((got - want).elements())[:max_show]
        missing = list((want - got).elements())[:max_show]
        problems.append(
            f"rows differ: spark {sum(got.values())} sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
    return problems
