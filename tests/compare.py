"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["leads", "lead_changes", "contacts", "deals", "bookings", "booking_changes",
          "purchases", "purchase_intake", "interactions", "blast_log", "inbound_sms",
          "admin_actions"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        return ("num", repr(round(v, 9)))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("row", tuple(norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", str(v))
    return ("v", v)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def rows_equal(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    cols, expected = duck(tables_dir, sql)
    got = spark_df.collect()
    if list(spark_df.columns) != list(cols):
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    a = sorted((tuple(norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    return False, (f"spark {len(a)} rows, duckdb {len(b)} rows; "
                   f"only spark: {sorted(sa - sb, key=repr)[:3]}; only duckdb: {sorted(sb - sa, key=repr)[:3]}")
