import math
from collections import Counter

import duckdb

TABLES = ("billing_lines", "customer_master", "se_assignments", "sales_offices", "region_aliases",
          "portal_users", "activity_log", "login_attempts", "reset_tokens", "roster_bm", "roster_so",
          "legacy_exports")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)
