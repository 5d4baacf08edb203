"""Order-insensitive comparison of result rows from Spark and DuckDB."""

import datetime as dt
import decimal
import math
from collections import Counter


def canon(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.9g}"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return format(decimal.Decimal(v), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return v


def rows_multiset(rows):
    return Counter(tuple(canon(x) for x in r) for r in rows)


def duck_rows(tables_dir, sql, tables):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def diff(a, b, limit=5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only spark: {only_a}\nonly sql: {only_b}"
