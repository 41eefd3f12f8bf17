"""Shared test helpers: bag comparison and DuckDB reference runs."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["shipment_batches", "member_extracts", "accounts", "rate_card_files", "column_rules", "events"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows, cols=None):
    out = Counter()
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        keys = cols or list(d)
        out[tuple(norm(d[c]) for c in keys)] += 1
    return out


def spark_bag(df):
    return bag(df.collect(), df.columns)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_bag(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    return bag(rows, cols)


def plain_history(extracts, key, change_time):
    """Member history by its definition: versions as [key, row, start, end], run by run."""
    history = []
    for k in sorted({r.extract_no for r in extracts}):
        source = {tuple(r)[2:]: r for r in extracts if r.extract_no == k}
        opened = []
        for value in {key(r) for r in source.values()}:
            rows = [(row, change_time(r)) for row, r in source.items() if key(r) == value]
            before = [v for v in history if value is not None and v[0] == value and v[3] is None]
            new = [(row, t) for row, t in rows if all(t > v[2] for v in before)]
            for version in before if new else []:
                version[3] = min(t for _, t in new)
            opened += [[value, row, t, None] for row, t in new]
        history += opened
    return history
