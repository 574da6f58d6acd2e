"""Row comparison of Spark results with DuckDB statements over the same tables."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["shop_events", "log_increment", "purchase_export", "brand_picks", "events", "part"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row, idx):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def assert_same_rows(spark_df, data_dir, sql, key=None, rel=1e-9):
    """Spark rows equal DuckDB rows (same columns; floats within ``rel``), compared by ``key``."""
    s_cols = spark_df.columns
    s_rows = [tuple(canon(v) for v in r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in d_cols] == [c.lower() for c in s_cols], (d_cols, s_cols)
    d_rows = [tuple(canon(v) for v in r) for r in d_rows]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    idx = [s_cols.index(k) for k in key] if key else list(range(len(s_cols)))
    s_rows.sort(key=lambda r: _sort_key(r, idx))
    d_rows.sort(key=lambda r: _sort_key(r, idx))
    for a, b in zip(s_rows, d_rows):
        for col, x, y in zip(s_cols, a, b):
            assert _close(x, y, rel=rel), f"{col}: spark={x!r} duckdb={y!r}\nspark row={a}\nduckdb row={b}"
