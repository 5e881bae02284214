"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime
import math

import duckdb
import pandas as pd

TABLES = [
    "payment_events", "profile_changes", "score_captures", "fraud_confirmations", "alert_queue",
    "alert_deliveries", "endpoint_requests", "model_versions", "model_nodes",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("set timezone = 'UTC'")
    for t in TABLES:
        con.sql(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    return rows([dict(zip(names, r)) for r in data], cols)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def diff(want, got, limit=5):
    """Rows of ``want`` and ``got`` that do not pair up, both lists sorted alike."""
    if len(want) == len(got) and all(_close(a, b) for a, b in zip(want, got)):
        return [], []
    sa, sb = set(want), set(got)
    return [x for x in want if x not in sb][:limit] or want[:1], [x for x in got if x not in sa][:limit] or got[:1]
