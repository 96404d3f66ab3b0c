"""Small helpers shared by tests: building readings and comparing as multisets."""

from __future__ import annotations

from collections import Counter

READINGS = "seq bigint, sensor_id string, ts bigint, vc int, pt timestamp"


def readings_df(spark, rows):
    """Rows given as (seq, sensor_id, ts, vc) or with a pt in seconds as fifth field."""
    import datetime as dt

    full = []
    for r in rows:
        pt = dt.datetime.fromtimestamp(r[4] if len(r) > 4 else r[0], tz=dt.timezone.utc)
        full.append((r[0], r[1], r[2], r[3], pt))
    return spark.createDataFrame(full, READINGS)


def as_multiset(rows):
    return Counter(tuple(_freeze(v) for v in r) for r in rows)


def _freeze(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_freeze(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_freeze(x) for x in v)
    return v


def normalize(v):
    """Make Spark and DuckDB values comparable: UTC-naive datetimes, rounded
    floats, sorted maps, tuples for rows and lists."""
    import datetime as dt
    import math

    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        if v and all(isinstance(k, str) for k in v):
            # A struct (DuckDB returns structs as dicts in field order).
            return tuple(normalize(x) for x in v.values())
        return tuple(sorted((normalize(k), normalize(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def normalized_multiset(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def duckdb_rows(data_dir, sql, tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
