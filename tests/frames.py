"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb


def duckdb_on(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("card_txns", "txn_scores", "txn_csv_lines", "load_batches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "t", tuple(map(repr, x))) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(spark_df, con, sql, rel=1e-9, key_cols=None):
    """Assert same columns and the same multiset of rows (floats within ``rel``)."""
    cols, expected = rows_of_duckdb(con, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    if key_cols:
        idx = [cols.index(k) for k in key_cols]
        gmap = {tuple(r[i] for i in idx): r for r in got}
        emap = {tuple(r[i] for i in idx): r for r in expected}
        assert gmap.keys() == emap.keys()
        pairs = [(gmap[k], emap[k]) for k in emap]
    else:
        pairs = list(zip(sorted(got, key=_key), sorted(expected, key=_key)))
    for g, e in pairs:
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
