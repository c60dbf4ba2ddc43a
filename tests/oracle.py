"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["purchase_log", "member_profiles", "survey_responses", "conjoint_ratings", "trial_measurements",
          "review_texts", "lexicon"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def compare(spark_df, sql: str, folder: str, rel: float = 1e-6, abs_: float = 1e-6) -> None:
    """Assert equal columns and equal rows (as multisets, floats within tolerance)."""
    got = spark_df.collect()
    cols = spark_df.columns
    con = duck(folder)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    got_rows = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want_rows = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got_rows) == len(want_rows), f"row counts differ: {len(got_rows)} vs {len(want_rows)}"
    for g, w in zip(got_rows, want_rows):
        assert len(g) == len(w) and all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"row differs:\n{g}\n{w}"
