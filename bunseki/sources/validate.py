"""Schema checks an analysis runs before it starts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bunseki.functions.columns import CATEGORICAL, NUMERIC, roles


def validate_table(df: DataFrame, required: Sequence[str] = (), numeric: Sequence[str] = (),
                   categorical: Sequence[str] = ()) -> DataFrame:
    """One row per check ``(check, column, passed)``: not empty, columns exist, roles match.

    Only the schema and one single-row probe are read, never the whole table.
    """
    spark = df.sparkSession
    kinds = roles(df)
    rows = [("not_empty", None, len(df.limit(1).take(1)) > 0)]
    rows += [("exists", n, n in kinds) for n in required]
    rows += [("numeric", n, kinds.get(n) == NUMERIC) for n in numeric]
    rows += [("categorical", n, kinds.get(n) == CATEGORICAL) for n in categorical]
    return spark.createDataFrame(rows, "check string, column string, passed boolean")


def require(df: DataFrame, required: Sequence[str] = (), numeric: Sequence[str] = (),
            categorical: Sequence[str] = ()) -> None:
    """Raise ``ValueError`` naming the failed checks, if any (the empty check excluded)."""
    kinds = roles(df)
    bad = [n for n in required if n not in kinds]
    bad += [f"{n} (numeric)" for n in numeric if kinds.get(n) != NUMERIC]
    bad += [f"{n} (categorical)" for n in categorical if kinds.get(n) != CATEGORICAL]
    if bad:
        raise ValueError(f"table fails the checks: {bad}")
