"""Column roles, safe quoting and missing-value normalisation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = "numeric"
CATEGORICAL = "categorical"
DATETIME = "datetime"
OTHER = "other"


def q(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """Column reference that never parses dots in the name."""
    return F.col(q(name))


def role_of(dtype: T.DataType) -> str:
    """The analysis role of a Spark type: numeric, categorical, datetime or other."""
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return CATEGORICAL
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return DATETIME
    return OTHER


def roles(df: DataFrame) -> dict[str, str]:
    return {f.name: role_of(f.dataType) for f in df.schema.fields}


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")


def value(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into null, for numeric work."""
    col = c(name).cast("double")
    if is_floating(df, name):
        return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
    return col


def missing(df: DataFrame, name: str) -> Column:
    """True where the cell is null, or NaN for floating columns."""
    if is_floating(df, name):
        return c(name).isNull() | F.isnan(c(name))
    return c(name).isNull()


def complete_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows with a value (not null, not NaN) in every listed column."""
    cond = F.lit(True)
    for n in names:
        cond = cond & ~missing(df, n)
    return df.filter(cond)


def nan_to_null(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in the floating columns among ``names``."""
    names = list(df.columns if names is None else names)
    out = []
    for f in df.schema.fields:
        if f.name in names and isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            out.append(F.when(F.isnan(c(f.name)), F.lit(None).cast(f.dataType)).otherwise(c(f.name)).alias(f.name))
        else:
            out.append(c(f.name))
    return df.select(*out)


def round_half_even(col: Column, places: int) -> Column:
    """Round half to even on the decimal value, as NumPy and pandas print it.

    Spark's ``round`` rounds half up; ``bround`` on a double sees the binary
    value. Going through ``rint`` of the scaled double matches NumPy.
    """
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def small_frame(spark, rows, schema: str):
    """A DataFrame from a few driver-side rows (a fitted summary), with NumPy scalars made plain
    and NaN turned into null."""
    import math

    def plain(v):
        if hasattr(v, "item") and not isinstance(v, (str, bytes)):
            v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
        return v

    return spark.createDataFrame([tuple(plain(v) for v in r) for r in rows], schema)
