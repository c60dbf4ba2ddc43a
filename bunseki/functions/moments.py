"""First and second moments of numeric columns in one aggregate.

Regression, PCA, factor analysis and VIF all start from the means and the
covariance matrix of a few columns over complete rows. Spark's ``covar_pop``
merges partial states with a stable update, so one pass over the rows gives
every entry; the p×p result is then small enough for NumPy on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunseki.functions.columns import complete_rows, value


@dataclass
class Moments:
    columns: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray  # population covariance (n divisor)

    @property
    def sd_pop(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    def corr(self) -> np.ndarray:
        sd = self.sd_pop
        with np.errstate(divide="ignore", invalid="ignore"):
            r = self.cov / np.outer(sd, sd)
        np.fill_diagonal(r, np.where(sd > 0, 1.0, np.nan))
        return r


def moments(df: DataFrame, columns: Sequence[str], complete: bool = True) -> Moments:
    """Count, means and population covariances of ``columns`` over complete rows."""
    cols = list(columns)
    rows = complete_rows(df, cols) if complete else df
    proj = rows.select(*[value(rows, n).alias(f"_x{i}") for i, n in enumerate(cols)])
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(f"_x{i}").alias(f"m{i}") for i in range(len(cols))]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(f"_x{i}", f"_x{j}").alias(f"c{i}_{j}"))
    r = proj.agg(*aggs).first()
    p = len(cols)
    mean = np.array([r[f"m{i}"] if r[f"m{i}"] is not None else np.nan for i in range(p)], dtype=float)
    cov = np.full((p, p), np.nan)
    for i in range(p):
        for j in range(i, p):
            v = r[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return Moments(cols, int(r["n"]), mean, cov)
