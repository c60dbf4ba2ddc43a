"""Least squares from one moment aggregate: simple, multiple and conjoint regression.

The rows are reduced once to means and covariances (``functions.moments``);
coefficients, standard errors and fit statistics follow on the driver from a
(k + 1)×(k + 1) system. Row-level outputs (fitted values, residuals, MAE) are
linear column expressions with the coefficients as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunseki.functions import dist
from bunseki.functions.columns import c, complete_rows, require_columns, small_frame, value
from bunseki.functions.moments import Moments, moments
from bunseki.functions.ranking import with_position


@dataclass
class OlsFit:
    """A least-squares fit with an intercept, plus its rows for row-level outputs."""

    xs: list[str]
    y: str
    n: int
    coef: np.ndarray  # intercept first
    xtx_inv: np.ndarray
    sse: float
    sst: float
    x_sd_pop: np.ndarray
    rows: DataFrame | None = None
    terms: list[str] = field(default_factory=list)
    mae: float | None = None

    @property
    def k(self) -> int:
        return len(self.xs)

    @property
    def dof(self) -> int:
        return self.n - self.k - 1

    @property
    def sigma2(self) -> float:
        return self.sse / self.dof if self.dof > 0 else float("nan")

    @property
    def r2(self) -> float:
        return 1.0 - self.sse / self.sst if self.sst > 0 else float("nan")

    def fitted(self, exprs: Sequence[Column]) -> Column:
        out = F.lit(float(self.coef[0]))
        for b, x in zip(self.coef[1:], exprs):
            out = out + F.lit(float(b)) * x
        return out


def fit_from_moments(m: Moments, xs: Sequence[str], y: str) -> OlsFit:
    """Solve least squares with an intercept from means and population covariances.

    A pseudo-inverse keeps collinear predictors solvable.
    """
    k = len(xs)
    n = m.n
    sxx = m.cov[:k, :k]
    sxy = m.cov[:k, k]
    syy = m.cov[k, k]
    beta = np.linalg.pinv(sxx) @ sxy if k else np.zeros(0)
    b0 = m.mean[k] - float(beta @ m.mean[:k]) if k else m.mean[k]
    sse = max(0.0, n * float(syy - 2 * beta @ sxy + beta @ sxx @ beta))
    a = np.linalg.pinv(n * sxx) if k else np.zeros((0, 0))
    am = a @ m.mean[:k]
    inv = np.zeros((k + 1, k + 1))
    inv[0, 0] = 1.0 / n + float(m.mean[:k] @ am)
    inv[0, 1:] = -am
    inv[1:, 0] = -am
    inv[1:, 1:] = a
    return OlsFit(list(xs), y, n, np.concatenate([[b0], beta]), inv, sse, n * float(syy),
                  np.sqrt(np.clip(np.diag(sxx), 0, None)), terms=["const", *xs])


def ols(df: DataFrame, xs: Sequence[str], y: str, min_rows: int | None = None, with_mae: bool = True) -> OlsFit:
    """Fit y on xs with an intercept over rows complete in all of them."""
    require_columns(df, [*xs, y])
    rows = complete_rows(df, [*xs, y])
    m = moments(rows, [*xs, y], complete=False)
    need = len(xs) + 2 if min_rows is None else min_rows
    if m.n < need:
        raise ValueError(f"regression needs at least {need} complete rows, found {m.n}")
    fit = fit_from_moments(m, xs, y)
    fit.rows = rows
    if with_mae:
        pred = fit.fitted([value(rows, x) for x in xs])
        fit.mae = rows.agg(F.avg(F.abs(value(rows, y) - pred))).first()[0]
    return fit


def _stars(p: float | None) -> str:
    if p is None or p != p:
        return ""
    return "***" if p < 0.001 else "**" if p < 0.01 else "*" if p < 0.05 else ""


def coefficient_rows(spark, fit: OlsFit) -> list[tuple]:
    """(term, estimate, std_error, t, p, ci_low, ci_high, stars) per term, intercept first."""
    tcrit = dist.t_quantile(spark, 0.975, fit.dof) if fit.dof > 0 else float("nan")
    rows = []
    for i, term in enumerate(fit.terms):
        est = float(fit.coef[i])
        se = math.sqrt(max(fit.sigma2 * fit.xtx_inv[i, i], 0.0)) if fit.dof > 0 else float("nan")
        t = est / se if se and se == se and se > 0 else None
        p = dist.t_two_sided_p_value(spark, t, fit.dof) if t is not None else None
        rows.append((term, est, se if se == se else None, t, p,
                     est - tcrit * se if se == se else None, est + tcrit * se if se == se else None, _stars(p)))
    return rows


COEF_SCHEMA = ("term string, estimate double, std_error double, t double, p double, ci_low double, "
               "ci_high double, stars string")


def ols_coefficients(fit: OlsFit) -> DataFrame:
    spark = fit.rows.sparkSession
    return small_frame(spark, coefficient_rows(spark, fit), COEF_SCHEMA)


def fit_stats(spark, fit: OlsFit) -> dict:
    n, k = fit.n, fit.k
    r2 = fit.r2
    adj = 1 - (1 - r2) * (n - 1) / (n - k - 1) if n - k - 1 > 0 else None
    f = ((fit.sst - fit.sse) / k) / (fit.sse / (n - k - 1)) if k > 0 and n - k - 1 > 0 and fit.sse > 0 else None
    fp = dist.f_upper_p_value(spark, f, k, n - k - 1) if f is not None else None
    loglik = -(n / 2.0) * (math.log(2 * math.pi * fit.sse / n) + 1) if fit.sse > 0 else None
    aic = -2 * loglik + 2 * (k + 1) if loglik is not None else None
    bic = -2 * loglik + (k + 1) * math.log(n) if loglik is not None else None
    return {"n": n, "k": k, "r2": r2, "adj_r2": adj, "rmse": math.sqrt(fit.sse / n), "mae": fit.mae, "f": f,
            "f_p": fp, "loglik": loglik, "aic": aic, "bic": bic}


def ols_fit_stats(fit: OlsFit) -> DataFrame:
    spark = fit.rows.sparkSession
    s = fit_stats(spark, fit)
    return small_frame(spark, [tuple(s.values())], "n bigint, k int, r2 double, adj_r2 double, rmse double, "
                                 "mae double, f double, f_p double, loglik double, aic double, bic double")


def ols_simple(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, slope, intercept, in-sample R², RMSE and MAE; needs 3 complete rows."""
    fit = ols(df, [x], y, min_rows=3)
    spark = df.sparkSession
    return small_frame(spark, [(fit.n, float(fit.coef[1]), float(fit.coef[0]), fit.r2,
                                   math.sqrt(fit.sse / fit.n), fit.mae)],
                                 "n bigint, slope double, intercept double, r2 double, rmse double, mae double")


def ols_residuals(fit: OlsFit, ids: Sequence[str] = ()) -> DataFrame:
    """Per fitted row: ids, actual, fitted and residual."""
    rows = fit.rows
    pred = fit.fitted([value(rows, x) for x in fit.xs])
    y = value(rows, fit.y)
    return rows.select(*[c(i) for i in ids], y.alias("actual"), pred.alias("fitted"), (y - pred).alias("residual"))


def qq_normal(df: DataFrame, column: str) -> DataFrame:
    """Sorted values against normal quantiles of Filliben's positions, with the fitted line."""
    x = value(df, column)
    vals = df.select(x.alias("sample")).filter(F.col("sample").isNotNull())
    ranked = with_position(vals, [F.col("sample")], name="i")
    n = vals.agg(F.count(F.lit(1)).alias("_n"))
    last = F.pow(F.lit(0.5), 1.0 / F.col("_n"))
    m = (F.when(F.col("i") == F.col("_n"), last).when(F.col("i") == 1, 1 - last)
         .otherwise((F.col("i") - 0.3175) / (F.col("_n") + 0.365)))
    pts = ranked.crossJoin(F.broadcast(n)).select("i", dist.normal_quantile(m).alias("theoretical"), "sample")
    line = pts.agg(F.regr_slope("sample", "theoretical").alias("line_slope"),
                   F.regr_intercept("sample", "theoretical").alias("line_intercept"))
    return pts.crossJoin(F.broadcast(line))


def _inflation(products: np.ndarray) -> np.ndarray:
    """1/(1 − R²) of each column on the others, from their products; infinite for a dependent column."""
    scale = np.sqrt(np.diag(products))
    r = products / np.outer(scale, scale)
    if not np.all(np.isfinite(r)):
        return np.full(len(r), np.nan)
    rest = [np.delete(np.arange(len(r)), i) for i in range(len(r))]
    left = np.array([1 - r[i, o] @ np.linalg.pinv(r[np.ix_(o, o)], hermitian=True) @ r[o, i] if len(o) else 1.0 for i, o in enumerate(rest)])
    return np.where(left > 1e-10, 1 / np.maximum(left, 1e-10), np.inf)


def vif(df: DataFrame, xs: Sequence[str]) -> DataFrame:
    """Centred VIF, 1/(1 − R²) with an intercept, and the uncentred form without one, with bands.

    Both are infinite for a column that the others determine.
    """
    m = moments(df, xs)
    r = m.corr()
    g = m.cov + np.outer(m.mean, m.mean)  # raw second moments E[x xᵀ]
    with np.errstate(divide="ignore", invalid="ignore"):
        centred, uncentred = _inflation(r), _inflation(g)
    rows = []
    for i, n in enumerate(xs):
        vu = float(uncentred[i])
        band = "low" if vu < 5 else "moderate" if vu < 10 else "high"
        rows.append((n, float(centred[i]), vu, band))
    return small_frame(df.sparkSession, rows, "variable string, vif double, vif_uncentered double, band string")


def standardized_coefficients(fit: OlsFit) -> DataFrame:
    """Coefficient × population sd of its predictor, ranked by absolute size (ties by list order)."""
    rows = [(x, float(fit.coef[i + 1]), float(fit.x_sd_pop[i]), float(fit.coef[i + 1] * fit.x_sd_pop[i]))
            for i, x in enumerate(fit.xs)]
    order = sorted(range(len(rows)), key=lambda i: (-abs(rows[i][3]), i))
    rank = {j: r + 1 for r, j in enumerate(order)}
    return small_frame(fit.rows.sparkSession, [(*rows[i], rank[i]) for i in range(len(rows))],
                                                 "variable string, coefficient double, sd_x double, "
                                                 "standardized double, rank int")


def _combine(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge (n, mean, population covariance) summaries of disjoint row sets."""
    n = sum(p[0] for p in parts)
    mean = sum(p[0] * p[1] for p in parts) / n
    co = sum(p[0] * (p[2] + np.outer(p[1] - mean, p[1] - mean)) for p in parts)
    return n, mean, co / n


def ols_cross_validate(df: DataFrame, xs: Sequence[str], y: str, order_by: Sequence[str],
                       max_folds: int = 5) -> DataFrame:
    """Held-out R² on contiguous, unshuffled folds of the rows in ``order_by`` order.

    Folds f = min(max_folds, n // 2); the first n mod f folds are one row longer.
    Each fold is reduced to its moments in one grouped aggregate; training sets
    are merged moments of the other folds, and the held-out SSE follows from the
    fold's own moments, so the whole validation is one pass over the rows.
    """
    cols = [*xs, y]
    rows = complete_rows(df, cols)
    n = rows.count()
    f = min(max_folds, n // 2)
    spark = df.sparkSession
    schema = "fold int, n_test bigint, r2 double, mean_r2 double, sd_r2 double"
    if f < 2:
        return small_frame(spark, [], schema)
    base, extra = divmod(n, f)
    big = extra * (base + 1)
    pos = with_position(rows, [c(o) for o in order_by], name="_pos")
    fold = F.when(F.col("_pos") <= big, F.ceil(F.col("_pos") / (base + 1))).otherwise(
        extra + F.ceil((F.col("_pos") - big) / base)).cast("int")
    proj = pos.select(fold.alias("_fold"), *[value(rows, n_).alias(f"_x{i}") for i, n_ in enumerate(cols)])
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(f"_x{i}").alias(f"m{i}") for i in range(p)]
    aggs += [F.covar_pop(f"_x{i}", f"_x{j}").alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]
    got = {r["_fold"]: r for r in proj.groupBy("_fold").agg(*aggs).collect()}
    parts = {}
    for k_, r in got.items():
        cov = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
        parts[k_] = (int(r["n"]), np.array([r[f"m{i}"] for i in range(p)], dtype=float), cov)
    scores = []
    for k_ in range(1, f + 1):
        nt, mt, ct = _combine([parts[j] for j in parts if j != k_])
        fit = fit_from_moments(Moments(cols, nt, mt, ct), xs, y)
        nh, mh, ch = parts[k_]
        beta = fit.coef[1:]
        kx = len(xs)
        resid_mean = mh[kx] - fit.coef[0] - float(beta @ mh[:kx])
        resid_var = ch[kx, kx] - 2 * float(beta @ ch[:kx, kx]) + float(beta @ ch[:kx, :kx] @ beta)
        sse = nh * (resid_mean ** 2 + max(resid_var, 0.0))
        sst = nh * ch[kx, kx]
        scores.append((k_, nh, 1 - sse / sst if sst > 0 else None))
    vals = np.array([s[2] for s in scores if s[2] is not None], dtype=float)
    mean_r2 = float(vals.mean()) if len(vals) else None
    sd_r2 = float(vals.std()) if len(vals) else None
    return small_frame(spark, [(k_, nh, r2, mean_r2, sd_r2) for k_, nh, r2 in scores], schema)


@dataclass
class ConjointFit:
    fit: OlsFit
    levels: dict[str, list[str]]
    stats: dict


def conjoint_fit(df: DataFrame, rating: str, attributes: Sequence[str], max_levels: int = 100) -> ConjointFit:
    """OLS of the rating on 0/1 dummies of each attribute's levels but the first (sorted) one.

    Terms are ``const`` and ``<attribute>=<level>``; attribute and level are kept
    as data, never parsed back from names. Rows with a null rating or attribute
    are dropped.
    """
    require_columns(df, [rating, *attributes])
    rows = complete_rows(df, [rating, *attributes])
    levels = {}
    for a in attributes:
        got = [r[0] for r in rows.select(c(a).cast("string")).distinct().orderBy(1).limit(max_levels + 1).collect()]
        if len(got) > max_levels:
            raise ValueError(f"{a} has more than {max_levels} levels")
        levels[a] = got
    names, exprs = [], []
    for a in attributes:
        for lv in levels[a][1:]:
            names.append(f"{a}={lv}")
            exprs.append((c(a).cast("string") == F.lit(lv)).cast("double"))
    coded = rows.select(*[e.alias(f"_d{i}") for i, e in enumerate(exprs)], value(rows, rating).alias("_y"))
    dn = [f"_d{i}" for i in range(len(exprs))]
    m = moments(coded, [*dn, "_y"], complete=False)
    fit = fit_from_moments(m, dn, "_y")
    fit.rows = coded
    fit.terms = ["const", *names]
    fit.mae = coded.agg(F.avg(F.abs(F.col("_y") - fit.fitted([F.col(d) for d in dn])))).first()[0]
    return ConjointFit(fit, levels, fit_stats(df.sparkSession, fit))


def conjoint_table(cf: ConjointFit) -> DataFrame:
    """Coefficient table with r2, F, its p, AIC and BIC on every row."""
    spark = cf.fit.rows.sparkSession
    s = cf.stats
    rows = [(*r, s["r2"], s["f"], s["f_p"], s["aic"], s["bic"]) for r in coefficient_rows(spark, cf.fit)]
    return small_frame(spark, rows, COEF_SCHEMA + ", r2 double, f double, f_p double, aic double, bic double")


def part_worths(cf: ConjointFit) -> DataFrame:
    """Utility per attribute level (baseline 0), ranked within the attribute, highest first."""
    est = {t: float(b) for t, b in zip(cf.fit.terms, cf.fit.coef)}
    rows = []
    for a, lvls in cf.levels.items():
        utils = [(lv, 0.0 if i == 0 else est[f"{a}={lv}"], i == 0) for i, lv in enumerate(lvls)]
        order = sorted(utils, key=lambda u: (-u[1], u[0]))
        for r, (lv, u, base) in enumerate(order, start=1):
            rows.append((a, lv, u, r, base))
    return small_frame(cf.fit.rows.sparkSession, 
        rows, "attribute string, level string, utility double, rank int, baseline boolean")


def importance(worths: DataFrame) -> DataFrame:
    """Each attribute's utility range and its share of all ranges (2 places, half to even)."""
    from bunseki.functions.columns import round_half_even

    per = worths.groupBy("attribute").agg((F.max("utility") - F.min("utility")).alias("utility_range"))
    tot = per.agg(F.sum("utility_range").alias("_t"))
    return per.crossJoin(F.broadcast(tot)).select(
        "attribute", "utility_range",
        round_half_even(F.try_divide(100.0 * F.col("utility_range"), F.col("_t")), 2).alias("importance_pct"))
