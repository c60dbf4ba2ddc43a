"""Tail probabilities and quantiles as Spark expressions.

Spark ships Apache Commons Math, so the special functions are reached with
SQL ``reflect``. ``reflect`` is interpreted and rejected inside aggregate
functions, so apply these to aggregated rows only. A null argument would fail
the call, so every expression is guarded with ``when``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def _guard(expr: Column, *args: Column) -> Column:
    ok = F.lit(True)
    for a in args:
        ok = ok & a.isNotNull() & ~F.isnan(a.cast("double"))
    return F.when(ok, expr)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    t = t.cast("double")
    dof = dof.cast("double")
    x = dof / (dof + t * t)
    return _guard(_call(_BETA, "regularizedBeta", x, dof / 2, F.lit(0.5)), t, dof)


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail probability of the F distribution."""
    f = f.cast("double")
    d1 = d1.cast("double")
    d2 = d2.cast("double")
    x = d2 / (d2 + d1 * f)
    return _guard(_call(_BETA, "regularizedBeta", x, d2 / 2, d1 / 2), f, d1, d2)


def chi2_upper_p(x: Column, dof: Column) -> Column:
    """Upper-tail probability of the chi-square distribution."""
    x = x.cast("double")
    dof = dof.cast("double")
    return _guard(_call(_GAMMA, "regularizedGammaQ", dof / 2, x / 2), x, dof)


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile, sqrt(2)·erfinv(2p − 1)."""
    p = p.cast("double")
    return _guard(F.sqrt(F.lit(2.0)) * _call(_ERF, "erfInv", 2 * p - 1), p)


def log_gamma(x: Column) -> Column:
    x = x.cast("double")
    return _guard(_call(_GAMMA, "logGamma", x), x)


def _math(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.commons.math3


def t_quantile(spark: SparkSession, prob: float, dof: float) -> float:
    """Quantile of Student's t, computed once on the driver."""
    if dof <= 0:
        return float("nan")
    return float(_math(spark).distribution.TDistribution(float(dof)).inverseCumulativeProbability(prob))


def z_quantile(spark: SparkSession, prob: float) -> float:
    return float(_math(spark).distribution.NormalDistribution().inverseCumulativeProbability(prob))


def t_two_sided_p_value(spark: SparkSession, t: float, dof: float) -> float:
    """Driver-side two-sided t p-value for scalars from a collected summary."""
    if t is None or dof is None or dof <= 0 or t != t:
        return None
    x = dof / (dof + t * t)
    return float(_math(spark).special.Beta.regularizedBeta(x, dof / 2.0, 0.5))


def f_upper_p_value(spark: SparkSession, f: float, d1: float, d2: float) -> float:
    if f is None or f != f or d1 <= 0 or d2 <= 0:
        return None
    if f == float("inf"):
        return 0.0
    return float(_math(spark).special.Beta.regularizedBeta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def chi2_upper_p_value(spark: SparkSession, x: float, dof: float) -> float:
    if x is None or x != x or dof <= 0:
        return None
    return float(_math(spark).special.Gamma.regularizedGammaQ(dof / 2.0, x / 2.0))
