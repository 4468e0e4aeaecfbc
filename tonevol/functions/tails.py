"""Distribution tails for test statistics, evaluated in the JVM.

Spark has no erf or incomplete beta function, but Apache Commons Math ships
with Spark; ``java_method`` calls it per row without leaving the JVM. Each
helper returns NULL for NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("java_method", F.lit(cls), F.lit(method), *args).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    zz = z.cast("double")
    return F.when(zz.isNotNull() & ~F.isnan(zz),
                  _call(_ERF, "erfc", F.abs(zz) / F.sqrt(F.lit(2.0))))


def normal_upper_p(z: Column) -> Column:
    """P(Z >= z) for a standard normal Z."""
    zz = z.cast("double")
    return F.when(zz.isNotNull() & ~F.isnan(zz),
                  _call(_ERF, "erfc", zz / F.sqrt(F.lit(2.0))) / 2.0)


def _t_tail_both(t: Column, df: Column) -> Column:
    tt = t.cast("double")
    dd = df.cast("double")
    x = dd / (dd + tt * tt)
    return _call(_BETA, "regularizedBeta", x, dd / 2.0, F.lit(0.5))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's T with df degrees of freedom (df may be fractional)."""
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t.cast("double"))
    return F.when(ok, _t_tail_both(t, df))


def t_upper_p(t: Column, df: Column) -> Column:
    """P(T >= t) for Student's T with df degrees of freedom."""
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t.cast("double"))
    half = _t_tail_both(t, df) / 2.0
    return F.when(ok, F.when(t >= 0, half).otherwise(1.0 - half))


def f_upper_p(f: Column, df1: Column, df2: Column) -> Column:
    """P(F >= f) for an F distribution with df1 and df2 degrees of freedom."""
    a, b = df1.cast("double"), df2.cast("double")
    return F.when(f.isNotNull() & (a > 0) & (b > 0), F.when(f <= 0, 1.0).otherwise(
        _call(_BETA, "regularizedBeta", b / (b + a * f), b / 2.0, a / 2.0)))


def pearson_t_p(r: Column, n: Column) -> Column:
    """Two-sided p of a Pearson r over n pairs: t = r sqrt((n-2)/(1-r^2)), n-2 df; 0 if |r| = 1."""
    rr = r.cast("double")
    t = rr * F.sqrt((n - 2) / (1.0 - rr * rr))
    return F.when(rr.isNull() | (n < 3), F.lit(None).cast("double")) \
        .when(F.abs(rr) >= 1.0, F.lit(0.0)) \
        .otherwise(t_two_sided_p(t, n - 2))


def stars(p: Column) -> Column:
    """Significance stars at 0.001, 0.01 and 0.05; '' otherwise or when p is NULL."""
    return (F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*")
            .otherwise(""))
