"""Ordinary least squares with HC3 heteroskedasticity-robust errors, in two passes.

Pass one sums X'X and X'y over the rows (k x k numbers reach the driver);
the driver inverts the k x k matrix. Pass two sums x x' e^2 / (1 - h)^2 with
h = x'Bx, again k x k numbers. The rows never leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Z_975 = 1.959964

OLS_SCHEMA = ("term string, coef double, std_err double, z double, p double, ci_low double, "
              "ci_high double, r2 double, adj_r2 double, n_obs bigint")


def _design(xs: Sequence[str], intercept: bool) -> list:
    cols = [F.lit(1.0)] if intercept else []
    return cols + [F.col(x).cast("double") for x in xs]


def ols_hc3_fit(df: DataFrame, y: str, xs: Sequence[str], intercept: bool = True) -> dict:
    """Fit y on xs over complete rows; return coefficients, HC3 covariance and fit statistics."""
    rows = df.where(F.col(y).isNotNull())
    for x in xs:
        rows = rows.where(F.col(x).isNotNull())
    X = _design(xs, intercept)
    k = len(X)
    yy = F.col(y).cast("double")
    aggs = [F.count("*").alias("n"), F.sum(yy).alias("sy"), F.sum(yy * yy).alias("syy")]
    aggs += [F.sum(X[i] * X[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(X[i] * yy).alias(f"xy_{i}") for i in range(k)]
    first = rows.agg(*aggs).first()
    n = int(first["n"])
    if n == 0 or n <= k:
        return {"n": n, "k": k, "coef": [None] * k, "se": [None] * k, "r2": None, "adj_r2": None}
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = first[f"xx_{i}_{j}"]
    xty = np.array([first[f"xy_{i}"] for i in range(k)])
    try:
        B = np.linalg.inv(xtx)
    except np.linalg.LinAlgError:
        B = np.linalg.pinv(xtx)
    beta = B @ xty
    fitted = sum(float(beta[i]) * X[i] for i in range(k))
    e = yy - fitted
    h = sum(float(B[i, j]) * X[i] * X[j] for i in range(k) for j in range(k))
    wgt = F.try_divide(e * e, (F.lit(1.0) - h) * (F.lit(1.0) - h))
    aggs2 = [F.sum(e * e).alias("sse")]
    aggs2 += [F.sum(X[i] * X[j] * wgt).alias(f"m_{i}_{j}") for i in range(k) for j in range(i, k)]
    second = rows.agg(*aggs2).first()
    M = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            M[i, j] = M[j, i] = second[f"m_{i}_{j}"] or 0.0
    cov = B @ M @ B
    sse = float(second["sse"])
    sst = float(first["syy"]) - float(first["sy"]) ** 2 / n if intercept else float(first["syy"])
    r2 = 1.0 - sse / sst if sst > 0 else None
    dof = n - k
    adj = (1.0 - (n - (1 if intercept else 0)) / dof * (1.0 - r2)) if (r2 is not None and dof > 0) else None
    se = [math.sqrt(v) if v >= 0 else None for v in np.diag(cov)]
    return {"n": n, "k": k, "coef": [float(b) for b in beta], "se": se, "r2": r2, "adj_r2": adj}


def ols_hc3(spark: SparkSession, df: DataFrame, y: str, xs: Sequence[str],
            intercept: bool = True) -> DataFrame:
    """One row per term: coef, HC3 std_err, z, two-sided normal p, 95% interval, r2, adj_r2, n_obs."""
    fit = ols_hc3_fit(df, y, xs, intercept)
    terms = (["intercept"] if intercept else []) + list(xs)
    out = []
    for term, b, s in zip(terms, fit["coef"], fit["se"]):
        if b is None or s is None or s == 0:
            z = p = lo = hi = None
        else:
            z = b / s
            p = math.erfc(abs(z) / math.sqrt(2.0))
            lo, hi = b - Z_975 * s, b + Z_975 * s
        out.append((term, b, s, z, p, lo, hi, fit["r2"], fit["adj_r2"], fit["n"]))
    return spark.createDataFrame(out, OLS_SCHEMA)
