"""Tail probabilities of Student's t and chi-square distributions.

Spark has no incomplete beta or gamma function, so these are small vectorised
NumPy helpers exposed as pandas UDFs; they are applied to the one-row result of
a test, never to data rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODES, WEIGHTS = np.polynomial.legendre.leggauss(20)
PANELS = 64
# exp(-REACH**2) is far below double precision.
REACH = 8.0


def _log_integral(log_density, low: float, high: float) -> float:
    """Log of the integral of ``exp(log_density)``, by Gauss-Legendre panels."""
    edges = np.linspace(low, high, PANELS + 1)
    half = np.diff(edges)[:, None] / 2
    logs = log_density(edges[:-1, None] + half * (1 + NODES))
    top = float(logs.max())
    return top + math.log(float((np.exp(logs - top) * WEIGHTS * half).sum()))


def t_two_sided(t: float, df: float) -> float | None:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom.

    With T = sqrt(df) tan(angle), the density of the angle is proportional to
    cos(angle) ** (df - 1); its tail is integrated numerically.
    """
    if t is None or df is None or not df > 0:
        return None
    if math.isnan(t) or math.isinf(t):
        return math.nan if math.isnan(t) else 0.0
    if t == 0:
        return 1.0
    start = math.atan(abs(t) / math.sqrt(df))
    width = math.pi / 2 - start
    if df > 1:
        width = min(width, math.sqrt(2) * REACH / math.sqrt(df - 1), REACH**2 / ((df - 1) * math.tan(start)))
    scale = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(math.pi)
    tail = _log_integral(lambda angle: (df - 1) * np.log(np.cos(angle)), start, start + width)
    return min(1.0, 2 * math.exp(scale + tail))


def chi2_upper(x: float, dof: float) -> float | None:
    """P(X > x) for a chi-square variable with ``dof`` degrees of freedom.

    The density of sqrt(X / 2) has one peak and falls at least as fast as a normal
    density on both sides, so a short interval holds all of the tail that counts.
    """
    if x is None or dof is None or not dof > 0:
        return None
    if x <= 0:
        return 1.0
    start, peak = math.sqrt(x / 2), math.sqrt(max(0.0, (dof - 1) / 2))
    if start < peak - REACH:
        return 1.0
    tail = _log_integral(lambda v: (dof - 1) * np.log(v) - v * v, start, max(start, peak) + REACH)
    return min(1.0, 2 * math.exp(tail - math.lgamma(dof / 2)))


@F.pandas_udf(T.DoubleType())
def t_pvalue_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(
        [None if pd.isna(a) or pd.isna(b) else t_two_sided(float(a), float(b)) for a, b in zip(t, df)], dtype="float64"
    )


@F.pandas_udf(T.DoubleType())
def chi2_pvalue_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [None if pd.isna(a) or pd.isna(b) else chi2_upper(float(a), float(b)) for a, b in zip(x, dof)], dtype="float64"
    )
