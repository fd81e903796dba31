"""Direction and significance of each feature's effect on churn.

A logistic regression without penalty, fitted by Newton's method: each step is one
partially aggregated pass over the persons that returns a handful of sums.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .churn import FEATURES

STEPS = 100
# Curvature per person below which the likelihood counts as flat: no single best fit exists.
FLAT = 1e-10
SCHEMA = "feature string, n_persons bigint, coefficient double, std_error double, odds_ratio double, p_value double"


def _sums(points: DataFrame, names: list[str], beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood at ``beta``, its gradient and its negative second derivatives."""
    x = [F.lit(1.0), *(F.col(c) for c in names)]
    z = sum((F.lit(float(b)) * c for b, c in zip(beta, x)), F.lit(0.0))
    rows = points.withColumn("_z", z).withColumn("_p", 1 / (1 + F.exp(-F.col("_z"))))
    y, p = F.col("is_churn"), F.col("_p")
    # log(1 + e^z) without overflow.
    fit = y * F.col("_z") - F.greatest("_z", F.lit(0.0)) - F.log1p(F.exp(-F.abs("_z")))
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    found = rows.agg(
        F.sum(fit), *[F.sum((y - p) * c) for c in x], *[F.sum(p * (1 - p) * x[i] * x[j]) for i, j in pairs]
    ).first()
    curvature = np.zeros((len(x), len(x)))
    for (i, j), value in zip(pairs, found[1 + len(x) :]):
        curvature[i, j] = curvature[j, i] = value
    return found[0], np.array(found[1 : 1 + len(x)]), curvature


def _fit(points: DataFrame, names: list[str], n: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors, intercept first; None without a unique finite maximum."""
    beta = np.zeros(len(names) + 1)
    fit, gradient, curvature = _sums(points, names, beta)
    for _ in range(STEPS):
        if np.linalg.eigvalsh(curvature / n)[0] < FLAT:
            return None
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < 1e-9:
            return beta, np.sqrt(np.diag(np.linalg.inv(curvature)))
        after = _sums(points, names, beta + step)
        while after[0] < fit - 1e-9 * abs(fit) and np.abs(step).max() > 1e-9:
            step = step / 2
            after = _sums(points, names, beta + step)
        beta = beta + step
        fit, gradient, curvature = after
    return None


def driver_effects(dataset: DataFrame) -> DataFrame:
    """One row per feature: coefficient on the standardised feature, error, odds ratio, p-value.

    Persons with a missing feature stay out. A constant feature has nulls, and so
    have all when no unique finite fit exists (one class only, classes that a
    feature separates, features that determine each other).
    """
    whole = dataset.select("is_churn", *[F.col(c).cast("double").alias(c) for c in FEATURES]).dropna()
    stats = whole.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(FEATURES)],
        *[F.stddev_pop(c).alias(f"dev_{i}") for i, c in enumerate(FEATURES)],
        *[(F.min(c) < F.max(c)).alias(f"varies_{i}") for i, c in enumerate(FEATURES)],
    ).first()
    n = int(stats["n"])
    used = [(i, c) for i, c in enumerate(FEATURES) if stats[f"varies_{i}"]]
    names = [c for _, c in used]
    found = None
    if n:
        scaled = [((F.col(c) - F.lit(stats[f"mean_{i}"])) / F.lit(stats[f"dev_{i}"])).alias(c) for i, c in used]
        points = whole.select("is_churn", *scaled).persist(StorageLevel.MEMORY_AND_DISK)
        found = _fit(points, names, n)
        points.unpersist()
    rows = []
    for feature in FEATURES:
        if found is None or feature not in names:
            rows.append((feature, n, None, None, None, None))
            continue
        at = names.index(feature) + 1
        value, error = float(found[0][at]), float(found[1][at])
        odds = math.exp(value) if value < 700 else math.inf
        rows.append((feature, n, value, error, odds, math.erfc(abs(value / error) / math.sqrt(2))))
    return dataset.sparkSession.createDataFrame(rows, SCHEMA)
