"""Distributions and tests on payment values.

Every statistic is built from partial aggregates: histogram bins and the
density grid from per-value counts, rank correlation from per-value ranks,
the t-test from per-group moments, the chi-square test from the non-zero
cells (sum of O^2/E minus N, so empty cells never need to be materialised).
Percentiles come from the exact distributed selection in :mod:`ranking`.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import chi2_pvalue_udf, t_pvalue_udf
from ..functions.money import cents
from .ranking import global_positions, interpolated_quantiles

GRID_POINTS = 200


def histogram(values: DataFrame, col: str = "payment_value", width: float = 10.0) -> DataFrame:
    """Counts in bins [k x width, (k + 1) x width), exact on cent amounts."""
    width_cents = int(round(width * 100))
    idx = F.floor(cents(col) / F.lit(width_cents)).cast("bigint")
    binned = values.filter(F.col(col).isNotNull()).groupBy(idx.alias("_b")).agg(F.count(F.lit(1)).alias("n_rows"))
    return binned.select(
        (F.col("_b") * F.lit(width)).cast("double").alias("bin_lo"),
        ((F.col("_b") + 1) * F.lit(width)).cast("double").alias("bin_hi"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def gaussian_kde(values: DataFrame, col: str = "payment_value", points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max.

    Bandwidth h = s x n^(-1/5). Values are first reduced to (value, count);
    each task then adds its values' kernels into a ``points``-long vector,
    and the vectors are summed per grid index.
    """
    spark = values.sparkSession
    v = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    st = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    schema = "grid_index int, x double, density double"
    n, s = int(st["n"]), st["s"]
    if n < 2 or s is None or not s > 0:
        return spark.createDataFrame([], schema)
    lo, hi = float(st["lo"]), float(st["hi"])
    h = s * n ** (-0.2)
    grid = np.linspace(lo, hi, points)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))

    def partial(batches):
        acc = np.zeros(points)
        for pdf in batches:
            vals = pdf["v"].to_numpy(dtype=float)
            w = pdf["w"].to_numpy(dtype=float)
            for start in range(0, len(vals), 4096):
                dv = (grid[None, :] - vals[start : start + 4096, None]) / h
                acc += (w[start : start + 4096, None] * np.exp(-0.5 * dv * dv)).sum(axis=0)
        yield pd.DataFrame({"grid_index": np.arange(points, dtype=np.int32), "part": acc})

    counted = v.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("w"))
    parts = counted.mapInPandas(partial, "grid_index int, part double")
    dens = parts.groupBy("grid_index").agg((F.sum("part") * F.lit(norm)).alias("density"))
    xs = spark.createDataFrame([(i, float(x)) for i, x in enumerate(grid)], "grid_index int, x double")
    return xs.join(dens, "grid_index", "left").select(
        "grid_index", "x", F.coalesce("density", F.lit(0.0)).alias("density")
    )


def percentile_bounds(values: DataFrame, col: str = "payment_value", lo: float = 0.01, hi: float = 0.99) -> tuple[float, float]:
    """Linearly interpolated percentiles of a cent amount column."""
    q = interpolated_quantiles(values.select(cents(col).alias("_c")), "_c", {"lo": lo, "hi": hi})
    if q["lo"] is None:
        return None, None
    return q["lo"] / 100.0, q["hi"] / 100.0


def winsorize(values: DataFrame, col: str = "payment_value", lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Add ``<col>_w``: the value limited to its [lo, hi] percentiles."""
    p_lo, p_hi = percentile_bounds(values, col, lo, hi)
    if p_lo is None:
        return values.withColumn(f"{col}_w", F.col(col))
    return values.withColumn(f"{col}_w", F.least(F.greatest(F.col(col), F.lit(p_lo)), F.lit(p_hi)))


def _avg_ranks(df: DataFrame, col: str, out: str) -> DataFrame:
    """Average rank (ties share the mean of their positions) per distinct value."""
    per_value = df.groupBy(F.col(col).alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_positions(per_value, [F.col("_x")], {"_upto": F.col("_n")})
    return ranked.select(F.col("_x").alias(col), (F.col("_upto") - (F.col("_n") - 1) / 2.0).alias(out))


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman's rho with average ranks for ties; null below two rows or when constant."""
    data = df.select(x, y).filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    pairs = data.groupBy(x, y).agg(F.count(F.lit(1)).alias("w"))
    joined = pairs.join(_avg_ranks(data, x, "rx"), x).join(_avg_ranks(data, y, "ry"), y)
    mid = (data.agg(F.count(F.lit(1))).scalar() + 1) / 2.0
    cx, cy = F.col("rx") - mid, F.col("ry") - mid
    agg = joined.agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * cx * cx).alias("vx"),
        F.sum(F.col("w") * cy * cy).alias("vy"),
        F.sum(F.col("w") * cx * cy).alias("cov"),
    )
    rho = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("cov") / F.sqrt(F.col("vx") * F.col("vy")))
    return agg.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows"), rho.alias("rho"))


def welch_t_test(df: DataFrame, group_col: str, value_col: str, group1: str, group2: str) -> DataFrame:
    """Welch's two-sample t-test of ``value_col`` between two groups."""
    g = df.filter(F.col(group_col).isin(group1, group2) & F.col(value_col).isNotNull())
    m = g.agg(
        *[
            agg.alias(f"{name}{i}")
            for i, grp in ((1, group1), (2, group2))
            for name, agg in (
                ("n", F.count_if(F.col(group_col) == grp)),
                ("mean", F.avg(F.when(F.col(group_col) == grp, F.col(value_col)))),
                ("var", F.var_samp(F.when(F.col(group_col) == grp, F.col(value_col)))),
            )
        ]
    )
    a = F.col("var1") / F.col("n1")
    b = F.col("var2") / F.col("n2")
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((F.col("var1") > 0) | (F.col("var2") > 0))
    t = F.when(ok, (F.col("mean1") - F.col("mean2")) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (F.col("n1") - 1) + b * b / (F.col("n2") - 1)))
    out = m.select(
        F.col("n1").cast("bigint").alias("n1"),
        F.col("n2").cast("bigint").alias("n2"),
        "mean1",
        "mean2",
        "var1",
        "var2",
        t.alias("t"),
        dof.alias("df"),
    )
    return out.withColumn("p_value", t_pvalue_udf(F.col("t"), F.col("df")))


def chi_square_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-square test of independence between two categorical columns."""
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy(a).agg(F.sum("o").alias("r"))
    cols = cells.groupBy(b).agg(F.sum("o").alias("c"))
    n_total = cells.agg(F.sum("o")).scalar()
    n_types = rows.agg(F.count(F.lit(1))).scalar()
    n_states = cols.agg(F.count(F.lit(1))).scalar()
    stat = (
        cells.join(rows, a)
        .join(cols, b)
        .agg(F.sum(F.col("o").cast("double") * F.col("o") / F.col("r") / F.col("c") * n_total).alias("s"))
    )
    dof = ((n_types - 1) * (n_states - 1)).cast("bigint")
    out = stat.select(
        F.coalesce(n_total, F.lit(0)).cast("bigint").alias("n_rows"),
        n_types.cast("bigint").alias("n_types"),
        n_states.cast("bigint").alias("n_states"),
        F.when(dof > 0, F.col("s") - n_total).alias("chi2"),
        F.greatest(dof, F.lit(0)).cast("bigint").alias("dof"),
    )
    return out.withColumn("p_value", F.when(F.col("dof") > 0, chi2_pvalue_udf(F.col("chi2"), F.col("dof").cast("double"))))
