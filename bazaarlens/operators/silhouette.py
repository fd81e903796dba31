"""Silhouette of a clustering, estimated on a bounded uniform sample.

The exact silhouette needs every pairwise distance. Here a uniform sample of at
most ``sample_size`` persons is taken by smallest seeded hash (a distributed
take-ordered: each partition keeps its own ``sample_size`` rows), and the
pairwise work among the sample is spread over tasks with ``mapInPandas``: each
task holds a slice of the sample and the whole sample (bounded by
``sample_size`` x dimensions) as a NumPy array.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_SIZE = 10_000


def _silhouette_values(points: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Silhouette of the points at indexes ``rows`` against all ``points``."""
    uniq, inverse = np.unique(labels, return_inverse=True)
    sizes = np.bincount(inverse, minlength=len(uniq)).astype(float)
    out = np.zeros(len(rows))
    sq = (points**2).sum(axis=1)
    for start in range(0, len(rows), 256):
        idx = rows[start : start + 256]
        d = np.sqrt(np.maximum(sq[idx, None] + sq[None, :] - 2.0 * points[idx] @ points.T, 0.0))
        d[np.arange(len(idx)), idx] = 0.0
        sums = np.zeros((len(idx), len(uniq)))
        for j in range(len(uniq)):
            sums[:, j] = d[:, inverse == j].sum(axis=1)
        own = inverse[idx]
        own_size = sizes[own]
        a = np.where(own_size > 1, sums[np.arange(len(idx)), own] / np.maximum(own_size - 1, 1), 0.0)
        other = sums / sizes[None, :]
        other[np.arange(len(idx)), own] = np.inf
        b = other.min(axis=1)
        s = np.where(
            (own_size > 1) & np.isfinite(b), (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0
        )
        out[start : start + len(idx)] = s
    return out


def uniform_sample(points: DataFrame, id_col: str, columns: list[str], sample_size: int = SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """The ``sample_size`` points with the smallest seeded hash of their id, in that order."""
    hashed = points.select(F.xxhash64(F.col(id_col), F.lit(seed)).alias("_h"), F.col(id_col), *columns)
    return hashed.orderBy("_h", id_col).limit(sample_size).drop("_h")


def sampled_silhouette(
    points: DataFrame,
    id_col: str,
    cluster_col: str,
    feature_cols: list[str],
    sample_size: int = SAMPLE_SIZE,
    seed: int = 42,
) -> DataFrame:
    """One row: n_users (all points) and the mean silhouette over the sample.

    Null when the data has fewer than two clusters.
    """
    spark = points.sparkSession
    totals = points.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(cluster_col).alias("k")).collect()[0]
    n, k = int(totals["n"]), int(totals["k"])
    if n == 0 or k < 2:
        return spark.createDataFrame([(n, None)], "n_users bigint, silhouette double")
    local = uniform_sample(points, id_col, [cluster_col, *feature_cols], sample_size, seed).toPandas()
    xs = local[feature_cols].to_numpy(dtype=float)
    labels = local[cluster_col].to_numpy()
    shared = spark.sparkContext.broadcast((xs, labels))
    index = spark.createDataFrame(pd.DataFrame({"row": np.arange(len(local), dtype=np.int64)}))
    slices = max(1, min(len(local) // 1000, spark.sparkContext.defaultParallelism * 2))

    def score(batches):
        pts, labs = shared.value
        for pdf in batches:
            rows = pdf["row"].to_numpy()
            yield pd.DataFrame({"s": _silhouette_values(pts, labs, rows)})

    values = index.repartition(slices).mapInPandas(score, "s double")
    return values.agg(F.lit(n).cast("bigint").alias("n_users"), F.avg("s").alias("silhouette"))
