"""Choosing the number of segments: a k-means sweep under a time budget.

The scaled vectors are persisted once by the caller; each k is one
distributed ``pyspark.ml`` fit, and up to ``parallel`` fits run as concurrent
Spark jobs. The budget is checked when a fit starts and fits start in k order,
so when time runs out the sweep returns the smallest k values it finished.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rfm import FEATURES, kmeans_model
from .silhouette import SAMPLE_SIZE, sampled_silhouette, uniform_sample

SWEEP_SCHEMA = "k int, inertia double, silhouette double, seconds double"


def k_sweep(
    vectors: DataFrame,
    k_min: int = 2,
    k_max: int = 8,
    seed: int = 42,
    budget_sec: float = 60.0,
    sample_size: int = SAMPLE_SIZE,
    max_iter: int = 300,
    parallel: int = 4,
) -> DataFrame:
    """One row per finished k: inertia (sum of squared distances) and silhouette.

    The silhouettes of all k are taken over the same sample of persons, drawn once.
    """
    spark = vectors.sparkSession
    started = time.monotonic()
    sample = uniform_sample(vectors, "customer_unique_id", [*FEATURES, "features"], sample_size, seed)
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)

    def one(k: int):
        if time.monotonic() - started > budget_sec:
            return None
        t0 = time.monotonic()
        model = kmeans_model(vectors, k, seed, max_iter)
        sil = sampled_silhouette(model.transform(sample), "customer_unique_id", "cluster", FEATURES, sample_size, seed)
        return (k, float(model.summary.trainingCost), sil.collect()[0]["silhouette"], time.monotonic() - t0)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = [r for r in pool.map(one, range(k_min, k_max + 1)) if r is not None]
    sample.unpersist()
    return spark.createDataFrame(rows, SWEEP_SCHEMA).withColumn("k", F.col("k").cast("int"))
