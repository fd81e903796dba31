"""Churn: the model table, a repeatable stratified split, boosted trees, AUC.

The split is exact and independent of partitioning: persons are put in one
total order (class, seeded hash, id) with :func:`global_positions`, and the
first ``t_c`` persons of each class go to the test side, where the per-class
counts ``t_c`` add up to ``ceil(share x n)`` and stay within one person of
``share x n_c``. Cross-validation folds deal the same order round-robin.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import global_positions, rank_auc

FEATURES = ["frequency", "monetary", "mean_fulfillment_days", "mean_freight", "mean_weight_g"]
FILLED = [f"{c}_filled" for c in FEATURES]
FLAGS = [f"{c}_missing" for c in FEATURES[2:]]
GBT_PARAMS = dict(maxIter=100, maxDepth=5, stepSize=0.1, lossType="logistic", seed=42)
ROWS_PER_TASK = 200_000


def user_experience(abt: DataFrame) -> DataFrame:
    """Per person, item-row weighted means of fulfilment days, freight and weight."""
    return (
        abt.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.avg("days_total_fulfillment").alias("mean_fulfillment_days"),
            F.avg("freight_value").alias("mean_freight"),
            F.avg("product_weight_g").alias("mean_weight_g"),
        )
    )


def churn_dataset(rfm: DataFrame, experience: DataFrame) -> DataFrame:
    """Value and experience features with the churn label (recency left out)."""
    return rfm.join(experience, "customer_unique_id", "inner").select(
        "customer_unique_id", "frequency", "monetary", "mean_fulfillment_days", "mean_freight", "mean_weight_g", "is_churn"
    )


def _ordered(dataset: DataFrame, seed: int) -> DataFrame:
    return global_positions(
        dataset.select("customer_unique_id", "is_churn", F.xxhash64(F.col("customer_unique_id"), F.lit(seed)).alias("_h")),
        [F.col("is_churn"), F.col("_h"), F.col("customer_unique_id")],
    )


def test_quota(class_sizes: dict[int, int], share: float) -> dict[int, int]:
    """Test persons per class: largest-remainder shares summing to ceil(share x n)."""
    n = sum(class_sizes.values())
    want = math.ceil(share * n - 1e-9)
    base = {c: math.floor(share * m + 1e-9) for c, m in class_sizes.items()}
    rest = want - sum(base.values())
    order = sorted(class_sizes, key=lambda c: (-(share * class_sizes[c] - base[c]), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def churn_split(dataset: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Per person: is_churn and whether it is held out for testing."""
    sizes = {int(r["is_churn"]): int(r["n"]) for r in dataset.groupBy("is_churn").agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = test_quota(sizes, test_share)
    offset, start = 0, {}
    for c in sorted(sizes):
        start[c] = offset
        offset += sizes[c]
    ordered = _ordered(dataset, seed)
    first = F.lit(0)
    limit = F.lit(0)
    for c in sorted(sizes):
        first = F.when(F.col("is_churn") == c, F.lit(start[c])).otherwise(first)
        limit = F.when(F.col("is_churn") == c, F.lit(quota[c])).otherwise(limit)
    return ordered.select(
        "customer_unique_id", "is_churn", ((F.col("position") - 1 - first) < limit).alias("is_test")
    )


def churn_folds(dataset: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Per person a fold 1..folds, dealt round-robin over the (class, hash) order."""
    ordered = _ordered(dataset, seed)
    return ordered.select("customer_unique_id", ((F.col("position") - 1) % folds + 1).cast("int").alias("fold"))


def _dealt(df: DataFrame, n: int, rows_per_task: int) -> DataFrame:
    return df.repartition(max(1, -(-n // rows_per_task))).persist(StorageLevel.MEMORY_AND_DISK)


def model_pipeline() -> MLPipeline:
    """Impute missing features (means of the training rows) and add missing
    flags, then boosted trees with the fixed settings."""
    return MLPipeline(
        stages=[
            Imputer(inputCols=FEATURES, outputCols=FILLED, strategy="mean"),
            VectorAssembler(inputCols=FILLED + FLAGS, outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="is_churn", featuresCol="features", **GBT_PARAMS),
        ]
    )


def _fit_binned(prepared: DataFrame) -> PipelineModel:
    """Fit the model of :func:`model_pipeline` on counted bins instead of single persons.

    The trees tell ``maxBins`` values of a feature apart at most. The features are
    therefore cut into that many bins of equal size once, and persons who agree in
    all of them and in the label become one row, weighted by their number. Every
    person counts, but the rounds of boosting read no more rows than there are
    combinations. The frequency has few values and stays as it is.
    """
    trees = GBTClassifier(labelCol="is_churn", featuresCol="features", weightCol="persons", **GBT_PARAMS)
    binned = [f"{c}_bin" for c in FEATURES[1:]]
    bins = QuantileDiscretizer(inputCols=FILLED[1:], outputCols=binned, numBuckets=trees.getMaxBins(), handleInvalid="keep")
    inputs = [FILLED[0], *binned, *FLAGS]
    binning = MLPipeline(stages=[Imputer(inputCols=FEATURES, outputCols=FILLED, strategy="mean"), bins]).fit(prepared)
    groups = binning.transform(prepared).groupBy(*inputs, "is_churn").agg(F.count(F.lit(1)).cast("double").alias("persons"))
    groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
    dealt = _dealt(groups, groups.count(), ROWS_PER_TASK // 4)
    assemble = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    model = PipelineModel([*binning.stages, assemble, trees.fit(assemble.transform(dealt))])
    dealt.unpersist()
    groups.unpersist()
    return model


def _prepare(df: DataFrame) -> DataFrame:
    cols = {c: F.col(c).cast("double") for c in FEATURES}
    cols.update({flag: F.col(c).isNull().cast("double") for flag, c in zip(FLAGS, FEATURES[2:])})
    return df.withColumns(cols)


def train(train_rows: DataFrame) -> PipelineModel:
    """Fit the churn model on the given persons; more of them than one task reads are binned and counted first."""
    prepared = _prepare(train_rows)
    n = prepared.count()
    if n > ROWS_PER_TASK:
        prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
        model = _fit_binned(prepared)
    else:
        prepared = _dealt(prepared, n, ROWS_PER_TASK)
        model = model_pipeline().fit(prepared)
    prepared.unpersist()
    return model


def score(model, rows: DataFrame, keep: tuple[str, ...] | list[str] = ("is_churn",)) -> DataFrame:
    """Predicted probability of churn for each person, with the columns to ``keep``."""
    scored = model.transform(_prepare(rows))
    types = dict(rows.dtypes)
    kept = [F.col(c).cast(types[c]).alias(c) for c in keep]
    return scored.select("customer_unique_id", *kept, vector_to_array("probability")[1].alias("churn_probability"))


def importances(model) -> list[tuple[str, float]]:
    gbt = model.stages[-1]
    names = FEATURES + FLAGS
    values = gbt.featureImportances.toArray()
    return sorted(zip(names, [float(v) for v in values]), key=lambda x: (-x[1], x[0]))


def cross_validated_auc(dataset: DataFrame, folds: int = 5, seed: int = 42, parallel: int = 5) -> list[tuple[int, int, float | None]]:
    """Train on all folds but one, score the held-out fold, for every fold.

    Fold fits are independent Spark jobs and run ``parallel`` at a time. Without
    persons every fold is empty and its AUC null.
    """
    if dataset.isEmpty():
        return [(fold, 0, None) for fold in range(1, folds + 1)]
    assigned = dataset.join(churn_folds(dataset, folds, seed), "customer_unique_id").persist(StorageLevel.MEMORY_AND_DISK)

    def one(fold: int):
        model = train(assigned.filter(F.col("fold") != fold))
        test = assigned.filter(F.col("fold") == fold)
        row = rank_auc(score(model, test), "churn_probability", "is_churn").collect()[0]
        return fold, int(row["n_pos"] + row["n_neg"]), row["auc"]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(one, range(1, folds + 1)))
    assigned.unpersist()
    return results


def split_stability(dataset: DataFrame, seeds: list[int], parallel: int = 5) -> list[tuple[int, int, int, float | None]]:
    """Hold-out AUC of the same learner under several splits: ``seed, n_train, n_test, auc``."""
    data = dataset.persist(StorageLevel.MEMORY_AND_DISK)
    n = data.count()

    def one(seed: int):
        split = churn_split(data, 0.2, seed).select("customer_unique_id", "is_test")
        assigned = data.join(split, "customer_unique_id").persist(StorageLevel.MEMORY_AND_DISK)
        model = train(assigned.filter(~F.col("is_test")))
        row = rank_auc(score(model, assigned.filter("is_test")), "churn_probability", "is_churn").first()
        assigned.unpersist()
        n_test = int(row["n_pos"] + row["n_neg"])
        return seed, n - n_test, n_test, row["auc"]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(one, seeds)) if n else []
    data.unpersist()
    return results
