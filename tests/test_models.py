"""Split, folds, silhouette, k-means sweep and the churn model: invariants."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from bazaarlens.operators import churn, segmentation
from bazaarlens.operators.ranking import rank_auc
from bazaarlens.operators.rfm import feature_vectors, fit_kmeans, kmeans_segments
from bazaarlens.operators.silhouette import sampled_silhouette


def persons(spark, n=1003, churn_share=0.37, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rnd.random() < churn_share else 0
        weight = None if i % 17 == 0 else rnd.uniform(100, 5000)
        rows.append((f"p{i:05d}", rnd.randint(1, 4), rnd.uniform(10, 900) + 200 * y, rnd.uniform(1, 30), rnd.uniform(5, 60), weight, y))
    return spark.createDataFrame(
        rows,
        "customer_unique_id string, frequency bigint, monetary double, mean_fulfillment_days double, "
        "mean_freight double, mean_weight_g double, is_churn int",
    )


def test_test_quota_is_exact_and_balanced():
    for sizes in [{0: 6, 1: 6}, {0: 1, 1: 0}, {0: 999, 1: 4}, {0: 5, 1: 5}, {0: 3, 1: 2}]:
        q = churn.test_quota(sizes, 0.2)
        assert sum(q.values()) == math.ceil(0.2 * sum(sizes.values()) - 1e-9)
        assert all(abs(q[c] - 0.2 * sizes[c]) <= 1 for c in sizes)


def test_split_is_exact_and_independent_of_partitioning(spark):
    data = persons(spark)
    a = {r["customer_unique_id"]: r["is_test"] for r in churn.churn_split(data).collect()}
    b = {r["customer_unique_id"]: r["is_test"] for r in churn.churn_split(data.repartition(7)).collect()}
    assert a == b
    rows = data.collect()
    n = len(rows)
    assert sum(a.values()) == math.ceil(0.2 * n)
    for c in (0, 1):
        members = [r["customer_unique_id"] for r in rows if r["is_churn"] == c]
        assert abs(sum(a[m] for m in members) - 0.2 * len(members)) <= 1


def test_folds_are_balanced(spark):
    data = persons(spark, n=512)
    folds = churn.churn_folds(data, 5).join(data.select("customer_unique_id", "is_churn"), "customer_unique_id")
    counts = {(r["fold"], r["is_churn"]): r["n"] for r in folds.groupBy("fold", "is_churn").agg(F.count("*").alias("n")).collect()}
    sizes = {f: counts.get((f, 0), 0) + counts.get((f, 1), 0) for f in range(1, 6)}
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for c in (0, 1):
        per = [counts.get((f, c), 0) for f in range(1, 6)]
        assert max(per) - min(per) <= 1


def exact_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_equals_the_exact_value_when_the_sample_holds_everyone(spark):
    rnd = np.random.default_rng(4)
    pts = np.vstack([rnd.normal(0, 1, (60, 3)), rnd.normal(4, 1, (50, 3)), rnd.normal([0, 5, 0], 1, (1, 3))])
    labels = np.array([0] * 60 + [1] * 50 + [2])
    rows = [(f"i{i}", int(labels[i]), *map(float, pts[i])) for i in range(len(pts))]
    df = spark.createDataFrame(rows, "id string, c int, x double, y double, z double")
    got = sampled_silhouette(df, "id", "c", ["x", "y", "z"]).collect()[0]
    assert got["n_users"] == len(rows)
    assert math.isclose(got["silhouette"], exact_silhouette(pts, labels), rel_tol=1e-9)


def test_silhouette_is_null_for_one_cluster(spark):
    df = spark.createDataFrame([("a", 0, 1.0), ("b", 0, 2.0)], "id string, c int, x double")
    assert sampled_silhouette(df, "id", "c", ["x"]).collect()[0]["silhouette"] is None


def test_k_sweep_reports_each_k_with_falling_inertia(spark):
    rnd = np.random.default_rng(9)
    pts = np.vstack([rnd.normal(c, 0.3, (80, 3)) for c in (0, 3, 6, 9)])
    scaled = spark.createDataFrame(
        [(f"u{i}", *map(float, p)) for i, p in enumerate(pts)], "customer_unique_id string, r_z double, f_z double, m_z double"
    )
    rows = segmentation.k_sweep(feature_vectors(scaled), 2, 5, 42, 600.0).orderBy("k").collect()
    assert [r["k"] for r in rows] == [2, 3, 4, 5]
    assert all(-1 <= r["silhouette"] <= 1 for r in rows)
    assert rows[0]["inertia"] > rows[2]["inertia"]


@pytest.fixture
def persisted_inputs(monkeypatch):
    """Whether each k-means fit was given a persisted frame, which it would decode again in every iteration."""
    found, fit = [], KMeans.fit

    def recorded(self, dataset, *rest):
        found.append(dataset.storageLevel.useMemory)
        return fit(self, dataset, *rest)

    monkeypatch.setattr(KMeans, "fit", recorded)
    return found


def line_of_vectors(spark, n=60):
    rows = spark.range(n).selectExpr("string(id) customer_unique_id", "double(id) r_z", "double(id % 7) f_z", "double(id % 3) m_z")
    return feature_vectors(rows).persist()


def test_kmeans_starts_keep_their_vectors_in_memory(spark, persisted_inputs):
    vectors = line_of_vectors(spark)
    model = fit_kmeans(vectors, 2, n_init=3)
    assert persisted_inputs == [False] * 3
    assert {r["cluster"] for r in model.transform(vectors).collect()} == {0, 1}
    vectors.unpersist()


def test_k_sweep_keeps_its_vectors_in_memory(spark, persisted_inputs):
    vectors = line_of_vectors(spark)
    assert segmentation.k_sweep(vectors, 2, 4, 42, 600.0).count() == 3
    assert persisted_inputs == [False] * 3
    vectors.unpersist()


def test_churn_model_scores_every_test_person(spark):
    data = persons(spark, n=400)
    split = churn.churn_split(data)
    assigned = data.join(split.select("customer_unique_id", "is_test"), "customer_unique_id")
    model = churn.train(assigned.filter(~F.col("is_test")))
    scores = churn.score(model, assigned.filter(F.col("is_test"))).collect()
    assert len(scores) == math.ceil(0.2 * 400)
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in scores)
    total = sum(v for _, v in churn.importances(model))
    assert math.isclose(total, 1.0, rel_tol=1e-6)


def test_counted_bins_give_as_good_a_churn_model(spark, monkeypatch):
    data = persons(spark, n=3000).persist()
    learn, held_out = data.filter("customer_unique_id < 'p02000'"), data.filter("customer_unique_id >= 'p02000'")
    fitted, fit = [], GBTClassifier.fit

    def recorded(self, dataset, *rest):
        fitted.append(dataset)
        return fit(self, dataset, *rest)

    monkeypatch.setattr(GBTClassifier, "fit", recorded)
    monkeypatch.setitem(churn.GBT_PARAMS, "maxIter", 10)
    twice = learn.union(learn)
    auc = []
    for rows_per_task in (10_000, 1000):
        monkeypatch.setattr(churn, "ROWS_PER_TASK", rows_per_task)
        model = churn.train(twice)
        auc.append(rank_auc(churn.score(model, held_out), "churn_probability", "is_churn").first()["auc"])
        assert {name for name, _ in churn.importances(model)} == set(churn.FEATURES + churn.FLAGS)
    assert abs(auc[0] - auc[1]) < 0.03
    whole, binned = fitted
    assert whole.count() == 4000
    assert binned.count() <= 2000 and binned.agg(F.sum("persons")).first()[0] == 4000
    data.unpersist()


def test_splits_and_folds_carry_no_features_through_the_sort(spark, monkeypatch):
    sorted_columns, positions = [], churn.global_positions

    def recorded(df, *rest):
        sorted_columns.append(df.columns)
        return positions(df, *rest)

    monkeypatch.setattr(churn, "global_positions", recorded)
    data = persons(spark, n=50)
    assert churn.churn_folds(data).count() == churn.churn_split(data).count() == 50
    assert sorted_columns == [["customer_unique_id", "is_churn", "_h"]] * 2


def test_segments_bring_no_values_back_by_a_join(spark, capsys):
    rows = [(f"p{i}", i % 300, 1 + i % 3, 10.0 + i % 70, int(i % 300 > 180)) for i in range(400)]
    base = spark.createDataFrame(rows, "customer_unique_id string, recency long, frequency long, monetary double, is_churn int")
    segmented, _, vectors = kmeans_segments(base, 4, n_init=2)
    values = segmented.select("customer_unique_id", "recency", "frequency", "monetary", "is_churn")
    assert sorted(map(tuple, values.collect())) == sorted(rows)
    segmented.explain()
    # The one join left looks up the name of each cluster.
    assert capsys.readouterr().out.count("Join ") == 1
    vectors.unpersist()
