"""Churn regressions and scores of new persons."""

import numpy as np

from bazaarlens.operators.churn import FEATURES
from bazaarlens.operators.churn_effects import driver_effects
from bazaarlens.plans import jobs
from bazaarlens.plans.stages import Pipeline

from .conftest import sample_dir

COLUMNS = ", ".join(f"{c} double" for c in FEATURES) + ", is_churn int"


def test_effects_maximise_the_likelihood(spark):
    data = sample_dir("sf0.01")
    got = {r["feature"]: r for r in jobs.churn_driver_effects(spark, data).collect()}
    rows = np.array(Pipeline(spark, data).churn_dataset().select(*FEATURES, "is_churn").dropna().collect(), float)
    x, y = rows[:, :-1], rows[:, -1]
    x = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    beta = np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        inverse = np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)
        beta = beta + inverse @ (x.T @ (y - p))
    np.testing.assert_allclose([got[c]["coefficient"] for c in FEATURES], beta[1:], rtol=1e-5, atol=1e-8)
    np.testing.assert_allclose([got[c]["std_error"] for c in FEATURES], np.sqrt(np.diag(inverse))[1:], rtol=1e-5)
    assert {r["n_persons"] for r in got.values()} == {len(x)}


def test_no_single_best_fit_gives_nulls(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 5))
    separated = [(*map(float, p), int(p[0] > 0)) for p in points]
    one_class = [(*map(float, p), 1) for p in points]
    for rows in (separated, one_class, []):
        got = driver_effects(spark.createDataFrame(rows, COLUMNS)).collect()
        assert [r["feature"] for r in got] == FEATURES and all(r["coefficient"] is None for r in got)


def test_constant_feature_is_left_out(spark):
    rng = np.random.default_rng(2)
    rows = [(*map(float, p), 3.0, int(rng.random() < 0.5)) for p in rng.normal(size=(80, 4))]
    got = driver_effects(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [r["coefficient"] is None for r in got] == [False] * 4 + [True]


def test_new_persons_are_scored_by_the_saved_model(spark):
    data = sample_dir("sf0.001")
    first = {r["customer_unique_id"]: r["churn_probability"] for r in jobs.churn_score_new_persons(spark, data).collect()}
    again = {r["customer_unique_id"]: r["churn_probability"] for r in jobs.churn_score_new_persons(spark, data).collect()}
    table = Pipeline(spark, data).abt()
    rows = table.select("customer_unique_id", "purchase_month").dropna().collect()
    last = max(r[1] for r in rows)
    assert set(first) == {r[0] for r in rows} - {r[0] for r in rows if r[1] < last}
    assert first == again and all(0 <= p <= 1 for p in first.values())
