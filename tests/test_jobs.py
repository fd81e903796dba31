"""Jobs without a plain-SQL statement, checked against brute force, exact round
trips or their invariants on the smallest sample."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import cleaning
from bazaarlens.plans import jobs
from bazaarlens.plans.stages import Pipeline
from bazaarlens.sources.tables import read_table

from .conftest import sample_dir

from bazaarlens.operators.rfm import SEGMENTS


@pytest.fixture(scope="module")
def data():
    return sample_dir("sf0.01")


def valid_values(spark, data, kind=None):
    df = cleaning.payments_valid(read_table(spark, data, "order_payments"))
    if kind:
        df = df.filter(F.col("payment_type") == kind)
    return np.array([r[0] for r in df.select("payment_value").collect()])


def t_pdf_tail(t, dof):
    """Two-sided tail of Student's t by numeric integration of the density."""
    x = np.linspace(abs(t), abs(t) + 60.0, 400_001)
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    y = c * (1 + x * x / dof) ** (-(dof + 1) / 2)
    return 2 * float(np.sum((y[1:] + y[:-1]) / 2 * np.diff(x)))


def test_welch_matches_direct_formulas(spark, data):
    got = jobs.welch_card_boleto(spark, data).collect()[0]
    a, b = valid_values(spark, data, "credit_card"), valid_values(spark, data, "boleto")
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    assert (got["n1"], got["n2"]) == (len(a), len(b))
    assert math.isclose(got["t"], t, rel_tol=1e-9) and math.isclose(got["df"], dof, rel_tol=1e-9)
    assert math.isclose(got["p_value"], t_pdf_tail(t, dof), rel_tol=1e-4, abs_tol=1e-7)


def test_winsorized_welch_matches_clipped_values(spark, data):
    got = jobs.welch_card_boleto_winsorized(spark, data).collect()[0]
    low, high = np.percentile(valid_values(spark, data), [1, 99])
    a, b = (np.clip(valid_values(spark, data, kind), low, high) for kind in ("credit_card", "boleto"))
    t = (a.mean() - b.mean()) / math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    assert (got["n1"], got["n2"]) == (len(a), len(b))
    assert math.isclose(got["t"], t, rel_tol=1e-9)


def test_top_category_pairs_have_the_highest_counts(spark, data):
    found = sorted(jobs.approx_top_category_pairs(spark, data).collect(), key=lambda r: r["rank"])
    exact = {(r[0], r[1]): r[2] for r in jobs.category_basket(spark, data).collect()}
    assert [r["rank"] for r in found] == list(range(1, min(10, len(exact)) + 1))
    assert [r["n_est"] for r in found] == sorted(exact.values(), reverse=True)[:10]
    assert all(exact[r["category_a"], r["category_b"]] == r["n_est"] for r in found)


def test_chi_square_matches_a_dense_table(spark, data):
    got = jobs.chi2_type_state(spark, data).collect()[0]
    p = Pipeline(spark, data)
    owners = p.clean_orders().select("order_id", "customer_id").dropDuplicates(["order_id"])
    rows = p.clean_payments().join(owners, "order_id").join(p.raw.buyers, "customer_id").select("payment_type", "customer_state").collect()
    types = sorted({r[0] for r in rows})
    states = sorted({r[1] for r in rows})
    table = np.zeros((len(types), len(states)))
    for t, s in rows:
        table[types.index(t), states.index(s)] += 1
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    chi2 = float(((table - expected) ** 2 / expected).sum())
    assert (got["n_rows"], got["n_types"], got["n_states"]) == (len(rows), len(types), len(states))
    assert math.isclose(got["chi2"], chi2, rel_tol=1e-9)
    assert got["dof"] == (len(types) - 1) * (len(states) - 1)
    assert 0.0 <= got["p_value"] <= 1.0


def test_approximate_buyers_within_five_percent(spark, data):
    abt = Pipeline(spark, data).abt()
    exact = {r[0]: r[1] for r in abt.groupBy("purchase_month").agg(F.countDistinct("customer_unique_id")).collect()}
    for r in jobs.approx_monthly_buyers(spark, data).collect():
        assert abs(r["n_buyers_est"] - exact[r["purchase_month"]]) <= 0.05 * exact[r["purchase_month"]]


def test_approximate_quantiles_rank_error(spark, data):
    for r in jobs.approx_payment_quantiles(spark, data).collect():
        v = np.sort(valid_values(spark, data, r["payment_type"]))
        n = len(v)
        assert r["n_rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert (v < got).sum() <= q * n + 0.01 * n and (v <= got).sum() >= q * n - 0.01 * n


def test_segments_keep_exact_values_and_known_names(spark, data):
    segs = {r["customer_unique_id"]: r for r in jobs.rfm_segmentation(spark, data).collect()}
    base = {r["customer_unique_id"]: r for r in jobs.rfm_base(spark, data).collect()}
    assert segs.keys() == base.keys()
    for k, r in segs.items():
        b = base[k]
        assert (r["recency"], r["frequency"], r["monetary"], r["is_churn"]) == (b["recency"], b["frequency"], b["monetary"], b["is_churn"])
        assert r["segment"] in SEGMENTS


def test_centroids_round_trip_to_model_centres(spark, data):
    cents = jobs.cluster_centroids(spark, data).orderBy("cluster").collect()
    assert len(cents) == 4
    base = jobs.rfm_base(spark, data)
    logs = base.select(
        F.log1p(F.col("recency").cast("double")).alias("r"), F.log1p(F.col("frequency").cast("double")).alias("f"), F.log1p("monetary").alias("m")
    ).toPandas()
    mu, sd = logs.mean(), logs.std(ddof=0)
    for c in cents:
        for name, k in (("recency", "r"), ("frequency", "f"), ("monetary", "m")):
            assert math.isclose((math.log1p(c[name]) - mu[k]) / sd[k], c[f"{k}_z"], rel_tol=1e-9, abs_tol=1e-9)


def test_k_sweep_rows(spark, data):
    rows = jobs.k_sweep(spark, data).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(2, 2 + len(rows))) and len(rows) >= 1
    assert all(-1 <= r["silhouette"] <= 1 and r["inertia"] >= 0 for r in rows)


def test_churn_model_hold_out(spark, data):
    m = jobs.churn_model(spark, data).collect()[0]
    n = jobs.churn_dataset(spark, data).count()
    assert m["n_test"] == math.ceil(0.2 * n) and m["n_train"] + m["n_test"] == n
    assert 0.0 <= m["auc"] <= 1.0
    scores = jobs.churn_scores(spark, data).collect()
    assert len(scores) == m["n_test"] and all(0.0 <= r["churn_probability"] <= 1.0 for r in scores)
    imp = jobs.churn_importance(spark, data).orderBy("rank").collect()
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-6)
    assert [r["importance"] for r in imp] == sorted((r["importance"] for r in imp), reverse=True)


def test_cross_validation_covers_everyone_once(spark, data):
    rows = jobs.churn_cv_auc(spark, data).orderBy("fold").collect()
    n = jobs.churn_dataset(spark, data).count()
    assert [r["fold"] for r in rows] == [1, 2, 3, 4, 5]
    assert sum(r["n_test"] for r in rows) == n
    assert max(r["n_test"] for r in rows) - min(r["n_test"] for r in rows) <= 1
    assert all(r["auc"] is None or 0.0 <= r["auc"] <= 1.0 for r in rows)


def test_dashboard_and_retargeting_agree_with_segments(spark, data):
    segs = jobs.rfm_segmentation(spark, data)
    kpi = jobs.dashboard_marts(spark, data).collect()[0]
    n = segs.count()
    vip = segs.filter(F.col("segment") == "VIP Loyalists").count()
    assert kpi["total_users"] == n
    assert math.isclose(kpi["vip_ratio_pct"], round(100.0 * vip / n, 1), abs_tol=0.051)
    sleeping = {r["customer_unique_id"] for r in segs.filter(F.col("segment") == "Sleeping Big-Spenders").collect()}
    assert {r["customer_unique_id"] for r in jobs.retarget_sleeping_spenders(spark, data).collect()} == sleeping


def test_refresh_reports_every_output(spark, data):
    rows = {r["output_name"]: r["n_rows"] for r in jobs.refresh_after_stop(spark, data).collect()}
    assert list(rows) == ["clean_orders", "clean_payments", "clean_items", "lineage", "abt", "cohort", "basket", "rfm_segments", "kpi"]
    assert rows["lineage"] == 3 and rows["kpi"] == 1
    assert rows["clean_items"] == read_table(spark, data, "order_items").count()
    assert rows["abt"] == jobs.build_order_item_abt(spark, data).count()


def test_stand_in_silhouette_is_a_number(spark, data):
    r = jobs.silhouette_rule_clusters(spark, data).collect()[0]
    assert r["n_users"] == jobs.rfm_base(spark, data).count() and -1 <= r["silhouette"] <= 1
