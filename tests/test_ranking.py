"""Distributed ranks, order statistics and AUC against brute force."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from bazaarlens.operators.ranking import global_positions, interpolated_quantiles, median_of, rank_auc


def test_global_positions_match_a_sorted_list(spark):
    rnd = random.Random(7)
    rows = [(f"id{i:04d}", rnd.choice([1.5, 2.0, 2.0, 3.25, -4.0, 10.0])) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = global_positions(df, [F.col("v").desc(), F.col("k")], {"cum": F.col("v")}).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_key = {r["k"]: (r["position"], r["cum"]) for r in got}
    running = 0.0
    for pos, (k, v) in enumerate(expected, start=1):
        running += v
        assert by_key[k][0] == pos
        assert math.isclose(by_key[k][1], running, abs_tol=1e-9)


def test_medians_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(-10**12, 10**12)) for _ in range(3000)]
    rows += [(f"g{i % 7}", rnd.randint(0, 50)) for i in range(3001)]
    rows += [("one", 42)]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(6)
    got = {r["g"]: r["median"] for r in median_of(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g] == float(np.median(np.array(vs, dtype=np.float64))) or math.isclose(got[g], float(np.median(vs)))


def test_interpolated_quantiles_match_numpy(spark):
    rnd = random.Random(11)
    values = [rnd.randint(1, 100000) for _ in range(2001)] + [5] * 300
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = interpolated_quantiles(df, "v", {"lo": 0.01, "hi": 0.99, "mid": 0.5})
    for name, p in {"lo": 0.01, "hi": 0.99, "mid": 0.5}.items():
        assert math.isclose(got[name], float(np.percentile(values, p * 100)), rel_tol=1e-12)


def test_rank_auc_matches_pair_counting(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9]), rnd.randint(0, 1)) for _ in range(300)]
    got = rank_auc(spark.createDataFrame(rows, "s double, y int"), "s", "y").collect()[0]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))
    assert math.isclose(got["auc"], wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_rank_auc_is_null_with_one_class(spark):
    got = rank_auc(spark.createDataFrame([(0.3, 1), (0.4, 1)], "s double, y int"), "s", "y").collect()[0]
    assert got["auc"] is None and got["n_neg"] == 0
