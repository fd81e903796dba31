"""The effect of late first deliveries equals direct formulas over the base table."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from bazaarlens.operators.lateness import late_delivery_effect
from bazaarlens.plans.stages import ABT_SCHEMA, Pipeline

from .conftest import sample_dir


def direct(rows):
    orders = defaultdict(dict)
    for r in rows:
        orders[r["customer_unique_id"]][r["order_id"]] = r
    end, span = max(r["purchase_dt"] for r in rows), timedelta(days=180)
    groups = defaultdict(list)
    for own in orders.values():
        first = min(own.values(), key=lambda r: (r["purchase_dt"], r["order_id"]))
        arrived = first["order_delivered_customer_date"]
        if arrived is None or arrived > end - span:
            continue
        back = any(o != first["order_id"] and arrived < r["purchase_dt"] <= arrived + span for o, r in own.items())
        groups[first["customer_state"], first["purchase_month"]].append((arrived > first["order_estimated_delivery_date"], back))
    late = on_time = late_back = on_time_back = 0
    gap = weight = observed = variance = 0.0
    for members in groups.values():
        n, l = len(members), sum(x for x, _ in members)
        a, r = sum(x and y for x, y in members), sum(y for _, y in members)
        t, b = n - l, r - a
        late, on_time, late_back, on_time_back = late + l, on_time + t, late_back + a, on_time_back + b
        gap, weight = gap + (a * t - b * l) / n, weight + l * t / n
        if n > 1:
            observed, variance = observed + a - l * r / n, variance + l * t * r * (n - r) / (n * n * (n - 1))
    p = math.erfc(math.sqrt(observed**2 / variance / 2))
    return late, on_time, 100 * late_back / late, 100 * on_time_back / on_time, 100 * gap / weight, p


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_equals_direct_formulas(spark, sample):
    table = Pipeline(spark, sample_dir(sample)).abt()
    assert tuple(late_delivery_effect(table).first()) == pytest.approx(direct(table.collect()), rel=1e-6)


def test_without_persons_counts_are_zero_and_rates_null(spark):
    assert tuple(late_delivery_effect(spark.createDataFrame([], ABT_SCHEMA)).first()) == (0, 0, None, None, None, None)
