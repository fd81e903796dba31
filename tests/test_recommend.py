"""Recommendations equal a brute-force version, also where lists are much longer than what is read of them."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from bazaarlens.operators.recommend import _product_sets, recommend

SCHEMA = "customer_unique_id string, order_id string, product_id string, product_category_name string"


def brute_force(rows, k):
    baskets, bought, orders = defaultdict(set), defaultdict(set), defaultdict(set)
    for person, order, product, category in rows:
        orders[product].add(order)
        if category is not None:
            baskets[order].add((product, category))
            bought[person].add(product)
    pairs = Counter((a[0], b[0]) for items in baskets.values() for a, b in permutations(items, 2) if a[1] != b[1])
    result = set()
    for person, products in bought.items():
        scores = Counter()
        for (a, b), n in pairs.items():
            if a in products and b not in products:
                scores[b] += n
        best = sorted(scores, key=lambda p: (-scores[p], -len(orders[p]), p))[:k]
        result |= {(person, place, p, scores[p]) for place, p in enumerate(best, 1)}
    return result


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_brute_force_with_a_best_seller(spark, seed):
    rnd = random.Random(seed)
    category = {f"p{i:02d}": None if i % 11 == 5 else f"c{i % 4}" for i in range(40)}
    rows = []
    for order in range(150):
        person = f"u{rnd.randrange(60)}"
        products = rnd.sample(sorted(category), rnd.choice([1, 1, 2, 3])) + ["p00"] * rnd.choice([0, 1, 1])
        rows += [(person, f"o{order}", p, category[p]) for p in products]
    rows += rows[:20]
    got = {tuple(r) for r in recommend(spark.createDataFrame(rows, SCHEMA), k=2).collect()}
    assert got == brute_force(rows, 2)


def test_no_purchases_give_no_rows(spark):
    assert recommend(spark.createDataFrame([], SCHEMA)).count() == 0


def test_names_of_product_sets_are_short_and_tell_sets_apart(spark):
    rows = [("a", "o1", "p1", "c"), ("a", "o2", "p2", "c"), ("b", "o3", "p2", "c"), ("b", "o3", "p1", "c"), ("d", "o4", "p1", "c")]
    names = dict(_product_sets(spark.createDataFrame(rows, SCHEMA))[0].collect())
    assert names["a"] == names["b"] != names["d"]
    assert {len(name) for name in names.values()} == {16}
