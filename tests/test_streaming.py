"""Streams fed in several files, late and out of order, then restarted,
end equal to the batch jobs over the whole tables."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import basket, cleaning
from bazaarlens.plans.stages import Pipeline
from bazaarlens.sources.tables import read_table, stream_table
from bazaarlens.streaming import refresh, validation

from .conftest import sample_dir

TABLES = ["shop_orders", "order_payments", "order_items", "buyers", "products", "sellers", "category_names"]
STREAMED = ["shop_orders", "order_payments", "order_items"]


def write_chunks(src: str, dst, parts: int, seed: int) -> None:
    """Copy the sample tables; streamed tables are cut into shuffled part files."""
    rnd = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(f"{src}/{name}.parquet")
        folder = dst / f"{name}.parquet"
        folder.mkdir()
        if name not in STREAMED:
            pq.write_table(table, folder / "part-00000.parquet")
            continue
        order = list(range(table.num_rows))
        rnd.shuffle(order)
        for k in range(parts):
            idx = sorted(order[k::parts])
            pq.write_table(table.take(idx), folder / f"part-{k:05d}.parquet")


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """A data folder whose streamed tables arrive as three files; the third is held back."""
    root = tmp_path_factory.mktemp("landing")
    full = root / "full"
    full.mkdir()
    write_chunks(sample_dir("odd"), full, 3, seed=12)
    early = root / "early"
    early.mkdir()
    for name in TABLES:
        (early / f"{name}.parquet").mkdir()
        for f in sorted((full / f"{name}.parquet").iterdir()):
            if name not in STREAMED or not f.name.endswith("00002.parquet"):
                (early / f"{name}.parquet" / f.name).write_bytes(f.read_bytes())
    return root


def run_twice(landing, job, tmp_path):
    """Run on the first two files, add the third, run again from the checkpoint."""
    early = str(landing / "early")
    job(early, str(tmp_path / "state"))
    for name in STREAMED:
        last = landing / "full" / f"{name}.parquet" / "part-00002.parquet"
        (landing / "early" / f"{name}.parquet" / last.name).write_bytes(last.read_bytes())
    return job(early, str(tmp_path / "state"))


def _row_key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(a, b):
    """Equal multisets of rows (compared on the driver: these are small test tables)."""
    left = sorted((tuple(r) for r in a.collect()), key=_row_key)
    right = sorted((tuple(r) for r in b.select(*a.columns).collect()), key=_row_key)
    assert left == right


@pytest.fixture()
def fresh_landing(landing, tmp_path):
    """Each test starts from the two-file state."""
    for name in STREAMED:
        extra = landing / "early" / f"{name}.parquet" / "part-00002.parquet"
        if extra.exists():
            extra.unlink()
    return landing


def test_payment_validation_stream(spark, fresh_landing, tmp_path):
    def job(d, root):
        return validation.validate_payment_stream(spark, stream_table(spark, d, "order_payments", 1), root)

    got = run_twice(fresh_landing, job, tmp_path)
    full = read_table(spark, str(fresh_landing / "full"), "order_payments")
    same_rows(got, full.withColumn("reject_reason", cleaning.payment_reject_reason()))


def test_timeline_quarantine_stream(spark, fresh_landing, tmp_path):
    def job(d, root):
        return validation.quarantine_order_stream(spark, stream_table(spark, d, "shop_orders", 1), root)

    got = run_twice(fresh_landing, job, tmp_path)
    full = read_table(spark, str(fresh_landing / "full"), "shop_orders")
    expected = full.select("order_id", "order_purchase_timestamp", cleaning.timeline_flag_names().alias("flags"))
    same_rows(got, expected)


def test_daily_revenue_stream(spark, fresh_landing, tmp_path):
    def job(d, root):
        return refresh.daily_revenue_stream(
            spark, stream_table(spark, d, "shop_orders", 1), stream_table(spark, d, "order_payments", 1), root
        )

    got = run_twice(fresh_landing, job, tmp_path)
    full = str(fresh_landing / "full")
    dates = read_table(spark, full, "shop_orders").select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_date")
    ).dropDuplicates(["order_id"])
    valid = cleaning.payments_valid(read_table(spark, full, "order_payments"))
    expected = valid.join(dates, "order_id").groupBy("purchase_date").agg(
        F.countDistinct("order_id").cast("bigint").alias("n_orders"),
        F.sum(F.round("payment_value", 2).cast("decimal(18,2)")).cast("decimal(18,2)").cast("double").alias("revenue"),
    )
    same_rows(got, expected)


def test_abt_refresh_stream(spark, fresh_landing, tmp_path):
    full = str(fresh_landing / "full")

    def job(d, root):
        return refresh.abt_refresh_stream(
            spark,
            stream_table(spark, d, "shop_orders", 1),
            stream_table(spark, d, "order_payments", 1),
            stream_table(spark, d, "order_items", 1),
            read_table(spark, full, "buyers"),
            read_table(spark, full, "products"),
            root,
        )

    got = run_twice(fresh_landing, job, tmp_path)
    res = cleaning.clean(*(read_table(spark, full, t) for t in STREAMED))
    from bazaarlens.operators.abt import build_abt

    expected = build_abt(res.orders, res.payments, read_table(spark, full, "order_items"), read_table(spark, full, "buyers"), read_table(spark, full, "products"))
    same_rows(got, Pipeline(spark, full)._typed_abt(expected))


def test_cohort_counts_stream(spark, fresh_landing, tmp_path):
    full = str(fresh_landing / "full")

    def job(d, root):
        return refresh.cohort_counts_stream(spark, stream_table(spark, d, "shop_orders", 1), read_table(spark, full, "buyers"), root)

    got = run_twice(fresh_landing, job, tmp_path)
    from bazaarlens.functions.time import month_start
    from bazaarlens.operators import cohort

    orders = read_table(spark, full, "shop_orders").join(read_table(spark, full, "buyers"), "customer_id")
    months = orders.select("customer_unique_id", month_start("order_purchase_timestamp").alias("purchase_month"))
    expected = cohort.cohort_counts(cohort.user_first_month(months)).withColumn("n_users", F.col("n_users").cast("bigint"))
    same_rows(got, expected)


def test_category_pairs_stream(spark, fresh_landing, tmp_path):
    full = str(fresh_landing / "full")

    def job(d, root):
        return refresh.category_pairs_stream(spark, stream_table(spark, d, "order_items", 1), read_table(spark, full, "products"), root)

    got = run_twice(fresh_landing, job, tmp_path)
    lines = read_table(spark, full, "order_items").join(read_table(spark, full, "products"), "product_id")
    same_rows(got, basket.category_pairs(lines))
