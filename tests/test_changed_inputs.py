"""Jobs over inputs that change: replaced files, late files, empty tables and CSV exports."""

import os
import shutil
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bazaarlens.functions.distributions import chi2_upper, t_two_sided
from bazaarlens.operators.stats import chi_square_independence
from bazaarlens.plans import jobs
from bazaarlens.sources.ingest import ingest
from bazaarlens.sources.schemas import TABLES
from bazaarlens.sources.store import lasting_dir

from .conftest import sample_dir


@pytest.fixture
def folder(tmp_path):
    """A copy of the smallest sample whose tables are folders of part files."""
    for name in TABLES:
        (tmp_path / "data" / f"{name}.parquet").mkdir(parents=True)
        shutil.copyfile(f"{sample_dir('sf0.001')}/{name}.parquet", tmp_path / "data" / f"{name}.parquet" / "part-0.parquet")
    return tmp_path / "data"


def halves(folder, name):
    table = pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet")
    path = folder / f"{name}.parquet"
    middle = table.num_rows // 2
    pq.write_table(table.slice(0, middle), path / "part-0.parquet")
    return table.slice(middle), path


def test_replaced_file_changes_the_answer_and_state_goes_on(spark, folder):
    whole = jobs.order_features(spark, str(folder)).count()
    people = {tuple(r) for r in jobs.incremental_rfm_merge(spark, str(folder)).collect()}
    rest, path = halves(folder, "shop_orders")
    fewer = jobs.order_features(spark, str(folder)).count()
    assert 0 < fewer < whole
    assert {tuple(r) for r in jobs.incremental_rfm_merge(spark, str(folder)).collect()} != people
    pq.write_table(rest, path / "part-1.parquet")
    for _ in range(2):
        assert {tuple(r) for r in jobs.incremental_rfm_merge(spark, str(folder)).collect()} == people
    base = {r["customer_unique_id"]: (r["frequency"], r["monetary"]) for r in jobs.rfm_base(spark, str(folder)).collect()}
    assert base == {p[0]: (p[3], p[4]) for p in people}


def rows_of(df):
    return sorted(map(str, df.collect()))


def generations(spark, folder, name):
    """Folders that hold the state of a stream, one for each time it started over."""
    root = lasting_dir(spark, str(folder), f"streams/{name}").removeprefix("file:")
    return sorted(p for p in Path(root).iterdir() if p.name != "ledger")


STREAMS = {
    "payment_validation": jobs.stream_payment_validation,
    "timeline_quarantine": jobs.stream_timeline_quarantine,
    "daily_revenue": jobs.stream_daily_revenue,
    "abt_refresh": jobs.stream_abt_refresh,
    "cohort_counts": jobs.stream_cohort_counts,
    "category_pairs": jobs.stream_category_pairs,
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_over_when_an_export_is_replaced(spark, folder, name):
    streamed = ["shop_orders", "order_payments", "order_items"]
    for table in streamed:
        halves(folder, table)
    part = rows_of(STREAMS[name](spark, str(folder)))
    for table in streamed:
        shutil.copyfile(f"{sample_dir('sf0.001')}/{table}.parquet", folder / f"{table}.parquet" / "part-0.parquet")
    whole = rows_of(STREAMS[name](spark, str(folder)))
    assert whole != part and whole == rows_of(STREAMS[name](spark, sample_dir("sf0.001")))
    assert len(generations(spark, folder, name)) == 2


def test_stream_starts_over_when_the_files_have_new_names(spark, folder):
    whole = rows_of(jobs.stream_daily_revenue(spark, str(folder)))
    for table in ("shop_orders", "order_payments"):
        (folder / f"{table}.parquet" / "part-0.parquet").rename(folder / f"{table}.parquet" / "part-new.parquet")
    assert rows_of(jobs.stream_daily_revenue(spark, str(folder))) == whole


def test_stream_continues_when_a_file_arrives(spark, folder):
    """A small late file adds a batch with its own orders only, however old the file is."""
    rest, path = halves(folder, "order_payments")
    jobs.stream_daily_revenue(spark, str(folder)).collect()
    pq.write_table(rest.slice(0, 5), path / "part-1.parquet")
    os.utime(path / "part-1.parquet", (10**9, 10**9))
    jobs.stream_daily_revenue(spark, str(folder)).collect()
    (state,) = generations(spark, folder, "daily_revenue")
    last = max((state / "orders").iterdir(), key=lambda p: int(p.name.partition("=")[2] or -1))
    assert pq.read_table(last).num_rows == len(set(rest.slice(0, 5)["order_id"].to_pylist()))
    pq.write_table(rest.slice(5), path / "part-2.parquet")
    assert rows_of(jobs.stream_daily_revenue(spark, str(folder))) == rows_of(jobs.stream_daily_revenue(spark, sample_dir("sf0.001")))
    assert len(generations(spark, folder, "daily_revenue")) == 1


def test_base_table_from_a_stream_keeps_microseconds(spark, folder):
    path = folder / "shop_orders.parquet" / "part-0.parquet"
    table = pq.read_table(path)
    at = table.column_names.index("order_purchase_timestamp")
    shifted = pc.add(table.column(at).cast("timestamp[us]"), pa.scalar(123, pa.duration("us")))
    pq.write_table(table.set_column(at, "order_purchase_timestamp", shifted), path)
    streamed = jobs.stream_abt_refresh(spark, str(folder))
    assert rows_of(streamed) == rows_of(jobs.build_order_item_abt(spark, str(folder)).select(streamed.columns))
    assert {r[0].microsecond % 1000 for r in streamed.select("purchase_dt").collect()} == {123}


def test_empty_tables(spark, folder):
    for name in TABLES:
        part = folder / f"{name}.parquet" / "part-0.parquet"
        pq.write_table(pq.read_table(part).slice(0, 0), part)
    assert jobs.build_order_item_abt(spark, str(folder)).count() == 0
    assert jobs.month1_retention(spark, str(folder)).count() == 1
    for job in (jobs.rfm_segmentation, jobs.retarget_sleeping_spenders, jobs.k_sweep, jobs.cluster_centroids, jobs.churn_scores, jobs.churn_importance):
        assert job(spark, str(folder)).collect() == []
    assert [tuple(r) for r in jobs.churn_model(spark, str(folder)).collect()] == [(0, 0, None)]
    assert [tuple(r) for r in jobs.churn_cv_auc(spark, str(folder)).collect()] == [(fold, 0, None) for fold in range(1, 6)]
    assert [tuple(r) for r in jobs.dashboard_marts(spark, str(folder)).collect()] == [(0, 0.0, 0.0, 0.0)]
    assert jobs.incremental_rfm_merge(spark, str(folder)).collect() == []


def test_only_changed_months_are_merged(spark, folder):
    state = Path(lasting_dir(spark, str(folder), "person_months").removeprefix("file:"))
    files = lambda: {p for p in state.rglob("*.parquet") if p.is_file()}
    people = rows_of(jobs.incremental_rfm_merge(spark, str(folder)))
    first = files()
    assert rows_of(jobs.incremental_rfm_merge(spark, str(folder))) == people and files() == first
    path = folder / "shop_orders.parquet" / "part-0.parquet"
    orders, kept = pq.read_table(path), jobs.order_features(spark, str(folder)).select("order_id", "purchase_month")
    gone, month = kept.join(jobs.build_order_item_abt(spark, str(folder)).select("order_id"), "order_id").orderBy("order_id").first()
    pq.write_table(orders.filter(pc.not_equal(orders["order_id"], gone)), path)
    assert rows_of(jobs.incremental_rfm_merge(spark, str(folder))) != people
    assert {p.parent.parent.name for p in files() - first if "/months/" in str(p)} == {f"purchase_month={month}"}
    base = {r["customer_unique_id"]: (r["frequency"], r["monetary"]) for r in jobs.rfm_base(spark, str(folder)).collect()}
    assert base == {r[0]: (r[3], r[4]) for r in jobs.incremental_rfm_merge(spark, str(folder)).collect()}


def test_csv_export_with_quotes_and_line_breaks_reaches_the_jobs(spark, tmp_path):
    source = tmp_path / "csv"
    source.mkdir()
    for name in TABLES:
        frame = pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet").to_pandas()
        if name == "buyers":
            # Invented city names with every character that CSV has to quote.
            frame.loc[frame.index[:3], "customer_city"] = ['a "b", c', "two\nlines", 'end"']
        frame.to_csv(source / f"{name}.csv", index=False)
    ingest(spark, str(source), str(tmp_path / "landed"), source_format="csv")
    cities = pd.Series([r[0] for r in spark.read.parquet(str(tmp_path / "landed" / "buyers.parquet")).select("customer_city").collect()])
    assert {'a "b", c', "two\nlines", 'end"'} <= set(cities)
    landed = jobs.payments_valid(spark, str(tmp_path / "landed"))
    assert landed.count() == jobs.payments_valid(spark, sample_dir("sf0.001")).count()


def test_independence_over_twelve_million_rows(spark):
    rows = spark.range(12_000_000).selectExpr("id % 2 as a", "(id % 2 + cast(id % 1000 = 0 as int)) % 2 as b")
    out = chi_square_independence(rows, "a", "b").collect()[0]
    assert out["n_rows"] == 12_000_000 and out["chi2"] > 1e7 and out["p_value"] == 0


def test_tail_probabilities():
    """Against values of printed tables and closed forms."""
    assert t_two_sided(1.0, 1) == pytest.approx(0.5, rel=1e-12)
    assert t_two_sided(2.228, 10) == pytest.approx(0.05, rel=1e-3)
    assert t_two_sided(1.959964, 1e7) == pytest.approx(0.05, rel=1e-5)
    assert t_two_sided(2.0, 2) == pytest.approx(1 - 2 / 6**0.5, rel=1e-12)
    assert chi2_upper(3.841459, 1) == pytest.approx(0.05, rel=1e-6)
    assert chi2_upper(10.0, 2) == pytest.approx(2.718281828459045**-5, rel=1e-12)
    assert chi2_upper(124.342, 100) == pytest.approx(0.05, rel=1e-4)
    assert chi2_upper(0.0, 3) == 1.0
