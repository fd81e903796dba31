"""Refreshes into a named folder, from CSV exports and after exports were replaced."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bazaarlens.plans import jobs
from bazaarlens.plans.refreshes import EXPORTED, refresh_from_csv, refresh_person_values
from bazaarlens.sources.store import StageStore
from bazaarlens.sources.tables import read_table

from .conftest import sample_dir

# Invented city names with everything that a CSV export has to keep apart.
CITIES = ['a "b", c', "two\nlines", "three\r\nmore", "", " São Luís ", "NA", "None", "\\", '\\"', '"', ",", "#x"]


@pytest.fixture
def exports(tmp_path):
    """A copy of the odd sample with awkward cities, as Parquet and as CSV."""
    for kind in ("parquet", "csv"):
        (tmp_path / kind).mkdir()
    for name in EXPORTED:
        table = pq.read_table(f"{sample_dir('odd')}/{name}.parquet")
        if name == "buyers":
            cities = [*CITIES, *table["customer_city"].to_pylist()[len(CITIES) :]]
            table = table.set_column(table.column_names.index("customer_city"), "customer_city", pa.array(cities))
        pq.write_table(table, tmp_path / "parquet" / f"{name}.parquet")
        text = [pc.cast(column, pa.string()).to_pylist() for column in table.columns]
        with open(tmp_path / "csv" / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
            writer.writerow(table.column_names)
            writer.writerows(zip(*text))
    return tmp_path


def rows_of(df):
    return sorted(map(str, df.collect()))


def files_in(folder):
    return sorted((str(p), p.stat().st_mtime_ns) for p in Path(folder).rglob("*") if p.is_file())


def test_csv_exports_give_what_the_tables_give(spark, exports):
    got = refresh_from_csv(spark, str(exports / "csv"), str(exports / "out"))
    table = jobs.build_order_item_abt(spark, str(exports / "parquet"))
    buyers = read_table(spark, str(exports / "parquet"), "buyers")
    want = table.join(buyers.select("customer_id", "customer_city"), "customer_id").select(got.columns)
    assert rows_of(got) == rows_of(want) and got.count() > 0
    store = StageStore.in_folder(spark, str(exports / "out"), str(exports / "csv"), suffix="csv")
    for name in EXPORTED:
        assert rows_of(store.read(name)) == rows_of(read_table(spark, str(exports / "parquet"), name))
    assert store.read("lineage").count() == 3 and store.read("abt").count() == table.count()
    before = files_in(exports / "out")
    refresh_from_csv(spark, str(exports / "csv"), str(exports / "out")).collect()
    assert files_in(exports / "out") == before


def test_report_tells_new_changed_and_same_persons(spark, exports):
    data, out = exports / "parquet", str(exports / "values")
    whole = pq.read_table(data / "shop_orders.parquet")
    cut = sorted(whole["order_purchase_timestamp"].to_pylist())[whole.num_rows * 2 // 3]
    pq.write_table(whole.filter(pc.less(whole["order_purchase_timestamp"], pa.scalar(cut))), data / "shop_orders.parquet")
    first = refresh_person_values(spark, str(data), out).collect()
    assert first and {(r["change"], r["frequency_before"], r["monetary_before"]) for r in first} == {("new", 0, 0.0)}
    pq.write_table(whole, data / "shop_orders.parquet")
    before = {r["customer_unique_id"]: (r["frequency"], r["monetary"]) for r in first}
    second = refresh_person_values(spark, str(data), out).collect()
    now = {r["customer_unique_id"]: (r["frequency"], r["monetary"]) for r in jobs.rfm_base(spark, str(data)).collect()}
    assert {r["customer_unique_id"]: (r["frequency"], r["monetary"]) for r in second} == now
    for r in second:
        old = before.get(r["customer_unique_id"])
        assert (r["frequency_before"], r["monetary_before"]) == (old or (0, 0.0))
        assert r["change"] == ("new" if old is None else "same" if old == (r["frequency"], r["monetary"]) else "changed")
    assert {"new", "same"} <= {r["change"] for r in second}
    written = files_in(out)
    assert rows_of(refresh_person_values(spark, str(data), out)) == sorted(map(str, second))
    assert files_in(out) == written
