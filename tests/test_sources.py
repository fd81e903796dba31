"""Readers and writers: CSV exports and Parquet outputs round-trip exactly."""

import pyarrow.parquet as pq
import pytest

from bazaarlens.sources.ingest import ingest
from bazaarlens.sources.schemas import TABLES
from bazaarlens.sources.tables import read_csv_table, read_table

from .conftest import sample_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("name", TABLES)
def test_csv_export_reads_back_as_the_parquet_table(spark, tmp_path, name):
    src = sample_dir("odd")
    frame = pq.read_table(f"{src}/{name}.parquet").to_pandas()
    path = tmp_path / f"{name}.csv"
    frame.to_csv(path, index=False)
    assert rows(read_csv_table(spark, str(path), name)) == rows(read_table(spark, src, name))


def test_ingest_keeps_every_row(spark, tmp_path):
    src = sample_dir("odd")
    report = {r["table_name"]: r["n_rows"] for r in ingest(spark, src, str(tmp_path / "typed")).collect()}
    for name in TABLES:
        stored = spark.read.parquet(str(tmp_path / "typed" / f"{name}.parquet"))
        assert report[name] == stored.count() == read_table(spark, src, name).count()
        assert rows(stored) == rows(read_table(spark, src, name))
