"""Stage store: unfinished writes are never read, finished stages are skipped."""

import pytest

from bazaarlens.plans.stages import Pipeline
from bazaarlens.sources.store import StageStore

from .conftest import sample_dir


def test_output_without_marker_is_not_finished(spark, tmp_path):
    store = StageStore(spark, str(tmp_path / "store"))
    spark.range(5).write.parquet(str(tmp_path / "store" / "thing" / "v-unfinished"))
    assert store.read("thing") is None
    store.write("thing", spark.range(3))
    assert store.read("thing").count() == 3
    store.write("thing", spark.range(4))
    assert store.read("thing").count() == 4


def test_clean_stage_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    data = sample_dir("sf0.001")
    store = StageStore(spark, str(tmp_path / "store"))
    pipe = Pipeline(spark, data, store)
    real_write = store.write

    def stop_at_lineage(name, df, partition_by=None):
        if name == "lineage":
            raise RuntimeError("stopped")
        return real_write(name, df, partition_by)

    monkeypatch.setattr(store, "write", stop_at_lineage)
    with pytest.raises(RuntimeError):
        pipe.run_clean()
    assert not store.is_done("stage_clean")
    monkeypatch.setattr(store, "write", real_write)
    resumed = Pipeline(spark, data, store).clean_orders()
    fresh = Pipeline(spark, data, StageStore(spark, str(tmp_path / "other"))).clean_orders()
    assert resumed.exceptAll(fresh).count() == 0 and fresh.exceptAll(resumed).count() == 0
    assert store.is_done("stage_clean")
