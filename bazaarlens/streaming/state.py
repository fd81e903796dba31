"""Streams that keep one state per key and store only the keys a batch changed.

The state lives in Spark's state store, as the buffers of a streaming aggregation
over the key. Each micro-batch returns the new state of the keys it touched, which
goes to a partition of its own, ``batch_id``. A replayed batch overwrites that
partition, so nothing is counted twice, and a small late batch writes only its own
keys. The newest row of a key is its current state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_to_end(states: DataFrame, root: str, name: str, outputs: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
    """Run a streaming aggregation until its input is used up.

    ``outputs`` turns the changed states of a batch into the tables to store.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for table, rows in outputs(batch).items():
                rows.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (
        states.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """All rows that the batches stored, with their ``batch_id``; none before the first batch."""
    schema = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(f"{root}/{table}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def current(rows: DataFrame, key: str) -> DataFrame:
    """The newest row of each key."""
    values = [c for c in rows.columns if c not in (key, "batch_id")]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("state"))
    return newest.select(key, "state.*")
