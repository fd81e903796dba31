"""Which files a stream has read, so that replaced exports are noticed.

Spark's own checkpoint knows files by path alone: a file replaced under its old
name is not read again, and an export written anew under other names is read on
top of the old one. So each stream keeps a ledger of the files it was given, with
size and time. As long as all of them are still there unchanged, the stream goes
on and reads only what is new. Once one has changed or vanished, it starts over
in a fresh folder and ends like a first run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import files_of, lasting_dir

SCHEMA = "path string, length bigint, modified timestamp, generation string"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SCHEMA)


def _note(spark: SparkSession, files: DataFrame, path: str, generation: str) -> None:
    """Add the files that the ledger does not have yet for this generation."""
    known = _ledger(spark, path).filter(F.col("generation") == generation)
    new = files.join(known, files.columns, "left_anti").withColumn("generation", F.lit(generation))
    if not new.isEmpty():
        new.write.mode("append").parquet(path)


@contextmanager
def stream_folder(spark: SparkSession, data_dir: str, name: str, tables: list[str]) -> Iterator[str]:
    """Folder for the checkpoint and state of a stream over the files of ``tables``.

    Files are noted before the stream runs, so a stopped run counts as having read
    them, and again after it, for those that arrived in between.
    """
    root = lasting_dir(spark, data_dir, f"streams/{name}")
    path = f"{root}/ledger"
    files = files_of(spark, data_dir, tables).withColumnRenamed("modificationTime", "modified")
    known = _ledger(spark, path)
    generation = known.agg(F.max("generation")).first()[0]
    read_before = known.filter(F.col("generation") == F.lit(generation))
    if generation is None or not read_before.join(files, files.columns, "left_anti").isEmpty():
        generation = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    _note(spark, files, path, generation)
    yield f"{root}/{generation}"
    _note(spark, files_of(spark, data_dir, tables).withColumnRenamed("modificationTime", "modified"), path, generation)
