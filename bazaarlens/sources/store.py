"""A stage store on shared storage: versioned outputs and completion markers.

Every write goes to a fresh version folder; only after the write has finished
is a one-row marker appended that names the folder and its row count. A reader
takes the newest marker, so an output that was half-written when a job stopped
is never taken as finished, and a rerun simply writes a new version. Markers
are appended, never rewritten, which also makes concurrent writers safe.

Each marker carries a fingerprint of the input files and of the library source,
so an output built from other inputs or by other code is never taken as current.
It stays readable as the output before.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from functools import lru_cache, reduce
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from .schemas import TABLES
from .tables import table_path

MARKER_SCHEMA = "name string, path string, n_rows bigint, written_at timestamp_ntz, token string, columns string, inputs string"
# Raise when stored stream or merge state can no longer be read by this code.
STATE_VERSION = 2


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Hash of the source behind the stored stages, so outputs of other code versions are never reused."""
    h = hashlib.sha1()
    root = Path(__file__).resolve().parent.parent
    for f in sorted(p for part in ("functions", "operators", "plans", "sources") for p in (root / part).rglob("*.py")):
        h.update(str(f.relative_to(root)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


def files_of(spark: SparkSession, data_dir: str, tables: list[str], suffix: str = "parquet") -> DataFrame:
    """Path, size and modification time of every file the tables consist of."""
    listings = [spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")]
    for name in tables:
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name, suffix))
        except AnalysisException:
            continue
        listings.append(files.select("path", "length", "modificationTime"))
    return reduce(DataFrame.union, listings)


def input_fingerprint(spark: SparkSession, data_dir: str, tables: list[str] | None = None, suffix: str = "parquet") -> str:
    """Hash of the library version, the data folder and the files its tables consist of.

    Path, size and modification time of every file count, so a file replaced in
    place changes it. The listing is summed up by tasks; one row returns.
    """
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files_of(spark, data_dir, tables or TABLES, suffix).agg(F.count(F.lit(1)), F.sum(one)).first()
    return hashlib.sha1(repr((code_fingerprint(), data_dir.rstrip("/"), str(found[0]), str(found[1]))).encode()).hexdigest()[:16]


def lasting_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for state that outlives the input files: stream checkpoints, merged months.

    It depends on the data folder alone, so work goes on where it stopped when
    files arrive or are replaced.
    """
    key = hashlib.sha1(f"{STATE_VERSION}:{data_dir.rstrip('/')}".encode()).hexdigest()[:16]
    return work_dir(spark, "state", key, name)


class StageStore:
    """Versioned, marker-committed outputs below one root folder.

    An output is current when it was built from ``inputs``, a fingerprint. Newer
    versions replace older ones for every reader; files of older versions stay, as
    someone may still read them.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = inputs

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> "StageStore":
        """A store of its own for these files, below the shared work folder."""
        inputs = input_fingerprint(spark, data_dir)
        return cls(spark, work_dir(spark, "store", inputs), inputs)

    @classmethod
    def in_folder(cls, spark: SparkSession, out_dir: str, data_dir: str, suffix: str = "parquet") -> "StageStore":
        """The store in a folder that the caller names, for the files that ``data_dir`` holds now."""
        return cls(spark, out_dir, input_fingerprint(spark, data_dir, suffix=suffix))

    def _marker_dir(self, name: str) -> str:
        return f"{self.root}/_markers/{name}"

    def marker(self, name: str, before: bool = False):
        """The newest completion marker of the current output, or of the one ``before`` it; None without one."""
        current = F.col("inputs") == self.inputs
        try:
            rows = (
                self.spark.read.schema(MARKER_SCHEMA).parquet(self._marker_dir(name))
                .filter(~current if before else current)
                .orderBy(F.col("written_at").desc(), F.col("token").desc())
                .limit(1)
                .collect()
            )
        except AnalysisException:
            return None
        return rows[0] if rows else None

    def is_done(self, name: str) -> bool:
        return self.marker(name) is not None

    def read(self, name: str, before: bool = False) -> DataFrame | None:
        """The current output, or the newest one built from other inputs."""
        m = self.marker(name, before)
        if m is None:
            return None
        return self._open(m["path"], T.StructType.fromJson(json.loads(m["columns"])))

    def _open(self, path: str, schema: T.StructType) -> DataFrame:
        # The schema is kept with the marker: an empty partitioned output has no file to read it from.
        return self.spark.read.schema(schema).parquet(path)

    @staticmethod
    def _token() -> str:
        return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def _commit(self, name: str, path: str, n_rows: int, token: str, columns: str) -> None:
        marker = self.spark.createDataFrame(
            [(name, path, n_rows, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), token, columns, self.inputs)],
            MARKER_SCHEMA,
        )
        marker.coalesce(1).write.mode("append").parquet(self._marker_dir(name))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and commit it with a marker.

        A partitioned output is rebalanced on its partition columns first, so
        each folder gets a few files instead of one per task, while AQE splits
        a folder that holds a large share of the rows over several tasks.
        """
        token = self._token()
        path = f"{self.root}/{name}/v-{token}"
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        stored = self._open(path, df.schema)
        self._commit(name, path, stored.count(), token, df.schema.json())
        return stored

    def get_or_build(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Read the finished output, or build and commit it."""
        stored = self.read(name)
        if stored is not None:
            return stored
        return self.write(name, build(), partition_by)
