"""Land the raw tables as typed Parquet, one output per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLES
from .tables import read_csv_table, read_table, table_path


def ingest(spark: SparkSession, data_dir: str, out_dir: str, source_format: str = "parquet") -> DataFrame:
    """Write every table under its declared schema, replacing earlier output.

    The output folder has the layout that the jobs read (``<table>.parquet``).

    ``source_format`` is ``parquet`` (``<table>.parquet``) or ``csv``
    (``<table>.csv``, a file or a folder of CSV files with a header line).

    Returns one row per table: rows read (equal to rows written, which is
    checked by re-reading the output) and rows whose first column is null.
    """
    rows = []
    for name in TABLES:
        if source_format == "csv":
            df = read_csv_table(spark, f"{data_dir.rstrip('/')}/{name}.csv", name)
        else:
            df = read_table(spark, data_dir, name)
        target = table_path(out_dir, name)
        df.write.mode("overwrite").parquet(target)
        n_read = df.count()
        stored = spark.read.parquet(target)
        counts = stored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(df.columns[0]).isNull()).alias("z")).first()
        if counts["n"] != n_read:
            raise RuntimeError(f"{name}: read {n_read} rows but wrote {counts['n']}")
        rows.append((name, int(counts["n"]), int(counts["z"])))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_null_first bigint")
