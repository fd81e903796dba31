"""Read the raw tables under their declared schemas.

Each reader selects the declared columns with their declared types, so the
Parquet scan prunes everything else and filters written on top push down.
The only value change made at read time is NaN payment values becoming null,
which keeps ``NaN > 0`` (true in Spark) out of every later comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS


def table_path(data_dir: str, name: str, suffix: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{suffix}"


def conform(df: DataFrame, name: str, nan_to_null: bool = True) -> DataFrame:
    """Cast a frame to the declared schema of ``name`` (column order included)."""
    cols = []
    for field in SCHEMAS[name].fields:
        c = F.col(field.name).cast(field.dataType)
        if nan_to_null and name == "order_payments" and field.name == "payment_value":
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, nan_to_null: bool = True) -> DataFrame:
    """One raw table, typed as declared, every row kept."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name, nan_to_null)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of arriving files.

    The pattern matches ``<name>.parquet`` whether it is one file or a folder of
    part files, so new part files dropped into the folder become new micro-batches.
    Files count however old they are; by default a file a week older than the
    newest one would be passed over.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pattern = f"{data_dir.rstrip('/')}/{name}.parque[t]"
    return conform(reader.parquet(pattern), name)


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


# Tokens a pandas CSV reader treats as missing by default; CSV exports written
# by pandas tools use them for nulls, so they are read back as null.
CSV_NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Stands for an empty unquoted field while a file is parsed, to tell it from a quoted one.
NO_VALUE = "\u0001"


def read_csv_table(spark: SparkSession, path: str, name: str, header: bool = True, na_tokens: list[str] = CSV_NA_TOKENS) -> DataFrame:
    """A raw table from CSV export files, typed as declared.

    Every column is read as text first, missing-value tokens become null, then
    each column is cast to its declared type; under ANSI mode a malformed time
    or number fails the read instead of silently becoming null. Text keeps its
    case and white space as stored. Without ``na_tokens`` only an empty field
    that is not quoted is null, so that a city named "None" stays one.

    Quoted text may hold line breaks, so a file is read by one task; write large
    exports as many files.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in SCHEMAS[name].fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("nullValue", NO_VALUE)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    cols = []
    for f in SCHEMAS[name].fields:
        c = F.when(F.col(f.name).isin(na_tokens), F.lit(None)).otherwise(F.col(f.name)) if na_tokens else F.col(f.name)
        if isinstance(f.dataType, T.IntegerType):
            # Exports of integer columns holding nulls write whole numbers as "12.0".
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return conform(raw.select(*cols), name)
