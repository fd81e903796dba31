"""From crawled documents to packed training sequences, in five stages.

Every stage works on all that the one before it kept, and is stored as Parquet
before the next begins. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.jobs import tokenizer_file
from bazaarlens.llm.language import fit_languages, identify_languages
from bazaarlens.llm.mixing import mix_sources
from bazaarlens.llm.packing import pack_sequences
from bazaarlens.llm.passages import remove_repeated_passages
from bazaarlens.llm.shingles import join_near_texts
from bazaarlens.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike any known language; store the language found."""
    found = identify_languages(docs, fit_languages(docs)).filter(~F.col("lang_rejected"))
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles overlap by 80 % or more."""
    return join_near_texts(docs, words=5, percent=80).filter("row_number = component_row").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that occur more than once; drop documents that consist of them."""
    found = remove_repeated_passages(docs, window=50).filter("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to one and a half times, and shuffle all."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mixed = mix_sources(docs, max_epochs=1.5).repartitionByRange(tasks, "mix_order")
    return mixed.sortWithinPartitions("mix_order").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 ids."""
    return pack_sequences(docs, tokenizer_file(), capacity=4096)


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; returns the packed sequences."""
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
