"""Corpus jobs: each applies one operator to a whole table of a corpus folder.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``<table>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.archives import read_archives, write_archives
from bazaarlens.llm.decontamination import mark_benchmark_passages
from bazaarlens.llm.infilling import fill_in_middle, restored_text
from bazaarlens.llm.language import fit_languages, identify_languages
from bazaarlens.llm.mixing import mix_sources
from bazaarlens.llm.near_vectors import group_near_vectors
from bazaarlens.llm.neighbours import nearest
from bazaarlens.llm.packing import pack_sequences
from bazaarlens.llm.passages import remove_repeated_passages
from bazaarlens.llm.quality import fit_quality, score_quality
from bazaarlens.llm.search import rank_texts
from bazaarlens.llm.shingles import join_near_texts
from bazaarlens.llm.suffixes import remove_repeated_bytes
from bazaarlens.session import work_dir

TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(folds: int) -> Column:
    """Stable fold of a document, from its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(folds))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece, with a checksum of its ids."""
    out = pack_sequences(documents(spark, data_dir), tokenizer_file(), capacity=4096, end_id=2)
    return out.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingles overlap by at least 85 %."""
    return join_near_texts(documents(spark, data_dir), words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in repeated 35-word windows, and a digest of the rest."""
    out = remove_repeated_passages(documents(spark, data_dir), window=35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vectors of each label that point the same way (cosine of at least 0.98)."""
    out = group_near_vectors(read(spark, data_dir, "embeddings"), cosine=0.98)
    return out.select("vec_id", "n_links", "component_id", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records into ZIP archives, and list the records read back."""
    folder = work_dir(spark, "archives", uuid.uuid4().hex)
    written = write_archives(read(spark, data_dir, "pages"), folder)
    return read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources as evenly as passing none more than one and a half times allows."""
    rows = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(rows, max_epochs=1.5).select("doc_id", "source", "mix_epoch", "mix_weight", "mix_order")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the documents is held out of the fit."""
    docs = documents(spark, data_dir)
    model = fit_quality(docs.filter(fold(5) != 0), labels=read(spark, data_dir, "labels"))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted")
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every document's language; a third of the documents is held out of the fit."""
    rows = read(spark, data_dir, "documents")
    model = fit_languages(rows.filter(fold(3) != 1))
    out = identify_languages(rows.select("doc_id", "text"), model)
    return out.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those in repeated 400-byte strings, the removed runs, and a digest of the rest."""
    out = remove_repeated_bytes(documents(spark, data_dir), length=400)
    return out.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words that lie in ten-word passages of benchmark items, and a digest of these items' ids."""
    out = mark_benchmark_passages(documents(spark, data_dir), read(spark, data_dir, "benchmark"), window=10)
    return out.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_texts(documents(spark, data_dir), read(spark, data_dir, "benchmark"), k=20)


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document reordered for infilling or left plain, as digests of the result and of the text restored from it."""
    out = fill_in_middle(documents(spark, data_dir), seed=42)
    return out.select(
        "doc_id",
        F.col("n_units").alias("n"),
        F.col("fim_form").alias("form"),
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
