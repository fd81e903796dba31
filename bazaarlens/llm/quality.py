"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text that resembles the good ones compresses better with the good
dictionary. The difference of the two compressed sizes, divided by their sum, and
how far the text shrinks at all (repetition shrinks with either) are turned into
a probability by a logistic curve, fitted on labelled texts that neither
dictionary has seen.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import reliable, with_columns
from bazaarlens.llm.samples import labelled_keys, labelled_sample

DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 2048
BLOCKS_PER_TEXT = 8


@dataclass
class QualityModel:
    """Dictionaries of bad and good texts (``None`` without training texts) and the fitted curve."""

    bad: bytes | None
    good: bytes | None
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [compressor(d) for d in (self.bad, self.good) if d is not None]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def blocks(data: bytes) -> list[bytes]:
    return [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]


def features(texts: list[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per whole text: size difference over size sum, log of the compression ratio, its square, and 1.

    Blocks of a text are compressed apart, so that the dictionaries, not the text
    before it, explain a block of a long text as well. An empty text counts as
    one that does not shrink and that both dictionaries explain alike.
    """
    out = np.zeros((len(texts), 4))
    out[:, 3] = 1
    for row, text in enumerate(texts):
        data = (text or "").encode()
        if data and compressors:
            bad, good = (sum(len(c.compress(b)) for b in blocks(data)) for c in compressors)
            ratio = np.log((bad + good) / 2 / len(data))
            out[row, :3] = (bad - good) / (bad + good), ratio, ratio * ratio
    return out


def drawn_blocks(texts: DataFrame) -> DataFrame:
    """Some blocks of each text, drawn by their hashes from all of it: ``label, block``."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0), batch.column(1)):
                drawn = heapq.nsmallest(BLOCKS_PER_TEXT, blocks(text.as_py().encode()), key=xxhash.xxh3_64_intdigest)
                yield pa.RecordBatch.from_arrays([pa.array([label.as_py()] * len(drawn), pa.int32()), pa.array(drawn, pa.binary())], names=["label", "block"])

    return texts.select("label", "text").mapInArrow(draw, "label int, block binary")


def text_features(texts: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of whole texts, taken in tasks; only these numbers come back."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            found = features(batch.column(1).to_pylist(), compressors)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.tolist(), pa.list_(pa.float64()))], names=["label", "features"])

    found = texts.select("label", "text").mapInArrow(measure, "label int, features array<double>").orderBy("label", "features").toArrow()
    return np.array(found.column("features").to_pylist()).reshape(-1, 4), found.column("label").to_numpy()


def build_dictionary(samples: list[bytes]) -> bytes | None:
    """A dictionary of the strings that these blocks share most; ``None`` where they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return None


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights by Newton steps on scaled features, with a weak pull towards zero."""
    scale = np.maximum(np.abs(x).max(0), 1e-9)
    points, w = x / scale, np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(points @ w, -30, 30)))
        pull = 1e-3 * np.eye(len(w))
        w -= np.linalg.solve(points.T @ (points * (p * (1 - p))[:, None]) + pull, points.T @ (p - y) + pull @ w)
    return w / scale


def fit_quality(
    df: DataFrame, label: str = "quality", text: str = "text", per_label: int = 1000, labels: DataFrame | None = None, row_id: str = "doc_id"
) -> QualityModel:
    """Fit on up to ``per_label`` distinct texts of each of the labels 0 and 1.

    Labels are a column of ``df``, or come from ``labels``, joined on ``row_id``
    without moving the texts. Half of the sample gives the dictionaries, as up to
    ``BLOCKS_PER_TEXT`` blocks drawn from each whole text; the other half fits the
    curve, on whole texts. Rows with a null text or another label stay out. With
    too few texts for dictionaries, every score is the share of label 1 (one half
    without any).
    """
    keys = labelled_keys(df, label, text, labels, row_id).select(F.col("label").cast("int").alias("label"), "key").filter("label in (0, 1)")
    counts = {0: 0, 1: 0} | {r["label"]: r["count"] for r in keys.groupBy("label").count().collect()}
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    unknown = QualityModel(None, None, np.array([0, 0, 0, prior]))
    sample = reliable(labelled_sample(df, keys, text, per_label))
    drawn = drawn_blocks(sample.filter("key % 2 = 0")).toArrow().to_pylist()
    bad, good = (build_dictionary(sorted((r["block"] for r in drawn if r["label"] == kind), key=xxhash.xxh3_64_intdigest)) for kind in (0, 1))
    if bad is None or good is None:
        return unknown
    model = QualityModel(bad, good, unknown.weights)
    x, y = text_features(sample.filter("key % 2 <> 0"), model)
    if min((y == 0).sum(), (y == 1).sum()) < 2:
        return unknown
    model.weights = fit_logistic(x, y.astype(float))
    # The sample holds the labels in other shares than the rows do.
    model.weights[3] += prior - np.log((y == 1).sum() / (y == 0).sum())
    return model


def score_quality(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality_score``, the probability of label 1, to every row.

    It replaces an input column of that name. Null and empty texts are scored too,
    as texts that do not shrink.
    """
    schema = with_columns(df.schema, "quality_score double")
    kept = [i for i, c in enumerate(df.columns) if c.lower() != "quality_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            score = model.probability(features(batch.column(text).to_pylist(), compressors))
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [pa.array(score)], names=schema.names)

    return df.mapInArrow(run, schema)
