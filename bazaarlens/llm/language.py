"""Language identification by nearest centroid.

A text is the TF-IDF vector of its byte trigrams (hashed, with damped counts, of
unit length). Each language has several centroids, found by clustering its
training vectors, so that different kinds of text each get one near. The nearest
centroid by cosine names the language; a text clearly farther from it than the
training texts of similar length are from theirs is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import with_columns
from bazaarlens.llm.samples import labelled_keys, labelled_sample

DIMENSIONS = 4096
ROWS = 512
CENTROIDS = 4
ALIKE = 60
SLACK = 0.6
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    limits: list[tuple[np.ndarray, np.ndarray]]


def trigram_counts(texts: list[str | None]) -> np.ndarray:
    """Damped counts of hashed byte trigrams, one row per text."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8).astype(np.uint32)
        grams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
        grams *= np.uint32(2654435761)
        out[row] = np.bincount(grams >> np.uint32(20), minlength=DIMENSIONS)
    return np.log1p(out, out=out)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centroids by k-means on the sphere, started from the farthest points."""
    chosen = [int(np.argmax(vectors @ vectors.mean(0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == c].sum(0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = unit(sums)
    return centroids


def similarity_limits(sizes: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least similarity to accept, as points over the number of distinct trigrams.

    A short text is far from any centroid only because it holds few trigrams. So the
    texts are grouped by size, at least ``ALIKE`` together where there are as many,
    and each group's lowest similarity, less some slack, holds up to its largest text.
    """
    order = np.argsort(sizes, kind="stable")
    groups = np.array_split(order, max(1, len(order) // ALIKE))
    lowest = [SLACK * near[g].min() for g in groups]
    return np.array([0, sizes[order[0]], *(sizes[g[-1]] for g in groups)]), np.array([0, lowest[0], *lowest])


def fit_languages(labelled: DataFrame, lang: str = "lang", text: str = "text", per_language: int = 600) -> LanguageModel:
    """Fit on up to ``per_language`` distinct texts of each language; null texts and labels stay out.

    Without any labelled text the model knows no language.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                part = batch.slice(lo, ROWS)
                counts = trigram_counts(part.column(1).to_pylist()).astype(np.float16)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([c.tobytes() for c in counts], pa.binary())], names=["lang", "counts"])

    keys = labelled_keys(labelled, lang, text).select(F.col("label").cast("string").alias("label"), "key")
    sample = labelled_sample(labelled, keys, text, per_language).select("label", "text").mapInArrow(vectors, "lang string, counts binary").toArrow()
    if not sample.num_rows:
        return LanguageModel([UNKNOWN], np.ones(DIMENSIONS, np.float32), np.zeros((1, DIMENSIONS), np.float32), np.zeros(1, int), [(np.zeros(1), np.zeros(1))])
    names = np.array(sample.column("lang").to_pylist())
    counts = np.stack([np.frombuffer(x.as_buffer(), np.float16) for x in sample.column("counts")]).astype(np.float32)
    order = np.lexsort((counts.sum(1), names))
    names, counts = names[order], counts[order]
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    points = unit(counts * weights)
    languages = sorted(set(names.tolist()))
    parts, owner, limits = [], [], []
    for number, language in enumerate(languages):
        own = points[names == language]
        parts.append(cluster(own, CENTROIDS))
        owner += [number] * len(parts[-1])
        limits.append(similarity_limits((counts[names == language] > 0).sum(1), (own @ parts[-1].T).max(1)))
    return LanguageModel(languages, weights, np.concatenate(parts), np.array(owner), limits)


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Name the language of every whole text.

    Returns all columns of ``df`` and ``lang_pred``, ``lang_score`` (cosine to the
    nearest centroid, 0 to 1) and ``lang_rejected``; they replace input columns of
    the same names. A text that is null or has no letter is ``und``, with score 0,
    and rejected. A rejected text that has letters keeps its nearest language in
    ``lang_pred``. Ties go to the language first in the alphabet. A model that knows
    no language names all texts ``und``, with score 0, and rejects only those without
    letters.
    """
    added = ["lang_pred", "lang_score", "lang_rejected"]
    schema = with_columns(df.schema, "lang_pred string, lang_score double, lang_rejected boolean")
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS):
                part = batch.slice(lo, ROWS)
                texts = part.column(text).to_pylist()
                counts = trigram_counts(texts)
                near = unit(counts * model.weights) @ model.centroids.T
                best = near.argmax(1)
                own = model.owner[best]
                score = np.clip(near[np.arange(len(texts)), best], 0, 1).astype(np.float64)
                sizes = (counts > 0).sum(1)
                least = np.array([np.interp(n, *model.limits[i]) for n, i in zip(sizes, own)])
                named = np.array([t is not None and LETTER.search(t) is not None for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept]
                    + [
                        pa.array([model.languages[i] if ok else UNKNOWN for i, ok in zip(own.tolist(), named.tolist())], pa.string()),
                        pa.array(np.where(named, score, 0.0)),
                        pa.array(~named | (score < least)),
                    ],
                    names=schema.names,
                )

    return df.mapInArrow(run, schema)
