"""Removal of long byte strings that the corpus holds more than once.

Works by sampled fingerprints and exact counting; no suffix array is built and no
suffixes are ordered. Hashes of short strings, sampled by their own bytes so that
equal strings are sampled alike, are counted over the corpus first. A long string
can only repeat if every sampled short one inside it does. What remains is settled
by counting the hashes of the whole long strings. Both counts run over key ranges
on disk-backed shuffles, so no task holds more than its range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bazaarlens.llm.chunks import map_chunks, texts_of, to_chunks, total_bytes, with_columns
from bazaarlens.llm.repeats import find_repeats, repeated_symbols, spans, whole_windows, window_hashes

ADDED = "kept_bytes binary, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>"
SAMPLED_PREFIX = 64
SAMPLE_EVERY = 64


def byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64), starts


def remove_repeated_bytes(df: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Drop each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes. "Anywhere else" includes the same text, also
    overlapping; strings never cross texts and are judged on the input.
    ``length`` must be at least 64.

    Returns all columns of ``df`` and ``kept_bytes`` (a cut may fall inside a
    character), ``n_bytes``, ``n_removed`` and ``removed`` (byte positions of the
    removed runs), which replace input columns of the same names. A null text
    counts as empty; of repeated rows long enough every one loses all its bytes.
    An empty table gives an empty result.
    """
    if length < SAMPLED_PREFIX:
        raise ValueError(f"length must be at least {SAMPLED_PREFIX}")

    def symbols(rows: pa.Table):
        return byte_symbols(texts_of(rows, text))

    def sampled(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = window_hashes(data, SAMPLED_PREFIX)
        return np.flatnonzero((hashes % np.uint64(SAMPLE_EVERY) == 0) & whole_windows(starts, SAMPLED_PREFIX)), hashes

    def probes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places, hashes = sampled(data, starts)
        return hashes[places] // np.uint64(SAMPLE_EVERY) * np.uint64(0x9E3779B97F4A7C15), np.ones(len(places), bool)

    def induce(data: np.ndarray, starts: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        if len(data) < length:
            return np.zeros(0, bool)
        alone = np.zeros(len(data) - SAMPLED_PREFIX + 1, np.int32)
        alone[sampled(data, starts)[0][~repeated]] = 1
        seen = np.concatenate([[0], np.cumsum(alone, dtype=np.int32)])
        inner = length - SAMPLED_PREFIX + 1
        return (seen[inner:] == seen[:-inner]) & whole_windows(starts, length)

    def remove(rows: pa.Table, marks: bytes, counts: list[bytes]) -> dict:
        texts = texts_of(rows, text)
        data, starts = byte_symbols(texts)
        gone = repeated_symbols(data, length, marks, counts)
        kept, n_removed, runs = [], [], []
        for value, lo, hi in zip(texts, starts.tolist(), starts[1:].tolist()):
            found = spans(gone[lo:hi])
            ends = [0, *(x for run in found for x in run), hi - lo]
            kept.append(b"".join(value[a:b] for a, b in zip(ends[::2], ends[1::2])))
            n_removed.append(sum(b - a for a, b in found))
            runs.append([{"start": a, "end": b} for a, b in found])
        return {
            "kept_bytes": pa.array(kept, pa.binary()),
            "n_bytes": pa.array(np.diff(starts)),
            "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        }

    chunks = to_chunks(df, text)
    marked = find_repeats(chunks, symbols, probes, induce, length, expected_probes=total_bytes(chunks) // SAMPLE_EVERY)
    return map_chunks(marked, remove, with_columns(df.schema, ADDED), ["kept_bytes", "n_bytes", "n_removed", "removed"])
