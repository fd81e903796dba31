"""Removal of passages that the corpus holds more than once, word for word.

Fixed-block anchors: non-overlapping blocks of half a window are the index, and
every rolling window of that size in the corpus probes it. Any copy of a repeated
window holds one whole block, so each of its other copies has a hit. Hits are
extended by all full windows around them; the exact count of these windows
settles where the repeat begins and ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bazaarlens.llm.chunks import map_chunks, texts_of, to_chunks, total_bytes, with_columns
from bazaarlens.llm.repeats import WordHashes, find_repeats, repeated_symbols, spans, whole_windows, window_hashes, word_symbols

ADDED = "kept_text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def remove_repeated_passages(df: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Drop each word covered by ``window`` words in a row that also start anywhere else.

    "Anywhere else" includes the same text, at another or an overlapping place;
    windows never cross texts and are judged on the input, not on what is left.
    Words are runs of characters other than ASCII white space.

    Returns all columns of ``df`` and ``kept_text`` (the kept words, joined by
    one space), ``n_words``, ``n_removed`` and ``removed`` (word positions of the
    removed runs). These replace input columns of the same names. A null or empty
    text, or one shorter than the window, loses nothing; of repeated rows long
    enough every one loses all its words. An empty table gives an empty result.
    """
    block = (window + 1) // 2
    known = WordHashes()

    def symbols(rows: pa.Table):
        return word_symbols(texts_of(rows, text), known)

    def probes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.flatnonzero(whole_windows(starts, block))
        return window_hashes(words, block)[places], places % block == 0

    def extend(words: np.ndarray, starts: np.ndarray, hits: np.ndarray) -> np.ndarray:
        if len(words) < window:
            return np.zeros(0, bool)
        hit = np.zeros(len(words) - block + 1, bool)
        hit[np.flatnonzero(whole_windows(starts, block))[hits]] = True
        seen = np.concatenate([[0], np.cumsum(hit)])
        # A full window holds window - block + 1 rolling ones, at least one of them at a block's place.
        inner = window - block + 1
        return (seen[inner:] > seen[:-inner]) & whole_windows(starts, window)

    def remove(rows: pa.Table, marks: bytes, counts: list[bytes]) -> dict:
        texts = texts_of(rows, text)
        words, starts = word_symbols(texts, known)
        gone = repeated_symbols(words, window, marks, counts)
        kept, n_removed, runs = [], [], []
        for value, lo, hi in zip(texts, starts.tolist(), starts[1:].tolist()):
            own = gone[lo:hi]
            found = spans(own)
            split = value.split()
            for a, b in reversed(found):
                del split[a:b]
            kept.append(b" ".join(split))
            n_removed.append(int(own.sum()))
            runs.append([{"start": a, "end": b} for a, b in found])
        return {
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(np.diff(starts)),
            "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        }

    chunks = to_chunks(df, text)
    marked = find_repeats(chunks, symbols, probes, extend, window, expected_probes=total_bytes(chunks) // 6)
    return map_chunks(marked, remove, with_columns(df.schema, ADDED), ["kept_text", "n_words", "n_removed", "removed"])
