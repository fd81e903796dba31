"""Which parts of a text occur elsewhere in the corpus, word for word or byte for byte.

Shared by the word-block and the byte-level repeat removers. Both find candidate
places with a cheap first count and settle them with an exact count of the
whole windows, so that copies are never compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import count_keys, joined_counts, open_rows, reliable, tally

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
KNOWN_WORDS = 1 << 18


class WordHashes(dict):
    """64-bit hash of each word, kept while the vocabulary is small enough."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def word_symbols(texts: list[bytes], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of bytes other than ASCII white space), and where each text's begin."""
    parts = []
    for text in texts:
        words = text.split()
        parts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return np.concatenate([*parts, np.zeros(0, np.uint64)]), starts


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring (or overlapping) pieces, from theirs."""
    out = left * MULTIPLIER
    out += right
    out ^= out >> np.uint64(32)
    out *= MULTIPLIER
    return out


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols from each position on; empty if there are fewer.

    Doubles the window until it covers more than half of ``length``, then joins
    two overlapping windows.
    """
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    hashes, size = symbols, 1
    while size * 2 <= length:
        hashes = join_hashes(hashes[:-size], hashes[size:])
        size *= 2
    return join_hashes(hashes[: len(symbols) - length + 1], hashes[length - size :])


def whole_windows(starts: np.ndarray, length: int) -> np.ndarray:
    """True where a window of ``length`` symbols begins and ends in one text."""
    n = int(starts[-1])
    valid = np.ones(max(0, n - length + 1), bool)
    for end in starts[1:-1].tolist():
        valid[max(0, end - length + 1) : end] = False
    return valid


def covered(repeated: np.ndarray, length: int, n: int) -> np.ndarray:
    """Symbols covered by windows starting at the ``repeated`` positions."""
    change = np.zeros(n + 1, np.int32)
    change[repeated] += 1
    change[repeated + length] -= 1
    return np.cumsum(change[:-1]) > 0


def spans(mask: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def candidate_hashes(symbols: np.ndarray, candidates: np.ndarray, length: int) -> np.ndarray:
    """Window hashes at the candidate positions only, in order."""
    runs = spans(candidates)
    if not runs:
        return np.zeros(0, np.uint64)
    pieces = [symbols[lo : hi + length - 1] for lo, hi in runs]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    return window_hashes(np.concatenate(pieces), length)[whole_windows(starts, length)]


def tally_indexed(probes: np.ndarray, indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct probes in order, and how often each is an indexed one, up to 255."""
    keys, _ = tally(probes)
    own, n = tally(probes[indexed])
    counts = np.zeros(len(keys), np.uint8)
    counts[np.searchsorted(keys, own)] = n
    return keys, counts


def find_repeats(
    chunks: DataFrame,
    symbols_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    probes_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    candidates_of: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    length: int,
    expected_probes: int,
) -> DataFrame:
    """Add to each chunk what :func:`repeated_symbols` needs to mark its repeats.

    ``probes_of(symbols, starts)`` returns short hashes to look up in the corpus,
    and which of them the corpus index holds. ``candidates_of(symbols, starts,
    hits)`` says, given which probes equal an indexed one at another place, where
    a repeated window may start; it must never miss one. The exact count then
    covers the candidate windows alone.
    """

    def probe(rows: pa.Table):
        return tally_indexed(*probes_of(*symbols_of(rows)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                symbols, starts = symbols_of(open_rows(batch.column("rows")[i].as_buffer()))
                probes, indexed = probes_of(symbols, starts)
                counts = joined_counts(batch.column("counts")[i].as_py())
                hits = counts[np.searchsorted(tally(probes)[0], probes)] > indexed
                found = candidates_of(symbols, starts, hits)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("chunk").slice(i, 1),
                        pa.array([int(found.sum())], pa.int64()),
                        pa.array([np.array(spans(found), np.int64).tobytes()], pa.binary()),
                    ],
                    names=["chunk", "n", "marks"],
                )

    # False matches among the shortened probe keys only add candidates.
    probe_bits = int(np.ceil(np.log2(max(2, expected_probes)))) + 12
    probed = count_keys(chunks, probe, expected_probes, probe_bits)
    marks = reliable(chunks.join(probed, "chunk", "left").mapInArrow(mark, "chunk long, n long, marks binary"))
    expected = int(marks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    marked = chunks.join(marks.drop("n"), "chunk")

    def windows(rows: pa.Table, marks: bytes):
        symbols, _ = symbols_of(rows)
        return tally(candidate_hashes(symbols, unpack_marks(marks, len(symbols), length), length))

    return marked.join(count_keys(marked, windows, expected), "chunk", "left")


def unpack_marks(marks: bytes, n: int, length: int) -> np.ndarray:
    """Candidate positions from the runs that hold them."""
    found = np.zeros(max(0, n - length + 1), bool)
    for lo, hi in np.frombuffer(marks, np.int64).reshape(-1, 2).tolist():
        found[lo:hi] = True
    return found


def repeated_symbols(symbols: np.ndarray, length: int, marks: bytes, counts: list[bytes] | None) -> np.ndarray:
    """True for each symbol inside a window that also starts elsewhere in the corpus."""
    candidates = unpack_marks(marks, len(symbols), length)
    hashes = candidate_hashes(symbols, candidates, length)
    if not len(hashes):
        return np.zeros(len(symbols), bool)
    repeated = joined_counts(counts)[np.searchsorted(tally(hashes)[0], hashes)] > 1
    return covered(np.flatnonzero(candidates)[repeated], length, len(symbols))
