"""N-gram Jaccard join of texts through an R-tree over count vectors.

Each text becomes the set of its word n-grams. Shingles that occur in a single
text cannot be shared; a text with too many of them can link with nothing and
leaves early, which is nearly all of an ordinary corpus. The rest fall into
families: texts that share one of their rarest shingles (as many as a linked pair
cannot both avoid), directly or through others. Within a family the shingles are
hashed into groups, the counts per group are points in an R-tree, and the summed
minima of two points, or of a point and the corner of a box, bound the overlap.
Pairs that pass the bound are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import (
    attach,
    by_key,
    count_keys,
    joined_counts,
    map_chunks,
    open_rows,
    reliable,
    row_numbers,
    tally,
    texts_of,
    to_chunks,
    total_bytes,
    with_columns,
)
from bazaarlens.llm.groups import block_pairs, components
from bazaarlens.llm.repeats import WordHashes, whole_windows, window_hashes, word_symbols

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
TOKEN_GROUPS = 128
LEAF = 16
BLOCK_ROWS = 4096


def shingle_sets(texts: list[bytes], words: int, known: WordHashes) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one shingle, an empty one none."""
    symbols, starts = word_symbols([t.translate(LOWER) for t in texts], known)
    hashes = window_hashes(symbols, words)
    out = []
    for lo, hi in zip(starts.tolist(), starts[1:].tolist()):
        if hi - lo >= words:
            out.append(np.unique(hashes[lo : hi - words + 1]))
        else:
            out.append(window_hashes(symbols[lo:hi], hi - lo) if hi > lo else np.zeros(0, np.uint64))
    return out


class CountTree:
    """R-tree over count vectors: boxes of neighbouring points, kept as upper corners."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.concatenate(self._leaves(points, np.arange(len(points))))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > LEAF:
            corners, least = self.levels[-1]
            edges = np.arange(0, len(corners), LEAF)
            self.levels.append((np.maximum.reduceat(corners, edges), np.minimum.reduceat(least, edges)))

    def _leaves(self, points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= LEAF:
            return [rows]
        own = points[rows]
        widest = int(np.argmax(own.max(0) - own.min(0)))
        rows = rows[np.argsort(own[:, widest], kind="stable")]
        half = (len(rows) // 2 + LEAF - 1) // LEAF * LEAF
        return [*self._leaves(points, rows[:half]), *self._leaves(points, rows[half:])] if half < len(rows) else [rows]

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Rows whose overlap with ``point`` may reach ``percent`` of the union."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            bound = np.minimum(corners[nodes], point).sum(1, dtype=np.int64)
            nodes = nodes[(100 + percent) * bound >= percent * (size + least[nodes])]
            if depth:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def linking_pairs(sets: list[np.ndarray], sizes: np.ndarray, block: np.ndarray, first: int, second: int, percent: int) -> list[tuple[int, int]]:
    """Verified links that join all components between the two blocks (a spanning forest)."""
    lengths = np.array([len(s) for s in sets])
    vocabulary, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    group = (vocabulary % np.uint64(TOKEN_GROUPS)).astype(np.int64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    points = np.bincount(owner * TOKEN_GROUPS + group[ids], minlength=len(sets) * TOKEN_GROUPS).reshape(-1, TOKEN_GROUPS).astype(np.int32)
    inside = np.flatnonzero(block == second)
    asking = np.flatnonzero(block == first)
    tree = CountTree(points[inside], sizes[inside])
    label = np.arange(len(sets))
    flags = np.zeros(len(vocabulary), np.int64)
    found = []
    for x in asking.tolist():
        near = inside[tree.search(points[x], int(sizes[x]), percent)]
        near = near[label[near] != label[x]]
        if first == second:
            near = near[near > x]
        if not len(near):
            continue
        own = ids[ends[x] : ends[x + 1]]
        flags[own] = 1
        members = np.concatenate([ids[ends[y] : ends[y + 1]] for y in near.tolist()])
        overlap = np.add.reduceat(flags[members], np.concatenate([[0], np.cumsum(lengths[near])[:-1]]))
        flags[own] = 0
        linked = near[(100 + percent) * overlap >= percent * (sizes[x] + sizes[near])]
        for part in np.unique(label[linked]).tolist():
            found.append((x, int(linked[label[linked] == part][0])))
        if len(linked):
            label[np.isin(label, label[linked])] = label[x]
    return found


def join_near_texts(df: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; a shingle is ``words`` of them in a row, and a shorter text is one
    shingle. Two rows link when ``100 * shared >= percent * union``.

    Returns all columns of ``df`` and ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, the row's own included) and ``component_row``
    (the ``row_number`` of exactly one row of the component, one that has the
    smallest id); they replace input columns of the same names. Null and blank texts
    have no shingles and link with nothing. Rows with equal ids are compared like
    any others; a null id counts only where a component has no other.
    """
    known = WordHashes()

    def shared(rows: pa.Table):
        sets = shingle_sets(texts_of(rows, text), words, known)
        return tally(np.concatenate([*sets, np.zeros(0, np.uint64)]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = open_rows(batch.column("rows")[i].as_buffer())
                sets = shingle_sets(texts_of(rows, text), words, known)
                every = np.concatenate([*sets, np.zeros(0, np.uint64)])
                count = joined_counts(batch.column("counts")[i].as_py())[np.searchsorted(tally(every)[0], every)]
                keys, kept, prefix, at = [], [], [], 0
                for own in sets:
                    often = count[at : at + len(own)]
                    at += len(own)
                    keys.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                    needed = -(-percent * len(own) // 100)
                    common = own[often > 1]
                    if not len(own) or len(common) < needed:
                        kept.append(None)
                        prefix.append(None)
                        continue
                    order = np.lexsort((common, often[often > 1]))[: len(common) - needed + 1]
                    kept.append(common.tobytes())
                    prefix.append(common[order].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row_numbers(batch.column("chunk")[i].as_py(), len(sets))),
                        rows.column(id_col).cast(pa.int64()).combine_chunks(),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(kept, pa.binary()),
                        pa.array(prefix, pa.list_(pa.int64())),
                    ],
                    names=["row", "id", "n", "same", "shared", "prefix"],
                )

    def compare(table: pa.Table) -> pa.Table:
        number = table.column("row").to_numpy()
        pairs = linking_pairs(
            [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shared")],
            table.column("n").to_numpy(),
            table.column("block").to_numpy(),
            table.column("first")[0].as_py(),
            table.column("second")[0].as_py(),
            percent,
        )
        return pa.table([pa.array([int(number[x]) for x, _ in pairs], pa.int64()), pa.array([int(number[y]) for _, y in pairs], pa.int64())], names=["a", "b"])

    chunks = to_chunks(df, text)
    n = max(2, total_bytes(chunks) // 6)
    counted = chunks.join(by_key(count_keys(chunks, shared, n, int(np.ceil(np.log2(n))) + 12)), "chunk", "left")
    texts = reliable(counted.mapInArrow(describe, "row long, id long, n long, same binary, shared binary, prefix array<long>"))

    # Rows with equal sets share one entry, that of the row with the smallest id.
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    sets = reliable(texts.filter("same is not null").groupBy("same").agg(first).select("same", "first.id", "first.row"))
    inner = texts.filter("shared is not null").join(by_key(sets.select("row")), "row", "left_semi")
    inner = reliable(inner.select("row", "n", "shared", "prefix"))
    keys = inner.select("row", F.explode("prefix").alias("key"))
    least = reliable(keys.groupBy("key").agg(F.min("row").alias("b"), F.max("row").alias("top")).filter("b < top"))
    families = components(keys.join(by_key(least), "key").select(F.col("row").alias("a"), "b"))
    members = inner.drop("prefix").join(by_key(families.withColumnRenamed("node", "row")), "row")
    dealt = block_pairs(members, "component", "row", BLOCK_ROWS)
    links = dealt.groupBy("component", "first", "second").applyInArrow(compare, "a long, b long")
    joined = components(links)

    whole = sets.join(by_key(joined.withColumnRenamed("node", "row")), "row", "left").select("same", "id", "row", F.coalesce("component", "row").alias("component"))
    whole = reliable(whole)
    smallest = reliable(whole.groupBy("component").agg(first).select("component", F.col("first.id").alias("least"), F.col("first.row").alias("lead")))
    named = reliable(whole.join(by_key(smallest), "component").select("same", F.col("lead").alias("component"), "least"))
    result = texts.select("row", "id", "n", "same").join(by_key(named), "same", "left")
    value = F.struct(
        F.col("n").alias("n_shingles"),
        F.coalesce("least", "id").alias("component_id"),
        F.coalesce("component", "row").alias("component_row"),
        F.col("row").alias("row_number"),
    )
    added = ["n_shingles", "component_id", "component_row", "row_number"]

    def add(rows: pa.Table, values: list[dict]) -> dict:
        return {name: pa.array([v[name] for v in values], pa.int64()) for name in added}

    schema = with_columns(df.schema, ", ".join(f"{name} long" for name in added))
    return map_chunks(attach(chunks, result.select("row", value.alias("value"))), add, schema, added)
