"""Ranked lexical search without random access to the index.

Texts are indexed in chunks: for every term, the texts of the chunk that hold it
and how often. A query reads the lists of its terms side by side, highest gain
first. What a text gained so far is the least it can score; the next unread gain
of each list it was not met in bounds what it can still gain. Reading goes on,
ever deeper, until few texts can still be among the best, and then to the end of
the lists for these alone, so that order, ties and scores are exact. The best of
one chunk set the bar for the next; Spark merges the best of all tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import reliable

CHUNK_BYTES = 8 << 20
QUERY_BYTES = 1 << 20
FIRST_DEPTH = 64
TASKS_MERGED = 64
# A-Z become lower case; every other ASCII character but letters and digits separates terms.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
INDEX_SCHEMA = "n_texts long, n_terms long, ids binary, lengths binary, terms binary, ends binary, texts binary, counts binary"
LISTS = ["ids", "lengths", "terms", "ends", "texts", "counts"]


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text in order, some megabytes at a time."""
    data = (text or "").encode().translate(FOLD)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def shrink(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def index_chunk(ids: list[int | None], texts: list[str | None]) -> dict:
    """Postings of some texts, by term and then by text; texts are numbered in the order of their ids."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
    parts, pending, lengths = [], [], []
    for i in order:
        n = 0
        for terms in terms_of(texts[i]):
            n += len(terms)
            pending += terms
            if len(pending) > CHUNK_BYTES // 8:
                parts.append(pa.array(pending, pa.binary()))
                pending = []
        lengths.append(n)
    coded = pa.chunked_array([*parts, pa.array(pending, pa.binary())]).dictionary_encode()
    codes = np.concatenate([c.indices.to_numpy() for c in coded.chunks]).astype(np.int64)
    names = coded.chunk(coded.num_chunks - 1).dictionary
    owner = np.repeat(np.arange(len(order)), lengths)
    keys, counts = np.unique(codes * len(order) + owner, return_counts=True)
    ends = np.searchsorted(keys, np.arange(1, len(names) + 1) * len(order))
    # A text without an id counts in the statistics but can't be named in a result.
    known = [ids[i] for i in order if ids[i] is not None]
    return {
        "n_texts": int(np.count_nonzero(lengths)),
        "n_terms": sum(lengths),
        "ids": shrink(np.array(known, np.int64)),
        "lengths": shrink(np.array(lengths, np.int64)),
        "terms": zstandard.compress(b" ".join(names.to_pylist()), 1),
        "ends": shrink(ends.astype(np.int64)),
        "texts": shrink((keys % len(order)).astype(np.int32)),
        "counts": shrink(counts.astype(np.int32)),
    }


def index_texts(df: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index all texts in chunks of some megabytes, stored in the shared checkpoint folder."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                if hi > lo:
                    part = batch.slice(lo, hi - lo)
                    yield pa.RecordBatch.from_pylist([index_chunk(part.column(0).to_pylist(), part.column(1).to_pylist())])

    return reliable(df.select(F.col(row_id).cast("long"), text).mapInArrow(build, INDEX_SCHEMA))


def opened(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The unpacked lists of every chunk in a batch, in the order of ``LISTS``."""
    kinds = [np.int64, np.int64, None, np.int64, np.int32, np.int32]
    for row in range(batch.num_rows):
        raw = [zstandard.decompress(batch.column(name)[row].as_buffer()) for name in LISTS]
        yield tuple(pa.array(data.split(), pa.binary()) if kind is None else np.frombuffer(data, kind) for data, kind in zip(raw, kinds))


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_texts: int, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts that may be among the ``k`` best and reach ``bar``, with their exact scores.

    Each list holds text numbers and gains, highest gain first.
    """
    least = np.zeros(n_texts, np.int64)
    read, depth = 0, FIRST_DEPTH
    while True:
        for texts, gains in lists:
            least[texts[read:depth]] += gains[read:depth]
        ahead = [int(gains[depth]) if len(gains) > depth else 0 for _, gains in lists]
        most = least + sum(ahead)
        for (texts, _), gain in zip(lists, ahead):
            if gain:
                most[texts[:depth]] -= gain
        if n_texts > k:
            bar = max(bar, int(np.partition(least, -k)[-k]))
        possible = most >= max(bar, 1)
        if not any(ahead) or np.count_nonzero(possible) <= 2 * k:
            break
        read, depth = depth, 2 * depth
    for texts, gains in lists:
        wanted = possible[texts[depth:]]
        least[texts[depth:][wanted]] += gains[depth:][wanted]
    found = np.flatnonzero(possible & (least > 0))
    return found, least[found]


def term_weights(index: DataFrame, names: list[bytes], n_texts: int) -> np.ndarray:
    """Weight of each term, by how many texts of the whole index hold it."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = pa.array(names, pa.binary()), np.zeros(len(names), np.int64)
        for batch in batches:
            for _, _, terms, ends, _, _ in opened(batch):
                at = pc.index_in(wanted, terms)
                here = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False))
                total[here] += np.diff(ends, prepend=0)[at.drop_null().to_numpy()]
        here = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(here), pa.array(total[here])], names=["term", "n"])

    counts = dict(index.mapInArrow(held, "term long, n long").groupBy("term").agg(F.sum("n")).toArrow().to_pandas().itertuples(index=False, name=None))
    return np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(names))], np.int64)


def search_block(index: DataFrame, queries: list[tuple[int, str]], k: int, totals: tuple[int, int]) -> DataFrame:
    """The ``k`` best texts of every task for each numbered query."""
    asked = [(number, Counter(chain.from_iterable(terms_of(text)))) for number, text in queries]
    names = sorted(set().union(*(terms for _, terms in asked)))
    place = {name: i for i, name in enumerate(names)}
    asked = [(number, [(place[t], n) for t, n in terms.items()]) for number, terms in asked]
    n_all, terms_all = totals
    weights = term_weights(index, names, n_all)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, none = pa.array(names, pa.binary()), np.zeros(0, np.int64)
        best = {number: (none, none) for number, _ in asked}
        for batch in batches:
            for ids, lengths, terms, ends, texts, counts in opened(batch):
                damping = 12 * (75 + 25 * lengths * n_all // max(1, terms_all))
                lists = {}
                for i, at in enumerate(pc.index_in(wanted, terms).to_pylist()):
                    if at is None or not weights[i]:
                        continue
                    own = slice(ends[at - 1] if at else 0, ends[at])
                    held, n = texts[own], counts[own].astype(np.int64)
                    held, n = held[held < len(ids)], n[held < len(ids)]
                    gain = 1_000_000_000 * n // (1000 * n + damping[held])
                    order = np.argsort(-gain, kind="stable")
                    lists[i] = held[order], weights[i] * gain[order]
                for number, own in asked:
                    scores, named = best[number]
                    bar = int(scores[-1]) if len(scores) == k else 0
                    found, gained = read_lists([(lists[i][0], lists[i][1] * n) for i, n in own if i in lists], len(ids), k, bar)
                    scores, named = np.concatenate([scores, gained]), np.concatenate([named, ids[found]])
                    order = np.lexsort((named, -scores))[:k]
                    best[number] = scores[order], named[order]
        task = TaskContext.get().partitionId() // TASKS_MERGED
        for number, (scores, named) in best.items():
            same = [pa.array(np.full(len(scores), x, np.int64)) for x in (number, task)]
            yield pa.RecordBatch.from_arrays([*same, pa.array(named), pa.array(scores)], names=["query", "task", "doc_id", "score"])

    return index.mapInArrow(search, "query long, task long, doc_id long, score long")


def rank_texts(
    df: DataFrame, queries: DataFrame, row_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text", k: int = 20
) -> DataFrame:
    """The ``k`` best texts for every query: the query's id, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case. A rare term counts more; a repeated one counts more, but ever less so,
    and less in a long text. Texts without a common term are not returned; equal
    scores go to the smaller id. Null and empty texts have no terms. Rows equal in
    id are texts of their own; rows without an id count in the statistics only.
    Repeated queries are answered once, those without terms not at all.

    Queries go through the index in blocks of about a megabyte, so the whole set
    never has to fit into a task.
    """
    index = index_texts(df, row_id, text)
    sums = index.agg(F.coalesce(F.sum("n_texts"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = reliable(queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct().withColumn("query", F.monotonically_increasing_id()))
    found, block, size = [], [], 0
    for row in asked.filter("text is not null").select("query", "text").toLocalIterator():
        block.append((row["query"], row["text"]))
        size += len(row["text"])
        if size > QUERY_BYTES:
            found.append(search_block(index, block, k, (sums[0], sums[1])))
            block, size = [], 0
    found.append(search_block(index, block, k, (sums[0], sums[1])))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    for group in (["query", "task"], ["query"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id"))
        rows = rows.withColumn("rank", place).filter(F.col("rank") <= k)
    return rows.join(asked, "query").select(F.col("id").alias(query_id), "rank", "doc_id", "score")
