"""Near-duplicate vectors by counting collisions of projections.

Two vectors at a small angle lie close together on every line. Unit vectors are
projected on many random lines; two of them collide on a line if one falls into a
window centred on the other. Pairs are counted where they share a cell of one of
several coarse grids over a few of the lines each, and those that collide often
enough are measured exactly. Windows, grids and the count follow from the cosine
limit and the recall wanted, not from the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import reliable
from bazaarlens.llm.groups import block_pairs, components
from bazaarlens.llm.vectors import as_doubles, directions, matrix, usable

LINES = 32
GRIDS = 14
GRID_LINES = 8
CELL_DEVIATIONS = 8.0
WINDOW_DEVIATIONS = 2.5
WINDOW_SHARE = 0.9876
RECALL = 0.9999
BLOCK_ROWS = 2048
TASK_ROWS = 20_000
QUERY_ROWS = 64


def least_collisions(lines: int = LINES, share: float = WINDOW_SHARE, recall: float = RECALL) -> int:
    """The largest count that a pair at the limit reaches with probability ``recall``."""
    missed = 0.0
    for count in range(lines + 1):
        missed += comb(lines, count) * share**count * (1 - share) ** (lines - count)
        if missed > 1 - recall:
            return count
    return lines


def count_links(points, places, cells, grid, weight, asking, inside, cosine, window, least):
    """Links of the ``asking`` rows among ``inside``, and pairs that join their components."""
    links = np.zeros(len(points), np.int64)
    label = np.arange(len(points))
    joins = []
    for at in range(0, len(asking), QUERY_ROWS):
        rows = asking[at : at + QUERY_ROWS]
        collisions = np.zeros((len(rows), len(inside)), np.int16)
        for line in range(places.shape[1]):
            collisions += np.abs(places[rows, line][:, None] - places[inside, line]) <= window
        x, y = np.nonzero(collisions >= least)
        x, y = rows[x], inside[y]
        new = (x != y) & ~(cells[x, :grid] == cells[y, :grid]).any(1)
        x, y = x[new], y[new]
        near = (points[x] * points[y]).sum(1) >= cosine
        x, y = x[near], y[near]
        np.add.at(links, x, weight[y])
        while len(x):
            x, y = x[label[x] != label[y]], y[label[x] != label[y]]
            if len(x):
                joins.append((int(x[0]), int(y[0])))
                label[label == label[y[0]]] = label[x[0]]
    return links, joins


def group_near_vectors(
    df: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector: str = "embedding", same: str | None = "label", seed: int = 5
) -> DataFrame:
    """Link rows whose vectors reach ``cosine``, and group them.

    With ``same``, only rows with equal, non-null values of that column are
    compared. Returns all columns of ``df`` and ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable by links, the row's own
    included) and ``kept`` (true where that is its own id); they replace input
    columns of the same names. A vector that is null, zero or holds null or
    non-finite components links with nothing. Equal vectors are compared once and
    counted as often as they occur. All vectors must have one length.
    """
    rows = reliable(df.withColumn("__row", F.monotonically_increasing_id()))
    within = F.col(same) if same else F.lit(0)
    taking = usable(vector) & within.isNotNull()
    keyed = rows.filter(taking).select(F.col("__row").alias("row"), F.col(id_col).alias("id"), within.alias("within"), as_doubles(df, vector).alias("vector"))
    entries = reliable(keyed.groupBy("within", "vector").agg(F.min("row").alias("entry"), F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    first = entries.select(F.size("vector")).first()
    added = ["n_links", "component_id", "kept"]
    plain = rows.drop(*added, "__row").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col(id_col), "kept": F.col(id_col).isNotNull()})
    if first is None:
        return plain
    dimensions = first[0]
    deviation = sqrt(2 - 2 * cosine) / sqrt(dimensions)
    lines = directions(dimensions, LINES, seed)
    pick = np.random.default_rng(seed)
    chosen = [pick.choice(LINES, GRID_LINES, replace=False) for _ in range(GRIDS)]
    shifts = pick.random((GRIDS, GRID_LINES))
    odd = pick.integers(1, 2**62, GRID_LINES) * 2 + 1
    window, least = WINDOW_DEVIATIONS * deviation, least_collisions()

    def project(vectors: np.ndarray):
        points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        places = points @ lines
        cells = [(np.floor(places[:, c] / (CELL_DEVIATIONS * deviation) + s).astype(np.int64) * odd).sum(1) for c, s in zip(chosen, shifts)]
        return points, places.astype(np.float32), np.stack(cells, 1)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = project(matrix(batch.column("vector")))[2]
            found = pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * GRIDS, cells.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "cells"])

    def compare(table: pa.Table) -> pa.Table:
        points, places, cells = project(matrix(table.column("vector")))
        entry, copies = table.column("entry").to_numpy(), table.column("copies").to_numpy()
        task = np.stack([table.column(c).to_numpy() for c in ("first", "second", "grid", "cell")])
        block = table.column("block").to_numpy()
        order = np.lexsort(task)
        edges = np.flatnonzero((np.diff(task[:, order]) != 0).any(0)) + 1
        out = []
        for own in np.split(order, edges):
            a, b, grid = (int(task[i, own[0]]) for i in range(3))
            here = block[own]
            args = points[own], places[own], cells[own], grid, copies[own]
            sides = [(a, b)] if a == b else [(a, b), (b, a)]
            for x, y in sides:
                links, joins = count_links(*args, np.flatnonzero(here == x), np.flatnonzero(here == y), cosine, window, least)
                out += [(int(entry[own[i]]), None, int(links[i])) for i in np.flatnonzero(links).tolist()]
                out += [(int(entry[own[i]]), int(entry[own[j]]), 0) for i, j in joins]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "links"])

    laid = entries.select("entry", "within", "vector", "copies").mapInArrow(
        lay_out, f"entry long, within {entries.schema['within'].dataType.simpleString()}, vector array<double>, copies long, cells array<long>"
    )
    dealt = laid.select("entry", "vector", "copies", "within", F.posexplode("cells").alias("grid", "cell"))
    dealt = reliable(dealt.select("entry", "vector", "copies", "grid", F.xxhash64("within", "cell", "grid").alias("cell")))
    shared = dealt.groupBy("cell").count().filter("count > 1").select("cell")
    dealt = block_pairs(dealt.join(shared, "cell"), "cell", "entry", BLOCK_ROWS)
    tasks = max(1, -(-dealt.count() // TASK_ROWS))
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("cell", "first", "second"), F.lit(tasks)))
    found = reliable(dealt.groupBy("task").applyInArrow(compare, "a long, b long, links long"))

    links = found.groupBy(F.col("a").alias("entry")).agg(F.sum("links").alias("links"))
    joined = components(found.filter("b is not null").select("a", "b")).withColumnRenamed("node", "entry")
    whole = entries.join(links, "entry", "left").join(joined, "entry", "left")
    whole = reliable(whole.select("within", "vector", "id", F.coalesce("component", "entry").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    smallest = reliable(whole.groupBy("component").agg(F.min("id").alias("least")))
    named = reliable(whole.join(smallest, "component").select(F.col("within").alias("__within"), F.col("vector").alias("__vector"), F.col("links").alias("__links"), F.col("least").alias("__least")))
    result = plain.withColumns({"__within": F.when(taking, within), "__vector": F.when(taking, as_doubles(df, vector))}).join(named, ["__within", "__vector"], "left")
    return result.withColumns(
        {
            "n_links": F.coalesce("__links", F.lit(0)).cast("long"),
            "component_id": F.coalesce("__least", id_col),
            "kept": F.coalesce(F.coalesce("__least", id_col) == F.col(id_col), F.lit(False)),
        }
    ).drop("__within", "__vector", "__links", "__least")
