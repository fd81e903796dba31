"""Approximate nearest neighbours through shifted Hilbert orderings.

The vectors are projected on several small sets of directions. Each projection is
shifted at random and laid along a Hilbert curve, which gives one ordering per set.
Every ordering is cut into key ranges of equal size; a query looks at the range it
falls into and its neighbours on both sides. Rows that share a key can fill several
ranges; they are spread over these, and a query that reaches one looks at all of
them. A row that comes into reach in several orderings is measured in the first of
them only, so a query never measures more rows than there are. What the orderings
find is merged and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import reliable
from bazaarlens.llm.hilbert import hilbert_keys
from bazaarlens.llm.vectors import as_doubles, directions, matrix, usable

AXES = 6
BITS = 8
RANGE_ROWS = 4096
QUERY_ROWS = 65_536
LEAST_RANGES = 25


def visits(bounds: np.ndarray, reach: int) -> np.ndarray:
    """First and last range that share rows, and first and last to visit, per range.

    A bound that repeats belongs to a key with the rows of several ranges. They begin
    within the range before its first bound, so that one counts as touching them.
    """
    top = len(bounds)
    first = np.append(0, np.searchsorted(bounds, bounds, side="left") + 1)
    last = np.append(0, np.searchsorted(bounds, bounds, side="right"))
    wide = last > first
    low = first[np.maximum(first - wide - reach, 0)]
    end = np.minimum(last + reach, top)
    after = np.minimum(end + 1, top)
    return np.stack([first, last, low, np.where(wide[after], last[after], last[end])], 1)


def newly_met(places: np.ndarray, low: np.ndarray, high: np.ndarray, ordering: int) -> np.ndarray:
    """Rows that a query did not meet in an ordering before this one.

    ``places`` holds the range of each row in every ordering, ``low`` and ``high``
    the first and last range that the query visits there.
    """
    before = places[:, :ordering]
    return np.flatnonzero(~((before >= low[:ordering]) & (before <= high[:ordering])).any(1))


def nearest(
    df: DataFrame,
    is_query,
    k: int = 10,
    id_col: str = "vec_id",
    vector: str = "embedding",
    orderings: int = 10,
    window: float = 0.08,
    seed: int = 11,
) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds.

    Nearness is Euclidean distance in double precision. A query sees the share
    ``window`` of each ordering on either side, whatever the size of the table, so
    recall does not fall as it grows.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score`` (the
    distance), ties going to the smaller id. Rows with a null id, and vectors that
    are null, zero or hold null or non-finite components, take no part. Equal
    vectors are one entry with their smallest ids, enough of them to fill any
    answer. Repeated queries answer once. All vectors must have one length.

    Queries are dealt to blocks of about ``QUERY_ROWS``, so that no task holds more
    of them, however many visit a range.
    """
    rows = df.filter(usable(vector) & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), as_doubles(df, vector).alias("vector"), is_query.alias("asks")).distinct()
    rows = reliable(rows)
    first = rows.select(F.size("vector")).first()
    n, n_asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    if first is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).filter(F.col("place") <= k + 1)
    entries = ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    lines = directions(first[0], orderings * AXES, seed)
    shift = np.random.default_rng(seed).random(orderings * AXES)

    stats = rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis").agg(F.avg("x"), F.var_pop("x")).orderBy("axis").collect()
    centre = np.array([r[1] for r in stats]) @ lines
    spread = np.sqrt(np.array([r[2] for r in stats]) @ lines**2) + 1e-12

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (matrix(batch.column("vector")) @ lines - centre) / spread
            # Three deviations either way fill three quarters of the grid; the shift takes the rest.
            cells = np.clip((points / 8 + 0.375 + shift / 4) * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
            keys = [hilbert_keys(cells[:, t * AXES : (t + 1) * AXES], BITS) for t in range(orderings)]
            keys = pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * orderings, np.stack(keys, 1).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], names=[*batch.schema.names, "keys"])

    placed = reliable(entries.mapInArrow(place, "vector array<double>, ids array<long>, keys array<long>"))
    ranges = max(LEAST_RANGES, ceil(n / RANGE_ROWS))
    cuts = [i / ranges for i in range(1, ranges)]
    keys = placed.select(F.posexplode("keys").alias("ordering", "key"))
    bounds = {r[0]: np.array(r[1]) for r in keys.groupBy("ordering").agg(F.percentile_approx("key", F.lit(cuts), F.lit(20 * ranges))).collect()}
    plans = [visits(bounds[t], ceil(window * ranges)) for t in range(orderings)]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = matrix(batch.column("keys"))
            marks = batch.column("mark").to_numpy()
            plan = np.stack([plans[t][np.searchsorted(bounds[t], keys[:, t], side="right")] for t in range(orderings)], 1)
            first, last, low, high = np.moveaxis(plan, 2, 0)
            places = first + marks[:, None] % (last - first + 1)
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * orderings
            lists = [pa.ListArray.from_arrays(offsets, x.astype(np.int32).ravel()) for x in (places, low, high)]
            yield pa.RecordBatch.from_arrays([batch.column("vector"), batch.column("ids"), *lists], names=["vector", "ids", "ranges", "low", "high"])

    marked = placed.withColumn("mark", F.xxhash64("ids"))
    located = reliable(marked.mapInArrow(locate, "vector array<double>, ids array<long>, ranges array<int>, low array<int>, high array<int>"))
    blocks = max(1, ceil(n_asked / QUERY_ROWS))
    stored = located.select(F.posexplode("ranges").alias("ordering", "range"), "vector", "ids", "ranges")
    stored = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = rows.filter("asks").select("id", "vector").join(located.select("vector", "low", "high"), "vector")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = asked.select("*", F.posexplode(F.arrays_zip("low", "high")).alias("ordering", "visit"))
    asked = asked.select("id", "vector", "low", "high", "block", "ordering", F.explode(F.sequence("visit.low", "visit.high")).alias("range"))

    def measure(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and stored.num_rows:
            points, ids = matrix(stored.column("vector")), stored.column("ids").to_pylist()
            norms, least = (points**2).sum(1), np.array([own[0] for own in ids])
            places, ordering = matrix(stored.column("ranges")), queries.column("ordering")[0].as_py()
            visited = matrix(queries.column("low")), matrix(queries.column("high"))
            for query, own, low, high in zip(queries.column("id").to_pylist(), matrix(queries.column("vector")), *visited):
                some = newly_met(places, low, high, ordering)
                if len(some) > k + 1:
                    rough = norms[some] - 2 * (points[some] @ own)
                    # Rounding moves a rough distance by less than this, so no row that may be among the nearest goes.
                    margin = np.finfo(float).eps * 2 * (len(own) + 4) * (norms[some] + own @ own)
                    some = some[rough - margin <= np.partition(rough + margin, k)[k]]
                exact = np.sqrt(((points[some] - own) ** 2).sum(1))
                first = np.lexsort((least[some], exact))[: k + 1]
                near = sorted((d, i) for d, row in zip(exact[first].tolist(), some[first].tolist()) for i in ids[row] if i != query)
                out += [(query, i, d) for d, i in near[:k]]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "id", "score"])

    where = ["ordering", "range", "block"]
    found = asked.groupBy(*where).cogroup(stored.groupBy(*where)).applyInArrow(measure, "query_id long, id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy("score", "id")
    top = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return top.select("query_id", "rank", F.col("id").alias(id_col), "score")
