"""Exact ranks, running totals and order statistics without a one-task window.

A window with no partition key, or an exact ``percentile`` over a group that
holds a third of the rows, drags that data into one task. The helpers here
keep the work spread out:

* :func:`global_positions` range-partitions the rows by the sort key, numbers
  them inside each range and adds the sizes of the ranges before it (a table
  with one row per partition), giving 1-based positions and running sums in the
  global order. The range assignment is checkpointed so both passes agree.
* :func:`select_ranks` finds the value at given 0-based ranks within groups by
  radix selection on a BIGINT key: each pass counts rows per 16-bit digit
  (partially aggregated, so a hot group costs one row per digit per task) and
  narrows to the digit holding the rank. Only these counts meet the wanted ranks;
  rows are joined from the second pass on, to keep those that share the digits
  found so far. At most four passes for 64 bits.
* :func:`rank_auc` is the Mann-Whitney statistic from per-score class counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16


def _target_partitions(df: DataFrame) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_positions(
    df: DataFrame,
    order_by: list[Column],
    sums: dict[str, Column] | None = None,
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in the total order ``order_by`` and running sums.

    ``order_by`` must make the order total (end it with a unique key). Running
    sums include the current row.
    """
    sums = sums or {}
    n = partitions or _target_partitions(df)
    value_cols = {f"__gp_v_{name}": expr for name, expr in sums.items()}
    # Range bounds come from a sample, so every evaluation of the exchange may
    # cut the ranges differently. The partition ids are therefore written once
    # with a reliable checkpoint; the numbering and the per-range totals below
    # both read that copy.
    ranged = (
        df.withColumns(value_cols)
        .repartitionByRange(n, *order_by)
        .withColumn("__gp_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("__gp_pid").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__gp_pos", F.count(F.lit(1)).over(within)).withColumns(
        {f"__gp_c_{name}": F.sum(f"__gp_v_{name}").over(within) for name in sums}
    )
    per_part = ranged.groupBy("__gp_pid").agg(
        F.count(F.lit(1)).alias("__gp_n"), *[F.sum(f"__gp_v_{name}").alias(f"__gp_s_{name}") for name in sums]
    )
    before = Window.orderBy("__gp_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "__gp_pid",
        F.coalesce(F.sum("__gp_n").over(before), F.lit(0)).alias("__gp_off"),
        *[F.coalesce(F.sum(f"__gp_s_{name}").over(before), F.lit(0)).alias(f"__gp_o_{name}") for name in sums],
    )
    out = local.join(F.broadcast(offsets), "__gp_pid").withColumn(position_col, (F.col("__gp_off") + F.col("__gp_pos")).cast("bigint"))
    out = out.withColumns({name: F.col(f"__gp_o_{name}") + F.col(f"__gp_c_{name}") for name in sums})
    drop = ["__gp_pid", "__gp_pos", "__gp_off"] + [f"__gp_{p}_{name}" for name in sums for p in ("v", "c", "o")]
    return out.drop(*drop)


def select_ranks(
    df: DataFrame,
    groups: list[str],
    value: str,
    targets: DataFrame,
) -> DataFrame:
    """Value at each requested rank within its group.

    ``df`` holds ``groups`` and a BIGINT ``value``; ``targets`` holds ``groups``,
    ``tid`` (any label) and ``k`` (0-based rank, ascending; must be below the
    group's row count). Returns ``groups, tid, value``.
    """
    data = df.select(*groups, F.col(value).cast("bigint").alias("_v")).filter(F.col("_v").isNotNull())
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    bounds = data.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        data.unpersist()
        return targets.select(*groups, "tid", F.lit(None).cast("bigint").alias(value)).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    passes = -(-max(1, (hi - lo).bit_length()) // DIGIT_BITS)
    keys = [*groups, "_prefix"]
    shifted = data.select(*groups, (F.col("_v") - F.lit(lo)).alias("_u"))
    state = targets.select(*groups, "tid", F.col("k").cast("bigint").alias("_k"), F.lit(0).cast("bigint").alias("_prefix"))
    for p in range(passes - 1, -1, -1):
        shift = p * DIGIT_BITS
        if p == passes - 1:
            cand = shifted.withColumn("_prefix", F.lit(0).cast("bigint"))
        else:
            cand = shifted.withColumn("_prefix", F.shiftright("_u", shift + DIGIT_BITS))
            cand = cand.join(state.select(*keys).distinct(), keys, "left_semi")
        digit = F.shiftright("_u", shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        hist = cand.groupBy(*keys, digit.alias("_d")).agg(F.count(F.lit(1)).alias("_cnt"))
        w = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
        state = hist.join(state, keys).filter((F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_before") + F.col("_cnt"))).select(
            *groups,
            "tid",
            (F.col("_k") - F.col("_before")).alias("_k"),
            (F.shiftleft(F.col("_prefix"), DIGIT_BITS) + F.col("_d")).alias("_prefix"),
        )
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        state.count()
    result = state.select(*groups, "tid", (F.col("_prefix") + F.lit(lo)).alias(value))
    result = result.persist(StorageLevel.MEMORY_AND_DISK)
    result.count()
    data.unpersist()
    return result


def median_of(df: DataFrame, groups: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of a BIGINT column per group (mean of the two middle values)."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    targets = counts.select(*groups, F.lit("lo").alias("tid"), F.floor((F.col("_n") - 1) / 2).alias("k")).unionByName(
        counts.select(*groups, F.lit("hi").alias("tid"), F.floor(F.col("_n") / 2).alias("k"))
    )
    picked = select_ranks(df, groups, value, targets)
    return picked.groupBy(*groups).agg(F.avg(F.col(value).cast("double")).alias(out)) if groups else picked.agg(
        F.avg(F.col(value).cast("double")).alias(out)
    )


def interpolated_quantiles(df: DataFrame, value: str, probs: dict[str, float]) -> dict[str, float | None]:
    """Linear-interpolation quantiles (position p x (n - 1)) of a BIGINT column.

    Returns plain numbers: a handful of values derived from a distributed
    selection, used as thresholds by the caller.
    """
    n = df.filter(F.col(value).isNotNull()).count()
    if n == 0:
        return {name: None for name in probs}
    spark = df.sparkSession
    rows = []
    for name, p in probs.items():
        pos = p * (n - 1)
        lo_k, hi_k = int(pos // 1), int(-(-pos // 1))
        rows += [(f"{name}:lo", lo_k), (f"{name}:hi", hi_k)]
    targets = spark.createDataFrame(rows, "tid string, k bigint")
    picked = {r["tid"]: r[value] for r in select_ranks(df, [], value, targets).collect()}
    out = {}
    for name, p in probs.items():
        pos = p * (n - 1)
        frac = pos - int(pos // 1)
        lo_v, hi_v = picked[f"{name}:lo"], picked[f"{name}:hi"]
        out[name] = lo_v + (hi_v - lo_v) * frac
    return out


def rank_auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """ROC-AUC of ``score`` for ``label`` = 1, ties counted one half.

    Counts per distinct score are partially aggregated; the running count of
    negatives below each score comes from :func:`global_positions`.
    """
    per_score = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    ranked = global_positions(per_score, [F.col("_s")], {"_neg_upto": F.col("_neg")})
    contrib = ranked.agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_upto") - F.col("_neg") * 0.5)).alias("_u"),
    )
    return contrib.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / F.col("n_pos").cast("double") / F.col("n_neg")).alias("auc"),
    )
