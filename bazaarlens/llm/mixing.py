"""Mixing the sources of a corpus to target weights.

Temperature mixing: a source's weight is its share of the tokens, raised to an
exponent between 0 and 1 and normalised. Bisection finds the smallest exponent
(the most even mix) at which no source has to be repeated more than a limit, or
the one that meets a target entropy. The weights are realised as permutations:
every source is passed through whole as often as its budget asks, and once more
in part, in a fresh random order each time, in blocks of the final order.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import reliable

SECTIONS = 32
ROUNDS = 6
SLOTS = 1 << 20
BROADCAST_SOURCES = 100_000


def solve_exponent(too_even: Callable[[list[float]], list[bool]]) -> float:
    """Smallest exponent in [0, 1] that is not too even.

    Bisection with many points at once: ``too_even`` judges a list of exponents, so
    that one pass over the sources narrows the interval by more than half.
    """
    low, high = 0.0, 1.0
    if not too_even([low])[0]:
        return low
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / SECTIONS for i in range(1, SECTIONS)]
        passed = sum(too_even(tried))
        low, high = [low, *tried][passed], [*tried, high][passed]
    return high


def entropies(sizes: DataFrame, top: int, exponents: list[float]) -> list[float]:
    """Entropy (nats) of the source weights under each exponent."""
    share = F.col("tokens") / F.lit(float(top))
    sums = [x for e in exponents for x in (F.sum(F.pow(share, F.lit(e))), F.sum(F.pow(share, F.lit(e)) * F.log(share)))]
    found = sizes.filter("tokens > 0").agg(*(x.alias(str(i)) for i, x in enumerate(sums))).first()
    return [math.log(total) - e * logs / total for e, total, logs in zip(exponents, found[::2], found[1::2])]


def mixing_plan(sizes: DataFrame, max_epochs: float | None, target_entropy: float | None) -> DataFrame:
    """Add to each source how often it is passed through, ``__passes``, and its weight, ``mix_weight``.

    A weight is the source's tokens to the power of the exponent, normalised. The
    largest source is passed once, a smaller one the more often the smaller it is.
    """
    least, top = sizes.filter("tokens > 0").agg(F.min("tokens"), F.max("tokens")).first()
    if top is None:
        return sizes.withColumn("__passes", F.lit(1.0)).withColumn("mix_weight", F.lit(0.0))
    if target_entropy is None:
        exponent = solve_exponent(lambda tried: [(top / least) ** (1 - e) > max_epochs for e in tried])
    else:
        exponent = solve_exponent(lambda tried: [found > target_entropy for found in entropies(sizes, top, tried)])
    share = F.col("tokens") / F.lit(float(top))
    total = sizes.filter("tokens > 0").agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0]
    used = F.col("tokens") > 0
    return sizes.withColumn("__passes", F.when(used, F.pow(share, F.lit(exponent - 1))).otherwise(1.0)).withColumn(
        "mix_weight", F.when(used, F.pow(share, F.lit(exponent)) / total).otherwise(0.0)
    )


def mix_sources(
    df: DataFrame,
    source: str = "source",
    text: str = "text",
    max_epochs: float | None = 1.5,
    target_entropy: float | None = None,
    seed: int = 17,
) -> DataFrame:
    """Repeat rows so that the sources reach tempered token weights; none is dropped.

    Give a ``target_entropy`` (nats) or ``max_epochs``, how often a source may be
    passed through. Tokens are counted as words. The budget is the smallest one
    that uses every row at least once, so a source's last, partial pass only adds
    rows: those whose place in that pass lies within the remaining share.

    Returns the columns of ``df`` and ``mix_epoch`` (0 for the first pass),
    ``mix_weight`` (the source's target weight) and ``mix_order`` (a random place
    in the mix, 0 to 1; sort by it to read the mix in order). They replace input
    columns of the same names. Rows without a source form a source of their own;
    a source without any words is passed once. Places are drawn from all columns
    (but maps), so equal texts spread like others; only rows equal in every column
    move together.
    """
    if (max_epochs is None) == (target_entropy is None):
        raise ValueError("give either max_epochs or target_entropy")
    words = F.coalesce(F.size(F.split(F.trim(text), r"\s+")), F.lit(0))
    sizes = reliable(df.groupBy(F.col(source).alias("__source")).agg(F.sum(words).alias("tokens")))
    plan = mixing_plan(sizes, max_epochs, target_entropy).drop("tokens")
    rows = df.drop("mix_epoch", "mix_weight", "mix_order")
    names = [c for c in rows.columns]
    if sizes.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    joined = rows.join(plan, F.col(source).eqNullSafe(F.col("__source")))
    key = [F.lit(seed), *(F.col(f.name) for f in rows.schema if "map<" not in f.dataType.simpleString())]
    place = lambda *extra: F.pmod(F.xxhash64(*key, *extra), F.lit(SLOTS)) / SLOTS
    last = F.floor("__passes")
    count = (last + (place(last) < F.col("__passes") - last).cast("long")).cast("int")
    out = joined.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), count - 1)))
    # Each pass takes its share of the order, a partial last one less than the others.
    share = F.least(F.lit(1.0), F.col("__passes") - F.col("mix_epoch"))
    block = (F.col("mix_epoch") + share * place(F.lit("order"), F.col("mix_epoch"))) / F.col("__passes")
    return out.withColumn("mix_order", block).select(*names, "mix_epoch", "mix_weight", "mix_order")
