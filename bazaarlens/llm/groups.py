"""Connected components, and comparing the members of large groups in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import by_key, reliable


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``node, component``.

    ``edges`` has two long columns ``a`` and ``b``; repeats and self-links do no
    harm. First every node keeps its smallest neighbour as parent and passes its
    other links on to that parent, until only a forest is left; then parents are
    replaced by grandparents until all are roots. Each step is an aggregation and
    an equi-join over checkpointed tables, whose hot keys Spark can split.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = reliable(links)
        parents = reliable(links.groupBy("a").agg(F.min("b").alias("parent"), F.count(F.lit(1)).alias("n")))
        if parents.filter("n > 1").isEmpty():
            break
        moved = links.join(by_key(parents), "a").filter("b <> parent").select(F.col("b").alias("a"), F.col("parent").alias("b"))
        links = parents.select("a", F.col("parent").alias("b")).union(moved).distinct()
    tree = parents.select("a", "parent")
    while True:
        up = tree.select(F.col("a").alias("parent"), F.col("parent").alias("next"))
        jumped = reliable(tree.join(by_key(up), "parent", "left").select("a", F.coalesce("next", "parent").alias("parent"), F.col("next").isNotNull().alias("moved")))
        tree = jumped.select("a", "parent")
        if jumped.filter("moved").isEmpty():
            break
    roots = tree.select(F.col("parent").alias("node")).distinct()
    return tree.select(F.col("a").alias("node"), F.col("parent").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def block_pairs(df: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Deal the members of each group to tasks so that every two of them meet once.

    A group of up to ``block_rows`` members is one task. A larger one is cut into
    blocks, and each pair of blocks is a task of its own. Adds ``block`` (of the
    row), ``first`` and ``second`` (the blocks of the task); group by ``group``,
    ``first`` and ``second``, and compare rows of ``first`` with rows of
    ``second``.
    """
    sizes = reliable(df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")).filter("blocks > 1"))
    dealt = df.join(sizes, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("blocks", "other")
