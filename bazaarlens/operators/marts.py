"""Chart tables a dashboard reads directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quality_bars(lineage: DataFrame) -> DataFrame:
    """Rows dropped per cleaning step, positioned from fewest to most.

    The lineage report has three rows, so the ordering window spans three rows.
    """
    w = Window.orderBy(F.col("n_dropped").asc(), F.col("step").asc())
    return lineage.select("step", "n_dropped", "n_out", F.row_number().over(w).cast("int").alias("position"))
