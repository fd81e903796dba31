"""Recency, frequency and monetary value per person, segments and their profiles.

Monetary value is summed at order grain: item rows repeat an order's payment
total, so the table is first reduced to one row per (person, order). That
two-level aggregation is partially aggregated at both levels, which keeps a
person owning many accounts from landing whole in one task. Whole-table
constants (snapshot day, feature means and deviations) are scalar subqueries,
evaluated once and inlined into the per-row plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY, money_sum
from ..functions.time import day_floor
from .ranking import global_positions

CHURN_DAYS = 180
STAND_IN_MONETARY = 150.0
SEGMENTS = ["VIP Loyalists", "Sleeping Big-Spenders", "Promising New", "Low-Value Churned"]
FEATURES = ["r_z", "f_z", "m_z"]


def rfm_base(abt: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Per person: recency (days since last purchase, counted to ``snapshot``, by
    default the day after the table's last purchase), frequency (distinct orders),
    monetary (order totals once per order) and the churn flag (recency over 180 days)."""
    if snapshot is None:
        snapshot = abt.agg(F.max("purchase_dt") + F.expr("INTERVAL 1 DAY")).scalar()
    per_order = (
        abt.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id", "order_id")
        .agg(
            F.max("purchase_dt").alias("last_dt"),
            F.sum_distinct(F.round("payment_value", 2).cast(MONEY)).alias("order_value"),
        )
    )
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.max("last_dt").alias("last_dt"),
        F.count("order_id").alias("frequency"),
        F.sum("order_value").alias("monetary"),
    )
    recency = day_floor(F.col("last_dt"), snapshot)
    return per_person.select(
        "customer_unique_id",
        recency.alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast("double").alias("monetary"),
        (recency > CHURN_DAYS).cast("int").alias("is_churn"),
    )


def rfm_scaled(rfm: DataFrame, keep: tuple[str, ...] = ("customer_unique_id",)) -> DataFrame:
    """log(1 + x), then z-scores with the population deviation; 0 when constant. Columns to ``keep`` come first."""
    logs = {c: F.log1p(F.col(src).cast("double")) for c, src in zip("rfm", ["recency", "frequency", "monetary"])}
    stats = rfm.select(*[e.alias(c) for c, e in logs.items()]).agg(
        F.struct(*[F.avg(c).alias(f"mu_{c}") for c in "rfm"], *[F.stddev_pop(c).alias(f"sd_{c}") for c in "rfm"])
    ).scalar()

    def z(c: str) -> Column:
        sd = stats.getField(f"sd_{c}")
        return F.when(sd > 0, (logs[c] - stats.getField(f"mu_{c}")) / sd).otherwise(F.lit(0.0))

    return rfm.select(*keep, z("r").alias("r_z"), z("f").alias("f_z"), z("m").alias("m_z"))


def stand_in_cluster() -> Column:
    """A fixed, model-free cluster id: 2 x churn flag + (monetary > 150)."""
    return (F.col("is_churn") * 2 + (F.col("monetary") > STAND_IN_MONETARY).cast("int")).cast("int")


def cluster_means(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Persons and mean R, F, M per cluster."""
    return assigned.groupBy(F.col(cluster_col).alias("cluster")).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
    )


def label_rules(means: DataFrame) -> DataFrame:
    """Name each cluster by comparing its means with the medians of all cluster means.

    ``means`` has one row per cluster (at most k rows), so the medians are
    exact aggregates over a k-row table.
    """
    med = means.agg(
        F.struct(
            F.median("mean_recency").alias("r"), F.median("mean_frequency").alias("f"), F.median("mean_monetary").alias("m")
        )
    ).scalar()
    r, f, m = F.col("mean_recency"), F.col("mean_frequency"), F.col("mean_monetary")
    segment = (
        F.when((m > med.getField("m")) & (f > med.getField("f")), F.lit(SEGMENTS[0]))
        .when((r > med.getField("r")) & (m > med.getField("m")), F.lit(SEGMENTS[1]))
        .when((r < med.getField("r")) & (f <= med.getField("f")), F.lit(SEGMENTS[2]))
        .otherwise(F.lit(SEGMENTS[3]))
    )
    return means.select(F.col("cluster").cast("int").alias("cluster"), segment.alias("segment"))


def with_segments(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Attach the rule-based segment name of each person's cluster (k-row lookup)."""
    labels = label_rules(cluster_means(assigned, cluster_col))
    return assigned.join(F.broadcast(labels.withColumnRenamed("cluster", cluster_col)), cluster_col)


def stand_in_segments(rfm: DataFrame) -> DataFrame:
    """rfm_base persons with the segment of their stand-in cluster."""
    return with_segments(rfm.withColumn("cluster", stand_in_cluster()))


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Mean R/F/M, revenue and person share per segment, 1 decimal half-even."""
    total = segmented.agg(F.count(F.lit(1))).scalar()
    prof = segmented.groupBy("segment").agg(
        F.avg("recency").alias("r"),
        F.avg("frequency").alias("f"),
        F.avg("monetary").alias("m"),
        money_sum("monetary").alias("rev"),
        F.count(F.lit(1)).alias("n"),
    )
    return prof.select(
        "segment",
        F.bround("r", 1).alias("avg_recency"),
        F.bround("f", 1).alias("avg_frequency"),
        F.bround("m", 1).alias("avg_monetary"),
        F.bround(F.col("rev").cast("double"), 1).alias("total_revenue"),
        F.col("n").cast("bigint").alias("user_count"),
        F.bround(100.0 * F.col("n") / total, 1).alias("user_share_pct"),
    )


def segment_lift(segmented: DataFrame) -> DataFrame:
    """Person share, revenue share and mean-value lift over all persons, unrounded."""
    tot = segmented.agg(
        F.struct(F.count(F.lit(1)).alias("n"), money_sum("monetary").cast("double").alias("m"), F.avg("monetary").alias("mean"))
    ).scalar()
    seg = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), money_sum("monetary").cast("double").alias("m"), F.avg("monetary").alias("mean")
    )
    return seg.select(
        "segment",
        (100.0 * F.col("n") / tot.getField("n")).alias("user_share_pct"),
        F.when(tot.getField("m") != 0, 100.0 * F.col("m") / tot.getField("m")).alias("revenue_share_pct"),
        F.when(tot.getField("mean") != 0, F.col("mean") / tot.getField("mean")).alias("value_lift"),
    )


def rfm_radar(segmented: DataFrame) -> DataFrame:
    """Segment means, each also divided by its largest segment mean (0 if that is <= 0)."""
    means = segmented.groupBy("segment").agg(
        F.avg("recency").alias("mean_recency"), F.avg("frequency").alias("mean_frequency"), F.avg("monetary").alias("mean_monetary")
    )
    top = Window.partitionBy()
    cols = []
    for c in ["recency", "frequency", "monetary"]:
        mx = F.max(f"mean_{c}").over(top)
        cols.append(F.when(mx > 0, F.col(f"mean_{c}") / mx).otherwise(F.lit(0.0)).alias(f"{c}_norm"))
    # ``means`` holds one row per segment (four at most): the window spans four rows.
    return means.select("segment", "mean_recency", "mean_frequency", "mean_monetary", *cols)


def kpi_row(segmented: DataFrame, clean_orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Persons, revenue, VIP share and data-quality pass rate in one row."""
    kp = segmented.agg(
        F.count(F.lit(1)).alias("total_users"),
        money_sum("monetary").cast("double").alias("total_revenue"),
        F.count_if(F.col("segment") == SEGMENTS[0]).alias("_vip"),
    )
    n_clean = clean_orders.agg(F.count(F.lit(1))).scalar()
    n_raw = raw_orders.agg(F.count(F.lit(1))).scalar()
    return kp.select(
        F.col("total_users").cast("bigint").alias("total_users"),
        "total_revenue",
        F.when(F.col("total_users") > 0, F.bround(100.0 * F.col("_vip") / F.col("total_users"), 1)).otherwise(F.lit(0.0)).alias("vip_ratio_pct"),
        F.when(n_raw > 0, F.bround(100.0 * n_clean / n_raw, 1)).otherwise(F.lit(0.0)).alias("quality_pass_pct"),
    )


def pareto_share(rfm: DataFrame, top_pct: float = 3.0) -> DataFrame:
    """Revenue share of the top ``top_pct`` % of persons and the least share of
    persons holding half of all revenue, in the order monetary desc, id asc."""
    ranked = global_positions(
        rfm.select("customer_unique_id", F.col("monetary").cast(MONEY).alias("m")),
        [F.col("m").desc(), F.col("customer_unique_id")],
        {"cum_m": F.col("m")},
    )
    n = rfm.agg(F.count(F.lit(1))).scalar()
    total = rfm.agg(money_sum("monetary")).scalar()
    n_top = F.ceil(F.lit(top_pct) / 100.0 * n).cast("bigint")
    summary = ranked.agg(
        F.max(F.when(F.col("position") <= n_top, F.col("cum_m"))).alias("_top_m"),
        F.min(F.when(F.col("cum_m") * 2 >= total, F.col("position"))).alias("half_users"),
    )
    return summary.select(
        F.lit(n).cast("bigint").alias("n_users"),
        n_top.alias("n_top"),
        F.when(total != 0, 100.0 * F.coalesce(F.col("_top_m"), F.lit(0)).cast("double") / total.cast("double")).alias("top_revenue_pct"),
        F.col("half_users").cast("bigint").alias("half_users"),
        F.when(n > 0, 100.0 * F.col("half_users") / n).alias("half_users_pct"),
    )


# ---------------------------------------------------------------- k-means

SEGMENT_COLUMNS = ["customer_unique_id", "recency", "frequency", "monetary", "segment", "is_churn"]
PERSON_COLUMNS = tuple(c for c in SEGMENT_COLUMNS if c != "segment")
CENTROID_SCHEMA = "cluster int, recency double, frequency double, monetary double, r_z double, f_z double, m_z double"


def feature_vectors(scaled: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scaled)


def kmeans_model(vectors: DataFrame, k: int, seed: int, max_iter: int = 300):
    """One k-means fit.

    The fit reads the features alone, a frame that is not persisted itself, so
    ``KMeans`` keeps them in memory as vectors. Given the persisted frame it would
    decode every row of it again in each iteration.
    """
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors.select("features"))


def fit_kmeans(vectors: DataFrame, k: int, n_init: int = 10, seed: int = 42, max_iter: int = 300, parallel: int = 4):
    """Best of ``n_init`` k-means runs (lowest training cost; ties to the lower
    seed), seeds seed, seed+1, ... The runs are independent distributed fits
    over the same persisted vectors and are submitted ``parallel`` at a time."""

    def fit(i: int):
        model = kmeans_model(vectors, k, seed + i, max_iter)
        return model.summary.trainingCost, i, model

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, n_init))) as pool:
        fits = list(pool.map(fit, range(n_init)))
    return min(fits, key=lambda f: (f[0], f[1]))[2]


def kmeans_segments(rfm: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42, max_iter: int = 300):
    """Persons clustered by k-means on the scaled features, clusters named by rule.

    Returns (segment table, fitted model, scaled vectors). The vectors are
    persisted for the fits and must be unpersisted by the caller when done. They
    carry the persons' values along, so that no join has to bring these back.
    """
    vectors = feature_vectors(rfm_scaled(rfm, PERSON_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    # Filled before the fits start, which would otherwise all wait for the same rows.
    vectors.count()
    model = fit_kmeans(vectors, k, n_init, seed, max_iter)
    assigned = model.transform(vectors).select(*PERSON_COLUMNS, F.col("cluster").cast("int").alias("cluster"))
    segmented = with_segments(assigned).select(*SEGMENT_COLUMNS)
    return segmented, model, vectors


def centroids_raw(model, rfm: DataFrame) -> DataFrame:
    """Cluster centres turned back into raw units: undo the z-score, then log1p."""
    spark = rfm.sparkSession
    logs = rfm.select(
        F.log1p(F.col("recency").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.col("monetary")).alias("m"),
    )
    centers = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, r_z double, f_z double, m_z double",
    )
    stats = logs.agg(
        F.struct(*[F.avg(c).alias(f"mu_{c}") for c in "rfm"], *[F.stddev_pop(c).alias(f"sd_{c}") for c in "rfm"])
    ).scalar()

    def back(c: str) -> Column:
        return F.expm1(F.col(f"{c}_z") * stats.getField(f"sd_{c}") + stats.getField(f"mu_{c}"))

    return centers.select(
        "cluster", back("r").alias("recency"), back("f").alias("frequency"), back("m").alias("monetary"), "r_z", "f_z", "m_z"
    )
