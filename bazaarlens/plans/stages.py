"""The four-stage chain with stored, marker-committed outputs.

Stage outputs are kept in a :class:`StageStore` keyed by the input files, so a
later job reuses a finished stage instead of recomputing it, a stopped run
restarts from the last finished stage, and half-written outputs are never read.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import abt as abt_ops
from ..operators import cleaning
from ..sources.schemas import SCHEMAS
from ..sources.store import StageStore, lasting_dir
from ..sources.tables import Tables, conform

ABT_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in SCHEMAS["shop_orders"].fields]
    + [
        T.StructField("purchase_dt", T.TimestampNTZType(), True),
        T.StructField("purchase_month", T.DateType(), True),
        T.StructField("days_total_fulfillment", T.DoubleType(), True),
        T.StructField("customer_unique_id", T.StringType(), True),
        T.StructField("customer_state", T.StringType(), True),
        T.StructField("payment_value", T.DoubleType(), True),
    ]
    + [f for f in SCHEMAS["order_items"].fields if f.name != "order_id"]
    + [
        T.StructField("product_category_name", T.StringType(), True),
        T.StructField("product_weight_g", T.DoubleType(), True),
    ]
)

IMPORTANCE_SCHEMA = "rank int, feature string, importance double"


class Pipeline:
    """Lazy handles on every stage output of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, store: StageStore | None = None, raw=None):
        """``raw`` gives the raw tables as attributes, if they are not the Parquet files in ``data_dir``."""
        self.spark = spark
        self.data_dir = data_dir
        self.raw = raw or Tables(spark, data_dir)
        self._store = store

    @property
    def store(self) -> StageStore:
        if self._store is None:
            self._store = StageStore.for_inputs(self.spark, self.data_dir)
        return self._store

    # ------------------------------------------------------------ stage 1
    def run_clean(self) -> dict[str, DataFrame]:
        """Filter payments, scan timelines, reconcile; store four outputs."""
        orders, payments, items = self.raw.shop_orders, self.raw.order_payments, self.raw.order_items
        result = cleaning.clean(orders, payments, items)
        out = {}
        out["clean_orders"] = conform(self.store.write("clean_orders", result.orders), "shop_orders")
        valid = cleaning.payments_valid(payments)
        out["clean_payments"] = conform(
            self.store.write(
                "clean_payments",
                valid.join(out["clean_orders"].select("order_id"), "order_id", "left_semi"),
            ),
            "order_payments",
        )
        out["clean_items"] = conform(self.store.write("clean_items", items), "order_items")
        pay = payments.agg(F.count(F.lit(1)).alias("n"), F.count_if(cleaning.payment_is_valid()).alias("v")).collect()[0]
        ords = orders.agg(F.count(F.lit(1)).alias("n"), F.count_if(~cleaning.timeline_anomaly()).alias("t")).collect()[0]
        n_clean = int(self.store.marker("clean_orders")["n_rows"])
        lineage = cleaning.lineage_from_counts(pay["n"], pay["v"], ords["n"], ords["t"], n_clean, self.spark)
        out["lineage"] = self.store.write("lineage", lineage)
        self.store.write("stage_clean", self.spark.range(1))
        return out

    def _clean(self, name: str, table: str | None) -> DataFrame:
        if not self.store.is_done("stage_clean"):
            return self.run_clean()[name]
        df = self.store.read(name)
        return conform(df, table) if table else df

    def clean_orders(self) -> DataFrame:
        return self._clean("clean_orders", "shop_orders")

    def clean_payments(self) -> DataFrame:
        return self._clean("clean_payments", "order_payments")

    def clean_items(self) -> DataFrame:
        return self._clean("clean_items", "order_items")

    def lineage(self) -> DataFrame:
        return self._clean("lineage", None)

    # ------------------------------------------------------------ stage 2
    def run_abt(self) -> DataFrame:
        table = abt_ops.build_abt(
            self.clean_orders(), self.clean_payments(), self.clean_items(), self.raw.buyers, self.raw.products
        )
        stored = self.store.write("abt", table, partition_by=["purchase_month"])
        return self._typed_abt(stored)

    def _typed_abt(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ABT_SCHEMA.fields])

    def abt(self) -> DataFrame:
        stored = self.store.read("abt")
        if stored is None:
            return self.run_abt()
        return self._typed_abt(stored)

    # ------------------------------------------------------------ derived, reused
    def rfm_base(self) -> DataFrame:
        from ..operators import rfm

        return self.store.get_or_build("rfm_base", lambda: rfm.rfm_base(self.abt()))

    def user_months(self) -> DataFrame:
        from ..operators import cohort

        return self.store.get_or_build("user_months", lambda: cohort.user_first_month(self.abt()))

    # ------------------------------------------------------------ stage 2 analyses
    def run_cohort(self) -> DataFrame:
        from ..operators import cohort

        return self.store.write("cohort", cohort.cohort_retention(self.abt()))

    def cohort(self) -> DataFrame:
        return self.store.read("cohort") if self.store.is_done("cohort") else self.run_cohort()

    def run_basket(self) -> DataFrame:
        from ..operators import basket

        return self.store.write("basket", basket.category_pairs(self.abt()))

    def basket(self) -> DataFrame:
        return self.store.read("basket") if self.store.is_done("basket") else self.run_basket()

    # ------------------------------------------------------------ stage 3
    def run_rfm_segments(self, k: int = 4, n_init: int = 10, seed: int = 42, sweep_max_k: int = 8, budget_sec: float = 60.0):
        """k-means segments, their centres and the k sweep report, all stored; without persons, all are empty."""
        from ..operators import rfm, segmentation

        base = self.rfm_base()
        if base.isEmpty():
            self.store.write("kmeans_centers", self.spark.createDataFrame([], rfm.CENTROID_SCHEMA))
            segments = self.store.write("rfm_segments", base.withColumn("segment", F.lit("")).select(*rfm.SEGMENT_COLUMNS))
            self.store.write("k_sweep", self.spark.createDataFrame([], segmentation.SWEEP_SCHEMA))
            return segments
        segmented, model, vectors = rfm.kmeans_segments(base, k, n_init, seed)
        stored = self.store.write("rfm_segments", segmented)
        self.store.write("kmeans_centers", rfm.centroids_raw(model, base))
        self.store.write("k_sweep", segmentation.k_sweep(vectors, 2, sweep_max_k, seed, budget_sec))
        vectors.unpersist()
        return stored

    def rfm_segments(self) -> DataFrame:
        return self.store.read("rfm_segments") if self.store.is_done("rfm_segments") else self.run_rfm_segments()

    def churn_dataset(self) -> DataFrame:
        from ..operators import churn

        return self.store.get_or_build(
            "churn_dataset", lambda: churn.churn_dataset(self.rfm_base(), churn.user_experience(self.abt()))
        )

    def churn_split(self, seed: int = 42) -> DataFrame:
        from ..operators import churn

        return self.store.get_or_build(f"churn_split_{seed}", lambda: churn.churn_split(self.churn_dataset(), 0.2, seed))

    def run_churn(self, seed: int = 42):
        """Fit on the train persons, score the test persons, store model outputs.

        Without persons there is no model: scores and importances are empty and the AUC is null.
        """
        from ..operators import churn, ranking

        data = self.churn_dataset()
        if data.isEmpty():
            self.store.write("churn_scores", data.select("customer_unique_id", "is_churn", F.lit(0.0).alias("churn_probability")))
            self.store.write("churn_importance", self.spark.createDataFrame([], IMPORTANCE_SCHEMA))
            return None, self.store.write("churn_metrics", self.spark.createDataFrame([(0, 0, None)], "n_train bigint, n_test bigint, auc double"))
        split = self.churn_split(seed)
        assigned = data.join(split.select("customer_unique_id", "is_test"), "customer_unique_id")
        model = churn.train(assigned.filter(~F.col("is_test")))
        model.write().overwrite().save(f"{self.store.root}/churn_model/current")
        scores = self.store.write("churn_scores", churn.score(model, assigned.filter(F.col("is_test"))))
        imp = self.spark.createDataFrame(
            [(i + 1, name, value) for i, (name, value) in enumerate(churn.importances(model))],
            IMPORTANCE_SCHEMA,
        )
        self.store.write("churn_importance", imp)
        counts = assigned.agg(
            F.count_if(~F.col("is_test")).cast("bigint").alias("n_train"), F.count_if(F.col("is_test")).cast("bigint").alias("n_test")
        )
        auc = ranking.rank_auc(scores, "churn_probability", "is_churn").select("auc")
        metrics = self.store.write("churn_metrics", _one_row(counts, auc))
        return model, metrics

    def repurchase_forecast(self) -> DataFrame:
        """Persons with their chance to buy again; the ROC-AUC is stored as ``repurchase_quality``."""
        from ..operators import forecasts, ranking

        stored = self.store.get_or_build("repurchase_forecast", lambda: forecasts.repurchase_forecast(self.abt()))
        scored = stored.filter(F.col("probability").isNotNull())
        self.store.get_or_build("repurchase_quality", lambda: ranking.rank_auc(scored, "probability", "buys_again"))
        return stored

    def delivery_forecast(self) -> DataFrame:
        """The latest orders with forecast delivery days; mean errors are stored as ``delivery_errors``."""
        from ..operators import forecasts

        stored = self.store.get_or_build("delivery_forecast", lambda: forecasts.delivery_forecast(self.abt(), self.raw.sellers))
        self.store.get_or_build("delivery_errors", lambda: forecasts.delivery_errors(stored))
        return stored

    def new_person_scores(self) -> DataFrame:
        """Persons who first bought in the latest month, scored by the model of the months before.

        The model is fitted and saved once for each latest month, apart from the
        input files: persons who arrive later are scored by the saved one.
        """
        from ..operators import churn, rfm

        table = self.abt()
        cutoff = table.agg(F.max("purchase_month").alias("cutoff")).first()["cutoff"]
        people = churn.churn_dataset(self.rfm_base(), churn.user_experience(table))
        if cutoff is None:
            return people.drop("is_churn").withColumn("churn_probability", F.lit(None).cast("double"))
        models = StageStore(self.spark, lasting_dir(self.spark, self.data_dir, "models"))
        before = table.filter(F.col("purchase_dt") < F.lit(cutoff).cast("timestamp_ntz"))
        name = f"churn_before_{cutoff}"
        if not models.is_done(name):
            path = f"{models.root}/{name}/{uuid.uuid4().hex}"
            churn.train(churn.churn_dataset(rfm.rfm_base(before), churn.user_experience(before))).save(path)
            models.write(f"{name}", self.spark.createDataFrame([(path,)], "model string"))
        model = PipelineModel.load(models.read(name).first()["model"])
        new = people.join(before.select("customer_unique_id"), "customer_unique_id", "left_anti")
        return churn.score(model, new, keep=churn.FEATURES)

    def churn_output(self, name: str) -> DataFrame:
        if not self.store.is_done(name):
            self.run_churn()
        return self.store.read(name)

    # ------------------------------------------------------------ stage 4
    def run_dashboard(self) -> dict[str, DataFrame]:
        from ..operators import cohort, marts, rfm

        segs = self.rfm_segments()
        out = {
            "kpi": self.store.write("kpi", rfm.kpi_row(segs, self.clean_orders(), self.raw.shop_orders)),
            "quality_bars": self.store.write("quality_bars", marts.quality_bars(self.lineage())),
            "cohort_heatmap": self.store.write("cohort_heatmap", cohort.cohort_heatmap(self.cohort())),
            "rfm_radar": self.store.write("rfm_radar", rfm.rfm_radar(segs)),
        }
        return out

    # ------------------------------------------------------------ whole chain
    STAGE_OUTPUTS = [
        ("clean", "stage_clean", ["clean_orders", "clean_payments", "clean_items", "lineage"]),
        ("abt", "abt", ["abt"]),
        ("cohort", "cohort", ["cohort"]),
        ("basket", "basket", ["basket"]),
        ("rfm_segments", "k_sweep", ["rfm_segments"]),
        ("churn", "churn_metrics", []),
        ("dashboard", "rfm_radar", ["kpi"]),
    ]

    def refresh(self) -> DataFrame:
        """Run every stage in dependency order, skipping stages already finished.

        A stage counts as finished only once its last output's marker is
        written, so a stop anywhere leaves that stage to be redone, and the
        rerun writes fresh versions of its outputs.
        """
        runners = {
            "clean": self.run_clean,
            "abt": self.run_abt,
            "cohort": self.run_cohort,
            "basket": self.run_basket,
            "rfm_segments": self.run_rfm_segments,
            "churn": self.run_churn,
            "dashboard": self.run_dashboard,
        }
        rows = []
        for stage, done_marker, outputs in self.STAGE_OUTPUTS:
            if not self.store.is_done(done_marker):
                runners[stage]()
            for name in outputs:
                rows.append((name, int(self.store.marker(name)["n_rows"])))
        return self.spark.createDataFrame(rows, "output_name string, n_rows bigint")


def _one_row(counts: DataFrame, auc: DataFrame) -> DataFrame:
    """Put two one-row frames side by side (both are single aggregates)."""
    return counts.withColumn("_k", F.lit(1)).join(auc.withColumn("_k", F.lit(1)), "_k").drop("_k")
