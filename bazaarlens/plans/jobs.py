"""Job entry points: each takes a session and the folder holding the raw tables
and returns the job's result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import abt as abt_ops
from ..operators import basket, cleaning
from ..sources.store import lasting_dir
from ..sources.tables import stream_table, table_path
from ..streaming import refresh, validation
from ..streaming.ledger import stream_folder
from .stages import Pipeline


# ------------------------------------------------------------ stage 1
def payments_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows that pass the payment rules: positive value, at least one installment, known type."""
    return cleaning.payments_valid(Pipeline(spark, data_dir).raw.order_payments)


def payment_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of payments and orders breaking each declared contract rule, one row per rule."""
    raw = Pipeline(spark, data_dir).raw
    return cleaning.payment_contract_audit(raw.order_payments, raw.shop_orders)


def order_timeline_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its five timeline anomaly flags and whether any is set."""
    return cleaning.order_timeline_flags(Pipeline(spark, data_dir).raw.shop_orders)


def orders_timeline_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no timeline anomaly."""
    return cleaning.orders_timeline_clean(Pipeline(spark, data_dir).raw.shop_orders)


def order_item_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, item prices plus freight, summed in exact cents."""
    return cleaning.order_item_total(Pipeline(spark, data_dir).raw.order_items)


def order_payment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the sum of its valid payment values."""
    raw = Pipeline(spark, data_dir).raw
    return cleaning.order_payment_total(cleaning.payments_valid(raw.order_payments))


def financial_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose item charges and valid payments differ by more than five cents."""
    raw = Pipeline(spark, data_dir).raw
    return cleaning.financial_mismatch(
        cleaning.order_item_total(raw.order_items),
        cleaning.order_payment_total(cleaning.payments_valid(raw.order_payments)),
    )


def clean_marketplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one, storing clean orders, payments, items and lineage."""
    return Pipeline(spark, data_dir).run_clean()["clean_orders"]


def payments_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payments of orders that survive both the timeline scan and reconciliation."""
    return Pipeline(spark, data_dir).clean_payments()


def quality_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, dropped, drop rate and rows out of each cleaning step."""
    return Pipeline(spark, data_dir).lineage()


# ------------------------------------------------------------ stage 2
def build_order_item_abt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the item-grain analytical base table."""
    return Pipeline(spark, data_dir).run_abt()


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean order: purchase time, purchase month and fulfilment time in fractional days."""
    return abt_ops.order_features(Pipeline(spark, data_dir).clean_orders())


def category_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders containing both categories, for every ordered pair of different categories."""
    return basket.category_pairs(Pipeline(spark, data_dir).abt())


def basket_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten category pairs bought together in the most orders, ranked."""
    return basket.top_pairs(basket.category_pairs(Pipeline(spark, data_dir).abt()), 10)


# ------------------------------------------------------------ ingest and profiles
def ingest_marketplace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each raw table under its declared schema; one count row per table."""
    from ..sources.ingest import ingest

    return ingest(spark, data_dir, Pipeline(spark, data_dir).store.root + "/typed")


def raw_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows, repeated natural keys and null keys per raw table."""
    from ..operators import profiling
    from ..sources.schemas import TABLES
    from ..sources.tables import read_table

    return profiling.raw_repeat_report({t: read_table(spark, data_dir, t, nan_to_null=False) for t in TABLES})


def referential_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken references between raw tables, and orders without items or payments."""
    from ..operators import profiling

    raw = Pipeline(spark, data_dir).raw
    return profiling.referential_orphans(
        raw.shop_orders, raw.order_payments, raw.order_items, raw.buyers, raw.products, raw.sellers
    )


# ------------------------------------------------------------ cohorts
def user_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's purchase months with the first month and the offset from it."""
    return Pipeline(spark, data_dir).user_months()


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the long cohort retention table."""
    return Pipeline(spark, data_dir).run_cohort()


def cohort_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention as a matrix: one row per cohort, one column per month offset 0-11."""
    from ..operators import cohort

    return cohort.cohort_matrix_wide(Pipeline(spark, data_dir).cohort())


def month1_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all cohort persons who buy again in the month after their first."""
    from ..operators import cohort

    return cohort.month1_retention(Pipeline(spark, data_dir).cohort())


def mart_cohort_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention heat-map cells over the first twelve observed offsets, cohorts as month text."""
    from ..operators import cohort

    return cohort.cohort_heatmap(Pipeline(spark, data_dir).cohort())


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per cohort cell, and revenue per cohort person."""
    from ..operators import cohort

    return cohort.cohort_revenue(Pipeline(spark, data_dir).abt())


def cohort_retention_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention cohorts split by the state of each person's first purchase."""
    from ..operators import cohort

    return cohort.cohort_retention_by_state(Pipeline(spark, data_dir).abt())


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of persons with more than one order, overall and per first month."""
    from ..operators import cohort

    p = Pipeline(spark, data_dir)
    return cohort.repeat_purchase_rate(p.rfm_base(), p.user_months())


# ------------------------------------------------------------ RFM and segments
def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, monetary value and churn flag per person."""
    return Pipeline(spark, data_dir).rfm_base()


def rfm_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transformed, standardised RFM features per person."""
    from ..operators import rfm

    return rfm.rfm_scaled(Pipeline(spark, data_dir).rfm_base())


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recency, frequency and monetary value per (stand-in) cluster."""
    from ..operators import rfm

    base = Pipeline(spark, data_dir).rfm_base()
    return rfm.cluster_means(base.withColumn("cluster", rfm.stand_in_cluster())).withColumn(
        "n_users", F.col("n_users").cast("bigint")
    )


def rfm_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business segment name of each cluster from its means against the medians of all means."""
    from ..operators import rfm

    base = Pipeline(spark, data_dir).rfm_base()
    return rfm.label_rules(rfm.cluster_means(base.withColumn("cluster", rfm.stand_in_cluster())))


def _stand_in_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import rfm

    return rfm.stand_in_segments(Pipeline(spark, data_dir).rfm_base())


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: mean R/F/M, revenue, person count and share."""
    from ..operators import rfm

    return rfm.segment_profile(_stand_in_segments(spark, data_dir))


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: share of persons and revenue, and mean value over the overall mean."""
    from ..operators import rfm

    return rfm.segment_lift(_stand_in_segments(spark, data_dir))


def mart_rfm_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment means of R/F/M, each also scaled by its largest segment mean."""
    from ..operators import rfm

    return rfm.rfm_radar(_stand_in_segments(spark, data_dir))


def kpi_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard KPI row: persons, revenue, VIP share and data-quality pass rate."""
    from ..operators import rfm

    p = Pipeline(spark, data_dir)
    return rfm.kpi_row(_stand_in_segments(spark, data_dir), p.clean_orders(), p.raw.shop_orders)


def pareto_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the top 3% of persons and the least share of persons holding half."""
    from ..operators import rfm

    return rfm.pareto_share(Pipeline(spark, data_dir).rfm_base(), 3.0)


def silhouette_rule_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the stand-in clusters, estimated on a seeded sample of persons."""
    from ..operators import rfm
    from ..operators.silhouette import sampled_silhouette

    base = Pipeline(spark, data_dir).rfm_base()
    points = rfm.rfm_scaled(base).join(base.select("customer_unique_id", rfm.stand_in_cluster().alias("cluster")), "customer_unique_id")
    return sampled_silhouette(points, "customer_unique_id", "cluster", rfm.FEATURES)


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster persons with k-means, name the clusters, store segments and the k sweep."""
    return Pipeline(spark, data_dir).run_rfm_segments()


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and sampled silhouette for k = 2..8 under a wall-clock budget."""
    p = Pipeline(spark, data_dir)
    if not p.store.is_done("k_sweep"):
        p.run_rfm_segments()
    return p.store.read("k_sweep")


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the four learned segments in raw recency, frequency and monetary units."""
    p = Pipeline(spark, data_dir)
    if not p.store.is_done("kmeans_centers"):
        p.run_rfm_segments()
    return p.store.read("kmeans_centers")


def retarget_sleeping_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons in the Sleeping Big-Spenders segment with value and lift, for retargeting."""
    segs = Pipeline(spark, data_dir).rfm_segments()
    mean_m = segs.agg(F.avg("monetary")).scalar()
    return segs.filter(F.col("segment") == "Sleeping Big-Spenders").select(
        "customer_unique_id", "recency", "frequency", "monetary",
        F.when(mean_m != 0, F.col("monetary") / mean_m).alias("value_lift"),
    )


# ------------------------------------------------------------ churn
def user_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, mean fulfilment days, freight and product weight over item rows."""
    from ..operators import churn

    return churn.user_experience(Pipeline(spark, data_dir).abt())


def churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn model table: value and experience features with the churn label."""
    return Pipeline(spark, data_dir).churn_dataset()


def churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified, seeded 80/20 train/test assignment of persons."""
    return Pipeline(spark, data_dir).churn_split(42)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model and return its hold-out metrics."""
    _, metrics = Pipeline(spark, data_dir).run_churn()
    return metrics


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of each held-out person from the trained model."""
    return Pipeline(spark, data_dir).churn_output("churn_scores")


def churn_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the churn model, largest first."""
    return Pipeline(spark, data_dir).churn_output("churn_importance")


def churn_auc_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of monetary value taken as a churn score over all persons."""
    from ..operators import ranking

    return ranking.rank_auc(Pipeline(spark, data_dir).rfm_base(), "monetary", "is_churn")


def churn_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ROC-AUC and test size of each of five stratified cross-validation folds."""
    from ..operators import churn

    rows = churn.cross_validated_auc(Pipeline(spark, data_dir).churn_dataset(), folds=5, seed=42)
    return spark.createDataFrame(rows, "fold int, n_test bigint, auc double")


def churn_model_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ROC-AUC of the churn model under ten splits, with mean, deviation and range."""
    from ..operators import churn

    found = churn.split_stability(Pipeline(spark, data_dir).churn_dataset(), seeds=list(range(42, 52)))
    rows = spark.createDataFrame(found, "seed int, n_train bigint, n_test bigint, auc double")
    every = Window.partitionBy()
    return rows.withColumns(
        {
            "mean_auc": F.avg("auc").over(every),
            "sd_auc": F.when(F.count("auc").over(every) > 1, F.stddev_samp("auc").over(every)),
            "min_auc": F.min("auc").over(every),
            "max_auc": F.max("auc").over(every),
        }
    )


def churn_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction, size and significance of each feature's effect on churn."""
    from ..operators import churn_effects

    return churn_effects.driver_effects(Pipeline(spark, data_dir).churn_dataset())


def churn_score_new_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score persons new in the latest month with the saved model of the months before."""
    return Pipeline(spark, data_dir).new_person_scores()


def churn_flow_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly newcomers, persons lapsing after 180 quiet days, and persons coming back."""
    from ..operators import lifecycle

    return lifecycle.churn_flow(Pipeline(spark, data_dir).abt())


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of persons still without a second order, by days since their first."""
    from ..operators import lifecycle

    return lifecycle.repurchase_curve(Pipeline(spark, data_dir).abt())


def late_delivery_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates after late and punctual first deliveries, compared within state and month."""
    from ..operators import lateness

    return lateness.late_delivery_effect(Pipeline(spark, data_dir).abt())


def repurchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each person to buy again within 180 days, tested on the latest 180; stored with its ROC-AUC."""
    return Pipeline(spark, data_dir).repurchase_forecast()


def delivery_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery days of the latest month's orders, forecast at purchase; stored with the mean errors."""
    return Pipeline(spark, data_dir).delivery_forecast()


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, up to ten products not bought yet that are bought together with theirs."""
    from ..operators import recommend

    return recommend.recommend(Pipeline(spark, data_dir).abt())


def export_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values and shifted distributions of the raw exports, per column and month."""
    from ..operators import drift

    raw = Pipeline(spark, data_dir).raw
    return drift.monthly_drift(raw.shop_orders, raw.order_items, raw.order_payments)


# ------------------------------------------------------------ dashboard
def mart_quality_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped at each cleaning step, ordered from fewest to most."""
    from ..operators import marts

    return marts.quality_bars(Pipeline(spark, data_dir).lineage())


def dashboard_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI row and chart tables from the learned segments; return the KPI row."""
    return Pipeline(spark, data_dir).run_dashboard()["kpi"]


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole chain, resuming after the last finished stage."""
    return Pipeline(spark, data_dir).refresh()


# ------------------------------------------------------------ payments statistics
def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.payments_valid(Pipeline(spark, data_dir).raw.order_payments)


def hist_payment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of valid payment values in fixed-width bins."""
    from ..operators import stats

    return stats.histogram(_valid(spark, data_dir), "payment_value", 10.0)


def kde_payment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of valid payment values on an even grid."""
    from ..operators import stats

    return stats.gaussian_kde(_valid(spark, data_dir), "payment_value")


def winsorize_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payment values clipped to their 1st and 99th percentiles."""
    from ..operators import stats

    w = stats.winsorize(_valid(spark, data_dir), "payment_value")
    return w.select("order_id", "payment_sequential", "payment_value", "payment_value_w")


def spearman_value_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of payment value and installments."""
    from ..operators import stats

    return stats.spearman(_valid(spark, data_dir), "payment_value", "payment_installments")


def welch_card_boleto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of payment value, credit card against boleto."""
    from ..operators import stats

    return stats.welch_t_test(_valid(spark, data_dir), "payment_type", "payment_value", "credit_card", "boleto")


def welch_card_boleto_winsorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card-against-boleto Welch test after clipping values to the 1st-99th percentiles."""
    from ..operators import stats

    w = stats.winsorize(_valid(spark, data_dir), "payment_value")
    return stats.welch_t_test(w, "payment_type", "payment_value_w", "credit_card", "boleto")


def chi2_type_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of payment type and buyer state."""
    from ..operators import stats

    p = Pipeline(spark, data_dir)
    owners = p.clean_orders().select("order_id", "customer_id").dropDuplicates(["order_id"])
    rows = (
        p.clean_payments()
        .join(owners, "order_id", "inner")
        .join(p.raw.buyers.select("customer_id", "customer_state"), "customer_id", "inner")
    )
    return stats.chi_square_independence(rows, "payment_type", "customer_state")


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment value per type."""
    from ..operators import approx

    return approx.approx_payment_quantiles(_valid(spark, data_dir))


# ------------------------------------------------------------ logistics
def heat_7x24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday and hour of purchase, all 168 cells."""
    from ..operators import logistics

    return logistics.heat_7x24(Pipeline(spark, data_dir).clean_orders())


def heat_7x24_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday and hour of purchase within each buyer state."""
    from ..operators import logistics

    p = Pipeline(spark, data_dir)
    return logistics.heat_7x24_state(p.clean_orders(), p.raw.buyers)


def stage_day_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per whole-day duration of each logistics stage."""
    from ..operators import logistics

    return logistics.stage_day_freq(Pipeline(spark, data_dir).clean_orders())


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days of each logistics stage and its share of the lead time."""
    from ..operators import logistics

    return logistics.stage_durations(Pipeline(spark, data_dir).clean_orders())


def stage_durations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days and share of each logistics stage per purchase month."""
    from ..operators import logistics

    return logistics.stage_durations_by_month(Pipeline(spark, data_dir).clean_orders())


def state_delivery_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery days per buyer state and the gap to the base state."""
    from ..operators import logistics

    return logistics.state_delivery_gap(Pipeline(spark, data_dir).abt())


def state_delivery_gap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-day gap of each state to the base state within each purchase month."""
    from ..operators import logistics

    return logistics.state_delivery_gap_by_month(Pipeline(spark, data_dir).abt())


def seller_delivery_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery days per seller state, set against each buyer state's own mean."""
    from ..operators import logistics

    p = Pipeline(spark, data_dir)
    return logistics.seller_delivery_gap(p.abt(), p.raw.sellers)


def delivery_vs_estimate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer state, late deliveries against the promised date and mean days early."""
    from ..operators import logistics

    p = Pipeline(spark, data_dir)
    return logistics.delivery_vs_estimate_by_state(p.clean_orders(), p.raw.buyers)


# ------------------------------------------------------------ commerce
def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue, items and orders per category and purchase month."""
    from ..operators import commerce

    return commerce.category_monthly_revenue(Pipeline(spark, data_dir).abt())


def category_revenue_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue per category under its English name, untranslated ones kept."""
    from ..operators import commerce

    p = Pipeline(spark, data_dir)
    return commerce.category_revenue_english(p.abt(), p.raw.category_names)


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales margin per category, at the unit cost that held when each item was bought."""
    from ..operators import commerce

    return commerce.category_margin(Pipeline(spark, data_dir).abt(), spark.read.parquet(table_path(data_dir, "product_costs")))


def cross_sell_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products of other categories most often bought with it."""
    return basket.cross_sell(Pipeline(spark, data_dir).abt())


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: orders, items, revenue and late share over clean delivered orders."""
    from ..operators import commerce

    p = Pipeline(spark, data_dir)
    return commerce.seller_performance(p.raw.order_items, p.clean_orders(), p.raw.sellers)


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows, value and value share of each payment type among clean payments."""
    from ..operators import commerce

    p = Pipeline(spark, data_dir)
    return commerce.payment_mix_by_month(p.clean_payments(), p.clean_orders())


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying persons per purchase month."""
    from ..operators import approx

    return approx.approx_monthly_buyers(Pipeline(spark, data_dir).abt())


def approx_top_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent cross-category pairs for dashboards (counted exactly)."""
    from ..operators import approx

    return approx.approx_top_category_pairs(Pipeline(spark, data_dir).abt())


# ------------------------------------------------------------ streams
def stream_payment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payments as a stream into clean and quarantine sinks."""
    with stream_folder(spark, data_dir, "payment_validation", ["order_payments"]) as root:
        return validation.validate_payment_stream(spark, stream_table(spark, data_dir, "order_payments"), root)


def stream_timeline_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan orders as a stream into clean and quarantine sinks."""
    with stream_folder(spark, data_dir, "timeline_quarantine", ["shop_orders"]) as root:
        return validation.quarantine_order_stream(spark, stream_table(spark, data_dir, "shop_orders"), root)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily paid revenue and orders, kept current by a stream, late rows included."""
    tables = ["shop_orders", "order_payments"]
    with stream_folder(spark, data_dir, "daily_revenue", tables) as root:
        return refresh.daily_revenue_stream(spark, *(stream_table(spark, data_dir, name) for name in tables), root)


def stream_abt_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item-grain base table kept current by a stream as rows arrive in any order."""
    tables, raw = ["shop_orders", "order_payments", "order_items"], Pipeline(spark, data_dir).raw
    with stream_folder(spark, data_dir, "abt_refresh", tables) as root:
        arriving = [stream_table(spark, data_dir, name) for name in tables]
        rows = refresh.abt_refresh_stream(spark, *arriving, raw.buyers, raw.products, root)
    return rows.select(
        "order_id", "customer_unique_id", "customer_state", "purchase_dt", "purchase_month", "days_total_fulfillment",
        "payment_value", "order_item_id", "product_id", "price", "freight_value", "product_category_name", "product_weight_g",
    )


def stream_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort cell sizes kept current by a stream; late orders can move a first month."""
    with stream_folder(spark, data_dir, "cohort_counts", ["shop_orders"]) as root:
        return refresh.cohort_counts_stream(spark, stream_table(spark, data_dir, "shop_orders"), Pipeline(spark, data_dir).raw.buyers, root)


def stream_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-pair co-occurrence counts kept current by a stream of item rows."""
    with stream_folder(spark, data_dir, "category_pairs", ["order_items"]) as root:
        return refresh.category_pairs_stream(spark, stream_table(spark, data_dir, "order_items"), Pipeline(spark, data_dir).raw.products, root)


def incremental_rfm_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the base table into stored rows per person and purchase month, and total them per person."""
    from ..operators import incremental

    p = Pipeline(spark, data_dir)
    return incremental.merge_months(p.abt(), lasting_dir(spark, data_dir, "person_months"))


def basket_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift of every category pair, for cross-selling rules."""
    return basket.pair_lift(Pipeline(spark, data_dir).abt())
