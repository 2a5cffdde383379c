"""Runnable jobs over a folder of star-schema tables.

Each job takes a session and the folder that holds ``<table>.parquet`` files,
reads the tables it needs with their declared schemas and returns the result
DataFrame of one operator.  Jobs that store tables keep them under the
session's shared folder (see ``tillroll.sources.workspace``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators import baskets as Bk
from tillroll.operators import cohorts as Co
from tillroll.operators import customer_value as Cv
from tillroll.operators import enrich as En
from tillroll.operators import evaluate as Ev
from tillroll.operators import events as Evt
from tillroll.operators import features as Ft
from tillroll.operators import forecast as Fc
from tillroll.operators import generate as G
from tillroll.operators import lines as L
from tillroll.operators import metrics as Mt
from tillroll.operators import model as Md
from tillroll.operators import model_trials as Tr
from tillroll.operators import prices as Pr
from tillroll.operators import quality as Q
from tillroll.operators import returns as Rt
from tillroll.operators import segments as Sg
from tillroll.operators import skew as Sk
from tillroll.sources.sinks import overwrite_table, read_back
from tillroll.plans import churn as Ch
from tillroll.plans import named as Nm
from tillroll.plans import privacy as Pv
from tillroll.plans import star as Sr
from tillroll.plans import storage as St
from tillroll.sources.tables import Star, read_table, table_path
from tillroll.sources.workspace import job_dir, run_dir


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.load(spark, folder)


# --- per-line measures -------------------------------------------------------

def net_revenue_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return L.net_revenue_lines(s.fact, s.promotion)


def revenue_breakdown_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return L.revenue_breakdown_lines(s.fact, s.product, s.promotion)


def line_measures(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return L.line_measures(s.fact, s.product, s.promotion)


# --- revenue metrics ---------------------------------------------------------

def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.revenue_by_region(s.fact, s.store, s.promotion)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.revenue_by_category(s.fact, s.product, s.promotion)


def revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.revenue_by_store(s.fact, s.promotion)


def margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.margin_by_category(s.fact, s.product, s.promotion)


def avg_basket_value(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.avg_basket_value(s.fact, s.promotion)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.daily_revenue(s.fact, s.promotion)


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.top_stores(s.fact, s.store, s.promotion)


def promotion_performance(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.promotion_performance(s.fact, s.promotion)


def revenue_by_loyalty_tier(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.revenue_by_loyalty_tier(s.fact, s.customer, s.promotion)


def revenue_by_region_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.revenue_by_region_category(s.fact, s.store, s.product, s.promotion)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.revenue_by_country(s.fact, s.store, s.promotion)


def store_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.store_type_performance(s.fact, s.store, s.promotion)


def negative_margin_products(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.negative_margin_products(s.fact, s.product, s.promotion)


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.monthly_revenue_by_category(s.fact, s.product, s.promotion)


def top_brands_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.top_brands_by_category(s.fact, s.product, s.promotion)


def approx_customers_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return Mt.approx_customers_per_store(_star(spark, folder).fact)


def daily_active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return Mt.daily_active_customers_approx(_star(spark, folder).fact)


# --- skew diagnosis and skew-safe totals -------------------------------------


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact


def key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Sk.key_counts(_fact(spark, folder), "store_id")


def skew_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Sk.skew_summary(_fact(spark, folder), "store_id")


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Sk.hot_keys(_fact(spark, folder), "store_id", 5)


def skew_tier(spark: SparkSession, folder: str) -> DataFrame:
    return Sk.skew_tier(Sk.skew_summary(_fact(spark, folder), "store_id"), "join")


def skew_tier_wide(spark: SparkSession, folder: str) -> DataFrame:
    return Sk.skew_tier(Sk.skew_summary(_fact(spark, folder), "store_id"), "wide")


def skew_join_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Sk.skew_join_pair_counts(_fact(spark, folder), "store_id", 5)


def salted_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Sk.salted_revenue_by_store(s.fact, s.promotion, 16)


def split_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Sk.split_revenue_by_store(s.fact, s.promotion, None, 100)


def customer_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    return Sk.customer_key_skew(_fact(spark, folder))


def skew_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return Sk.skew_diagnosis(_fact(spark, folder))


# --- wide sales table and customer features ----------------------------------

def snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    return Ft.snapshot_date(_fact(spark, folder))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Ft.customer_spend(s.fact, s.product, s.promotion)


def customer_promotion_affinity(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Ft.customer_promotion_affinity(s.fact, s.promotion)


def customer_diversity(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Ft.customer_diversity(s.fact, s.product, s.promotion)


def customer_diversity_exact(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Ft.customer_diversity(s.fact, s.product, s.promotion, exact=True)


def customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Ft.customer_attributes(s.fact, s.store, s.customer)


def customer_purchase_span(spark: SparkSession, folder: str) -> DataFrame:
    return Ft.customer_purchase_span(_fact(spark, folder))


def customer_ratios(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Ft.customer_ratios(s.fact, s.product, s.promotion)


def recency_churn_label(spark: SparkSession, folder: str) -> DataFrame:
    return Ft.recency_churn_label(_fact(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return Ft.label_distribution(Ft.recency_churn_label(_fact(spark, folder)))


def enrich_sales(spark: SparkSession, folder: str, files_per_date: int = 1) -> DataFrame:
    """Build the wide sales table, store it partitioned by date, read it back."""
    s = _star(spark, folder)
    wide = En.enrich_sales(s.fact, s.store, s.product, s.customer, s.promotion)
    path = overwrite_table(wide, os.path.join(run_dir(spark, "enrich_sales"), "fact_sales_enriched"), "transaction_date", files_per_date)
    return read_back(spark, path, schema=wide.schema).select(*En.ENRICHED_COLUMNS)


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table, store it (replacing its schema), read it back.

    Label counts and churn by tier are stored beside it as reports, computed
    from the stored table.
    """
    s = _star(spark, folder)
    out = run_dir(spark, "customer_features")
    feats = Ft.customer_features(s.fact, s.store, s.product, s.customer, s.promotion)
    path = overwrite_table(feats, os.path.join(out, "ml_customer_features"))
    stored = read_back(spark, path, schema=feats.schema).select(*Ft.FEATURE_COLUMNS)
    overwrite_table(Ft.label_distribution(stored), os.path.join(out, "label_distribution"))
    overwrite_table(Ft.churn_by(stored, "loyalty_tier"), os.path.join(out, "churn_by_tier"))
    return stored


def _features(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Ft.customer_features(s.fact, s.store, s.product, s.customer, s.promotion)


def churn_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return Ft.churn_by(_features(spark, folder), "loyalty_tier")


def churn_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return Ft.churn_by(_features(spark, folder), "primary_region")


# --- data quality and storage ------------------------------------------------

def validate_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return St.validate_and_split(spark, s.fact, s.store, s.product, s.promotion, run_dir(spark, "validate_fact_sales"))


def dedupe_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dedupe_fact_sales(_fact(spark, folder))


def orphan_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Q.orphan_key_counts(s.fact, s.store, s.product, s.customer, s.promotion)


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_arrival_summary(_fact(spark, folder))


def churn_injection_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.churn_injection_check(_fact(spark, folder))


def load_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return St.load_fact_sales(spark, table_path(folder, "fact_sales"), run_dir(spark, "load_fact_sales"))


def write_sales_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    return St.write_sales_partitioned(spark, _fact(spark, folder), run_dir(spark, "write_sales_partitioned"))


def write_dimension_tables(spark: SparkSession, folder: str) -> DataFrame:
    return St.write_dimension_tables(spark, folder, run_dir(spark, "write_dimension_tables"))


# --- generated star schema ---------------------------------------------------
# Generated tables take their sizes and column types from the given tables, so
# the work grows with them.

def _rows(df: DataFrame) -> int:
    return df.count()


def gen_stores(spark: SparkSession, folder: str) -> DataFrame:
    store = _star(spark, folder).store
    return G.gen_stores(spark, _rows(store), store.schema)


def gen_products(spark: SparkSession, folder: str) -> DataFrame:
    product = _star(spark, folder).product
    return G.gen_products(spark, _rows(product), schema=product.schema)


def gen_customers(spark: SparkSession, folder: str) -> DataFrame:
    customer = _star(spark, folder).customer
    n = _rows(customer)
    return G.gen_customers(spark, n, G.partitions_for(n), customer.schema)


def gen_promotions(spark: SparkSession, folder: str) -> DataFrame:
    promotion = _star(spark, folder).promotion
    return G.gen_promotions(spark, _rows(promotion), schema=promotion.schema)


def gen_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    schema = T.StructType([f for f in s.fact.schema.fields if f.name != "ingested_at"])
    return G.gen_sales(
        spark,
        _rows(s.fact),
        _rows(s.store),
        _rows(s.product),
        _rows(s.customer),
        _rows(s.promotion),
        schema=schema,
    )


def inject_churn(spark: SparkSession, folder: str) -> DataFrame:
    return G.inject_churn(_fact(spark, folder))


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    sizes = Sr.StarSizes(
        stores=_rows(s.store),
        products=_rows(s.product),
        customers=_rows(s.customer),
        promotions=_rows(s.promotion),
        sales=_rows(s.fact),
    )
    return Sr.build_star_schema(spark, sizes, run_dir(spark, "build_star_schema"))


# --- churn model ---------------------------------------------------------------

_STAR_TABLES = ("fact_sales", "dim_store", "dim_product", "dim_customer", "dim_promotion")


def _digest(spark: SparkSession, folder: str) -> str:
    return Ch.input_fingerprint(spark, [table_path(folder, t) for t in _STAR_TABLES]) + "-" + Ch.code_version()


def _inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Model input stored once per version of the input tables."""
    path = os.path.join(job_dir(spark, "model_input"), _digest(spark, folder))
    return Ch.stored_once(spark, path, lambda: Ch.model_input_from_star(_star(spark, folder)))


def _labels(spark: SparkSession, folder: str, inputs: DataFrame) -> DataFrame:
    """Rank churn labels stored once per version of the input tables."""
    path = os.path.join(job_dir(spark, "rank_churn_label"), _digest(spark, folder))
    return Ch.stored_once(spark, path, lambda: Md.rank_churn_label(inputs.select("customer_id", Md.LABEL_SOURCE)))


def model_input(spark: SparkSession, folder: str) -> DataFrame:
    return Ch.model_input_from_star(_star(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Md.sample_rows(Ch.model_input_from_star(_star(spark, folder)))


def rank_churn_label(spark: SparkSession, folder: str) -> DataFrame:
    labels = _labels(spark, folder, _inputs(spark, folder))
    return labels.select("customer_id", "days_since_last_purchase", "churn_label")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return Md.class_balance(_labels(spark, folder, _inputs(spark, folder)))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    split = Md.stratified_split(_labels(spark, folder, _inputs(spark, folder)))
    return split.select("customer_id", "churn_label", "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Md.split_summary(Md.stratified_split(_labels(spark, folder, _inputs(spark, folder))))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    split = Md.stratified_split(_labels(spark, folder, inputs))
    return Md.standardize_features(inputs, split)


def _fitted(spark: SparkSession, folder: str):
    """Model input, rank labels and the model fitted on all of them.

    The model is stored under a digest of the input files, so the jobs that
    use it fit it once per version of the inputs.
    """
    inputs = _inputs(spark, folder)
    labels = _labels(spark, folder, inputs)
    registry = os.path.join(job_dir(spark, "train_churn_model"), _digest(spark, folder))
    return inputs, labels, Ch.fitted_model(spark, inputs, labels, registry)


def train_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    _, _, fitted = _fitted(spark, folder)
    return Md.coefficient_frame(spark, fitted)


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    inputs, labels, fitted = _fitted(spark, folder)
    return Md.training_summary(fitted, inputs, labels)


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    inputs, labels, fitted = _fitted(spark, folder)
    return Md.score_customers(fitted, inputs, labels)


def feature_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    _, _, fitted = _fitted(spark, folder)
    return Md.feature_coefficients(spark, fitted)


def churn_model_report(spark: SparkSession, folder: str) -> DataFrame:
    return Ch.report_with_artifacts(spark, _inputs(spark, folder), run_dir(spark, "churn_model_report"))


def churn_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    return Ch.churn_end_to_end(spark, _star(spark, folder), run_dir(spark, "churn_end_to_end"))


def _recency_scores(spark: SparkSession, folder: str) -> DataFrame:
    return Ch.recency_scores(_fact(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return Ev.roc_auc(_recency_scores(spark, folder), "churn_label", "score")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return Ev.average_precision(_recency_scores(spark, folder), "churn_label", "score")


def area_under_pr_trapezoid(spark: SparkSession, folder: str) -> DataFrame:
    return Ev.area_under_pr(_recency_scores(spark, folder), "churn_label", "score")


# --- further revenue views -----------------------------------------------------

def revenue_by_normalized_tier(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.revenue_by_normalized_tier(s.fact, s.customer, s.promotion)


def promotion_lift_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Mt.promotion_lift_by_category(s.fact, s.product, s.promotion)


def signup_after_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Q.signup_after_first_purchase(s.fact, s.customer)


# --- till orders ---------------------------------------------------------------

def _order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "fact_order_line"), "fact_order_line")


def basket_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return Bk.basket_by_order(_order_lines(spark, folder), _star(spark, folder).promotion)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return Bk.products_bought_together(_order_lines(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations from all orders; the product links are stored once for both directions."""
    lines = _order_lines(spark, folder)
    return Bk.recommend_products(lines, Ch.pinned(Bk.products_bought_together(lines)))


# --- customers and stores over time ----------------------------------------------

def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Co.cohort_retention(s.fact, s.promotion)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Co.customer_rfm_scores(Ch.pinned(Ft.customer_rfm(s.fact, s.promotion)))


def forecast_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Fc.forecast_store_revenue(s.fact, s.promotion)


# --- named tables, skewed joins and model trials ------------------------------------

def refresh_named_tables(spark: SparkSession, folder: str, database: str = "retail") -> DataFrame:
    return Nm.refresh_named_tables(spark, _star(spark, folder), database, run_dir(spark, "refresh_named_tables"))


def skewed_self_join_plan(spark: SparkSession, folder: str) -> DataFrame:
    return Sk.skewed_self_join(_fact(spark, folder))


def churn_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    return Tr.churn_feature_sets(_inputs(spark, folder))


def churn_backtest(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return Tr.churn_backtest(s.fact, s.store, s.product, s.promotion)


# --- prices, returns and customer care ------------------------------------------------

def price_since_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.price_since_last_sale(_order_lines(spark, folder), _fact(spark, folder))


def price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return Pr.price_percentiles(_fact(spark, folder), _star(spark, folder).product)


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    return Rt.match_returns(_fact(spark, folder), _order_lines(spark, folder))


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return Bk.frequent_baskets(_order_lines(spark, folder))


def time_to_next_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return Co.time_to_next_purchase(_fact(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return Sg.customer_segments(_fact(spark, folder), _star(spark, folder).product)


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return Cv.customer_value_forecast(_fact(spark, folder), _star(spark, folder).promotion)


def forget_inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Both line tables and the customers, stored anew without inactive customers' ids."""
    out_dir = run_dir(spark, "forget_inactive_customers")
    return Pv.forget_inactive_customers(_fact(spark, folder), _order_lines(spark, folder), _star(spark, folder).customer, out_dir)


# --- user events ------------------------------------------------------------------------

def event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return Evt.event_sessions(spark.read.parquet(table_path(folder, "events")))


def event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return Evt.event_funnel(spark.read.parquet(table_path(folder, "events")))
