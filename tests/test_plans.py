"""Physical plan shapes that matter at scale."""

import re

from tillroll.operators import enrich as En
from tillroll.operators import features as Ft
from tillroll.operators import metrics as Mt
from tillroll.operators import model as Md
from tillroll.operators import skew as Sk
from tillroll.plans import jobs
from tillroll.sources.tables import Star


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimensions_are_broadcast_and_aggregated_partially(spark, sf001):
    s = Star.load(spark, sf001)
    p = plan(Mt.revenue_by_region(s.fact, s.store, s.promotion))
    assert p.count("BroadcastHashJoin") == 2
    assert "partial_sum" in p
    assert "SortMergeJoin" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    s = Star.load(spark, sf001)
    p = plan(Mt.daily_revenue(s.fact, s.promotion))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "fact_sales" in line][0]
    for unused in ("ingested_at", "transaction_ts", "customer_id", "product_id"):
        assert unused not in scan.split("Batched")[0]


def test_no_python_in_hot_paths(spark, sf001):
    s = Star.load(spark, sf001)
    for df in (
        Mt.margin_by_category(s.fact, s.product, s.promotion),
        Ft.customer_features(s.fact, s.store, s.product, s.customer, s.promotion),
        En.enrich_sales(s.fact, s.store, s.product, s.customer, s.promotion),
        Sk.skew_diagnosis(s.fact),
    ):
        p = plan(df)
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_customer_dimension_joins_after_aggregation(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        s = Star.load(spark, sf001)
        p = plan(Mt.revenue_by_loyalty_tier(s.fact, s.customer, s.promotion))
        smj = p.index("SortMergeJoin")
        assert "HashAggregate" in p[smj:]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_move_to_their_customer_before_they_are_added_up(spark, sf001):
    s = Star.load(spark, sf001)
    p = plan(Ft.customer_features(s.fact, s.store, s.product, s.customer, s.promotion, exact_distinct=True))
    assert p.index("partial_collect_set") < p.index("Exchange hashpartitioning(customer_id")


def test_wide_lines_do_not_move(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        s = Star.load(spark, sf001)
        wide = En.enrich_sales(s.fact, s.store, s.product, s.customer, s.promotion)
        p = plan(wide.repartition("transaction_date"))
        assert p.count("Exchange hashpartitioning(transaction_date") == 1
        assert p.rindex("BroadcastHashJoin") < p.index("Exchange hashpartitioning")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rank_windows_are_partitioned(spark):
    df = spark.range(100).selectExpr("id AS customer_id", "int(id % 7) AS days_since_last_purchase")
    windows = [line for line in plan(Md.rank_churn_label(df)).splitlines() if "Window [" in line]
    assert windows and all("_range_part" in line for line in windows)


def test_customer_views_join_only_what_they_need(spark, sf001):
    def scans(df):
        return sorted(re.findall(r"FileScan parquet.*?/(\w+)\.parquet", plan(df)))

    assert scans(jobs.customer_spend(spark, sf001)) == ["dim_product", "dim_promotion", "fact_sales"]
    assert scans(jobs.customer_promotion_affinity(spark, sf001)) == ["dim_promotion", "fact_sales"]
    assert scans(jobs.customer_attributes(spark, sf001)) == ["dim_customer", "dim_store", "fact_sales"]
    assert scans(jobs.churn_injection_check(spark, sf001)) == ["fact_sales"]
    assert scans(jobs.split_revenue_by_store(spark, sf001)) == ["dim_promotion", "fact_sales", "fact_sales"]


def test_adaptive_skew_join_splits_hot_partition(spark, sf001):
    s = Star.load(spark, sf001)
    key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    before = spark.conf.get(key)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        with Sk.skew_join_settings(spark, factor=2, threshold_bytes=1024, advisory_bytes=1024):
            assert spark.conf.get(key) == "1024"
            # several map tasks, so the hot reduce partition has blocks to split
            left = s.fact.select("store_id", "transaction_id").repartition(16)
            out = Sk.adaptive_skew_join_totals(left, s.store, "store_id", "transaction_id")
            counts = {r.store_id: r.pair_count for r in out.collect()}
            final = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert "skew=true" in final
    assert spark.conf.get(key) == before
    known = s.fact.join(s.store.select("store_id"), "store_id")
    plain = {r.store_id: r.row_count for r in Sk.hot_keys(known, "store_id", 5).collect()}
    assert counts == plain
