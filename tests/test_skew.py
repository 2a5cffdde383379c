"""Skew diagnosis and skew-safe totals."""

import pytest

from tillroll.operators import skew as Sk
from tillroll.plans import jobs

SKEW = [
    "key_counts",
    "skew_summary",
    "hot_keys",
    "skew_tier",
    "skew_tier_wide",
    "skew_join_pair_counts",
    "salted_revenue_by_store",
    "split_revenue_by_store",
    "customer_key_skew",
    "skew_diagnosis",
]


def test_tier_boundaries(spark):
    rows = [(4.9, 90.0), (5.0, 80.0), (50.0, 80.0), (50.1, 80.0), (5.0, 80.01)]
    df = spark.createDataFrame(rows, "max_to_median_ratio double, hot_key_share_pct double")
    got = [r.recommended_tier for r in Sk.skew_tier(df).collect()]
    assert got == ["NONE", "AQE", "AQE", "SALT", "SPLIT"]
    wide = [r.recommended_tier for r in Sk.skew_tier(df, "wide").collect()]
    assert wide == ["NONE", "SALT", "SALT", "SALT", "SPLIT"]


def test_lower_median_of_even_count(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 10)], "k long, row_count long")
    assert Sk.summarise_counts(df).first().median_rows == 2


def test_split_handles_any_hot_list(spark, odd):
    from tillroll.sources.tables import Star

    s = Star.load(spark, odd)
    plain = {r.store_id: r.total_net_revenue for r in jobs.revenue_by_store(spark, odd).collect()}
    for hot in ([], [999999999], [None], None):
        hot_df = None if hot is None else spark.createDataFrame([(h,) for h in hot], "store_id long")
        got = {r.store_id: r.total_net_revenue for r in Sk.split_revenue_by_store(s.fact, s.promotion, hot_df).collect()}
        assert got == plain
    for salts in (1, 3, 64):
        got = {r.store_id: r.total_net_revenue for r in Sk.salted_revenue_by_store(s.fact, s.promotion, salts).collect()}
        assert got == plain


def test_split_plan_broadcasts_hot_list(spark, odd):
    df = jobs.split_revenue_by_store(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
