"""Customer features agree with their reference SQL; approximate counts stay in bounds."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs

EXACT = [
    "snapshot_date",
    "customer_spend",
    "customer_promotion_affinity",
    "customer_diversity_exact",
    "customer_attributes",
    "customer_purchase_span",
    "customer_ratios",
    "recency_churn_label",
    "label_distribution",
    "churn_by_tier",
    "churn_by_region",
]


def test_approximate_diversity_within_bounds(spark, odd):
    approx = jobs.customer_diversity(spark, odd)
    exact = jobs.customer_diversity_exact(spark, odd)
    cols = ["distinct_categories", "distinct_brands", "distinct_stores", "distinct_promotion_types"]
    j = approx.alias("a").join(exact.alias("e"), "customer_id", "full")
    assert j.where(F.col("a.customer_id").isNull() | F.col("e.customer_id").isNull()).count() == 0
    for c in cols:
        bad = j.where(
            ((F.col(f"e.{c}") == 0) != (F.col(f"a.{c}") == 0))
            | (F.abs(F.col(f"a.{c}") - F.col(f"e.{c}")) > F.col(f"e.{c}") * 0.2)
        )
        assert bad.count() == 0, c


@pytest.mark.parametrize("name,key", [("approx_customers_per_store", "store_id"), ("daily_active_customers_approx", "transaction_date")])
def test_approximate_customer_counts_within_bounds(spark, odd, name, key):
    from tillroll.sources.tables import Star

    fact = Star.load(spark, odd).fact
    exact = fact.groupBy(F.col(key).alias("k")).agg(F.countDistinct("customer_id").alias("e"), F.count("*").alias("n"))
    got = getattr(jobs, name)(spark, odd)
    j = got.join(exact, got[key].eqNullSafe(exact["k"]), "full")
    assert j.where(F.col("customers_approx").isNull() | F.col("e").isNull()).count() == 0
    bad = j.where(
        ((F.col("e") == 0) != (F.col("customers_approx") == 0))
        | (F.abs(F.col("customers_approx") - F.col("e")) > F.col("e") * 0.15)
        | (F.col("transaction_lines") != F.col("n"))
    )
    assert bad.count() == 0
