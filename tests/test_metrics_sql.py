"""Revenue metrics agree with their reference SQL on the sample and odd tables."""

import pytest

from tillroll.plans import jobs
from tillroll.sql import reference_sql

from compare import assert_same_rows

METRICS = [
    "net_revenue_lines",
    "revenue_breakdown_lines",
    "line_measures",
    "revenue_by_region",
    "revenue_by_category",
    "revenue_by_store",
    "margin_by_category",
    "avg_basket_value",
    "daily_revenue",
    "top_stores",
    "promotion_performance",
    "revenue_by_loyalty_tier",
    "revenue_by_region_category",
    "revenue_by_country",
    "store_type_performance",
    "negative_margin_products",
    "monthly_revenue_by_category",
    "top_brands_by_category",
]


@pytest.mark.parametrize("name", METRICS)
def test_metric_matches_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
