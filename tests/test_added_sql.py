"""Further revenue views agree with their reference SQL."""

import pytest

from tillroll.plans import jobs
from tillroll.sql import reference_sql

from compare import assert_same_rows


@pytest.mark.parametrize("name", ["revenue_by_normalized_tier", "promotion_lift_by_category", "signup_after_first_purchase"])
def test_added_query_matches_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
