"""Stored tables read back exactly as their reference SQL states."""

import pytest

from tillroll.plans import jobs
from tillroll.sql import reference_sql

from compare import assert_same_rows


@pytest.mark.parametrize("name", ["enrich_sales", "load_fact_sales", "write_sales_partitioned", "write_dimension_tables"])
def test_store_matches_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
