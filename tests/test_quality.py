"""Data quality operators and table stores."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans import storage as St
from tillroll.sources.tables import SchemaMismatch, Star
from tillroll.sql import reference_sql

from compare import assert_same_rows

QUALITY = [
    "validate_fact_sales",
    "dedupe_fact_sales",
    "orphan_key_counts",
    "late_arrival_summary",
    "churn_injection_check",
]


@pytest.mark.parametrize("name", QUALITY)
def test_quality_matches_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name))


def test_dedupe_is_idempotent(spark, odd):
    once = jobs.dedupe_fact_sales(spark, odd)
    from tillroll.operators.quality import dedupe_fact_sales

    twice = dedupe_fact_sales(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == Star.load(spark, odd).fact.select("transaction_id").distinct().count()


def test_partitioned_write_counts_and_prunes(spark, odd, tmp_path):
    fact = Star.load(spark, odd).fact
    out = St.write_sales_partitioned(spark, fact, str(tmp_path))
    per_date = {r.transaction_date: r.lines for r in fact.groupBy("transaction_date").count().withColumnRenamed("count", "lines").collect()}
    got = {r.transaction_date: r.lines for r in out.collect()}
    assert got == per_date
    assert out.where((F.col("files") < 1) | (F.col("files") > 1)).count() == 0
    one = St.read_date(spark, str(tmp_path), "2024-03-01")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "transaction_date" in plan
    assert one.count() == per_date[min(d for d in per_date if str(d) == "2024-03-01")]


def test_load_rejects_drifted_schema(spark, odd, tmp_path):
    bad = os.path.join(str(tmp_path), "bad.parquet")
    Star.load(spark, odd).fact.withColumn("quantity", F.col("quantity").cast("long")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        St.load_fact_sales(spark, bad, str(tmp_path / "out"))
    assert not os.path.exists(str(tmp_path / "out" / "fact_sales"))


def test_load_and_rerun_replace_table(spark, odd, tmp_path):
    delivered = os.path.join(odd, "fact_sales.parquet")
    first = St.load_fact_sales(spark, delivered, str(tmp_path)).count()
    second = St.load_fact_sales(spark, delivered, str(tmp_path)).count()
    assert first == second == Star.load(spark, odd).fact.count()


def test_dimension_tables_round_trip(spark, odd, tmp_path):
    rows = {r.table_name: (r.row_count, r.column_count) for r in St.write_dimension_tables(spark, odd, str(tmp_path)).collect()}
    s = Star.load(spark, odd)
    assert rows == {
        "dim_store": (s.store.count(), 4),
        "dim_product": (s.product.count(), 4),
        "dim_promotion": (s.promotion.count(), 3),
        "dim_customer": (s.customer.count(), 3),
    }
