"""Stored tables: repeated runs, drifted files, changed inputs and null join keys."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators.enrich import with_loyalty_tier
from tillroll.operators.joins import salted_left_join
from tillroll.plans import jobs, storage
from tillroll.plans.churn import input_fingerprint
from tillroll.sources.tables import SchemaMismatch
from tillroll.sources.workspace import NoSharedFolder, _one_machine, shared_dir
from tillroll.streaming import revenue
from tillroll.streaming.sources import sales_stream


def test_a_second_run_leaves_the_first_result_readable(spark, tiny):
    first = jobs.write_dimension_tables(spark, tiny)
    loaded = jobs.load_fact_sales(spark, tiny)
    again = jobs.load_fact_sales(spark, tiny)
    jobs.write_dimension_tables(spark, tiny)
    assert first.count() == 4 and loaded.count() == again.count() > 0


@pytest.mark.parametrize("drift", ["missing", "extra", "type"])
def test_one_drifted_file_stops_the_load(spark, tiny, tmp_path, drift):
    fact = spark.read.parquet(os.path.join(tiny, "fact_sales.parquet")).limit(50)
    other = {
        "missing": fact.drop("unit_price"),
        "extra": fact.withColumn("note", F.lit("x")),
        "type": fact.withColumn("quantity", F.col("quantity").cast("long")),
    }[drift]
    delivered, out = str(tmp_path / "delivered"), str(tmp_path / "out")
    fact.coalesce(1).write.parquet(delivered)
    storage.load_fact_sales(spark, delivered, out)
    other.coalesce(1).write.mode("append").parquet(delivered)
    with pytest.raises(SchemaMismatch):
        storage.load_fact_sales(spark, delivered, out)
    assert spark.read.parquet(os.path.join(out, "fact_sales")).count() == 50


def test_fingerprint_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    before = input_fingerprint(spark, [path])
    assert before == input_fingerprint(spark, [path])
    spark.range(5).write.mode("append").parquet(path)
    assert before != input_fingerprint(spark, [path])


def test_null_keys_are_spread_over_tasks(spark):
    left = spark.range(2000).select("id", F.lit(None).cast("long").alias("k"))
    right = spark.range(10).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    hot = right.where("k < 0").select("k")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = salted_left_join(left, right, "k", hot, 32, "id")
        parts = out.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in parts) == 2000 and len(parts) >= 6


def test_lines_get_their_tiers_as_in_a_left_join(spark):
    lines = spark.createDataFrame(
        [(1, 7, "a"), (1, 7, "a"), (2, 7, "b"), (3, 8, "a"), (4, 9, "a"), (5, None, "a"), (6, 7, None), (7, 5, "b")],
        "transaction_id long, customer_id long, transaction_date string",
    )
    customers = spark.createDataFrame(
        [(7, "gold"), (8, None), (5, "gold"), (5, "silver"), (5, "silver"), (None, "bronze"), (6, "bronze")],
        "customer_id long, loyalty_tier string",
    )
    expected = lines.join(customers, "customer_id", "left").select(*lines.columns, "loyalty_tier")
    found = with_loyalty_tier(lines, customers)
    assert found.columns == expected.columns
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_a_stream_table_has_one_row_per_key_after_every_batch(spark, tiny, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    fact = spark.read.parquet(os.path.join(tiny, "fact_sales.parquet"))
    promotion = spark.read.parquet(os.path.join(tiny, "dim_promotion.parquet"))
    for half in (0, 1):
        fact.where(F.col("transaction_id") % 2 == half).coalesce(1).write.mode("append").parquet(landing)
        revenue.store_revenue_stream(sales_stream(spark, landing), promotion, out).awaitTermination()
        stored = spark.read.parquet(os.path.join(out, "table"))
        assert stored.count() == stored.select("store_id").distinct().count()
    assert stored.agg(F.sum("transaction_lines")).first()[0] == fact.count()


def test_only_single_machine_sessions_may_lack_a_shared_folder(spark):
    assert _one_machine("local[8]") and not _one_machine("local-cluster[3,2,1000]") and not _one_machine("yarn")
    assert shared_dir(spark) == shared_dir(spark) and issubclass(NoSharedFolder, RuntimeError)
