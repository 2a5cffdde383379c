"""Guards that keep jobs safe as data grows."""

from pyspark.sql import functions as F

from tillroll.functions.sketches import approx_distinct, distinct_sketch, estimate, merge_sketches
from tillroll.operators.joins import bounded_broadcast, lookup


def test_sketch_accuracy_small_and_large(spark):
    df = spark.range(0, 300_000).select((F.col("id") % 3).alias("g"), F.col("id"))
    got = {r.g: r.n for r in df.groupBy("g").agg(approx_distinct("id").alias("n")).collect()}
    assert all(abs(v - 100_000) <= 100_000 * 0.05 for v in got.values())
    small = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, None)], "g int, v string")
    counts = {r.g: r.n for r in small.groupBy("g").agg(approx_distinct("v").alias("n")).collect()}
    assert counts == {1: 3, 2: 0}


def test_sketches_merge_like_one_pass(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 7).alias("part"), (F.col("id") % 20_000).alias("v"))
    parts = df.groupBy("part").agg(distinct_sketch("v").alias("s"))
    merged = parts.agg(estimate(merge_sketches("s")).alias("n")).first().n
    whole = df.agg(approx_distinct("v").alias("n")).first().n
    assert merged == whole and abs(whole - 20_000) <= 20_000 * 0.05


def test_large_side_is_not_broadcast(spark):
    big = spark.range(0, 20_000_000).withColumnRenamed("id", "k").withColumn("x", F.lit("attribute"))
    small = spark.range(0, 100).withColumnRenamed("id", "k")
    assert "ResolvedHint" not in bounded_broadcast(big)._jdf.queryExecution().analyzed().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lookup(small, big, "k", ["x"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    plan = lookup(big, small.withColumn("y", F.lit(1)), "k", ["y"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
