"""Joins on keys with many rows, and running totals inside arrays."""

from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.llm.hot_keys import join_counted


def test_hot_keys_join_like_any_other(spark):
    rows = spark.range(500).select("id", F.when(F.col("id") < 300, 7).otherwise(F.col("id")).alias("k"))
    side = rows.groupBy("k").agg(F.max("id").alias("top"), F.count("*").alias("n")).where("k != 499")
    plain = {(r.id, r.top) for r in rows.join(side, "k", "left").collect()}
    for limit in (0, 10, 1000):
        found = join_counted(rows, side, ["k"], "left", limit)
        assert found.columns == ["k", "id", "top"]
        assert {(r.id, r.top) for r in found.collect()} == plain and found.count() == 500
        assert join_counted(rows, side, ["k"], hot_rows=limit).count() == 499


def test_running_totals(spark):
    sizes = spark.createDataFrame([([],), ([5],), ([3, 1, 4, 1, 5, 9, 2, 6, 5],), (None,)], "v array<int>")
    sums = [r[0] for r in sizes.select(spans.running(F.col("v"), lambda a, b: F.coalesce(a, F.lit(0)) + b)).collect()]
    assert sums == [[], [5], [3, 4, 8, 9, 14, 23, 25, 31, 36], None]
    tops = [r[0] for r in sizes.select(spans.running(F.col("v"), F.greatest)).collect()]
    assert tops[2] == [3, 3, 4, 4, 5, 9, 9, 9, 9]


def test_words_before_a_match_are_kept_whole(spark):
    long = "w" * 500
    rows = spark.createDataFrame([(f"a Call \n {long}\t 12 or 34 56",)], "text string")
    found = spans.find(F.col("text"), "[0-9]+", None, 2)
    assert [s.before for s in rows.select(found.alias("s")).first().s] == [f"Call {long}", "or", ""]
