"""Daily revenue forecasts per store.

The forecast of a day is the store's mean daily revenue over the last four
weeks, times how the day's weekday compares with the others over all stores.
Weekday shares come from all stores together because a single store's four
weeks hold only four of each weekday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.operators.lines import priced_lines

#: Days that a forecast looks back on, and days that it covers.
WINDOW_DAYS = 28


def forecast_store_revenue(fact: DataFrame, promotion: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Forecasts for the last ``days`` days of the data ('test') and the next ones ('future').

    Test forecasts see nothing of the days they cover, so their distance from
    ``actual_net_revenue`` tells what to expect of the future ones.  Days
    without sales count as 0.  Stores whose first sale is later than the start
    of the test are left out.  Lines become one row per store and day first;
    everything after that is small.
    """
    daily = priced_lines(fact, promotion).groupBy("store_id", "transaction_date").agg(F.sum("net").alias("net"))
    last = fact.agg(F.max("transaction_date").alias("last"))
    # 0 for test days, 1 for the days before them; later values lie further back.
    block = F.floor(F.datediff("last", "transaction_date") / days).cast("int")
    daily = daily.where(F.col("store_id").isNotNull()).crossJoin(F.broadcast(last)).withColumn("block", block)

    by_store = daily.groupBy("store_id", "last").agg(
        F.max("block").alias("_oldest"),
        *[(F.coalesce(F.sum(F.when(F.col("block") == b, F.col("net"))), F.lit(0)).cast("double") / days).alias(f"_level{b}") for b in (0, 1)],
        F.map_from_entries(F.collect_list(F.when(F.col("block") == 0, F.struct("transaction_date", "net")))).alias("_actual"),
    ).where("_oldest >= 1")
    weekday = F.weekday("transaction_date")
    recent = daily.where("block <= 1")
    shares = recent.groupBy("block").agg(
        F.sum("net").cast("double").alias("_total"),
        *[F.coalesce(F.sum(F.when(weekday == d, F.col("net"))), F.lit(0)).cast("double").alias(f"_d{d}") for d in range(7)],
    )
    factors = F.array(*[F.when(F.col("_total") > 0, F.col(f"_d{d}") * 7 / F.col("_total")).otherwise(1.0) for d in range(7)])
    profile = shares.agg(F.map_from_entries(F.collect_list(F.struct("block", factors))).alias("_profile"))

    steps = F.explode(F.sequence(F.lit(1 - days), F.lit(days))).alias("_step")
    rows = by_store.crossJoin(F.broadcast(profile)).select("*", steps).withColumn("transaction_date", F.date_add("last", F.col("_step")))
    test = F.col("_step") <= 0
    factor = F.coalesce(F.col("_profile")[F.when(test, 1).otherwise(0)][weekday], F.lit(1.0))
    actual = F.coalesce(M.as_double(M.round_money(F.col("_actual")[F.col("transaction_date")])), F.lit(0.0))
    return rows.select(
        "store_id",
        "transaction_date",
        F.when(test, "test").otherwise("future").alias("period"),
        F.when(test, actual).alias("actual_net_revenue"),
        (F.when(test, F.col("_level1")).otherwise(F.col("_level0")) * factor).alias("forecast_net_revenue"),
    )
