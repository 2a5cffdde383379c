"""Customers over time: cohorts by first purchase, and campaign scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.operators.lines import priced_lines
from tillroll.operators.ranking import with_running_sums

#: Best score; scores split the customers into this many groups of about equal size.
SCORES = 5


def cohort_retention(fact: DataFrame, promotion: DataFrame) -> DataFrame:
    """Active customers and net revenue per first-purchase month and later month.

    Lines shrink to one row per customer and month before customers get their
    cohort, and to one row per cohort and month after it, so only those few
    cells are filled up with the months that saw no purchase.
    """
    months = (
        priced_lines(fact.where(F.col("customer_id").isNotNull()), promotion)
        .groupBy("customer_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.sum("net").alias("net"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cells = months.groupBy("cohort_month", "month").agg(F.count("*").alias("active"), F.sum("net").alias("net"))
    since = F.months_between("month", "cohort_month").cast("int")
    by_cohort = cells.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct(since, F.struct("active", "net")))).alias("cells"),
        F.max("month").alias("latest"),
    )
    # One row per cohort month is left here, so a window over all of them is tiny.
    latest = F.max("latest").over(Window.partitionBy(F.lit(0)))
    spans = by_cohort.withColumn("_last", F.months_between(latest, "cohort_month").cast("int"))
    rows = spans.select("cohort_month", "cells", F.explode(F.sequence(F.lit(0), "_last")).alias("months_since"))
    cell = F.col("cells")[F.col("months_since")]
    size, active = F.col("cells")[0]["active"], F.coalesce(cell["active"], F.lit(0).cast("long"))
    return rows.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_customers"),
        active.alias("active_customers"),
        (active / size).alias("retention"),
        F.coalesce(M.as_double(M.round_money(cell["net"])), F.lit(0.0)).alias("net_revenue"),
    ).orderBy("cohort_month", "months_since")


def time_to_next_purchase(fact: DataFrame) -> DataFrame:
    """Share of customers not yet back after each number of days, open waits included.

    Each purchase day starts a wait that ends on the customer's next one.  A wait
    still open counts only for the days that it was observed (Kaplan-Meier).
    """
    days = fact.where("customer_id is not null").select("customer_id", "transaction_date").distinct()
    last = fact.agg(F.max("transaction_date").alias("last"))
    following = F.lead("transaction_date").over(Window.partitionBy("customer_id").orderBy("transaction_date"))
    waits = days.withColumn("next", following).crossJoin(F.broadcast(last))
    waits = waits.select(F.datediff(F.coalesce("next", "last"), "transaction_date").alias("days"), F.col("next").isNotNull().alias("back"))
    lengths = waits.where("days > 0").groupBy("days").agg(F.count("*").alias("n"), F.count_if("back").alias("returned"))
    # One row per length is left from here on.
    every = lengths.agg(F.max("days").alias("most")).where("most is not null").select(F.explode(F.sequence(F.lit(1), "most")).alias("days"))
    filled = every.join(lengths, "days", "left").fillna(0, ["n", "returned"])
    up, down = (Window.partitionBy(F.lit(0)).orderBy(o) for o in (F.asc("days"), F.desc("days")))
    counted = filled.withColumn("waiting", F.sum("n").over(down))
    stay = F.product(1 - F.col("returned") / F.col("waiting")).over(up.rowsBetween(Window.unboundedPreceding, 0))
    return counted.select("days", "waiting", "returned", stay.alias("share_not_back")).orderBy("days")


def score_floors(customers: DataFrame, measures: list[str], scores: int = SCORES) -> dict[str, list[float]]:
    """Least value that earns each score above 1, per measure (higher values are better).

    A value's score is 1 plus the whole part of ``scores * worse / all``, where
    ``worse`` counts the customers strictly below it; nulls are below any number.
    All measures share one distributed running count over their distinct values
    and only the ``scores - 1`` floors of each reach the driver.
    """
    stacked = customers.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("measure"), F.col(m).cast("double").alias("value")) for i, m in enumerate(measures)
    ])).alias("_m")).select("_m.*")
    counts = stacked.groupBy("measure", "value").agg(F.count("*").alias("n"))
    running = with_running_sums(counts, [F.col("measure").asc(), F.col("value").asc_nulls_first()], ["n"])
    total = customers.agg(F.count("*").alias("_all"))
    worse = F.col("cum_n") - F.col("n") - F.col("measure") * F.col("_all")
    score = F.call_function("div", worse * scores, F.col("_all")) + 1
    floors = running.crossJoin(F.broadcast(total)).withColumn("score", score).where("score > 1 and value is not null")
    found = floors.groupBy("measure", "score").agg(F.min("value").alias("floor")).collect()
    by_score = {(r.measure, r.score): r.floor for r in found}
    out = {}
    for i, m in enumerate(measures):
        # A score that no value earns (large ties) starts where the next one does.
        least, lows = float("inf"), []
        for s in range(scores, 1, -1):
            least = by_score.get((i, s), least)
            lows.append(least)
        out[m] = lows
    return out


def customer_rfm_scores(customers: DataFrame, scores: int = SCORES) -> DataFrame:
    """Recency, frequency and money scores from 1 (worst) to ``scores`` (best) per customer.

    ``customers`` holds one row per customer with the three measures; it is
    read twice, so pass a stored frame.  Equal values get equal scores.
    """
    measures = {
        "recency_score": -F.col("days_since_last_purchase"),
        "frequency_score": F.col("transaction_count"),
        "monetary_score": F.col("total_revenue"),
    }
    floors = score_floors(customers.select(*[v.alias(k) for k, v in measures.items()]), list(measures), scores)

    def score(name: str):
        value = measures[name].cast("double")
        return sum((F.coalesce(value >= F.lit(low), F.lit(False)).cast("int") for low in floors[name]), F.lit(1))

    return customers.select(
        "customer_id", "days_since_last_purchase", "transaction_count", "total_revenue", *[score(m).alias(m) for m in measures]
    )
