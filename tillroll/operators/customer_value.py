"""Forecast of what each customer will spend."""

from __future__ import annotations

import datetime as dt
from itertools import product as pairs

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.operators.lines import priced_lines

#: Days that a forecast covers.
DAYS = 90
#: Customers silent for longer are expected to spend nothing; one of these limits is chosen from the data.
SILENT_DAYS = (45, 60, 90, 120)
#: Factors on a customer's past rate; one is chosen from the data.
FACTORS = (0.7, 0.8, 0.9, 1.0, 1.1, 1.2)


def _rates(lines: DataFrame, start: dt.date) -> DataFrame:
    """Per customer seen before ``start``: expected spending by past rate, days of silence and actual spending."""
    before = F.col("transaction_date") < F.lit(start)
    inside = F.col("transaction_date").between(F.lit(start), F.lit(start + dt.timedelta(days=DAYS - 1)))
    figures = lines.where(before).agg(F.avg("net").alias("mean"), F.datediff(F.lit(start), F.min("transaction_date")).alias("days"))
    each = lines.where(before | inside).groupBy("customer_id").agg(
        F.count_if(before).alias("n"), F.datediff(F.lit(start), F.max(F.when(before, F.col("transaction_date")))).alias("silent"),
        F.coalesce(F.sum(F.when(inside, F.col("net"))), F.lit(0)).alias("actual"))
    rate = F.col("n") * F.coalesce(F.col("mean").cast("double"), F.lit(0.0)) * DAYS / F.col("days")
    return each.where("n > 0").crossJoin(F.broadcast(figures)).select("customer_id", "silent", "actual", rate.alias("rate"))


def _spending(silent: int, factor: float):
    return F.when(F.col("silent") <= silent, F.greatest(F.col("rate") * factor, F.lit(0.0))).otherwise(0.0)


def _choice(lines: DataFrame, start: dt.date) -> tuple[int, float]:
    """The limit and factor that would have been closest in the period from ``start`` on."""
    options = list(pairs(SILENT_DAYS, FACTORS))
    errors = [F.sum(F.abs(_spending(*o) - F.col("actual").cast("double"))).alias(str(i)) for i, o in enumerate(options)]
    found = _rates(lines, start).agg(*errors).first()
    return options[min(range(len(options)), key=lambda i: found[i])] if found[0] is not None else options[0]


def customer_value_forecast(fact: DataFrame, promotion: DataFrame) -> DataFrame:
    """Net revenue per customer in the next 90 days, and the same forecast for the last 90 beside what came.

    A customer is expected to go on buying as often as before, at the mean value of
    all lines, unless silent for too long.  Both settings come from the 90 days
    before each forecast, so a forecast never uses what it is measured by.
    """
    lines = priced_lines(fact.where("customer_id is not null"), promotion).select("customer_id", "transaction_date", "net")
    last = fact.agg(F.max("transaction_date")).first()[0] or dt.date(1970, 1, 1)
    out = []
    for period, start in (("test", last - dt.timedelta(days=DAYS - 1)), ("future", last + dt.timedelta(days=1))):
        setting = _choice(lines, start - dt.timedelta(days=DAYS))
        actual = M.as_double(M.round_money(F.col("actual"))) if period == "test" else F.lit(None).cast("double")
        out.append(_rates(lines, start).select(
            "customer_id", F.lit(period).alias("period"), actual.alias("actual_net_revenue"), _spending(*setting).alias("forecast_net_revenue")))
    return out[0].unionByName(out[1])
