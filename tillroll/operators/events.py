"""Visits and purchase funnels from a table of user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The steps of the funnel, in order.
STEPS = ("view", "click", "purchase")


def _placed(events: DataFrame) -> DataFrame:
    return events.where("user_id is not null and ts is not null")


def event_sessions(events: DataFrame) -> DataFrame:
    """Visits of each user: events less than 30 minutes apart, with distinct events and purchases.

    Events of one half-hour of the clock always belong together, so each user is
    first reduced to one row per half-hour, and only these are put in order.
    """
    half_hour = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")) * 48 + F.hour("ts") * 2 + F.floor(F.minute("ts") / 30)
    rows = _placed(events).select("user_id", half_hour.alias("slot"), "ts", "event_id", (F.col("event_type") == "purchase").alias("bought"))
    slots = rows.groupBy("user_id", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) >= F.expr("interval '30' minute"), F.lit(True))
    slots = slots.withColumn("opens", F.when(opens, F.col("first")))
    slots = slots.withColumn("session_start", F.last("opens", ignorenulls=True).over(order))
    seen = rows.groupBy("user_id", "slot", "event_id").agg(F.max(F.coalesce("bought", F.lit(False))).alias("bought"))
    seen = seen.join(slots.select("user_id", "slot", "session_start", "last"), ["user_id", "slot"])
    once = seen.groupBy("user_id", "session_start", "event_id").agg(F.max("bought").alias("bought"), F.max("last").alias("last"))
    return once.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.count("*").alias("events"), F.count_if("bought").alias("purchases"))


def event_funnel(events: DataFrame) -> DataFrame:
    """Users per day who viewed, then clicked, then bought, all within 24 hours of the view.

    A journey ends on the day after its view at the latest.  Clicks and purchases
    are therefore sent to their own day and the one before, and a busy user's
    events are spread over the days.
    """
    rows = _placed(events).where(F.col("event_type").isin(*STEPS)).select("user_id", "ts", "event_type")
    own = F.to_date("ts")
    days = F.when(F.col("event_type") == STEPS[0], F.array(own)).otherwise(F.array(own, F.date_sub(own, 1)))
    has = [F.max(F.col("event_type") == step).alias(step) for step in STEPS]
    times = rows.select("user_id", "ts", "event_type", F.explode(days).alias("entry_date")).groupBy("user_id", "entry_date", "ts").agg(*has)
    later = Window.partitionBy("user_id", "entry_date").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    times = times.withColumn("bought", F.min(F.when(F.col("purchase"), F.col("ts"))).over(later))
    times = times.withColumn("next", F.min(F.when(F.col("click"), F.struct("ts", "bought"))).over(later))
    limit = F.col("ts") + F.expr("interval '24' hour")
    reached = [F.lit(True), F.col("next.ts") <= limit, F.col("next.bought") <= limit]
    users = times.where("view").groupBy("entry_date", "user_id").agg(*[F.max(F.coalesce(r, F.lit(False))).alias(f"s{i}") for i, r in enumerate(reached)])
    daily = users.groupBy("entry_date").agg(*[F.count_if(f"s{i}").alias(f"s{i}") for i in range(len(STEPS))])
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("event_type"), F.col(f"s{i}").alias("users")) for i, s in enumerate(STEPS)])
    return daily.select("entry_date", F.explode(steps).alias("_s")).select("entry_date", "_s.*")
