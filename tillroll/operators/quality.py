"""Data quality of delivered sales lines: validation, de-duplication,
orphan keys and arrival lateness.

Membership checks against the small dimensions are broadcast lookups.  The
only shuffle is by ``transaction_id`` to find re-deliveries; a transaction id
repeats a handful of times at most, so it never concentrates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.functions.dates import lag_seconds, utc_date
from tillroll.operators.joins import bounded_broadcast
from tillroll.sources.schema import FACT_COLUMNS

REJECT_REASONS = [
    "missing_store",
    "unknown_store",
    "unknown_product",
    "unknown_promotion",
    "bad_quantity",
    "bad_price",
    "date_mismatch",
    "duplicate",
]

#: A line whose lag exceeds this many seconds counts as late.
LATE_AFTER_SECONDS = 86_400


def _known(lines: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    keys = dim.select(key).distinct().withColumn(flag, F.lit(True))
    out = lines.join(bounded_broadcast(keys), key, "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def validate_fact_sales(fact: DataFrame, store: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Every delivered line with ``reject_reason``: the first rule that fails, else null.

    Among lines sharing a transaction id, one with the earliest ``ingested_at``
    passes the duplicate rule and the others fail it.
    """
    lines = _known(fact, store, "store_id", "_store_ok")
    lines = _known(lines, product, "product_id", "_product_ok")
    lines = _known(lines, promotion, "promotion_id", "_promotion_ok")
    first = Window.partitionBy("transaction_id").orderBy(F.col("ingested_at").asc_nulls_last())
    lines = lines.withColumn("_arrival", F.row_number().over(first))
    reason = (
        F.when(F.col("store_id").isNull(), F.lit("missing_store"))
        .when(~F.col("_store_ok"), F.lit("unknown_store"))
        .when(~F.col("_product_ok"), F.lit("unknown_product"))
        .when(F.col("promotion_id").isNotNull() & ~F.col("_promotion_ok"), F.lit("unknown_promotion"))
        .when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity"))
        .when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), F.lit("bad_price"))
        .when(~F.col("transaction_date").eqNullSafe(utc_date("transaction_ts")), F.lit("date_mismatch"))
        .when(F.col("_arrival") > 1, F.lit("duplicate"))
    )
    return lines.select(*FACT_COLUMNS, reason.alias("reject_reason"))


def reason_counts(validated: DataFrame) -> DataFrame:
    """Lines per reject reason; clean lines count under a null reason."""
    return validated.groupBy("reject_reason").agg(F.count("*").alias("lines")).orderBy(
        F.col("reject_reason").asc_nulls_first()
    )


def dedupe_fact_sales(fact: DataFrame) -> DataFrame:
    """One row per transaction id: the first arrival, other columns as delivered.

    Written as a minimum over (ingested_at, the other columns), so each task
    drops repeats before the shuffle (partial aggregation) and ties between
    exact copies resolve to the same row.
    """
    rest = [c for c in FACT_COLUMNS if c not in ("transaction_id", "ingested_at")]
    first = F.min(F.struct(F.col("ingested_at"), *[F.col(c) for c in rest])).alias("_first")
    out = fact.groupBy("transaction_id").agg(first)
    return out.select("transaction_id", *[F.col(f"_first.{c}").alias(c) for c in rest], F.col("_first.ingested_at").alias("ingested_at")).select(*FACT_COLUMNS)


def _orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    counts = fact.groupBy(key).agg(F.count("*").alias("_n"))
    keys = dim.select(key).distinct().withColumn("_hit", F.lit(True))
    side = bounded_broadcast(keys)
    joined = counts.join(side, key, "left")
    unmatched = F.col(key).isNotNull() & F.col("_hit").isNull()
    return joined.agg(
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_lines"),
        F.coalesce(F.sum(F.when(unmatched, F.col("_n"))), F.lit(0)).alias("unmatched_lines"),
        F.count_if(unmatched).alias("unmatched_keys"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).alias("matched_lines"),
    )


def orphan_key_counts(fact: DataFrame, store: DataFrame, product: DataFrame, customer: DataFrame, promotion: DataFrame) -> DataFrame:
    """Null, unmatched and matched lines for each foreign key of the fact.

    Lines are first counted per key value, so only distinct keys meet the
    dimension; the customer dimension is joined by shuffle unless small.
    """
    parts = [
        _orphans(fact, store, "store_id"),
        _orphans(fact, product, "product_id"),
        _orphans(fact, customer, "customer_id"),
        _orphans(fact, promotion, "promotion_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrival_summary(fact: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Lines, late lines, late share and largest lag per sale date."""
    lag = lag_seconds("ingested_at", "transaction_ts")
    g = fact.groupBy("transaction_date").agg(
        F.count("*").alias("lines"),
        F.count_if(lag > F.lit(late_after)).alias("late_lines"),
        F.max(lag).alias("max_lag_seconds"),
    )
    return g.select(
        "transaction_date",
        "lines",
        "late_lines",
        M.as_double(M.ratio_half_up(F.col("late_lines"), F.col("lines"), 4)).alias("late_share"),
        F.col("max_lag_seconds").cast("long").alias("max_lag_seconds"),
    ).orderBy("transaction_date")


def churn_injection_check(fact: DataFrame, cutoff: str = "2024-07-01") -> DataFrame:
    """Customers and lines by whether they bought before and on/after ``cutoff``."""
    before = F.col("transaction_date") < F.to_date(F.lit(cutoff))
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.bool_or(before).alias("_before"),
        F.bool_or(~before).alias("_after"),
        F.count("*").alias("_lines"),
    )
    segment = (
        F.when(F.col("_before") & F.col("_after"), F.lit("both_halves"))
        .when(F.col("_before"), F.lit("first_half_only"))
        .otherwise(F.lit("second_half_only"))
    )
    g = per_customer.groupBy(segment.alias("segment")).agg(
        F.count("*").alias("customers"), F.sum("_lines").alias("lines")
    )
    # At most three segments are left, so a window over all of them is tiny.
    return g.withColumn("_all", F.sum("customers").over(Window.partitionBy(F.lit(0)))).select(
        "segment",
        "customers",
        "lines",
        M.as_double(M.ratio_half_up(F.col("customers"), F.col("_all"), 4)).alias("share"),
    ).orderBy("segment")


def signup_after_first_purchase(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Per stored loyalty tier: known buying customers and those signed up after their first purchase.

    The fact is reduced to each customer's first purchase date before the
    join with the customer dimension; customers missing from it are left out,
    and those without a signup date are counted in ``missing_signup``.
    """
    first = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("transaction_date").alias("_first")
    )
    joined = first.join(customer.select("customer_id", "loyalty_tier", "signup_date"), "customer_id", "inner")
    late = F.col("signup_date") > F.col("_first")
    g = joined.groupBy("loyalty_tier").agg(
        F.count("*").alias("buying_customers"),
        F.count_if(late).alias("signup_after_purchase"),
        F.count_if(F.col("signup_date").isNull()).alias("missing_signup"),
    )
    return g.select(
        "loyalty_tier",
        "buying_customers",
        "signup_after_purchase",
        "missing_signup",
        M.as_double(M.ratio_half_up(F.col("signup_after_purchase"), F.col("buying_customers"), 4)).alias("share"),
    ).orderBy(F.col("loyalty_tier").asc_nulls_last())
