"""The wide sales table: every line with its dimension attributes and measures.

Stores, products and promotions are broadcast (behind a size check).  The
customer dimension grows with the data.  Its loyalty tiers travel to the lines
of each sale date, as pairs of customer and date are much narrower than lines;
so lines move once, before they are widened, and a customer with very many
lines costs one pair per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.operators.joins import lookup
from tillroll.operators.lines import MEASURES, measured_lines
from tillroll.sources.schema import FACT_COLUMNS

ENRICHED_COLUMNS = FACT_COLUMNS + [
    "country",
    "region",
    "store_type",
    "category",
    "brand",
    "unit_cost",
    "loyalty_tier",
    "promotion_type",
    "discount_pct",
] + MEASURES


def with_loyalty_tier(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Left-join each line's loyalty tier; the lines come out partitioned by sale date.

    The tiers of a date's buyers are put among its lines, and each line takes
    the tiers of its own customer.
    """
    day = ["transaction_date", "customer_id"]
    buyers = fact.where(F.col("customer_id").isNotNull()).select(*day).repartition("customer_id").distinct()
    tiers = buyers.join(customer.select("customer_id", F.struct("loyalty_tier").alias("_tier")), "customer_id")
    lines = fact.withColumn("_line", F.lit(True)).unionByName(tiers, allowMissingColumns=True)
    found = F.collect_list("_tier").over(Window.partitionBy(*day))
    lines = lines.repartition("transaction_date").withColumn("_tiers", found).where(F.col("_line"))
    return lines.select(*fact.columns, F.explode_outer("_tiers").alias("_tier")).select(*fact.columns, "_tier.loyalty_tier")


def enrich_sales(
    fact: DataFrame,
    store: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    promotion: DataFrame,
) -> DataFrame:
    """Join each line to its four dimensions and add the rounded line measures.

    Row count equals the fact's; null or unmatched keys leave that
    dimension's columns null.
    """
    lines = with_loyalty_tier(fact, customer)
    lines = lookup(lines, store, "store_id", ["country", "region", "store_type"])
    lines = lookup(lines, product, "product_id", ["category", "brand", "unit_cost"])
    lines = lookup(lines, promotion, "promotion_id", ["promotion_type", "discount_pct"])
    lines = measured_lines(lines)
    return lines.select(
        *[c for c in ENRICHED_COLUMNS if c not in MEASURES],
        *[M.as_double(F.col(m)).alias(m) for m in MEASURES],
    )
