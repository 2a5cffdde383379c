"""Returned articles and the purchases they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.latest import latest_before

#: A return belongs to a purchase at most this long before it.
RETURN_SECONDS = 30 * 86400


def match_returns(fact: DataFrame, order_lines: DataFrame, within: int = RETURN_SECONDS) -> DataFrame:
    """Each line with a negative quantity and the customer's latest earlier purchase of the product.

    Purchases of both line tables count, up to ``within`` seconds before the
    return; at one time ``sales`` comes before ``orders``, then the larger ids.
    Guest returns and those without such a purchase have none.  Only products
    that a customer returned at some time are sorted.
    """
    sales = fact.dropDuplicates(["transaction_id"]).select(
        F.lit("sales").alias("source"), F.col("transaction_id").alias("line_id"), F.lit(0).alias("line_no"),
        "customer_id", "product_id", "quantity", F.col("transaction_ts").alias("at"))
    orders = order_lines.dropDuplicates(["order_id", "line_no"]).select(
        F.lit("orders").alias("source"), F.col("order_id").alias("line_id"), "line_no",
        "customer_id", "product_id", "quantity", F.col("ordered_at").alias("at"))
    lines, keys = sales.unionByName(orders), ["customer_id", "product_id"]
    returned = lines.where("quantity < 0").drop("quantity")
    # Among the two sources' names the greater one wins a tie.
    bought = lines.where("quantity > 0").drop("quantity").join(returned.select(keys).distinct(), keys, "left_semi")
    found = latest_before(returned, bought, keys, "at", ["source", "line_id", "line_no"])
    near = F.unix_micros("at") - F.unix_micros("latest.at") <= within * 1_000_000
    match = [F.when(near, F.col(f"latest.{c}")).alias(f"purchase_{c}") for c in ("source", "line_id", "line_no")]
    return found.select("source", "line_id", "line_no", "customer_id", "product_id", *match)
