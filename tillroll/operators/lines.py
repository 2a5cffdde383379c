"""Per-line measures of the sales fact.

``priced_lines`` attaches the promotion discount (broadcast lookup) and the
exact, unrounded measures that revenue metrics add up.  ``measured_lines``
adds the five measures rounded at every step, as the wide sales table stores
them.  Both keep every fact line, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.operators.joins import lookup

PROMO_HIT = "_promotion_matched"


def with_discount(fact: DataFrame, promotion: DataFrame, types: bool = False) -> DataFrame:
    """Left-join the promotion's discount (and optionally its type) onto lines."""
    cols = ["discount_pct"] + (["promotion_type"] if types else [])
    return lookup(fact, promotion, "promotion_id", cols, hit=PROMO_HIT)


def priced_lines(fact: DataFrame, promotion: DataFrame, types: bool = False) -> DataFrame:
    """Lines with exact ``gross``, ``discount`` and ``net`` decimal columns."""
    lines = with_discount(fact, promotion, types)
    return lines.withColumns({
        "gross": M.gross_revenue(),
        "discount": M.discount_amount(),
        "net": M.net_revenue(),
    })


def with_cost(lines: DataFrame, product: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Add product columns and the exact line ``cost`` and ``margin``."""
    out = lookup(lines, product, "product_id", ["unit_cost", *columns])
    cost = M.line_cost()
    return out.withColumns({"cost": cost, "margin": F.col("net") - cost})


def net_revenue_lines(fact: DataFrame, promotion: DataFrame) -> DataFrame:
    """Each line's unrounded net revenue after its promotion discount."""
    return priced_lines(fact, promotion).select(
        "transaction_id", M.as_double(F.col("net")).alias("net_revenue")
    )


def revenue_breakdown_lines(fact: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Each line's unrounded gross revenue, discount, net revenue and cost."""
    lines = with_cost(priced_lines(fact, promotion), product)
    return lines.select(
        "transaction_id",
        M.as_double(F.col("gross")).alias("gross_revenue"),
        M.as_double(F.col("discount")).alias("discount_amount"),
        M.as_double(F.col("net")).alias("net_revenue"),
        M.as_double(F.col("cost")).alias("cost"),
    )


def measured_lines(lines: DataFrame) -> DataFrame:
    """Add the five measures rounded to cents at every step, as decimals.

    ``lines`` must carry quantity, unit_price, unit_cost and discount_pct.
    """
    return lines.withColumns(M.rounded_line_measures())


MEASURES = ["gross_revenue", "cost", "discount_amount", "net_revenue", "gross_margin"]


def line_measures(fact: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Each line's five rounded measures, cast to double."""
    lines = lookup(with_discount(fact, promotion), product, "product_id", ["unit_cost"])
    lines = measured_lines(lines)
    return lines.select("transaction_id", *[M.as_double(F.col(m)).alias(m) for m in MEASURES])
