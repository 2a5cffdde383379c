"""Revenue, margin and promotion metrics over the sales fact.

Every metric reads the raw fact, looks up only the dimensions it needs
(broadcast, behind a size check), sums exact decimal measures with a partial
aggregate before the shuffle, and rounds to cents only after adding.  Sort
orders end with the group key, so ties have one answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.functions.sketches import approx_distinct
from tillroll.operators.joins import bounded_broadcast, lookup
from tillroll.operators.lines import priced_lines, with_cost


def _total(col: str = "net") -> Column:
    return F.sum(col)


def _cents(c: Column) -> Column:
    return M.as_double(M.round_money(c))


def revenue_by(lines: DataFrame, keys: list[str], name: str = "total_net_revenue") -> DataFrame:
    """Net revenue per group of ``keys``, rounded to cents, highest first."""
    out = lines.groupBy(*keys).agg(_cents(_total()).alias(name))
    return out.orderBy(F.col(name).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def revenue_by_region(fact: DataFrame, store: DataFrame, promotion: DataFrame) -> DataFrame:
    """Total net revenue per store region, highest first; unknown stores form the null region."""
    lines = lookup(priced_lines(fact, promotion), store, "store_id", ["region"])
    return revenue_by(lines, ["region"])


def revenue_by_category(fact: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Total net revenue per product category, highest first."""
    lines = lookup(priced_lines(fact, promotion), product, "product_id", ["category"])
    return revenue_by(lines, ["category"])


def revenue_by_store(fact: DataFrame, promotion: DataFrame) -> DataFrame:
    """Net revenue per store id present in the fact, null id included."""
    return revenue_by(priced_lines(fact, promotion), ["store_id"])


def margin_by_category(fact: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Net revenue, gross margin and margin ratio per category, highest margin first."""
    lines = with_cost(priced_lines(fact, promotion), product, ("category",))
    sums = lines.groupBy("category").agg(F.sum("net").alias("_net"), F.sum("margin").alias("_margin"))
    out = sums.select(
        "category",
        _cents(F.col("_net")).alias("total_net_revenue"),
        _cents(F.col("_margin")).alias("gross_margin"),
        M.as_double(M.ratio_half_up(F.col("_margin"), F.col("_net"), 4)).alias("gross_margin_pct"),
    )
    return out.orderBy(F.col("gross_margin").desc_nulls_last(), F.col("category").asc_nulls_last())


def avg_basket_value(fact: DataFrame, promotion: DataFrame) -> DataFrame:
    """Mean net revenue per sales line over the whole fact (a basket is one line)."""
    lines = priced_lines(fact, promotion)
    agg = lines.agg(F.sum("net").alias("_s"), F.count("net").alias("_n"))
    return agg.select(M.as_double(M.mean_half_up(F.col("_s"), F.col("_n"), 2)).alias("avg_basket_value"))


def daily_revenue(fact: DataFrame, promotion: DataFrame) -> DataFrame:
    """Net revenue per sale date, oldest first; days without lines are absent."""
    out = priced_lines(fact, promotion).groupBy("transaction_date").agg(
        _cents(_total()).alias("daily_net_revenue")
    )
    return out.orderBy("transaction_date")


def top_stores(fact: DataFrame, store: DataFrame, promotion: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest net revenue, with their attributes.

    Totals are formed first; only the k winning rows are decorated with the
    store attributes.
    """
    totals = priced_lines(fact, promotion).groupBy("store_id").agg(_cents(_total()).alias("total_net_revenue"))
    best = totals.orderBy(F.col("total_net_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last()).limit(k)
    out = best.join(bounded_broadcast(store.select("store_id", "country", "region", "store_type")), "store_id", "left")
    return out.select("store_id", "total_net_revenue", "country", "region", "store_type").orderBy(
        F.col("total_net_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last()
    )


def promotion_performance(fact: DataFrame, promotion: DataFrame, no_promotion: str = "no_promotion") -> DataFrame:
    """Lines, gross, discount and net per promotion type, with a no-promotion group."""
    lines = priced_lines(fact, promotion, types=True).withColumn(
        "promotion_type", F.coalesce(F.col("promotion_type"), F.lit(no_promotion))
    )
    out = lines.groupBy("promotion_type").agg(
        F.count("*").alias("transaction_lines"),
        _cents(F.sum("gross")).alias("gross_revenue"),
        _cents(F.sum("discount")).alias("total_discount"),
        _cents(F.sum("net")).alias("net_revenue"),
    )
    return out.orderBy(F.col("net_revenue").desc_nulls_last(), F.col("promotion_type"))


def revenue_by_loyalty_tier(fact: DataFrame, customer: DataFrame, promotion: DataFrame) -> DataFrame:
    """Net revenue per loyalty tier for known customers, highest first.

    The fact is first reduced to one row per customer, so only that much
    shuffles into the join with the large customer dimension; lines of
    unknown customers drop out in the inner join.
    """
    per_customer = (
        priced_lines(fact, promotion)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("net").alias("_net"))
    )
    joined = per_customer.join(customer.select("customer_id", "loyalty_tier"), "customer_id", "inner")
    out = joined.groupBy("loyalty_tier").agg(_cents(F.sum("_net")).alias("total_net_revenue"))
    return out.orderBy(F.col("total_net_revenue").desc_nulls_last(), F.col("loyalty_tier").asc_nulls_last())


def revenue_by_region_category(fact: DataFrame, store: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Lines, net revenue and gross margin per (region, category) pair."""
    lines = with_cost(priced_lines(fact, promotion), product, ("category",))
    lines = lookup(lines, store, "store_id", ["region"])
    out = lines.groupBy("region", "category").agg(
        F.count("*").alias("transaction_lines"),
        _cents(F.sum("net")).alias("total_net_revenue"),
        _cents(F.sum("margin")).alias("gross_margin"),
    )
    return out.orderBy(F.col("region").asc_nulls_last(), F.col("category").asc_nulls_last())


def _by_store_attribute(fact: DataFrame, store: DataFrame, promotion: DataFrame, attr: str) -> DataFrame:
    """Aggregate per store first, then roll the per-store rows up by ``attr``.

    The first step reduces the fact to one row per store id before any
    shuffle, so counting distinct stores needs no expansion of the lines.
    """
    per_store = priced_lines(fact, promotion).groupBy("store_id").agg(
        F.count("*").alias("_lines"),
        F.sum("net").alias("_net"),
        F.count("net").alias("_priced"),
    )
    decorated = per_store.join(bounded_broadcast(store.select("store_id", attr)), "store_id", "left")
    return decorated.groupBy(attr).agg(
        F.count("store_id").alias("stores_with_sales"),
        F.sum("_lines").alias("transaction_lines"),
        F.sum("_net").alias("_net"),
        F.sum("_priced").alias("_priced"),
    )


def revenue_by_country(fact: DataFrame, store: DataFrame, promotion: DataFrame) -> DataFrame:
    """Net revenue, active stores and lines per store country, highest revenue first."""
    g = _by_store_attribute(fact, store, promotion, "country")
    out = g.select("country", "stores_with_sales", "transaction_lines", _cents(F.col("_net")).alias("total_net_revenue"))
    return out.orderBy(F.col("total_net_revenue").desc_nulls_last(), F.col("country").asc_nulls_last())


def store_type_performance(fact: DataFrame, store: DataFrame, promotion: DataFrame) -> DataFrame:
    """Stores with sales, lines, net revenue and mean line value per store type."""
    g = _by_store_attribute(fact, store, promotion, "store_type")
    out = g.select(
        "store_type",
        "stores_with_sales",
        "transaction_lines",
        _cents(F.col("_net")).alias("total_net_revenue"),
        M.as_double(M.mean_half_up(F.col("_net"), F.col("_priced"), 2)).alias("avg_line_value"),
    )
    return out.orderBy(F.col("total_net_revenue").desc_nulls_last(), F.col("store_type").asc_nulls_last())


def negative_margin_products(fact: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Products whose net revenue is below their cost over all their lines."""
    known = product.where(F.col("unit_cost").isNotNull()).select("product_id", "category", "brand", "unit_cost")
    lines = priced_lines(fact, promotion).join(bounded_broadcast(known), "product_id", "inner")
    lines = lines.withColumn("margin", F.col("net") - M.line_cost())
    g = lines.groupBy("product_id", "category", "brand").agg(
        F.count("*").alias("transaction_lines"),
        F.sum("net").alias("_net"),
        F.sum("margin").alias("_margin"),
    )
    out = g.where(F.col("_margin") < 0).select(
        "product_id",
        "category",
        "brand",
        "transaction_lines",
        _cents(F.col("_net")).alias("total_net_revenue"),
        _cents(F.col("_margin")).alias("gross_margin"),
    )
    return out.orderBy(F.col("gross_margin").asc_nulls_last(), F.col("product_id"))


def monthly_revenue_by_category(fact: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Net revenue and units per calendar month and product category."""
    lines = lookup(priced_lines(fact, promotion), product, "product_id", ["category"])
    lines = lines.withColumn("month", F.trunc("transaction_date", "month"))
    out = lines.groupBy("month", "category").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        _cents(F.sum("net")).alias("total_net_revenue"),
    )
    return out.orderBy("month", F.col("category").asc_nulls_last())


def top_brands_by_category(fact: DataFrame, product: DataFrame, promotion: DataFrame, k: int = 3) -> DataFrame:
    """The k brands with the highest net revenue within each category.

    Lines are summed per (category, brand) first; the ranking window then runs
    over at most one row per product brand, never over raw lines.
    """
    branded = product.where(F.col("brand").isNotNull()).select("product_id", "category", "brand")
    lines = priced_lines(fact, promotion).join(bounded_broadcast(branded), "product_id", "inner")
    totals = lines.groupBy("category", "brand").agg(F.sum("net").alias("_net"))
    w = Window.partitionBy("category").orderBy(F.col("_net").desc_nulls_last(), F.col("brand"))
    ranked = totals.withColumn("brand_rank", F.row_number().over(w)).where(F.col("brand_rank") <= k)
    return ranked.select(
        "category", F.col("brand_rank").cast("int").alias("brand_rank"), "brand", _cents(F.col("_net")).alias("total_net_revenue")
    ).orderBy(F.col("category").asc_nulls_last(), "brand_rank")


def approx_customers_per_store(fact: DataFrame) -> DataFrame:
    """Approximate distinct customers and exact line count per store."""
    out = fact.groupBy("store_id").agg(
        approx_distinct("customer_id").alias("customers_approx"),
        F.count("*").alias("transaction_lines"),
    )
    return out.orderBy(F.col("store_id").asc_nulls_last())


def daily_active_customers_approx(fact: DataFrame) -> DataFrame:
    """Approximate distinct buying customers and exact lines per sale date."""
    out = fact.groupBy("transaction_date").agg(
        approx_distinct("customer_id").alias("customers_approx"),
        F.count("*").alias("transaction_lines"),
    )
    return out.orderBy("transaction_date")


def normalized_tier(tier: Column) -> Column:
    """A loyalty tier with surrounding blanks removed and in lower case."""
    return F.lower(F.trim(tier))


def revenue_by_normalized_tier(fact: DataFrame, customer: DataFrame, promotion: DataFrame) -> DataFrame:
    """Net revenue and customers per loyalty tier after reconciling case and blanks.

    Stored tiers such as 'Gold', ' gold' and 'gold' form one group here; known
    customers only.  The fact is reduced to one row per customer before the
    join with the customer dimension.
    """
    per_customer = (
        priced_lines(fact, promotion)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("net").alias("_net"))
    )
    tiers = customer.select("customer_id", normalized_tier(F.col("loyalty_tier")).alias("loyalty_tier"))
    joined = per_customer.join(tiers, "customer_id", "inner")
    out = joined.groupBy("loyalty_tier").agg(
        F.count("*").alias("customers"), _cents(F.sum("_net")).alias("total_net_revenue")
    )
    return out.orderBy(F.col("total_net_revenue").desc_nulls_last(), F.col("loyalty_tier").asc_nulls_last())


def promotion_lift_by_category(fact: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Mean net revenue per line with and without a known promotion, per category.

    ``lift`` is the promoted mean over the unpromoted mean (4 places), null
    when either side has no priced line or the unpromoted mean is 0.
    """
    lines = lookup(priced_lines(fact, promotion), product, "product_id", ["category"])
    promoted = F.col("_promotion_matched")
    g = lines.groupBy("category").agg(
        F.count_if(promoted).alias("promoted_lines"),
        F.count_if(~promoted).alias("unpromoted_lines"),
        F.sum(F.when(promoted, F.col("net"))).alias("_pn"),
        F.count(F.when(promoted, F.col("net"))).alias("_pc"),
        F.sum(F.when(~promoted, F.col("net"))).alias("_un"),
        F.count(F.when(~promoted, F.col("net"))).alias("_uc"),
    )
    # lift = (pn / pc) / (un / uc) = (pn * uc) / (un * pc), exact before rounding
    lift = M.ratio_half_up(F.col("_pn") * F.col("_uc"), F.col("_un") * F.col("_pc"), 4)
    return g.select(
        "category",
        "promoted_lines",
        "unpromoted_lines",
        M.as_double(M.mean_half_up(F.col("_pn"), F.col("_pc"), 2)).alias("avg_promoted_line"),
        M.as_double(M.mean_half_up(F.col("_un"), F.col("_uc"), 2)).alias("avg_unpromoted_line"),
        M.as_double(F.when(F.col("_pc") > 0, lift)).alias("lift"),
    ).orderBy(F.col("category").asc_nulls_last())
