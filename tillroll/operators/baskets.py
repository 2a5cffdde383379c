"""Till orders as baskets: their size and value, products bought together, and
product recommendations drawn from those links.

Everything starts from one shuffle by order.  Orders are small (a till prints
at most a few hundred lines), so a basket's products fit in one array and its
pairs are formed row by row, with partial counts before the second shuffle.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.operators.joins import BROADCAST_LIMIT_BYTES, BROADCAST_LIMIT_ROWS
from tillroll.operators.lines import priced_lines
from tillroll.sources.workspace import pinned

#: Fewest common orders that link two products.
MIN_TOGETHER = 3
#: Fewest common orders, and least share of all orders, of a frequent set of products.
SET_ORDERS, SET_SHARE = 5, "0.0005"
#: Least lift of a link that recommendations follow.
MIN_LIFT = 2.0
#: Products recommended to a customer at most.
RECOMMENDED = 5


def first_deliveries(order_lines: DataFrame) -> DataFrame:
    """One row per (order, line number): the delivery that arrived first.

    Rows are spread by order alone, so later aggregates by order need no
    further shuffle.
    """
    rest = ["ingested_at", "product_id", "promotion_id", "quantity", "unit_price"]
    first = order_lines.repartition("order_id").groupBy("order_id", "line_no").agg(F.min(F.struct(*rest)).alias("_first"))
    return first.select("order_id", "line_no", *[F.col(f"_first.{c}").alias(c) for c in rest])


def basket_by_order(order_lines: DataFrame, promotion: DataFrame) -> DataFrame:
    """Lines, distinct products, units and net value of every till order.

    Returns subtract from units and value.  Later or repeated deliveries of a
    line change nothing.  The value is null when no line has a price.
    """
    lines = priced_lines(first_deliveries(order_lines), promotion)
    return lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.size(F.collect_set("product_id")).cast("long").alias("products"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        M.as_double(M.round_money(F.sum("net"))).alias("basket_value"),
    )


def basket_products(order_lines: DataFrame) -> DataFrame:
    """``(order_id, products)``: the sorted distinct products that each order bought.

    Lines with no positive quantity (voids and returns) buy nothing.
    """
    bought = order_lines.where(F.col("quantity") > 0)
    return bought.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))


def products_bought_together(order_lines: DataFrame, min_together: int = MIN_TOGETHER) -> DataFrame:
    """Pairs of products that at least ``min_together`` orders share, with their lift.

    Lift compares the common orders with what independent purchases would
    give: above 1 the products attract each other.
    """
    baskets = basket_products(order_lines)
    singles = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    orders = baskets.agg(F.count("*").alias("_n"))
    firsts = baskets.select(F.posexplode("products").alias("_at", "product_a"), "products")
    pairs = firsts.select("product_a", F.explode(F.slice("products", F.col("_at") + 2, F.size("products"))).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    counted = counted.where(F.col("orders_together") >= min_together)
    for side in ("a", "b"):
        counted = counted.join(singles.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    # Doubles, as products of order counts pass the range of a long.
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.crossJoin(F.broadcast(orders)).select(
        "product_a",
        "product_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together").cast("double") * F.col("_n") / expected).alias("lift"),
    )


def frequent_baskets(order_lines: DataFrame, min_orders: int = SET_ORDERS, min_share: str = SET_SHARE, least_size: int = 3) -> DataFrame:
    """All sets of ``least_size`` or more products that enough orders contain together.

    Frequent pattern growth first counts products, then grows sets from the
    orders that hold them, so sets of rare products are never formed.
    """
    baskets = basket_products(order_lines)
    n = baskets.count()
    needed = max(min_orders, math.ceil(Fraction(min_share) * n))
    # Half an order less keeps rounding from asking for one order too many.
    model = FPGrowth(itemsCol="products", minSupport=min(1.0, (needed - 0.5) / max(n, 1))).fit(baskets)
    sets = model.freqItemsets.where((F.size("items") >= least_size) & (F.col("freq") >= needed))
    return sets.select(
        F.sort_array("items").alias("products"), F.size("items").alias("size"), F.col("freq").alias("orders_together"),
        (F.col("freq") / F.lit(n)).alias("support"))


def recommend_products(
    order_lines: DataFrame, links: DataFrame, min_lift: float = MIN_LIFT, top: int = RECOMMENDED, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Up to ``top`` products per customer that go with their purchases and are new to them.

    ``links`` comes from ``products_bought_together``.  The score of a product
    is the largest share of orders with one bought product that also hold it.
    Of each bought product's links, best first, only the ``top`` first ones new
    to the customer can be recommended, so no others become rows.  Purchases are
    spread by customer once.  The best links of each product, within
    ``limit_bytes``, go to every task; the few purchases whose customer owns
    nearly all of these are joined with the product's further links.
    """
    strong = links.where(F.col("lift") >= min_lift)
    directed = strong.select(
        F.explode(F.array(
            F.struct(F.col("product_a").alias("bought"), F.col("product_b").alias("product_id"), F.col("orders_a").alias("orders")),
            F.struct(F.col("product_b").alias("bought"), F.col("product_a").alias("product_id"), F.col("orders_b").alias("orders")),
        )).alias("_l"),
        "orders_together",
    ).select("_l.bought", "_l.product_id", (F.col("orders_together") / F.col("_l.orders")).alias("score"))
    best_first = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "product_id")))
    offers = pinned(directed.groupBy("bought").agg(best_first.alias("_o")).select(
        "bought", F.col("_o.product_id").alias("_ids"), F.col("_o.minus").alias("_minus")))
    products, longest = offers.agg(F.count("*"), F.coalesce(F.max(F.size("_ids")), F.lit(0))).first()
    reach = max(top, limit_bytes // (16 * max(products, 1)))
    heads = offers.select("bought", *[F.slice(c, 1, reach).alias(c) for c in ("_ids", "_minus")], (F.size("_ids") > reach).alias("_more"))

    bought = order_lines.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))
    # A fixed number of tasks, as every purchase grows into several candidates.
    tasks = int(order_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owned = bought.select("customer_id", F.col("product_id").alias("bought")).distinct().repartition(tasks, "customer_id")
    owned = owned.groupBy("customer_id").agg(F.collect_list("bought").alias("_has"))
    owned = owned.select("customer_id", "_has", F.explode("_has").alias("bought"))
    near = _new_offers(owned.join(F.broadcast(heads) if products <= BROADCAST_LIMIT_ROWS else heads, "bought"), top)
    found = _best(_candidates(near, top), top)
    if longest > reach:
        short = near.where(F.col("_more") & (F.size("_new") < top)).select("customer_id", "_has", "bought")
        further = _new_offers(short.join(offers.where(F.size("_ids") > reach).hint("merge"), "bought"), top)
        found = _best(found.unionByName(_best(_candidates(further, top), top)).drop("rank"), top)
    return found.select("customer_id", "rank", "product_id", F.col("_why.score").alias("score"), (-F.col("_why.neg_bought")).alias("because_of"))


def _new_offers(purchases: DataFrame, top: int) -> DataFrame:
    """Add ``_new``: the first ``top`` products among ``_ids`` that are not in ``_has``."""
    near = F.slice("_ids", F.lit(1), F.size("_has") + top)
    return purchases.withColumn("_new", F.slice(F.array_except(near, F.col("_has")), 1, top))


def _candidates(purchases: DataFrame, top: int) -> DataFrame:
    """One row per purchase and offered new product, with the reason for it."""

    def offer(i: int):
        product = F.get("_new", F.lit(i))
        score = -F.get("_minus", (F.array_position("_ids", product) - 1).cast("int"))
        return F.struct(product.alias("product_id"), F.struct(score.alias("score"), (-F.col("bought")).alias("neg_bought")).alias("_why"))

    offers = F.explode(F.array(*[offer(i) for i in range(top)])).alias("_o")
    return purchases.select("customer_id", offers).select("customer_id", "_o.*").where(F.col("product_id").isNotNull())


def _best(candidates: DataFrame, top: int) -> DataFrame:
    """The ``top`` products per customer by their strongest reason, ranked."""
    whys = candidates.groupBy("customer_id", "product_id").agg(F.max("_why").alias("_why"))
    order = Window.partitionBy("customer_id").orderBy(F.col("_why.score").desc(), F.col("product_id"))
    return whys.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
