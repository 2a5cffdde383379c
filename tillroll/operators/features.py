"""One row of churn features per customer, in a single aggregation pass.

The lines of every customer (guest lines excluded) are reduced by one
``groupBy(customer_id).agg(...)`` holding all spend, promotion, diversity,
attribute and span measures; ratios and recency are derived from those totals
afterwards.  The loyalty tier is attached after the aggregate, so the large
customer dimension joins one row per customer, never the lines.  The
snapshot date is the latest sale date in the data, never the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.functions.sketches import approx_distinct
from tillroll.operators.joins import lookup
from tillroll.operators.lines import MEASURES, PROMO_HIT, measured_lines, with_discount

CHURN_DAYS = 60

SPEND = [
    "total_gross_revenue",
    "total_discount",
    "total_revenue",
    "total_cost",
    "total_gross_margin",
    "total_quantity",
    "transaction_count",
]
AFFINITY = ["promoted_transaction_count", "avg_discount_pct"]
DIVERSITY = ["distinct_categories", "distinct_brands", "distinct_stores", "distinct_promotion_types"]
ATTRIBUTES = ["loyalty_tier", "primary_region"]
SPAN = ["first_purchase_date", "last_purchase_date"]
RATIOS = ["avg_transaction_value", "gross_margin_pct", "promo_transaction_pct"]
RECENCY = ["customer_tenure_days", "days_since_last_purchase", "churn_label"]
FEATURE_COLUMNS = ["customer_id"] + SPEND + AFFINITY + DIVERSITY + ATTRIBUTES + SPAN + RATIOS + RECENCY

_SUMS = {
    "total_gross_revenue": "gross_revenue",
    "total_discount": "discount_amount",
    "total_revenue": "net_revenue",
    "total_cost": "cost",
    "total_gross_margin": "gross_margin",
}
_DISTINCT = dict(zip(DIVERSITY, ["category", "brand", "store_id", "promotion_type"], strict=True))


def snapshot_date(fact: DataFrame) -> DataFrame:
    """One row: the latest transaction date over all lines (null if empty)."""
    return fact.agg(F.max("transaction_date").alias("snapshot_date"))


def by_customer(lines: DataFrame) -> DataFrame:
    """Buying customers' lines, each customer's in one task.

    An aggregate with sets or sketches sorts its input once a task meets many
    customers.  Narrow lines are cheaper to move than its partial results, and
    tasks of bounded size sort in memory.
    """
    return lines.where(F.col("customer_id").isNotNull()).repartition("customer_id")


def customer_lines(
    fact: DataFrame, store: DataFrame | None, product: DataFrame | None, promotion: DataFrame | None
) -> DataFrame:
    """Buying customers' lines with the attributes and rounded measures features need.

    A dimension given as None is not joined and leaves its attributes null.
    """
    lines = fact.where(F.col("customer_id").isNotNull())
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    if promotion is not None:
        lines = with_discount(lines, promotion, types=True)
    else:
        lines = lines.withColumns({"discount_pct": number, "promotion_type": text, PROMO_HIT: F.lit(False)})
    if product is not None:
        lines = lookup(lines, product, "product_id", ["category", "brand", "unit_cost"])
    else:
        lines = lines.withColumns({"category": text, "brand": text, "unit_cost": number})
    lines = lookup(lines, store, "store_id", ["region"]) if store is not None else lines.withColumn("region", text)
    return measured_lines(lines)


def enriched_customer_lines(enriched: DataFrame) -> DataFrame:
    """Buying customers' lines of a stored wide sales table, measures as decimals."""
    lines = enriched.where(F.col("customer_id").isNotNull())
    lines = lines.withColumn(PROMO_HIT, F.col("promotion_type").isNotNull())
    return lines.withColumns({m: M.money_total(m) for m in MEASURES})


def _distinct(c: str, exact: bool) -> Column:
    if exact:
        return F.size(F.collect_set(c)).cast("long")
    return approx_distinct(c)


def customer_aggregates(lines: DataFrame, exact_distinct: bool = False) -> DataFrame:
    """All per-customer totals in one aggregate.

    Exact distinct counts keep a set per customer; each set is bounded by the
    size of a fixed dimension (categories, brands, stores, promotion types).
    Approximate counts use HLL sketches, exact while small and bounded in size.
    """
    aggs = [
        *_totals(),
        *[_distinct(source, exact_distinct).alias(name) for name, source in _DISTINCT.items()],
        _first_region().getField("region").alias("primary_region"),
    ]
    if "loyalty_tier" in lines.columns:
        aggs.append(F.first("loyalty_tier", ignorenulls=True).alias("loyalty_tier"))
    return _rounded(lines.groupBy("customer_id").agg(*aggs))


def aggregates_at(lines: DataFrame, snapshots: list[dt.date]) -> DataFrame:
    """The exact totals of ``customer_aggregates`` over the lines up to each snapshot.

    Lines are added up once, between one snapshot and the next; running totals
    over these few rows of a customer serve all snapshots.  Lines should come
    from ``by_customer``, so that nothing moves again.
    """
    days = [F.lit(d) for d in sorted(snapshots)]
    lines = lines.withColumn("_from", F.coalesce(*[F.when(F.col("transaction_date") <= d, d) for d in days])).where(F.col("_from").isNotNull())
    sets = [F.collect_set(source).alias(name) for name, source in _DISTINCT.items()]
    parts = lines.groupBy("customer_id", "_from").agg(*_totals(), *sets, _first_region().alias("_first"))
    ordered = Window.partitionBy("customer_id").orderBy("_from")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    span = {"first_purchase_date": F.min, "last_purchase_date": F.max}
    added = [c for c in parts.columns if c not in {"customer_id", "_from", "_first", *_DISTINCT}]
    running = parts.select(
        "customer_id",
        "_from",
        F.lead("_from").over(ordered).alias("_until"),
        *[span.get(c, F.sum)(c).over(so_far).alias(c) for c in added],
        *[F.size(F.array_distinct(F.flatten(F.collect_list(c).over(so_far)))).cast("long").alias(c) for c in _DISTINCT],
        F.min("_first").over(so_far).getField("region").alias("primary_region"),
    )
    valid = F.filter(F.array(*days), lambda d: (d >= F.col("_from")) & F.coalesce(d < F.col("_until"), F.lit(True)))
    return _rounded(running.withColumn("snapshot_date", F.explode(valid)).drop("_from", "_until"))


def _totals() -> list[Column]:
    return [
        *[F.sum(src).alias(f"_{name}") for name, src in _SUMS.items()],
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.count("*").alias("transaction_count"),
        F.count_if(F.col(PROMO_HIT)).alias("promoted_transaction_count"),
        F.sum(M.discount_rate()).alias("_discount_sum"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
    ]


def _first_region() -> Column:
    """Aggregate: time and region of the earliest line with a known region."""
    return F.min(F.when(F.col("region").isNotNull(), F.struct(F.col("transaction_ts").alias("ts"), F.col("region"))))


def _rounded(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: M.round_money(F.col(f"_{name}")) for name in _SUMS}
    ).withColumn("avg_discount_pct", M.ratio_half_up(F.col("_discount_sum"), F.col("transaction_count"), 4))


def derive_features(
    agg: DataFrame, snapshot: DataFrame | None, customer: DataFrame | None = None, churn_days: int = CHURN_DAYS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Ratios, recency and label from the totals; tier from ``customer`` if given.

    Without ``snapshot`` the rows carry their own ``snapshot_date``.  Columns in
    ``keep`` are returned as well.
    """
    out = agg
    if customer is not None:
        out = out.join(customer.select("customer_id", "loyalty_tier"), "customer_id", "left")
    elif "loyalty_tier" not in out.columns:
        out = out.withColumn("loyalty_tier", F.lit(None).cast("string"))
    if snapshot is not None:
        out = out.crossJoin(F.broadcast(snapshot))
    recency = F.datediff(F.col("snapshot_date"), F.col("last_purchase_date"))
    out = out.withColumns({
        "avg_transaction_value": M.ratio_half_up(F.col("total_revenue"), F.col("transaction_count"), 2),
        "gross_margin_pct": M.ratio_half_up(F.col("total_gross_margin"), F.col("total_revenue"), 4),
        "promo_transaction_pct": M.ratio_half_up(F.col("promoted_transaction_count"), F.col("transaction_count"), 4),
        "customer_tenure_days": F.datediff(F.col("snapshot_date"), F.col("first_purchase_date")).cast("int"),
        "days_since_last_purchase": recency.cast("int"),
        "churn_label": (recency > F.lit(churn_days)).cast("int"),
    })
    doubles = list(_SUMS) + ["avg_discount_pct"] + RATIOS
    return out.select(
        *keep, *[M.as_double(F.col(c)).alias(c) if c in doubles else F.col(c) for c in FEATURE_COLUMNS]
    )


def customer_features(
    fact: DataFrame,
    store: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    promotion: DataFrame,
    exact_distinct: bool = False,
) -> DataFrame:
    """The full feature row per buying customer from the raw fact and dimensions."""
    lines = customer_lines(by_customer(fact), store, product, promotion)
    agg = customer_aggregates(lines, exact_distinct)
    return derive_features(agg, snapshot_date(fact), customer)


def features_from_enriched(enriched: DataFrame, exact_distinct: bool = False) -> DataFrame:
    """The full feature row per buying customer from a stored wide sales table."""
    agg = customer_aggregates(enriched_customer_lines(enriched), exact_distinct)
    return derive_features(agg, snapshot_date(enriched))


def customer_purchase_span(fact: DataFrame) -> DataFrame:
    """First and last purchase date per buying customer."""
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
    )


def recency_churn_label(fact: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Tenure, recency and the strict ``> churn_days`` label per buying customer."""
    span = customer_purchase_span(fact).crossJoin(F.broadcast(snapshot_date(fact)))
    recency = F.datediff(F.col("snapshot_date"), F.col("last_purchase_date"))
    return span.select(
        "customer_id",
        F.datediff(F.col("snapshot_date"), F.col("first_purchase_date")).cast("int").alias("customer_tenure_days"),
        recency.cast("int").alias("days_since_last_purchase"),
        (recency > F.lit(churn_days)).cast("int").alias("churn_label"),
    )


def label_distribution(labels: DataFrame) -> DataFrame:
    """Customers per churn label value, in label order."""
    return labels.groupBy("churn_label").agg(F.count("*").alias("customers")).orderBy("churn_label")


def churn_by(features: DataFrame, attribute: str) -> DataFrame:
    """Customers, churn rate and mean total revenue per value of ``attribute``."""
    g = features.groupBy(attribute).agg(
        F.count("*").alias("customers"),
        F.sum("churn_label").alias("_churned"),
        F.sum(M.money_total("total_revenue")).alias("_rev"),
        F.count("total_revenue").alias("_rev_n"),
    )
    return g.select(
        attribute,
        "customers",
        M.as_double(M.ratio_half_up(F.col("_churned"), F.col("customers"), 4)).alias("churn_rate"),
        M.as_double(M.ratio_half_up(F.col("_rev"), F.col("_rev_n"), 2)).alias("avg_total_revenue"),
    ).orderBy(F.col(attribute).asc_nulls_last())


def _feature_view(
    fact: DataFrame,
    columns: list[str],
    store: DataFrame | None = None,
    product: DataFrame | None = None,
    promotion: DataFrame | None = None,
    customer: DataFrame | None = None,
    exact_distinct: bool = False,
    dated: bool = False,
) -> DataFrame:
    """Some of the feature columns; Catalyst prunes the aggregates left unused.

    Only the dimensions given are joined, and only ``dated`` views look up the
    latest sale date.
    """
    agg = customer_aggregates(customer_lines(fact, store, product, promotion), exact_distinct)
    if not dated:
        agg = agg.withColumn("snapshot_date", F.lit(None).cast("date"))
    return derive_features(agg, snapshot_date(fact) if dated else None, customer).select("customer_id", *columns)


def customer_spend(fact: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Money totals, units and line count per customer from the rounded line measures."""
    return _feature_view(fact, SPEND, product=product, promotion=promotion)


def customer_promotion_affinity(fact: DataFrame, promotion: DataFrame) -> DataFrame:
    """Lines with a known promotion and mean discount over all lines, per customer."""
    return _feature_view(fact, AFFINITY, promotion=promotion)


def customer_diversity(
    fact: DataFrame, product: DataFrame, promotion: DataFrame, exact: bool = False
) -> DataFrame:
    """Distinct categories, brands, stores and promotion types per customer."""
    return _feature_view(fact, DIVERSITY, product=product, promotion=promotion, exact_distinct=exact)


def customer_attributes(fact: DataFrame, store: DataFrame, customer: DataFrame) -> DataFrame:
    """Loyalty tier as stored and the region of the earliest purchase, per customer."""
    return _feature_view(fact, ATTRIBUTES, store=store, customer=customer)


def customer_ratios(fact: DataFrame, product: DataFrame, promotion: DataFrame) -> DataFrame:
    """Revenue per line, margin over revenue and promoted share, per customer."""
    return _feature_view(fact, RATIOS, product=product, promotion=promotion)


def customer_rfm(fact: DataFrame, promotion: DataFrame) -> DataFrame:
    """Days since the last purchase, lines and revenue per customer."""
    columns = ["days_since_last_purchase", "transaction_count", "total_revenue"]
    return _feature_view(fact, columns, promotion=promotion, dated=True)
