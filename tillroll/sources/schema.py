"""Declared schemas of the retail star schema.

Every table is read with its declared schema rather than an inferred one, so a
delivered file whose columns or types differ is caught before any work runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_STORE = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("store_type", T.StringType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("unit_cost", T.DoubleType()),
])

DIM_PROMOTION = T.StructType([
    T.StructField("promotion_id", T.LongType()),
    T.StructField("promotion_type", T.StringType()),
    T.StructField("discount_pct", T.DoubleType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("loyalty_tier", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

FACT_SALES = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("promotion_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("transaction_ts", T.TimestampType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FACT_ORDER_LINE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("promotion_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("ordered_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SCHEMAS = {
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "dim_promotion": DIM_PROMOTION,
    "dim_customer": DIM_CUSTOMER,
    "fact_sales": FACT_SALES,
    "fact_order_line": FACT_ORDER_LINE,
}

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]


def same_columns(actual: T.StructType, declared: T.StructType) -> bool:
    """True when names and types agree, in order; nullability is ignored."""
    a = [(f.name, f.dataType) for f in actual.fields]
    d = [(f.name, f.dataType) for f in declared.fields]
    return a == d
