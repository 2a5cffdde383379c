"""Build and store the generated star schema.

Sizes are parameters.  Dimensions are written whole and unpartitioned; the fact
(with churn injected) is written partitioned by sale date.  The summary lists
the rows read back per table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import generate as G
from tillroll.sources.schema import SCHEMAS
from tillroll.sources.sinks import overwrite_table, read_back


@dataclass(frozen=True)
class StarSizes:
    stores: int = 200
    products: int = 5000
    customers: int = 200_000_000
    promotions: int = 50
    sales: int = 100_000_000
    hot_share: float = 0.5
    promoted_share: float = 0.3
    churn_fraction: float = 0.2
    churn_cutoff: str = "2024-07-01"


def generate_star(spark: SparkSession, sizes: StarSizes) -> dict[str, DataFrame]:
    """The five generated tables, churn already injected into the fact."""
    fact_schema = SCHEMAS["fact_sales"]
    gen_fields = [f for f in fact_schema.fields if f.name != "ingested_at"]
    sales = G.gen_sales(
        spark,
        sizes.sales,
        sizes.stores,
        sizes.products,
        sizes.customers,
        sizes.promotions,
        sizes.hot_share,
        sizes.promoted_share,
        schema=T.StructType(gen_fields),
    )
    return {
        "dim_store": G.gen_stores(spark, sizes.stores, SCHEMAS["dim_store"]),
        "dim_product": G.gen_products(spark, sizes.products, schema=SCHEMAS["dim_product"]),
        "dim_customer": G.gen_customers(
            spark, sizes.customers, G.partitions_for(sizes.customers), SCHEMAS["dim_customer"]
        ),
        "dim_promotion": G.gen_promotions(spark, sizes.promotions, schema=SCHEMAS["dim_promotion"]),
        "fact_sales": G.inject_churn(sales, sizes.churn_fraction, sizes.churn_cutoff),
    }


def build_star_schema(spark: SparkSession, sizes: StarSizes, out_dir: str) -> DataFrame:
    """Generate and store all five tables; one row per table with its stored rows."""
    parts = []
    for name, df in generate_star(spark, sizes).items():
        partition = "transaction_date" if name == "fact_sales" else None
        path = overwrite_table(df, os.path.join(out_dir, name), partition)
        back = read_back(spark, path, schema=df.schema)
        parts.append(back.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
