"""The whole data set as named catalogue tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import enrich as En
from tillroll.operators import features as Ft
from tillroll.sources.sinks import overwrite_named_table
from tillroll.sources.tables import Star


def refresh_named_tables(spark: SparkSession, star: Star, database: str, out_dir: str) -> DataFrame:
    """Save the star, the wide sales and the customer features by name; count what is read back.

    Each step reads its inputs by name.  ``out_dir`` must be new for every run:
    a table switches to its new files once they are written, so a rerun after
    a stopped run leaves the same seven tables.
    """
    location = os.path.join(out_dir, "database").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")

    def save(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        return overwrite_named_table(df, f"{database}.{name}", os.path.join(out_dir, name), partition_by)

    save(star.store, "dim_store")
    save(star.product, "dim_product")
    save(star.customer, "dim_customer")
    save(star.promotion, "dim_promotion")
    save(star.fact, "fact_sales", "transaction_date")
    named = Star.named(spark, database)
    wide = save(
        En.enrich_sales(named.fact, named.store, named.product, named.customer, named.promotion), "fact_sales_enriched", "transaction_date"
    )
    save(Ft.features_from_enriched(wide), "ml_customer_features")

    def size(name: str) -> DataFrame:
        table = spark.table(f"{database}.{name}")
        return table.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).cast("int").alias("column_count")
        )

    names = ["dim_store", "dim_product", "dim_customer", "dim_promotion", "fact_sales", "fact_sales_enriched", "ml_customer_features"]
    return reduce(DataFrame.unionByName, map(size, names))
