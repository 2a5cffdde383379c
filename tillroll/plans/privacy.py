"""Removal of card numbers that are no longer needed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.sinks import overwrite_table, read_back
from tillroll.sources.tables import table_path

#: Customers whose last line is older than this are forgotten.
INACTIVE_DAYS = 180


def forget_inactive_customers(fact: DataFrame, order_lines: DataFrame, customer: DataFrame, out_dir: str, days: int = INACTIVE_DAYS) -> DataFrame:
    """Store both line tables and the customer table without the ids of inactive customers; returns the sales lines.

    Age counts from the latest line of either table.  Lines keep all other
    values, so no sales figure changes.  Customers without any line stay.
    ``out_dir`` must be a new folder, as earlier tables may still hold the ids.
    """
    spark = fact.sparkSession
    utc_date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("ordered_at") / 86400).cast("int"))
    dated = fact.select("customer_id", F.col("transaction_date").alias("day")).unionByName(order_lines.select("customer_id", utc_date.alias("day")))
    latest = dated.groupBy("customer_id").agg(F.max("day").alias("day"))
    final = latest.agg(F.max("day").alias("final"))
    path = overwrite_table(
        latest.where("customer_id is not null").crossJoin(F.broadcast(final)).where(F.datediff("final", "day") > days).select("customer_id"),
        os.path.join(out_dir, "forgotten"))
    forgotten = read_back(spark, path).withColumn("_gone", F.lit(True))

    def saved(lines: DataFrame, name: str) -> DataFrame:
        kept = lines.join(forgotten, "customer_id", "left").withColumn("customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id")))
        kept = kept.select(lines.columns)
        return read_back(spark, overwrite_table(kept, table_path(out_dir, name)), schema=kept.schema)

    saved(order_lines, "fact_order_line")
    overwrite_table(customer.join(forgotten, "customer_id", "left_anti").select(customer.columns), table_path(out_dir, "dim_customer"))
    return saved(fact, "fact_sales")
