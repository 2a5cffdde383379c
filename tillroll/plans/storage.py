"""Jobs that store tables: loading the delivered fact, date-partitioned
rewrites, dimension tables and the validated split of the fact.

Each job writes under a folder it is given, replacing whole tables, and
returns what it read back, so a rerun after a stopped run gives the same
result and never holds rows of two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality as Q
from tillroll.sources.schema import FACT_COLUMNS
from tillroll.sources.sinks import files_per_value, overwrite_table, read_back
from tillroll.sources.tables import check_files, read_table, table_path

DIMENSIONS = ("dim_store", "dim_product", "dim_promotion", "dim_customer")


def load_fact_sales(spark: SparkSession, delivered: str, out_dir: str, files_per_date: int = 1) -> DataFrame:
    """Read delivered sales files with the declared schema and store them by date.

    A file whose columns or types differ raises before anything is written.
    Raise ``files_per_date`` where one date is too large for one file.
    """
    check_files(spark, delivered, "fact_sales")
    fact = read_table(spark, delivered, "fact_sales")
    path = overwrite_table(fact, os.path.join(out_dir, "fact_sales"), "transaction_date", files_per_date)
    return read_back(spark, path, schema=fact.schema).select(*FACT_COLUMNS)


def write_sales_partitioned(spark: SparkSession, fact: DataFrame, out_dir: str, files_per_date: int = 1) -> DataFrame:
    """Rewrite the fact partitioned by date; report lines and files per date.

    Each date is written by at most ``files_per_date`` tasks, one file each.
    """
    path = overwrite_table(fact, os.path.join(out_dir, "fact_sales_by_date"), "transaction_date", files_per_date)
    stored = read_back(spark, path, schema=fact.schema)
    lines = stored.groupBy("transaction_date").agg(F.count("*").alias("lines"))
    files = files_per_value(spark, path, "transaction_date").withColumn(
        "transaction_date", F.to_date("transaction_date")
    )
    return lines.join(files, "transaction_date", "left").select("transaction_date", "lines", "files").orderBy(
        "transaction_date"
    )


def read_date(spark: SparkSession, out_dir: str, day: str) -> DataFrame:
    """One sale date of the partitioned fact; only that partition is listed and read."""
    stored = read_back(spark, os.path.join(out_dir, "fact_sales_by_date"))
    return stored.where(F.col("transaction_date") == F.to_date(F.lit(day)))


def write_dimension_tables(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Store each dimension whole (rows and schema), read back and count."""
    parts = []
    for name in DIMENSIONS:
        dim = read_table(spark, table_path(folder, name), name)
        path = overwrite_table(dim, os.path.join(out_dir, name))
        back = read_back(spark, path)
        parts.append(
            back.agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(back.columns)).cast("int").alias("column_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_and_split(
    spark: SparkSession,
    fact: DataFrame,
    store: DataFrame,
    product: DataFrame,
    promotion: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Validate every line, store clean and quarantined lines, return all lines.

    The validated lines are written once; the clean table, the quarantine
    table and the returned rows are all read from that stored copy.
    """
    validated = Q.validate_fact_sales(fact, store, product, promotion)
    all_path = overwrite_table(validated, os.path.join(out_dir, "fact_sales_validated"))
    stored = read_back(spark, all_path)
    overwrite_table(stored.where(F.col("reject_reason").isNull()).drop("reject_reason"), os.path.join(out_dir, "fact_sales_clean"))
    overwrite_table(stored.where(F.col("reject_reason").isNotNull()), os.path.join(out_dir, "fact_sales_quarantine"))
    overwrite_table(Q.reason_counts(stored), os.path.join(out_dir, "fact_sales_reject_counts"))
    return stored.select(*FACT_COLUMNS, "reject_reason")
