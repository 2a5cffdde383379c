"""Running revenue totals maintained by streaming aggregation.

Spark keeps the running decimal sums per key in its checkpointed state store
and emits the changed keys every micro-batch (update mode).  The
stored table has one partition per key, and each micro-batch overwrites the
partitions of the keys it changed, so every key has exactly one current row and
a replayed batch writes the same rows again.  There is no watermark: a line of any lateness still
counts toward its own key, and the state holds one row per key only.
Partial sums are formed in every task before the state shuffle, so a hot key
costs one row per task, not one per line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import money as M
from tillroll.operators.lines import priced_lines


def _run(totals: DataFrame, key: str, out_dir: str, name: str, available_now: bool) -> StreamingQuery:
    table = os.path.join(out_dir, "table")

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.repartition(key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        changed.partitionBy(key).parquet(table)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .queryName(name)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_revenue_stream(
    lines: DataFrame, promotion: DataFrame, out_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps net revenue per sale date current."""
    totals = priced_lines(lines, promotion).groupBy("transaction_date").agg(F.sum("net").alias("net"))
    return _run(totals, "transaction_date", out_dir, "daily_revenue_stream", available_now)


def daily_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current net revenue per sale date, rounded to cents."""
    cur = spark.read.parquet(os.path.join(out_dir, "table")).withColumn("transaction_date", F.to_date("transaction_date"))
    return cur.select(
        "transaction_date", M.as_double(M.round_money(F.col("net"))).alias("daily_net_revenue")
    ).orderBy("transaction_date")


def store_revenue_stream(
    lines: DataFrame, promotion: DataFrame, out_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps line counts and net revenue per store current."""
    totals = priced_lines(lines, promotion).groupBy("store_id").agg(
        F.count("*").alias("transaction_lines"), F.sum("net").alias("net")
    )
    return _run(totals, "store_id", out_dir, "store_revenue_stream", available_now)


def store_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current line count and net revenue per store id, null id included."""
    cur = spark.read.parquet(os.path.join(out_dir, "table")).withColumn("store_id", F.col("store_id").cast("long"))
    return cur.select(
        "store_id", "transaction_lines", M.as_double(M.round_money(F.col("net"))).alias("total_net_revenue")
    ).orderBy(F.col("total_net_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last())
