"""Hourly net revenue per store region in event time, with a lateness allowance.

The watermark trails the latest sale time seen by ``lateness``; a window is
emitted once the watermark passes its end and is final from then on.  Spark
drops a line as late when it is older than the watermark in force at the
start of the previous micro-batch, so a line arriving in the same batch that
closes its window still counts.  The Parquet file sink records committed
files in its own log, so each window is written exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import money as M
from tillroll.operators.joins import lookup
from tillroll.operators.lines import priced_lines


def hourly_revenue_watermarked(
    lines: DataFrame,
    store: DataFrame,
    promotion: DataFrame,
    out_dir: str,
    lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of closed hourly (window, region) revenue rows."""
    priced = lookup(priced_lines(lines, promotion), store, "store_id", ["region"])
    windows = (
        priced.withWatermark("transaction_ts", lateness)
        .groupBy(F.window("transaction_ts", "1 hour"), "region")
        .agg(F.count("*").alias("transaction_lines"), F.sum("net").alias("net"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "region",
            "transaction_lines",
            M.as_double(M.round_money(F.col("net"))).alias("net_revenue"),
        )
    )
    writer = (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", os.path.join(out_dir, "windows"))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .queryName("hourly_revenue_watermarked")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def hourly_revenue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every closed window emitted so far."""
    return spark.read.parquet(os.path.join(out_dir, "windows")).orderBy("window_start", F.col("region").asc_nulls_last())
