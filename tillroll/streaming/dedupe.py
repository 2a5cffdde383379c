"""Streaming removal of re-delivered sales lines.

Each micro-batch first keeps the earliest arrival of every transaction id in
the batch, then drops ids already passed on by earlier batches.  Re-sends
arrive at most ``horizon_hours`` after the first delivery, so only earlier
output whose arrival falls within that horizon is consulted (the batch index
prunes older batch partitions).  First deliveries are appended to the clean
table under their batch id; a replayed batch replaces its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.quality import dedupe_fact_sales
from tillroll.sources.schema import FACT_COLUMNS, FACT_SALES
from tillroll.streaming.batch_log import BATCH, has_batches, read_log, write_batch

RESEND_HORIZON_HOURS = 72


def _recent_ids(spark: SparkSession, clean: str, index: str, batch_id: int, since_micros: int) -> DataFrame | None:
    if not has_batches(spark, index):
        return None
    recent = (
        read_log(spark, index)
        .where((F.col(BATCH) < batch_id) & (F.unix_micros("last_arrival") >= since_micros))
        .select(BATCH)
        .collect()
    )
    ids = [r[BATCH] for r in recent]
    if not ids:
        return None
    return read_log(spark, clean).where(F.col(BATCH).isin(ids)).select("transaction_id")


def dedupe_sales_stream(
    lines: DataFrame, out_dir: str, horizon_hours: int = RESEND_HORIZON_HOURS, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that passes each transaction id on once."""
    clean = os.path.join(out_dir, "clean")
    index = os.path.join(out_dir, "batches")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            pass_on(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def pass_on(spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        firsts = dedupe_fact_sales(batch)
        first = batch.agg(F.unix_micros(F.min("ingested_at"))).first()[0]
        if first is None:
            return
        seen = _recent_ids(spark, clean, index, batch_id, first - horizon_hours * 3_600_000_000)
        new = firsts if seen is None else firsts.join(seen, "transaction_id", "left_anti")
        write_batch(new, clean, batch_id)
        write_batch(batch.agg(F.max("ingested_at").alias("last_arrival")), index, batch_id)

    writer = (
        lines.writeStream.option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .queryName("dedupe_sales_stream")
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def clean_sales_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every first delivery passed on so far."""
    schema = T.StructType(FACT_SALES.fields + [T.StructField(BATCH, T.LongType())])
    return read_log(spark, os.path.join(out_dir, "clean"), schema).select(*FACT_COLUMNS)
