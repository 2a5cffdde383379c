"""Streaming reader for delivered sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schema import FACT_SALES


def sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines from the Parquet files of ``landing``, oldest file first."""
    reader = spark.readStream.schema(FACT_SALES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)
