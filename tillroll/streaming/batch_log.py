"""A table written one micro-batch at a time.

Each batch's rows land in their own ``batch_id=<n>`` partition, written with
dynamic partition overwrite.  A batch that is replayed after a restart
replaces exactly its own earlier output, which makes the sink idempotent; a
reader resolves the latest value of each key by batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the output of micro-batch ``batch_id``, replacing a replay."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batch outputs, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def has_batches(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def before(batch_id: int) -> Column:
    """Rows written by batches earlier than ``batch_id`` (partition pruned)."""
    return F.col(BATCH) < F.lit(batch_id)
