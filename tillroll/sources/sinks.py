"""Table sinks: whole-table overwrite, optionally partitioned by a column.

A write replaces the table at ``path`` as a whole, rows and schema, so a rerun
after a stopped or failed run never leaves rows of two runs side by side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def _writer(df: DataFrame, partition_by: str | None, files_per_partition: int, fmt: str) -> DataFrameWriter:
    if partition_by is None:
        return df.write.format(fmt).mode("overwrite")
    keys = [F.col(partition_by)]
    if files_per_partition > 1:
        keys.append(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition)))
    writer = df.repartition(*keys).write.format(fmt).mode("overwrite")
    return writer.option("partitionOverwriteMode", "static").partitionBy(partition_by)


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    files_per_partition: int = 1,
    fmt: str = "parquet",
) -> str:
    """Replace the table at ``path`` with ``df`` and return ``path``.

    With ``partition_by`` each value gets its own directory.  Rows are first
    hash-partitioned on (value, bucket) with ``files_per_partition`` buckets,
    so a value is written by at most that many tasks, hence at most that many
    files, and a large value can still be spread over several writers.
    """
    _writer(df, partition_by, files_per_partition, fmt).save(path)
    return path


def overwrite_named_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: str | None = None,
    files_per_partition: int = 1,
    fmt: str = "parquet",
) -> DataFrame:
    """Make the catalogue table ``name`` hold ``df``, rows and schema, and read it by name.

    The files go to ``path``, which should be new for every run.  The name keeps
    pointing to the earlier files until the new ones are complete, so a failed
    or stopped save leaves the earlier table as it was.  The files of earlier saves
    stay, and frames that read them remain valid.  Columns keep their order.
    """
    spark = df.sparkSession
    overwrite_table(df, path, partition_by, files_per_partition, fmt)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    parts = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} {parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*df.columns)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a table written by ``overwrite_table``.

    With ``schema`` (the written frame's schema) partition columns keep their
    declared types instead of types inferred from directory names.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def files_per_value(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Number of data files in each partition directory of a stored table.

    Only file metadata is listed; the binary reader skips file contents when
    the content column is not selected.
    """
    files = (
        spark.read.format("binaryFile")
        .load(os.path.join(path, f"{partition_col}=*", "*.parquet"))
        .select("path")
    )
    value = F.regexp_extract("path", rf"{partition_col}=([^/]+)/", 1)
    return files.groupBy(value.alias(partition_col)).agg(F.count("*").cast("int").alias("files"))
