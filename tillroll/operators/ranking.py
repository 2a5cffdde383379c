"""Exact global row numbers and running sums without a single-task window.

An unpartitioned window sends every row to one task.  Here the rows are
range-partitioned on the full sort key instead, so each partition holds one
contiguous stretch of the order.  The partitioned copy is checkpointed to the
shared folder, which fixes which row sits in which partition even if a task is
retried.  Per-partition counts (one row per partition) become offsets, and the
window then runs inside each partition only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.workspace import shared_dir

PART = "_range_part"


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(PART, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _offsets(ranged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Totals of earlier partitions, one row per partition (a tiny window)."""
    totals = ranged.groupBy(PART).agg(*[agg.alias(name) for name, agg in sums.items()])
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(PART, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_off_{name}") for name in sums])


def with_row_number(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be total)."""
    ranged = _ranged(df, order, partitions)
    offsets = _offsets(ranged, {"rows": F.count("*")})
    local = F.row_number().over(Window.partitionBy(PART).orderBy(*order))
    out = ranged.join(F.broadcast(offsets), PART).withColumn(name, F.col("_off_rows") + local)
    return out.drop(PART, "_off_rows")


def with_running_sums(
    df: DataFrame, order: list[Column], columns: list[str], prefix: str = "cum_", partitions: int | None = None
) -> DataFrame:
    """Add inclusive running sums of ``columns`` in ``order`` (which must be total)."""
    ranged = _ranged(df, order, partitions)
    offsets = _offsets(ranged, {c: F.sum(c) for c in columns})
    w = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), PART)
    out = out.withColumns({f"{prefix}{c}": F.col(f"_off_{c}") + F.sum(c).over(w) for c in columns})
    return out.drop(PART, *[f"_off_{c}" for c in columns])
