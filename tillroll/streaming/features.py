"""Customer features kept current as sales batches arrive.

Every micro-batch reduces its lines to one mergeable row per touched
customer: decimal sums, counts, first and last dates, the earliest
(time, region) pair and HLL sketches of the distinct values.  That row is
stored under the batch id (a replay overwrites it).  Merged over all batches,
these rows give what a feature build over all lines gives: sums add, sketches
unite, minima and maxima combine.  Every ``compact_every`` batches they are
merged into one compacted table, which bounds the read cost.

The feature table holds one current row per customer, in partitions by a hash
of the id.  A batch rewrites the partitions of the customers it touched, or all
of them when the latest sale date moved, since recency, tenure and label then
change for everyone.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import money as M
from tillroll.functions.sketches import distinct_sketch, estimate, merge_sketches
from tillroll.operators.features import FEATURE_COLUMNS, customer_lines, derive_features
from tillroll.operators.lines import PROMO_HIT
from tillroll.streaming.batch_log import BATCH, before, has_batches, read_log, write_batch

#: Partition column of the feature table.
GROUP = "customer_group"

_SUMS = ["gross_revenue", "discount_amount", "net_revenue", "cost", "gross_margin"]
_TOTALS = {
    "total_gross_revenue": "gross_revenue",
    "total_discount": "discount_amount",
    "total_revenue": "net_revenue",
    "total_cost": "cost",
    "total_gross_margin": "gross_margin",
}
_SKETCHES = {
    "distinct_categories": "category",
    "distinct_brands": "brand",
    "distinct_stores": "store_id",
    "distinct_promotion_types": "promotion_type",
}


def _fixed_types(df: DataFrame) -> DataFrame:
    """Pin the types of mergeable columns, so every stored batch shares one schema."""
    return df.withColumns({
        **{c: F.col(c).cast("decimal(38,2)") for c in _SUMS},
        "discount_sum": F.col("discount_sum").cast("decimal(38,3)"),
        "total_quantity": F.col("total_quantity").cast("long"),
        "transaction_count": F.col("transaction_count").cast("long"),
        "promoted_transaction_count": F.col("promoted_transaction_count").cast("long"),
    })


def partial_aggregates(lines: DataFrame) -> DataFrame:
    """One mergeable row per customer from enriched, measured lines."""
    region_pick = F.when(F.col("region").isNotNull(), F.struct(F.col("transaction_ts").alias("ts"), F.col("region")))
    return _fixed_types(lines.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in _SUMS],
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.count("*").alias("transaction_count"),
        F.count_if(F.col(PROMO_HIT)).alias("promoted_transaction_count"),
        F.sum(M.discount_rate()).alias("discount_sum"),
        *[distinct_sketch(src).alias(f"sk_{name}") for name, src in _SKETCHES.items()],
        F.min(region_pick).alias("first_region"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
    ))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine mergeable rows of the same customer."""
    return _fixed_types(partials.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in _SUMS],
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("promoted_transaction_count").alias("promoted_transaction_count"),
        F.sum("discount_sum").alias("discount_sum"),
        *[merge_sketches(f"sk_{name}").alias(f"sk_{name}") for name in _SKETCHES],
        F.min("first_region").alias("first_region"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
    ))


def finish(merged: DataFrame, snapshot: DataFrame, customer: DataFrame) -> DataFrame:
    """Feature rows from merged aggregates, the snapshot date and customer tiers."""
    agg = merged.select(
        "customer_id",
        *[M.round_money(F.col(src)).alias(name) for name, src in _TOTALS.items()],
        "total_quantity",
        "transaction_count",
        "promoted_transaction_count",
        M.ratio_half_up(F.col("discount_sum"), F.col("transaction_count"), 4).alias("avg_discount_pct"),
        *[estimate(F.col(f"sk_{name}")).alias(name) for name in _SKETCHES],
        F.col("first_region.region").alias("primary_region"),
        "first_purchase_date",
        "last_purchase_date",
    )
    return derive_features(agg, snapshot, customer)


class _Paths:
    def __init__(self, out_dir: str):
        self.partials = os.path.join(out_dir, "partials")
        self.dates = os.path.join(out_dir, "latest_dates")
        self.compacted = os.path.join(out_dir, "compacted")
        self.table = os.path.join(out_dir, "table")
        self.checkpoint = os.path.join(out_dir, "checkpoint")


def _mergeable_state(spark: SparkSession, paths: _Paths, upto: int | None = None) -> DataFrame | None:
    """Latest compaction plus the partials written after it (up to ``upto``)."""
    parts = []
    start = -1
    if has_batches(spark, paths.compacted):
        comp = read_log(spark, paths.compacted)
        if upto is not None:
            comp = comp.where(F.col(BATCH) <= upto)
        last = comp.agg(F.max(BATCH)).first()[0]
        if last is not None:
            start = int(last)
            parts.append(comp.where(F.col(BATCH) == start).drop(BATCH))
    if has_batches(spark, paths.partials):
        log = read_log(spark, paths.partials).where(F.col(BATCH) > start)
        if upto is not None:
            log = log.where(F.col(BATCH) <= upto)
        parts.append(log.drop(BATCH))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _group(groups: int) -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int")


def _upsert(spark: SparkSession, paths: _Paths, batch_id: int, customer: DataFrame, groups: int) -> None:
    """Rewrite the feature rows that the batch changed, from the merged state up to it."""
    dates = read_log(spark, paths.dates).where(F.col(BATCH) <= batch_id)
    snapshot = dates.agg(F.max("latest_date").alias("snapshot_date"))
    earlier = dates.where(before(batch_id)).agg(F.max("latest_date")).first()[0]
    state = _mergeable_state(spark, paths, upto=batch_id).withColumn(GROUP, _group(groups))
    if snapshot.first()[0] == earlier:
        batch = read_log(spark, paths.partials).where(F.col(BATCH) == batch_id)
        touched = [r[0] for r in batch.select(_group(groups)).distinct().collect()]
        state = state.where(F.col(GROUP).isin(touched))
    rows = finish(merge_partials(state.drop(GROUP)), snapshot, customer).withColumn(GROUP, _group(groups))
    writer = rows.repartition(GROUP).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(GROUP).parquet(paths.table)


def customer_features_incremental(
    lines: DataFrame,
    store: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    promotion: DataFrame,
    out_dir: str,
    compact_every: int = 20,
    available_now: bool = True,
    groups: int = 16,
) -> StreamingQuery:
    """Start the stream that keeps the feature table below ``out_dir`` current.

    ``groups`` is the number of partitions of that table; choose it so that one
    partition's customers fit in one task, and keep it for the life of the table.
    """
    paths = _Paths(out_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        write_batch(batch.agg(F.max("transaction_date").alias("latest_date")), paths.dates, batch_id)
        write_batch(partial_aggregates(customer_lines(batch, store, product, promotion)), paths.partials, batch_id)
        batch.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            state = _mergeable_state(spark, paths, upto=batch_id)
            write_batch(merge_partials(state), paths.compacted, batch_id)
        _upsert(spark, paths, batch_id, customer, groups)

    writer = (
        lines.writeStream.option("checkpointLocation", paths.checkpoint)
        .queryName("customer_features_incremental")
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored feature table as of the last completed batch."""
    return spark.read.parquet(_Paths(out_dir).table).select(*FEATURE_COLUMNS)
