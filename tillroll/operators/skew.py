"""Key-skew diagnosis and skew-safe aggregation.

The diagnosis counts rows per key once (a partial then final aggregate on one
column) and summarises those counts in a single further aggregate: no window
over all keys, nothing collected.  The lower median uses ``percentile_disc``,
whose state is a map of distinct count values, which stays small even for
many millions of keys.

Two remedies spread a hot key's rows over many tasks and still give totals
that equal the plain aggregate exactly, because the partial sums are exact
decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.operators.joins import bounded_broadcast
from tillroll.operators.lines import priced_lines
from tillroll.sources.workspace import pinned

#: Rules of the remedy recommendation, first match wins.
TIER_NONE_BELOW_RATIO = 5.0
TIER_SPLIT_ABOVE_SHARE = 80.0
TIER_SALT_ABOVE_RATIO = 50.0


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, nulls forming one group."""
    return df.groupBy(key).agg(F.count("*").alias("row_count"))


def _lower_median(c: str) -> Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("long")


def summarise_counts(counts: DataFrame, group_cols: list[str] | None = None, groups_name: str = "num_groups") -> DataFrame:
    """Max, lower median, min, group count, hot share and max/median ratio.

    ``counts`` holds one row per key with ``row_count``; with ``group_cols``
    one summary per group of those columns is returned.
    """
    group_cols = group_cols or []
    agg = counts.groupBy(*group_cols).agg(
        F.max("row_count").alias("max_rows"),
        _lower_median("row_count").alias("median_rows"),
        F.min("row_count").alias("min_rows"),
        F.count("*").alias(groups_name),
        F.sum("row_count").alias("_total"),
    )
    return agg.select(
        *group_cols,
        "max_rows",
        "median_rows",
        "min_rows",
        groups_name,
        M.as_double(M.ratio_half_up(F.col("max_rows") * F.lit(100), F.col("_total"), 2)).alias("hot_key_share_pct"),
        M.as_double(M.ratio_half_up(F.col("max_rows"), F.col("median_rows"), 1)).alias("max_to_median_ratio"),
    )


def skew_summary(df: DataFrame, key: str = "store_id", groups_name: str = "num_distinct_stores") -> DataFrame:
    """One-row summary of how unevenly rows spread over ``key``."""
    return summarise_counts(key_counts(df, key), groups_name=groups_name)


def hot_keys(df: DataFrame, key: str = "store_id", k: int = 5) -> DataFrame:
    """The k keys with the most rows, ties by key ascending with null last."""
    return (
        key_counts(df, key)
        .orderBy(F.col("row_count").desc(), F.col(key).asc_nulls_last())
        .limit(k)
    )


def tier_rule(ratio: Column, share: Column, workload: str = "join") -> Column:
    """Recommended remedy from the rounded ratio and share, first match wins.

    For a join, adaptive skew splitting (``AQE``) covers moderate skew; for a
    wide aggregation or window it does not apply, so ``SALT`` takes its place.
    """
    middle = "AQE" if workload == "join" else "SALT"
    return (
        F.when(ratio < TIER_NONE_BELOW_RATIO, F.lit("NONE"))
        .when(share > TIER_SPLIT_ABOVE_SHARE, F.lit("SPLIT"))
        .when(ratio > TIER_SALT_ABOVE_RATIO, F.lit("SALT"))
        .otherwise(F.lit(middle))
    )


def skew_tier(summary: DataFrame, workload: str = "join") -> DataFrame:
    """Copy ratio and share from a skew summary and add ``recommended_tier``."""
    if workload not in ("join", "wide"):
        raise ValueError(f"workload must be 'join' or 'wide', not {workload!r}")
    return summary.select(
        "max_to_median_ratio",
        "hot_key_share_pct",
        tier_rule(F.col("max_to_median_ratio"), F.col("hot_key_share_pct"), workload).alias("recommended_tier"),
    )


def skew_join_pair_counts(df: DataFrame, key: str = "store_id", k: int = 5) -> DataFrame:
    """Pairs an inner self-join on ``key`` would yield, for the k heaviest keys.

    A key with n rows yields n * n pairs, so the counts come from the per-key
    row counts and the pairs themselves are never built.
    """
    counts = key_counts(df.where(F.col(key).isNotNull()), key)
    pairs = counts.select(key, (F.col("row_count") * F.col("row_count")).alias("pair_count"))
    return pairs.orderBy(F.col("pair_count").desc(), F.col(key)).limit(k)


def _sorted_totals(df: DataFrame, key: str, total: str) -> DataFrame:
    return df.orderBy(F.col(total).desc_nulls_last(), F.col(key).asc_nulls_last())


def salted_revenue_by_store(fact: DataFrame, promotion: DataFrame, salts: int = 16, key: str = "store_id") -> DataFrame:
    """Net revenue per store, first summed per (store, salt), then per store.

    The salt is a hash of the line id, so a hot store's lines spread over
    ``salts`` reduce tasks in the first step; the second step adds at most
    ``salts`` exact partial sums per store, so totals equal the plain query.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    lines = priced_lines(fact, promotion).withColumn(
        "_salt", F.pmod(F.xxhash64("transaction_id"), F.lit(salts))
    )
    partial = lines.groupBy(key, "_salt").agg(F.sum("net").alias("_net"))
    total = partial.groupBy(key).agg(M.as_double(M.round_money(F.sum("_net"))).alias("total_net_revenue"))
    return _sorted_totals(total, key, "total_net_revenue")


def split_revenue_by_store(
    fact: DataFrame,
    promotion: DataFrame,
    hot: DataFrame | None = None,
    parallelism: int = 100,
    key: str = "store_id",
) -> DataFrame:
    """Net revenue per store with the hot stores summed apart from the rest.

    ``hot`` is a frame of hot key values (default: the top key of
    ``hot_keys``); it is broadcast when its size is within the broadcast bound.  Hot lines
    are summed per (store, spread) over ``parallelism`` buckets, then per
    store; the other lines, including the null store, share one bucket per
    store.  One pass over the lines serves both.
    """
    lines = priced_lines(fact, promotion)
    if hot is None:
        hot = hot_keys(fact, key, k=1)
    flags = bounded_broadcast(hot.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_hot", F.lit(True)))
    spread = F.when(F.col("_hot"), F.pmod(F.xxhash64("transaction_id"), F.lit(parallelism))).otherwise(F.lit(-1).cast("long"))
    partial = lines.join(flags, key, "left").groupBy(key, spread.alias("_spread")).agg(F.sum("net").alias("_net"))
    total = partial.groupBy(key).agg(M.as_double(M.round_money(F.sum("_net"))).alias("total_net_revenue"))
    return _sorted_totals(total, key, "total_net_revenue")


def _largest(key: str) -> Column:
    """Aggregate picking the largest group: ties by smallest value, non-null first."""
    return F.max(
        F.struct(
            F.col("row_count").alias("n"),
            F.col(key).isNotNull().alias("known"),
            (-F.col(key)).alias("neg_key"),
        )
    )


def _largest_key(best: Column) -> Column:
    return F.when(best.getField("known"), -best.getField("neg_key"))


def _top_key(counts: DataFrame, key: str, name: str) -> DataFrame:
    """Key of the largest group; null when the null group is strictly largest."""
    return counts.agg(_largest(key).alias("_best")).select(_largest_key(F.col("_best")).alias(name))


def customer_key_skew(fact: DataFrame) -> DataFrame:
    """Skew summary over customer ids (guests form one group) with the top id."""
    counts = key_counts(fact, "customer_id")
    summary = summarise_counts(counts, groups_name="num_distinct_customers")
    return summary.crossJoin(_top_key(counts, "customer_id", "top_customer_id"))


DIAGNOSED_KEYS = ("store_id", "product_id", "customer_id", "promotion_id")


def skew_diagnosis(fact: DataFrame, keys: tuple[str, ...] = DIAGNOSED_KEYS) -> DataFrame:
    """Skew summary, top key and recommended remedy for each key column.

    The fact is read once: each line is unpivoted into one (key_column, key)
    row per diagnosed column and counted in one aggregate.
    """
    pairs = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("long").alias("key")) for k in keys])
        ).alias("_p")
    ).select("_p.key_column", "_p.key")
    counts = pairs.groupBy("key_column", "key").agg(F.count("*").alias("row_count"))
    summary = summarise_counts(counts, ["key_column"], groups_name="num_groups")
    best = counts.groupBy("key_column").agg(_largest("key").alias("_best")).select(
        "key_column", _largest_key(F.col("_best")).alias("top_key")
    )
    out = summary.join(best, "key_column")
    return out.select(
        "key_column",
        "max_rows",
        "median_rows",
        "min_rows",
        "num_groups",
        "hot_key_share_pct",
        "max_to_median_ratio",
        "top_key",
        tier_rule(F.col("max_to_median_ratio"), F.col("hot_key_share_pct")).alias("recommended_tier"),
    ).orderBy("key_column")


#: Skew-join settings applied by ``adaptive_skew_join`` (Spark's defaults are 5 and 256 MB).
SKEW_FACTOR = 5
SKEW_THRESHOLD_BYTES = 64 * 1024 * 1024


class skew_join_settings:
    """Context manager enabling adaptive skew-join splitting; restores settings on exit.

    A shuffle partition counts as skewed when it is ``factor`` times the median
    partition and above ``threshold_bytes``; Spark then splits it across tasks.
    """

    KEYS = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Grouping on the join key after the join needs the join's output
        # partitioning; splitting a skewed partition breaks it, so Spark only
        # splits when told that the extra shuffle is worth it.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }

    def __init__(
        self,
        spark,
        factor: int = SKEW_FACTOR,
        threshold_bytes: int = SKEW_THRESHOLD_BYTES,
        advisory_bytes: int | None = None,
    ):
        self.spark = spark
        self.values = dict(self.KEYS)
        self.values["spark.sql.adaptive.skewJoin.skewedPartitionFactor"] = str(factor)
        self.values["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"] = str(threshold_bytes)
        if advisory_bytes is not None:
            # a skewed partition is cut into pieces of about this size
            self.values["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(advisory_bytes)
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for k, v in self.values.items():
            self.saved[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, v)
        return self

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
        return False


def adaptive_skew_join_totals(left: DataFrame, right: DataFrame, key: str, measure: str, k: int = 5) -> DataFrame:
    """Joined rows and the sum of ``measure`` per key, for the k heaviest keys.

    A shuffle equi-join meant for a many-to-one input (each left row meets at
    most one right row), so the output is bounded by the left side.  Run it
    inside ``skew_join_settings`` to let Spark split the hot key's partition;
    the summed measure keeps the left rows' payload in the shuffle, which is
    what makes a hot partition large.
    """
    joined = left.select(key, measure).join(right.select(key).hint("shuffle_merge"), key, "inner")
    out = joined.groupBy(key).agg(F.count("*").alias("pair_count"), F.sum(measure).alias(f"total_{measure}"))
    return out.orderBy(F.col("pair_count").desc(), F.col(key)).limit(k)


def split_partition_count(df: DataFrame) -> int:
    """Shuffle partitions that adaptive execution split for skew when ``df`` last ran."""

    def count(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count(node.executedPlan())
        if name.endswith("QueryStage"):
            return count(node.plan())
        split = node.metrics().get("numSkewedPartitions")
        children = node.children()
        return (split.get().value() if split.isDefined() else 0) + sum(count(children.apply(i)) for i in range(children.size()))

    return int(count(df._jdf.queryExecution().executedPlan()))


def skewed_self_join(
    fact: DataFrame,
    key: str = "store_id",
    factor: int = SKEW_FACTOR,
    threshold_bytes: int = SKEW_THRESHOLD_BYTES,
    advisory_bytes: int | None = None,
) -> DataFrame:
    """Join every line to the first line of its store, splitting hot partitions.

    The first line is the one with the smallest transaction id, so each line
    meets exactly one and the output is no larger than the fact.  Every row
    also tells how many partitions of the join's input were split.  The join
    runs here, and the session's settings are as before afterwards.
    """
    first = fact.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.struct("transaction_id", "ingested_at")).getField("transaction_id").alias("first_transaction_id")
    )
    # Spark splits a join only where both sides come straight from a shuffle.
    first = pinned(first)
    joined = fact.select(key, "transaction_id").join(first.hint("merge"), key)
    out = joined.groupBy(key).agg(
        F.count("transaction_id").alias("joined_lines"), F.min("first_transaction_id").alias("first_transaction_id")
    )
    with skew_join_settings(fact.sparkSession, factor, threshold_bytes, advisory_bytes):
        stored = pinned(out)
        split = split_partition_count(out)
    return stored.withColumn("split_partitions", F.lit(split).cast("int"))
