"""Joins of the sales fact to its dimensions.

Small dimensions (stores, products, promotions) are broadcast, but only after
their estimated size is checked against a bound; a dimension above it is joined
by shuffle instead.  The customer dimension grows with the data and is never
broadcast; its join can salt hot keys so that one heavy customer does not land
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest estimated size of a dimension that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


#: Row bound used when the session cannot report a size estimate.
BROADCAST_LIMIT_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a DataFrame's optimised plan (no job runs).

    None when the session does not expose its plans (for example a remote
    client session).
    """
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def bounded_broadcast(dim: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast when its estimated size is within the bound.

    Above the bound the frame is returned unhinted and Spark plans a shuffle
    join, so a dimension that unexpectedly grows never exhausts executor memory.
    """
    size = estimated_bytes(dim)
    if size is not None:
        return F.broadcast(dim) if size <= limit_bytes else dim
    return F.broadcast(dim) if dim.limit(BROADCAST_LIMIT_ROWS + 1).count() <= BROADCAST_LIMIT_ROWS else dim


def lookup(
    lines: DataFrame,
    dim: DataFrame,
    key: str,
    columns: list[str],
    hit: str | None = None,
) -> DataFrame:
    """Left-join dimension ``columns`` onto ``lines`` by ``key``.

    Unmatched and null keys keep their line with null attributes.  With ``hit``
    a boolean column tells whether the key matched a dimension row.
    """
    side = dim.select(key, *columns)
    if hit is not None:
        side = side.withColumn(hit, F.lit(True))
    out = lines.join(bounded_broadcast(side), on=key, how="left")
    if hit is not None:
        out = out.withColumn(hit, F.coalesce(F.col(hit), F.lit(False)))
    return out


def hot_key_values(df: DataFrame, key: str, min_share: float, max_keys: int) -> DataFrame:
    """Key values holding at least ``min_share`` of the rows, at most ``max_keys``.

    The result has a proven bound of ``max_keys`` rows, so it may be broadcast.
    Counting runs as a partial then final aggregate on one column; the total
    is a plain row count, which Parquet answers from row-group metadata.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    total = df.agg(F.count("*").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("_n") >= F.col("_total") * F.lit(min_share))
        .orderBy(F.col("_n").desc(), F.col(key))
        .limit(max_keys)
        .select(key)
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot: DataFrame,
    salts: int,
    salt_source: str,
) -> DataFrame:
    """Left join on ``key`` that spreads each hot key over ``salts`` tasks.

    Left rows of a hot key get a salt from a hash of ``salt_source``; the right
    rows of hot keys are copied once per salt.  Null keys match nothing, so they
    are spread in the same way without any copies.  Cold keys keep salt 0, so they
    join exactly as a plain shuffle join would.  Row multiplicity is unchanged.
    """
    flag = bounded_broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    l = left.join(flag, key, "left")
    l = l.withColumn(
        "_salt",
        F.when(F.coalesce("_hot", F.col(key).isNull()), F.pmod(F.xxhash64(F.col(salt_source)), F.lit(salts))).otherwise(
            F.lit(0).cast("long")
        ),
    ).drop("_hot")
    r = right.join(flag, key, "left")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
    r = r.withColumn("_salt", F.explode(F.coalesce(copies, F.array(F.lit(0).cast("long"))))).drop("_hot")
    return l.join(r, [key, "_salt"], "left").drop("_salt")
