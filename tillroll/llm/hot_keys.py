"""Joins on keys that very many rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more rows is hot.  Among N rows at most N / HOT_ROWS keys are, which bounds what is broadcast.
HOT_ROWS = 100_000


def join_counted(rows: DataFrame, side: DataFrame, keys: list[str], how: str = "inner", hot_rows: int = HOT_ROWS) -> DataFrame:
    """``rows`` joined with ``side``, which has one row per key and in ``n`` how many ``rows`` have that key.

    Rows of hot keys stay where they are and get their match by broadcast; only
    the others are shuffled, so no task receives a large group.  With ``how`` as
    ``left``, keys of single rows may be missing from ``side``.  Keys must not be
    null.  The result has no ``n``.
    """
    hot = F.broadcast(side.where(F.col("n") > hot_rows).drop("n"))
    rest = side.where(F.col("n") <= hot_rows).drop("n")
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(rest, keys, how))
