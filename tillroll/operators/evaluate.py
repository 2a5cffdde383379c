"""Exact ranking quality of a score against a binary label.

Rows are first reduced to one row per distinct score with its positive and
negative counts; running sums over the distinct scores (see ``ranking``) give
every threshold's counts.  Nothing is binned and no pair of rows is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_running_sums


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives, negatives and rows per distinct score; null labels or scores dropped."""
    rows = df.where(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(F.col(score).cast("double")))
    return rows.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: share of (positive, negative) pairs ranked correctly, ties half.

    Null when either class is empty.  Summed as exact integers and divided once.
    """
    counts = with_running_sums(score_counts(df, label, score), [F.col("score").asc()], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = counts.agg(
        F.sum(F.col("pos").cast("decimal(19,0)") * (below * 2 + F.col("neg")).cast("decimal(19,0)")).alias("_num"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    den = F.col("_p").cast("decimal(38,0)") * F.col("_n") * 2
    return agg.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num").cast("double") / den.cast("double")).alias("auc")
    )


def _pr_points(df: DataFrame, label: str, score: str) -> DataFrame:
    counts = score_counts(df, label, score).withColumn("rows", F.col("pos") + F.col("neg"))
    return with_running_sums(counts, [F.col("score").desc()], ["pos", "rows"])


def _exact_sum(term):
    return F.sum(term.cast("decimal(38,18)"))


def average_precision(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: sum over distinct thresholds of recall gain times precision."""
    pts = _pr_points(df, label, score)
    term = F.col("pos").cast("double") * F.col("cum_pos") / F.col("cum_rows")
    agg = pts.agg(_exact_sum(term).alias("_s"), F.sum("pos").alias("_p"))
    return agg.select(
        F.when(F.col("_p") > 0, F.col("_s").cast("double") / F.col("_p")).alias("average_precision")
    )


def area_under_pr(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: trapezoidal area under the exact precision-recall points.

    The curve starts at (0, P_1); the previous precision of the first point is
    its own.
    """
    pts = _pr_points(df, label, score)
    prec = F.col("cum_pos").cast("double") / F.col("cum_rows")
    prev_rows = F.col("cum_rows") - F.col("rows")
    prev = F.when(prev_rows > 0, (F.col("cum_pos") - F.col("pos")).cast("double") / prev_rows).otherwise(prec)
    term = F.col("pos").cast("double") * (prec + prev) / 2
    agg = pts.agg(_exact_sum(term).alias("_s"), F.sum("pos").alias("_p"))
    return agg.select(F.when(F.col("_p") > 0, F.col("_s").cast("double") / F.col("_p")).alias("area_under_pr"))
