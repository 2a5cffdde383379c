"""Trials of the churn model: other features, fewer rows, earlier months."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import features as Ft
from tillroll.operators import model as Md
from tillroll.sources.sinks import read_back
from tillroll.sources.workspace import run_dir


@dataclass(frozen=True)
class FeatureSet:
    """A named list of features and the share of training rows to fit on."""

    name: str
    columns: tuple[str, ...] = tuple(Md.FEATURES)
    fit_share: float = 1.0

    def __post_init__(self):
        leaks = {"customer_id", Md.LABEL_SOURCE} & set(self.columns)
        if leaks:
            raise ValueError(f"{self.name}: {', '.join(sorted(leaks))} cannot be a feature")


def _without(*dropped: str) -> tuple[str, ...]:
    return tuple(c for c in Md.FEATURES if c not in dropped)


FEATURE_SETS = (
    FeatureSet("all"),
    FeatureSet("all_sampled", fit_share=0.05),
    FeatureSet("no_spend", _without(*Ft.SPEND)),
    FeatureSet("no_promotion", _without(*Ft.AFFINITY)),
    FeatureSet("no_diversity", _without(*Ft.DIVERSITY)),
    FeatureSet("no_ratios", _without(*Ft.RATIOS)),
    FeatureSet("no_tenure", _without("customer_tenure_days")),
)

#: Month ends at which the model is tested.
TEST_SNAPSHOTS = tuple(dt.date(2024, month + 1, 1) - dt.timedelta(days=1) for month in range(3, 11))
#: Customers without a purchase in so many days after a snapshot have left.
HORIZON_DAYS = 60


def _union(rows: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, rows)


def _null_quality(spark) -> DataFrame:
    return spark.range(1).select(F.lit(None).cast("double").alias("auc"), F.lit(None).cast("double").alias("average_precision"))


def churn_feature_sets(inputs: DataFrame, runs: tuple[FeatureSet, ...] = FEATURE_SETS) -> DataFrame:
    """Test quality of one model per feature set, all on the same split.

    Quality is null where the fitted rows hold a single class.
    """
    rows = Md.split_rows(inputs)
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    test_rows = test.count()
    out = []
    for run in runs:
        columns = list(run.columns)
        counts = Md.class_counts(Md.fitting_sample(train, run.fit_share))
        if len(counts) < 2:
            figures = _null_quality(inputs.sparkSession)
        else:
            figures = Md.quality(Md.score(Md.fit_on_train(train, columns, run.fit_share), test))
        out.append(figures.select(
            F.lit(run.name).alias("run"),
            F.lit(len(columns)).cast("int").alias("features"),
            F.lit(sum(counts.values())).cast("long").alias("fit_rows"),
            F.lit(test_rows).cast("long").alias("test_rows"),
            F.round("auc", 4).alias("test_auc"),
            F.round("average_precision", 4).alias("test_average_precision"),
        ))
    return _union(out)


def rows_at_snapshots(
    fact: DataFrame, store: DataFrame, product: DataFrame, promotion: DataFrame, snapshots: list[dt.date], horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Model input as it stood at each snapshot, with the label that the days after it gave.

    One pass over the fact serves all snapshots: lines move once, to their
    customer, and are added up once.
    """
    days = F.array(*[F.lit(d) for d in sorted(snapshots)])
    date = F.col("transaction_date")
    known = Ft.by_customer(fact.where(date <= F.lit(max(snapshots))))
    totals = Ft.aggregates_at(Ft.customer_lines(known, store, product, promotion), snapshots)
    inputs = Md.model_input(Ft.derive_features(totals, None, keep=("snapshot_date",)), keep=("snapshot_date",))
    after = F.explode(F.filter(days, lambda d: (d < date) & (date <= F.date_add(d, horizon)))).alias("snapshot_date")
    stayed = fact.where(F.col("customer_id").isNotNull()).select("customer_id", after).distinct().withColumn("_stayed", F.lit(True))
    labelled = inputs.join(stayed, ["customer_id", "snapshot_date"], "left")
    return labelled.withColumn("churn_label", F.col("_stayed").isNull().cast("int")).drop("_stayed")


def churn_backtest(
    fact: DataFrame, store: DataFrame, product: DataFrame, promotion: DataFrame, test_snapshots: tuple[dt.date, ...] = TEST_SNAPSHOTS
) -> DataFrame:
    """Quality at each month end of a model trained two months earlier.

    By then the training labels were known, so nothing later than the test
    snapshot is used.  Quality is null where either snapshot's labels hold
    fewer than two classes.
    """
    earlier = {day: (day.replace(day=1) - dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1) for day in test_snapshots}
    rows = rows_at_snapshots(fact, store, product, promotion, list({*earlier, *earlier.values()}))
    # Stored by snapshot, as every model reads two of them several times.
    path = run_dir(fact.sparkSession, "churn_backtest")
    rows.write.partitionBy("snapshot_date").parquet(path)
    rows = read_back(fact.sparkSession, path, schema=rows.schema)
    counts: dict[dt.date, dict[int, int]] = {}
    for r in rows.groupBy("snapshot_date", "churn_label").agg(F.count("*").alias("n")).collect():
        counts.setdefault(r.snapshot_date, {})[r.churn_label] = r.n
    columns = [*Md.FEATURES, Md.LABEL_SOURCE]
    out = []
    for day, before in earlier.items():
        known, seen = counts.get(before, {}), counts.get(day, {})
        if len(known) < 2 or len(seen) < 2:
            figures = _null_quality(fact.sparkSession)
        else:
            train = rows.where(F.col("snapshot_date") == F.lit(before))
            fitted = Md.fit_scaled(train, Md.fit_scaling(train, columns))
            figures = Md.quality(Md.score(fitted, rows.where(F.col("snapshot_date") == F.lit(day))))
        total = sum(seen.values())
        out.append(figures.select(
            F.lit(day).alias("test_snapshot"),
            F.lit(before).alias("train_snapshot"),
            F.lit(sum(known.values())).cast("long").alias("train_rows"),
            F.lit(total).cast("long").alias("test_rows"),
            F.lit(seen.get(1, 0) / total if total else None).cast("double").alias("test_churn_rate"),
            F.col("auc").alias("test_auc"),
            F.col("average_precision").alias("test_average_precision"),
        ))
    return _union(out)
