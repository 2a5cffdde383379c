"""Churn modelling on Spark: model input, rank label, exact stratified split,
training-set standardisation, ridge logistic regression and its report.

Only aggregates (class counts, feature means and deviations) and the fitted
coefficients reach the driver.  Ranks and splits use the distributed exact
row numbers of ``ranking``; the fit takes the Newton steps of ``logistic``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.functions.hashing import uniform
from tillroll.operators import logistic
from tillroll.operators.evaluate import average_precision, roc_auc
from tillroll.operators.ranking import with_row_number
from tillroll.sources.workspace import pinned

FEATURES = [
    "total_gross_revenue",
    "total_discount",
    "total_revenue",
    "total_cost",
    "total_gross_margin",
    "total_quantity",
    "transaction_count",
    "promoted_transaction_count",
    "avg_discount_pct",
    "distinct_categories",
    "distinct_brands",
    "distinct_stores",
    "distinct_promotion_types",
    "avg_transaction_value",
    "gross_margin_pct",
    "promo_transaction_pct",
    "customer_tenure_days",
]
LABEL_SOURCE = "days_since_last_purchase"
MAX_ITER = 1000


class SingleClassError(ValueError):
    """The labels hold one class only, so no classifier can be fitted."""


def model_input(
    features: DataFrame, columns: list[str] = FEATURES, label_source: str = LABEL_SOURCE, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Id, numeric features (as double) and label source; incomplete rows dropped.

    Columns in ``keep`` come first and may be null.
    """
    if label_source in columns:
        raise ValueError(f"{label_source} is the label source and cannot be a feature")
    out = features.select(
        *keep, F.col("customer_id"), *[F.col(c).cast("double").alias(c) for c in columns], F.col(label_source).cast("int")
    )
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return out.where(complete & F.col(label_source).isNotNull())


def sample_rows(df: DataFrame, fraction: float = 0.005, seed: int = 42, key: str = "customer_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, by a hash of its key."""
    return df.where(uniform(key, f"sample:{seed}") < F.lit(fraction))


def rank_churn_label(df: DataFrame, quantile: float = 0.75, recency: str = LABEL_SOURCE) -> DataFrame:
    """Label 1 for rows whose position / n in (recency, id) order exceeds ``quantile``.

    Exactly ``n - floor(quantile * n)`` rows are positive: the last ones.
    """
    ranked = with_row_number(df, [F.col(recency).asc(), F.col("customer_id").asc()])
    n = ranked.agg(F.count("*").alias("_n"))
    q = Fraction(str(quantile))
    cut = F.call_function("div", F.col("_n") * F.lit(q.numerator), F.lit(q.denominator))
    out = ranked.crossJoin(F.broadcast(n)).withColumn("churn_label", (F.col("position") > cut).cast("int"))
    return out.drop("position", "_n")


def class_counts(labels: DataFrame, label: str = "churn_label") -> dict[int, int]:
    """Rows per class, collected (at most a handful of rows)."""
    return {r[label]: r["rows"] for r in labels.groupBy(label).agg(F.count("*").alias("rows")).collect()}


def require_two_classes(counts: dict[int, int]) -> None:
    if len(counts) < 2:
        only = ", ".join(str(k) for k in counts) or "none"
        raise SingleClassError(f"labels hold a single class ({only}); a classifier needs two")


def class_balance(labels: DataFrame, label: str = "churn_label") -> DataFrame:
    """Rows and share per class; raises ``SingleClassError`` with one class."""
    counts = class_counts(labels, label)
    require_two_classes(counts)
    total = sum(counts.values())
    g = labels.groupBy(label).agg(F.count("*").alias("rows"))
    return g.select(
        label, "rows", M.as_double(M.ratio_half_up(F.col("rows"), F.lit(total), 4)).alias("share")
    ).orderBy(label)


def holdout_quota(counts: dict[int, int], test_size: float = 0.2) -> dict[int, int]:
    """Test rows per class: floors of the shares, remainders by largest fraction.

    Ties between equal fractional parts go to the larger class label first.
    """
    share = Fraction(str(test_size))
    n = sum(counts.values())
    target = math.ceil(share * n)
    exact = {c: share * k for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), -c))
    for c in order[: target - sum(quota.values())]:
        quota[c] += 1
    return quota


def stratified_split(labels: DataFrame, test_size: float = 0.2, seed: int | str = 42, label: str = "churn_label") -> DataFrame:
    """Assign each row to 'train' or 'test', keeping class shares exactly.

    Within a class, rows are ordered by a hash of (customer_id, seed) and the
    first quota rows go to test, so membership does not depend on row order or
    partitioning.
    """
    counts = class_counts(labels, label)
    quota = holdout_quota(counts, test_size)
    before, start = {}, 0
    for c in sorted(counts):
        before[c] = start
        start += counts[c]
    key = F.xxhash64(F.col("customer_id"), F.lit(f"split:{seed}"))
    ranked = with_row_number(labels.withColumn("_h", key), [F.col(label).asc(), F.col("_h").asc(), F.col("customer_id").asc()])
    offset = F.lit(0)
    limit = F.lit(0)
    for c in sorted(counts):
        offset = F.when(F.col(label) == c, F.lit(before[c])).otherwise(offset)
        limit = F.when(F.col(label) == c, F.lit(quota[c])).otherwise(limit)
    in_class = F.col("position") - offset
    return ranked.withColumn("split", F.when(in_class <= limit, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_h", "position"
    )


def split_summary(split: DataFrame, label: str = "churn_label") -> DataFrame:
    """Rows and churn rate per split."""
    g = split.groupBy("split").agg(F.count("*").alias("rows"), F.sum(label).alias("_pos"))
    return g.select("split", "rows", M.as_double(M.ratio_half_up(F.col("_pos"), F.col("rows"), 4)).alias("churn_rate"))


@dataclass(frozen=True)
class Scaling:
    """Means and population deviations per feature (deviation 1 when constant)."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]


def fit_scaling(train: DataFrame, columns: list[str] = FEATURES) -> Scaling:
    """Feature means and population deviations over ``train`` (one aggregate)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    means = tuple(float(row[f"m_{c}"]) for c in columns)
    scales = tuple(1.0 if not row[f"s_{c}"] else float(row[f"s_{c}"]) for c in columns)
    return Scaling(tuple(columns), means, scales)


def apply_scaling(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Replace each feature by (value - mean) / deviation."""
    return df.withColumns(
        {c: (F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(scaling.columns, scaling.means, scaling.scales)}
    )


def standardize_features(inputs: DataFrame, split: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """Standardise every row with statistics from the train split only."""
    joined = inputs.join(split.select("customer_id", "split"), "customer_id")
    scaling = fit_scaling(joined.where(F.col("split") == "train"), columns)
    return apply_scaling(joined, scaling).select("customer_id", "split", *columns)


@dataclass(frozen=True)
class ChurnModel:
    """A fitted model together with its feature list and scaling."""

    model: logistic.Logistic
    scaling: Scaling
    train_rows: int

    @property
    def iterations(self) -> int:
        return self.model.iterations

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaling.columns


def fit_scaled(rows: DataFrame, scaling: Scaling, c: float = 1.0, max_iter: int = MAX_ITER) -> ChurnModel:
    """Fit the churn classifier on ``rows``, scaled by the given statistics."""
    model, n = logistic.fit(apply_scaling(rows, scaling), list(scaling.columns), "churn_label", c, max_iter)
    return ChurnModel(model, scaling, n)


def train_churn_model(train_inputs: DataFrame, labels: DataFrame, columns: list[str] = FEATURES, c: float = 1.0, max_iter: int = MAX_ITER) -> ChurnModel:
    """Standardise over the given rows and fit the churn classifier on them."""
    rows = train_inputs.join(labels.select("customer_id", "churn_label"), "customer_id")
    require_two_classes(class_counts(rows))
    return fit_scaled(rows, fit_scaling(rows, columns), c, max_iter)


def coefficients(fitted: ChurnModel) -> list[tuple[str, float]]:
    """(feature, coefficient) pairs on the standardised scale, then the intercept."""
    return [*zip(fitted.features, fitted.model.coefficients, strict=True), ("intercept", fitted.model.intercept)]


def coefficient_frame(spark, fitted: ChurnModel) -> DataFrame:
    return spark.createDataFrame(coefficients(fitted), "feature string, coefficient double")


def feature_coefficients(spark, fitted: ChurnModel) -> DataFrame:
    """Features by absolute coefficient (ties by name), intercept last at position n+1."""
    pairs = coefficients(fitted)
    feats = sorted(pairs[:-1], key=lambda p: (-abs(p[1]), p[0]))
    rows = [(i + 1, f, v, abs(v)) for i, (f, v) in enumerate(feats)]
    rows.append((len(rows) + 1, "intercept", pairs[-1][1], abs(pairs[-1][1])))
    return spark.createDataFrame(rows, "position int, feature string, coefficient double, abs_coefficient double")


def score(fitted: ChurnModel, inputs: DataFrame) -> DataFrame:
    """Add ``churn_probability`` and ``predicted_label`` to scaled-or-raw input rows."""
    scaled = apply_scaling(inputs, fitted.scaling)
    scored = scaled.withColumn("churn_probability", fitted.model.probability(fitted.features))
    return scored.withColumn("predicted_label", (F.col("churn_probability") > 0.5).cast("int"))


def score_customers(fitted: ChurnModel, inputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every input row with its label, churn probability and predicted class."""
    rows = inputs.join(labels.select("customer_id", "churn_label"), "customer_id")
    return score(fitted, rows).select("customer_id", "churn_label", "churn_probability", "predicted_label")


def training_summary(fitted: ChurnModel, inputs: DataFrame, labels: DataFrame, max_iter: int = MAX_ITER) -> DataFrame:
    """Iterations used, the cap, and training AUC (4 places)."""
    scored = score_customers(fitted, inputs, labels)
    auc = roc_auc(scored, "churn_label", "churn_probability")
    iters = fitted.iterations
    return auc.select(
        F.lit(iters).cast("int").alias("iterations"),
        F.lit(max_iter).cast("int").alias("max_iter"),
        F.round(F.col("auc"), 4).alias("train_auc"),
    )


def split_rows(inputs: DataFrame, test_size: float = 0.2, seed: int = 42, quantile: float = 0.75) -> DataFrame:
    """Model input with its rank label and split, stored once for all later steps.

    Only ids, recency and labels pass through ranking and splitting.
    """
    labels = rank_churn_label(inputs.select("customer_id", LABEL_SOURCE), quantile)
    split = stratified_split(labels, test_size, seed)
    return pinned(inputs.join(split.select("customer_id", "churn_label", "split"), "customer_id"))


def fitting_sample(train: DataFrame, share: float, seed: int = 42) -> DataFrame:
    """``ceil(share * rows)`` training rows, drawn by a hash of their ids with class shares kept."""
    if share == 1:
        return train
    drawn = stratified_split(train.select("customer_id", "churn_label"), share, f"fit:{seed}")
    return train.join(drawn.where(F.col("split") == "test").select("customer_id"), "customer_id", "left_semi")


def fit_on_train(
    train: DataFrame, columns: list[str] = FEATURES, fit_share: float = 1.0, seed: int = 42, max_iter: int = MAX_ITER
) -> ChurnModel:
    """Fit on a share of the training rows, scaled by the statistics of all of them."""
    return fit_scaled(fitting_sample(train, fit_share, seed), fit_scaling(train, columns), max_iter=max_iter)


def quality(scored: DataFrame) -> DataFrame:
    """One row: exact ``auc`` and ``average_precision`` of the churn probabilities."""
    return roc_auc(scored, "churn_label", "churn_probability").crossJoin(
        average_precision(scored, "churn_label", "churn_probability")
    )


def churn_model_report(
    inputs: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    quantile: float = 0.75,
    max_iter: int = MAX_ITER,
    columns: list[str] = FEATURES,
    fit_share: float = 1.0,
) -> tuple[DataFrame, ChurnModel]:
    """Relabel, split, standardise on train, fit, and report fit and test quality.

    ``columns`` picks the features and ``fit_share`` the share of training rows
    that the model is fitted on; all of both by default.
    """
    rows = split_rows(inputs, test_size, seed, quantile)
    require_two_classes(class_counts(rows))
    train = rows.where(F.col("split") == "train")
    fitted = fit_on_train(train, columns, fit_share, seed, max_iter)
    sizes = rows.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.sum(F.when(F.col("split") == "train", F.col("churn_label"))).alias("_tp"),
        F.sum(F.when(F.col("split") == "test", F.col("churn_label"))).alias("_ep"),
    )
    train_auc = roc_auc(score(fitted, train), "churn_label", "churn_probability").withColumnRenamed("auc", "_train_auc")
    report = sizes.crossJoin(train_auc).crossJoin(quality(score(fitted, rows.where(F.col("split") == "test")))).select(
        "train_rows",
        "test_rows",
        M.as_double(M.ratio_half_up(F.col("_tp"), F.col("train_rows"), 4)).alias("train_churn_rate"),
        M.as_double(M.ratio_half_up(F.col("_ep"), F.col("test_rows"), 4)).alias("test_churn_rate"),
        F.lit(fitted.iterations).cast("int").alias("iterations"),
        F.lit(max_iter).cast("int").alias("max_iter"),
        F.round("_train_auc", 4).alias("train_auc"),
        F.round("auc", 4).alias("test_auc"),
        F.round("average_precision", 4).alias("test_average_precision"),
    )
    return report, fitted
