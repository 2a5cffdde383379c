"""Churn model operators: labels, split, scaling and the fitted objective."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import model as Md


@pytest.fixture(scope="module")
def inputs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        x = rng.normal(size=len(Md.FEATURES))
        recency = int(abs(x[0] * 40 + x[6] * 25 + rng.normal() * 20))
        rows.append((10_000 + i, *[float(v) for v in x], recency))
    schema = "customer_id long, " + ", ".join(f"{c} double" for c in Md.FEATURES) + ", days_since_last_purchase int"
    return spark.createDataFrame(rows, schema)


def test_rank_label_positives_are_last(spark):
    df = spark.createDataFrame([(i, 0) for i in range(1, 11)], "customer_id long, days_since_last_purchase int")
    got = {r.customer_id: r.churn_label for r in Md.rank_churn_label(df).collect()}
    assert [k for k, v in sorted(got.items()) if v == 1] == [8, 9, 10]


def test_rank_label_count(inputs):
    labels = Md.rank_churn_label(inputs)
    n = inputs.count()
    assert labels.where(F.col("churn_label") == 1).count() == n - math.floor(0.75 * n)
    pdf = inputs.select("customer_id", "days_since_last_purchase").toPandas()
    pdf = pdf.sort_values(["days_since_last_purchase", "customer_id"]).reset_index(drop=True)
    expected = {cid: int((i + 1) / n > 0.75) for i, cid in enumerate(pdf.customer_id)}
    assert {r.customer_id: r.churn_label for r in labels.collect()} == expected


def test_single_class_is_refused(spark):
    df = spark.createDataFrame([(1, 5)], "customer_id long, days_since_last_purchase int")
    with pytest.raises(Md.SingleClassError, match="single class"):
        Md.class_balance(Md.rank_churn_label(df))


def test_quota_largest_remainder():
    assert Md.holdout_quota({0: 75, 1: 25}) == {0: 15, 1: 5}
    assert Md.holdout_quota({0: 3, 1: 3}) == {0: 1, 1: 1}
    q = Md.holdout_quota({0: 7, 1: 4})
    assert sum(q.values()) == math.ceil(0.2 * 11) and q == {0: 2, 1: 1}


def test_split_is_stratified_and_order_free(spark):
    rows = [(i, 0) for i in range(75)] + [(100 + i, 1) for i in range(25)]
    df = spark.createDataFrame(rows, "customer_id long, churn_label int")
    a = Md.stratified_split(df)
    counts = {(r.churn_label, r.split): r["count"] for r in a.groupBy("churn_label", "split").count().collect()}
    assert counts == {(0, "test"): 15, (0, "train"): 60, (1, "test"): 5, (1, "train"): 20}
    b = Md.stratified_split(df.repartition(5).orderBy(F.rand(1)))
    assert a.exceptAll(b).count() == 0


def test_scaling_uses_train_only(inputs):
    labels = Md.rank_churn_label(inputs)
    split = Md.stratified_split(labels)
    out = Md.standardize_features(inputs, split)
    train = out.where(F.col("split") == "train")
    stats = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(Md.FEATURES)],
                      *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(Md.FEATURES)]).first()
    for i in range(len(Md.FEATURES)):
        assert abs(stats[f"m{i}"]) < 1e-9 and abs(stats[f"s{i}"] - 1) < 1e-9


def newton_solution(x, y, c=1.0):
    """Exact minimiser of sum log(1+exp(-s(b + w.x))) + |w|^2/(2C) by Newton steps."""
    xa = np.hstack([np.ones((x.shape[0], 1)), x])
    theta = np.zeros(xa.shape[1])
    reg = np.eye(xa.shape[1]) / c
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = xa.T @ (p - y) + reg @ theta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta


def test_fit_matches_exact_minimiser(inputs):
    labels = Md.rank_churn_label(inputs)
    fitted = Md.train_churn_model(inputs, labels)
    pdf = inputs.join(labels.select("customer_id", "churn_label"), "customer_id").toPandas()
    x = pdf[Md.FEATURES].to_numpy()
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    theta = newton_solution(x, pdf.churn_label.to_numpy().astype(float))
    got = dict(Md.coefficients(fitted))
    assert got["intercept"] == pytest.approx(theta[0], rel=1e-3, abs=1e-4)
    for i, f in enumerate(Md.FEATURES):
        assert got[f] == pytest.approx(theta[i + 1], rel=1e-3, abs=1e-4)
    assert 1 <= fitted.iterations <= 30


def test_label_source_is_not_a_feature(inputs):
    with pytest.raises(ValueError):
        Md.model_input(inputs, Md.FEATURES + ["days_since_last_purchase"])


def test_sample_is_repeatable_subset(inputs):
    a = Md.sample_rows(inputs, 0.3, 42)
    b = Md.sample_rows(inputs.repartition(7), 0.3, 42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = inputs.count()
    k = a.count()
    assert abs(k - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7)
