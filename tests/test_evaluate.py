"""Exact ranking quality against brute force and hand-worked cases."""

import itertools
import random

import pytest

from tillroll.operators import evaluate as E
from tillroll.operators.ranking import with_row_number
from pyspark.sql import functions as F


def frame(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "y int, s double")


@pytest.mark.parametrize(
    "labels,scores,auc,ap",
    [([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 0.75, 5 / 6), ([0, 0, 0, 1], [0.5] * 4, 0.5, 0.25)],
)
def test_hand_cases(spark, labels, scores, auc, ap):
    df = frame(spark, labels, scores)
    assert E.roc_auc(df, "y", "s").first().auc == pytest.approx(auc)
    assert E.average_precision(df, "y", "s").first().average_precision == pytest.approx(ap)


def brute(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    thresholds = sorted(set(scores), reverse=True)
    ap, trap, prev_r, prev_p = 0.0, 0.0, 0.0, None
    for t in thresholds:
        sel = [y for y, s in zip(labels, scores) if s >= t]
        p, r = sum(sel) / len(sel), sum(sel) / len(pos)
        prev_p = p if prev_p is None else prev_p
        ap += (r - prev_r) * p
        trap += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    return auc, ap, trap


def test_against_brute_force(spark):
    rnd = random.Random(7)
    labels = [rnd.randint(0, 1) for _ in range(300)]
    scores = [round(rnd.random(), 1) for _ in range(300)]
    auc, ap, trap = brute(labels, scores)
    df = frame(spark, labels, scores)
    assert E.roc_auc(df, "y", "s").first().auc == pytest.approx(auc, abs=1e-12)
    assert E.average_precision(df, "y", "s").first().average_precision == pytest.approx(ap, abs=1e-12)
    assert E.area_under_pr(df, "y", "s").first().area_under_pr == pytest.approx(trap, abs=1e-12)


def test_empty_class_gives_null(spark):
    df = frame(spark, [1, 1], [0.2, 0.3])
    assert E.roc_auc(df, "y", "s").first().auc is None
    df = frame(spark, [0, 0], [0.2, 0.3])
    assert E.average_precision(df, "y", "s").first().average_precision is None


def test_row_number_is_exact_and_spread(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.col("id"))
    out = with_row_number(df, [F.col("g"), F.col("id").desc()], partitions=7)
    rows = sorted((r.position, r.g, -r.id) for r in out.collect())
    assert [r[0] for r in rows] == list(range(1, 5001))
    assert [(r[1], r[2]) for r in rows] == sorted((r[1], r[2]) for r in rows)
