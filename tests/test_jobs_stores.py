"""Jobs that store tables: star build, validation split and the churn chain."""

import os

from pyspark.sql import functions as F
from tillroll.plans import churn as Ch
from tillroll.plans import storage as St
from tillroll.sources.tables import Star


def test_validation_split_adds_up(spark, odd, tmp_path):
    s = Star.load(spark, odd)
    rows = St.validate_and_split(spark, s.fact, s.store, s.product, s.promotion, str(tmp_path))
    clean = spark.read.parquet(os.path.join(str(tmp_path), "fact_sales_clean")).count()
    bad = spark.read.parquet(os.path.join(str(tmp_path), "fact_sales_quarantine"))
    assert clean + bad.count() == s.fact.count() == rows.count()
    assert bad.where(F.col("reject_reason").isNull()).count() == 0
    counts = spark.read.parquet(os.path.join(str(tmp_path), "fact_sales_reject_counts"))
    assert counts.agg(F.sum("lines")).first()[0] == s.fact.count()


def test_end_to_end_rerun_gives_same_split(spark, tiny, tmp_path):
    s = Star.load(spark, tiny)
    first = Ch.churn_end_to_end(spark, s, str(tmp_path)).first()
    second = Ch.churn_end_to_end(spark, s, str(tmp_path)).first()
    for c in ("train_rows", "test_rows", "train_churn_rate", "test_churn_rate"):
        assert first[c] == second[c]
    feats = spark.read.parquet(os.path.join(str(tmp_path), "ml_customer_features"))
    assert first.train_rows + first.test_rows <= feats.count()
    assert os.path.isdir(os.path.join(str(tmp_path), "churn_model", "model"))
