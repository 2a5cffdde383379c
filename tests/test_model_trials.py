"""Model trials, scoring and named tables on the sample tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import features as Ft
from tillroll.operators import model as Md
from tillroll.operators import model_trials as Tr
from tillroll.operators import skew as Sk
from tillroll.plans import jobs
from tillroll.sources.sinks import overwrite_named_table
from tillroll.sources.tables import SchemaMismatch, Star


def test_trials_share_the_reports_split(spark, sf001):
    inputs = jobs._inputs(spark, sf001)
    report = jobs.churn_model_report(spark, sf001).first()
    runs = (Tr.FeatureSet("all"), Tr.FeatureSet("few", ("customer_tenure_days",), 0.05))
    full, few = Tr.churn_feature_sets(inputs, runs).collect()
    assert (full.test_auc, full.test_average_precision, full.fit_rows, full.test_rows) == (
        report.test_auc, report.test_average_precision, report.train_rows, report.test_rows)
    assert report.test_auc > 0.6 and few.features == 1 and few.fit_rows == -(-report.train_rows // 20)


def test_ids_and_label_source_are_no_features():
    for c in ("customer_id", "days_since_last_purchase"):
        with pytest.raises(ValueError):
            Tr.FeatureSet("leaky", ("total_revenue", c))


def test_snapshot_rows_know_nothing_later(spark, tiny):
    s = Star.load(spark, tiny)
    day = dt.date(2024, 5, 31)
    known = s.fact.where(F.col("transaction_date") <= F.lit(day))
    feats = Ft.customer_aggregates(Ft.customer_lines(known, s.store, s.product, s.promotion), True).withColumn("snapshot_date", F.lit(day))
    expected = Md.model_input(Ft.derive_features(feats, None))
    got = Tr.rows_at_snapshots(s.fact, s.store, s.product, s.promotion, [day, dt.date(2024, 8, 31)]).where(F.col("snapshot_date") == F.lit(day))
    assert got.count() > 0 and got.select(*expected.columns).exceptAll(expected).count() == 0 and expected.count() == got.count()
    later = F.col("transaction_date").between(day + dt.timedelta(days=1), day + dt.timedelta(days=60))
    buyers = {r[0] for r in s.fact.where(later).select("customer_id").distinct().collect()}
    assert all(r.churn_label == (r.customer_id not in buyers) for r in got.collect())


def test_lines_are_added_up_before_they_serve_several_snapshots(spark, tiny):
    s = Star.load(spark, tiny)
    days = [dt.date(2024, m, 28) for m in (3, 6, 9)]
    lines = Ft.customer_lines(Ft.by_customer(s.fact), s.store, s.product, s.promotion)
    plan = Ft.aggregates_at(lines, days)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Generate") < plan.index("ObjectHashAggregate")
    assert plan.count("Exchange hashpartitioning(customer_id") == 1


def test_backtest_without_two_classes(spark, tiny):
    s = Star.load(spark, tiny)
    row = Tr.churn_backtest(s.fact.limit(0), s.store, s.product, s.promotion, (dt.date(2024, 6, 30),)).first()
    assert (row.train_snapshot, row.train_rows, row.test_churn_rate, row.test_auc) == (dt.date(2024, 4, 30), 0, None, None)


def test_scores_summary_and_coefficients(spark, sf001):
    scores = jobs.score_customers(spark, sf001)
    low, high, wrong = scores.agg(
        F.min("churn_probability"), F.max("churn_probability"),
        F.count_if((F.col("churn_probability") > 0.5) != (F.col("predicted_label") == 1))).first()
    assert 0 <= low < high <= 1 and wrong == 0 and scores.count() == jobs.model_input(spark, sf001).count()
    summary = jobs.training_summary(spark, sf001).first()
    assert 1 <= summary.iterations <= summary.max_iter and summary.train_auc > 0.6
    rows = jobs.feature_coefficients(spark, sf001).collect()
    sizes = [r.abs_coefficient for r in rows[:-1]]
    assert rows[-1].feature == "intercept" and sizes == sorted(sizes, reverse=True) and len(rows) == len(Md.FEATURES) + 1


def test_features_from_the_stored_wide_table(spark, tiny):
    s = Star.load(spark, tiny)
    wide = jobs.enrich_sales(spark, tiny)
    a, b = Ft.features_from_enriched(wide, True), Ft.customer_features(s.fact, s.store, s.product, s.customer, s.promotion, True)
    # Card numbers missing from the customer table have no tier either way.
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()


def test_named_tables_and_rerun(spark, tiny):
    first = {r.table_name: (r.row_count, r.column_count) for r in jobs.refresh_named_tables(spark, tiny, "named_test").collect()}
    kept = spark.table("named_test.fact_sales")
    again = {r.table_name: (r.row_count, r.column_count) for r in jobs.refresh_named_tables(spark, tiny, "named_test").collect()}
    assert first == again and len(again) == 7
    given, named = Star.load(spark, tiny), Star.named(spark, "named_test")
    for part in ("fact", "store", "product", "customer", "promotion"):
        x, y = getattr(given, part), getattr(named, part)
        assert x.columns == y.columns and x.exceptAll(y).count() == 0 and x.count() == y.count()
    assert kept.count() == given.fact.count()
    path = spark.sparkContext.getCheckpointDir() + "/other_dim_store"
    overwrite_named_table(spark.range(3), "named_test.dim_store", path)
    with pytest.raises(SchemaMismatch):
        Star.named(spark, "named_test")


def test_a_failed_save_keeps_the_earlier_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS saves LOCATION '{tmp_path}/saves'")
    rows = spark.range(5).withColumn("day", F.expr("date'2024-01-01' + cast(id % 2 as int)"))
    overwrite_named_table(rows, "saves.t", str(tmp_path / "1"), "day")
    broken = rows.withColumn("id", F.when(F.col("id") == 3, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        overwrite_named_table(broken, "saves.t", str(tmp_path / "2"), "day")
    assert sorted(map(tuple, spark.table("saves.t").collect())) == sorted(map(tuple, rows.collect()))
    new = overwrite_named_table(rows.select("day", (F.col("id") + 1).alias("n")), "saves.t", str(tmp_path / "3"), "day")
    assert new.columns == ["day", "n"] and sorted(r.n for r in new.collect()) == [1, 2, 3, 4, 5]


def test_self_join_reports_split_partitions(spark, sf001):
    fact = Star.load(spark, sf001).fact.repartition(16)
    keys = {k: spark.conf.get(k, None) for k in Sk.skew_join_settings.KEYS}
    # Many small partitions, so that the busiest store's stands out.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = Sk.skewed_self_join(fact, factor=2, threshold_bytes=1024, advisory_bytes=1024).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert {k: spark.conf.get(k, None) for k in keys} == keys
    counts = {r.store_id: r.row_count for r in jobs.key_counts(spark, sf001).collect() if r.store_id is not None}
    assert {r.store_id: r.joined_lines for r in rows} == counts
    assert len({r.split_partitions for r in rows}) == 1 and rows[0].split_partitions > 0
