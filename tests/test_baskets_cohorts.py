"""Till orders, cohorts, campaign scores and forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets as Bk
from tillroll.operators import cohorts as Co
from tillroll.plans import jobs
from tillroll.sources.schema import FACT_ORDER_LINE
from tillroll.sources.workspace import pinned
from tillroll.sql import reference_sql

from compare import assert_same_rows

NAMES = ["basket_by_order", "products_bought_together", "recommend_products", "cohort_retention", "customer_rfm_scores"]


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name))


def test_later_deliveries_change_no_basket(spark, tiny):
    lines = jobs._order_lines(spark, tiny)
    promotion = jobs._star(spark, tiny).promotion
    again = lines.withColumn("ingested_at", F.col("ingested_at") + F.expr("interval 3 days"))
    once, twice = Bk.basket_by_order(lines, promotion), Bk.basket_by_order(lines.unionByName(again), promotion)
    assert once.count() > 0 and once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_no_orders(spark):
    none = spark.createDataFrame([], FACT_ORDER_LINE)
    links = Bk.products_bought_together(none)
    assert links.count() == 0 and Bk.recommend_products(none, links).count() == 0


def test_equal_values_share_a_score(spark):
    rows = [(i, 5, 1, None if i < 3 else 9.5) for i in range(10)]
    df = spark.createDataFrame(rows, "customer_id long, days_since_last_purchase int, transaction_count long, total_revenue double")
    got = {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in Co.customer_rfm_scores(df).collect()}
    assert set(got.values()) == {(1, 1, 1), (1, 1, 2)} and got[2] == (1, 1, 1) and got[3] == (1, 1, 2)


def test_forecast_covers_every_store_and_day(spark, sf001):
    s = jobs._star(spark, sf001)
    last = s.fact.agg(F.max("transaction_date")).first()[0]
    start = last - dt.timedelta(days=27)
    rows = jobs.forecast_store_revenue(spark, sf001).toPandas()
    stores = {r.store_id for r in s.fact.where((F.col("transaction_date") < start) & F.col("store_id").isNotNull()).select("store_id").distinct().collect()}
    assert set(rows.store_id) == stores and len(rows) == 56 * len(stores)
    assert rows.forecast_net_revenue.notna().all()
    test = rows[rows.period == "test"]
    assert test.actual_net_revenue.notna().all() and rows[rows.period == "future"].actual_net_revenue.isna().all()
    # A flat forecast: the store's daily mean over the four weeks before the test.
    lines = jobs.net_revenue_lines(spark, sf001).distinct()
    before = s.fact.where(F.col("transaction_date").between(start - dt.timedelta(days=28), start - dt.timedelta(days=1)))
    flat = before.join(lines, "transaction_id").groupBy("store_id").agg((F.sum("net_revenue") / 28).alias("flat")).toPandas()
    both = test.merge(flat, "left", "store_id").fillna({"flat": 0})
    error = (both.forecast_net_revenue - both.actual_net_revenue).abs().sum()
    assert error <= 1.1 * (both.flat - both.actual_net_revenue).abs().sum()


def test_candidates_stay_with_their_customer(spark, tiny):
    lines = jobs._order_lines(spark, tiny)
    links = pinned(Bk.products_bought_together(lines))
    plan = Bk.recommend_products(lines, links)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(customer_id") == 2


def test_recommendations_form_few_candidates_and_miss_none(spark):
    # Made-up links: each of 60 products goes with all others, so most candidates cannot win.
    links = [(a, b, 3 + (a * b) % 7, 20, 20, 3.0) for a in range(60) for b in range(a + 1, 60)]
    links = spark.createDataFrame(links, "product_a long, product_b long, orders_together long, orders_a long, orders_b long, lift double")
    owned = {c: {(c * 7 + k * (c % 5 + 1)) % 60 for k in range(c % 9 + 1)} for c in range(30)} | {99: set(range(57))}
    rows = [(c, p, 1) for c, has in owned.items() for p in has]
    lines = spark.createDataFrame(rows, "customer_id long, product_id long, quantity int")
    want = set()
    for c, has in owned.items():
        why = {y: max(((3 + (x * y) % 7) / 20, -x) for x in has) for y in set(range(60)) - has}
        for rank, y in enumerate(sorted(why, key=lambda y: (-why[y][0], y))[:5], 1):
            want.add((c, rank, y, why[y][0], -why[y][1]))
    for limit in (0, 1 << 20):
        got = Bk.recommend_products(lines, links, limit_bytes=limit)
        assert {tuple(r) for r in got.collect()} == want
    candidates = Bk._candidates(Bk._new_offers(spark.createDataFrame(
        [(1, [7], 7, list(range(60)), [-0.5] * 60)], "customer_id long, _has array<long>, bought long, _ids array<long>, _minus array<double>"), 5), 5)
    assert candidates.count() == 5
