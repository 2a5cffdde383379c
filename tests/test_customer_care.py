"""Prices, returns, visits, funnels, segments and forecasts."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets as Bk
from tillroll.operators import customer_value as Cv
from tillroll.operators import events as Evt
from tillroll.operators import segments as Sg
from tillroll.plans import jobs, privacy
from tillroll.sources.schema import DIM_PRODUCT, FACT_ORDER_LINE, FACT_SALES

NAMES = ["event_sessions", "event_funnel", "price_since_last_sale", "match_returns", "forget_inactive_customers"]


def test_waits_match_a_plain_count(spark, odd):
    fact = jobs._fact(spark, odd).select("customer_id", "transaction_date").collect()
    last, days = max(r.transaction_date for r in fact), defaultdict(set)
    for r in fact:
        if r.customer_id is not None:
            days[r.customer_id].add(r.transaction_date)
    ended, still = Counter(), Counter()
    for own in days.values():
        own = sorted(own)
        ended.update((b - a).days for a, b in zip(own, own[1:]))
        still[(last - own[-1]).days] += 1
    share, most = 1.0, max([*ended, *still])
    rows = jobs.time_to_next_purchase(spark, odd).collect()
    assert [r.days for r in rows] == list(range(1, most + 1))
    for r in rows:
        waiting = sum(n for c in (ended, still) for d, n in c.items() if d >= r.days)
        share *= 1 - ended[r.days] / waiting
        assert (r.waiting, r.returned) == (waiting, ended[r.days]) and r.share_not_back == pytest.approx(share)


def test_percentiles_keep_the_rank_error(spark, odd):
    category = {r.product_id: r.category for r in jobs._star(spark, odd).product.collect()}
    prices = defaultdict(list)
    for r in jobs._fact(spark, odd).where("unit_price is not null").collect():
        prices[category.get(r.product_id)].append(r.unit_price)
    rows = jobs.price_percentiles(spark, odd).collect()
    assert {r.category: r.priced_lines for r in rows} == {c: len(p) for c, p in prices.items()}
    for r in rows:
        own = np.array(prices[r.category])
        for share in (10, 25, 50, 75, 90):
            value = r[f"p{share}"]
            assert value in own and (own < value).mean() <= share / 100 + 0.01 and (own <= value).mean() >= share / 100 - 0.01


def test_frequent_baskets_match_a_count_of_all_sets(spark):
    # Made-up orders over eight products.
    rng = np.random.default_rng(5)
    orders = {o: sorted({int(p) for p in rng.integers(1, 9, size=rng.integers(1, 7))}) for o in range(200)}
    lines = spark.createDataFrame([(o, p, q) for o, ps in orders.items() for p in ps for q in (1, 1)], "order_id long, product_id long, quantity int")
    counts = Counter(s for ps in orders.values() for k in range(3, len(ps) + 1) for s in combinations(ps, k))
    for few, share in ((5, "0.0005"), (1, "0.05")):
        got = {tuple(r.products): (r.size, r.orders_together, r.support) for r in Bk.frequent_baskets(lines, few, share).collect()}
        assert got == {s: (len(s), n, n / 200) for s, n in counts.items() if n >= max(few, 200 * float(share))}
    assert Bk.frequent_baskets(lines.limit(0)).count() == 0


def test_segments_are_close_and_tight(spark, tiny):
    rows = jobs.customer_segments(spark, tiny).toPandas().set_index("customer_id")
    star = jobs._star(spark, tiny)
    lines = star.fact.join(star.product, "product_id").where("customer_id is not null").groupBy("customer_id").pivot("category").count()
    x = lines.toPandas().set_index("customer_id").fillna(0).sort_index()
    x = x.div(x.sum(axis=1), axis=0)
    own = rows.segment.sort_index()
    assert list(own.index) == list(x.index) and list(own.value_counts().index) == [1, 2, 3, 4, 5]
    centres = x.groupby(own).mean()
    far = ((x.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(2)
    mine = far[np.arange(len(x)), own.to_numpy() - 1]
    assert (far.min(1) < mine - 1e-9).mean() <= 0.01
    for s, top in rows.groupby("segment").top_category.unique().items():
        assert list(top) == [(centres.loc[s] - x.mean()).idxmax()]


def test_value_forecast_beats_the_last_ninety_days(spark, sf001):
    rows = jobs.customer_value_forecast(spark, sf001).toPandas()
    fact = jobs._fact(spark, sf001)
    last = fact.agg(F.max("transaction_date")).first()[0]
    start = last - dt.timedelta(days=89)
    for period, end in (("test", start), ("future", last + dt.timedelta(days=1))):
        known = fact.where((F.col("transaction_date") < end) & F.col("customer_id").isNotNull()).select("customer_id").distinct()
        assert sorted(rows[rows.period == period].customer_id) == sorted(r.customer_id for r in known.collect())
    assert rows.forecast_net_revenue.notna().all() and rows[rows.period == "future"].actual_net_revenue.isna().all()
    lines = Cv.priced_lines(fact, jobs._star(spark, sf001).promotion)
    before = lines.where(F.col("transaction_date").between(start - dt.timedelta(days=90), start - dt.timedelta(days=1)))
    plain = before.groupBy("customer_id").agg(F.sum("net").cast("double").alias("plain")).toPandas()
    test = rows[rows.period == "test"].merge(plain, "left", "customer_id").fillna({"plain": 0})
    error = (test.forecast_net_revenue - test.actual_net_revenue).abs().sum()
    assert error <= 0.95 * (test.plain - test.actual_net_revenue).abs().sum()


def test_forgetting_twice_changes_nothing(spark, tiny, tmp_path):
    star = jobs._star(spark, tiny)
    tables = star.fact, jobs._order_lines(spark, tiny), star.customer
    once, twice = str(tmp_path / "1"), str(tmp_path / "2")
    privacy.forget_inactive_customers(*tables, once)
    names = ["fact_sales", "fact_order_line", "dim_customer"]
    first = [spark.read.parquet(f"{once}/{n}.parquet") for n in names]
    privacy.forget_inactive_customers(*first, twice)
    for before, a, name in zip(tables, first, names, strict=True):
        b = spark.read.parquet(f"{twice}/{name}.parquet")
        assert a.exceptAll(b).count() == 0 and a.count() == b.count()
        assert name == "dim_customer" or before.count() == a.count()
    gone = tables[0].select("customer_id").exceptAll(first[0].select("customer_id")).where("customer_id is not null").distinct()
    assert gone.count() > 0 and all(a.join(gone, "customer_id", "left_semi").count() == 0 for a in first)


def test_empty_tables(spark):
    fact, orders, product = (spark.createDataFrame([], s) for s in (FACT_SALES, FACT_ORDER_LINE, DIM_PRODUCT))
    events = spark.createDataFrame([], "event_id long, ts timestamp_ntz, user_id long, event_type string")
    promotion = spark.createDataFrame([], "promotion_id long, promotion_type string, discount_pct double")
    assert Evt.event_sessions(events).count() == Evt.event_funnel(events).count() == 0
    assert Sg.customer_segments(fact, product).count() == Cv.customer_value_forecast(fact, promotion).count() == 0
    assert jobs.Co.time_to_next_purchase(fact).count() == jobs.Rt.match_returns(fact, orders).count() == 0
    assert jobs.Pr.price_since_last_sale(orders, fact).count() == 0
