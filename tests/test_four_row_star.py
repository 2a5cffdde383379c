"""A four-line star with hand-worked answers (made-up rows for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import features as Ft
from tillroll.operators import metrics as Mt
from tillroll.operators import model as Md
from tillroll.operators import skew as Sk
from tillroll.sources import schema as S


@pytest.fixture(scope="module")
def star(spark):
    store = spark.createDataFrame([(1, "US", "North", "standard"), (2, "US", "South", "outlet")], S.DIM_STORE)
    product = spark.createDataFrame([(1, "toys", "b1", 4.0), (2, "books", "b2", 12.0)], S.DIM_PRODUCT)
    customer = spark.createDataFrame(
        [(1, "gold", None), (2, "bronze", None), (3, "silver", None)], S.DIM_CUSTOMER
    )
    promotion = spark.createDataFrame([(1, "bogo", 0.125), (2, "loyalty", 0.0)], S.DIM_PROMOTION)

    def line(tid, st, pr, cu, pm, q, price, day):
        d = dt.date.fromisoformat(day)
        ts = dt.datetime(d.year, d.month, d.day, 10, 0, 0)
        return (tid, st, pr, cu, pm, q, price, ts, d, ts)

    fact = spark.createDataFrame(
        [
            line(1, 1, 1, 1, 1, 1, 10.04, "2024-01-01"),
            line(2, 2, 1, 1, 1, 1, 10.04, "2024-03-01"),
            line(3, 1, 2, 2, None, 2, 10.00, "2024-02-29"),
            line(4, None, 2, 9, 2, 1, 30.00, "2024-04-30"),
        ],
        S.FACT_SALES,
    )
    return fact, store, product, customer, promotion


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_region_totals(star):
    fact, store, _, _, promotion = star
    assert rows(Mt.revenue_by_region(fact, store, promotion), "region", "total_net_revenue") == {
        (None, 30.0), ("North", 28.79), ("South", 8.79)
    }


def test_margin_by_category(star):
    fact, _, product, _, promotion = star
    got = rows(Mt.margin_by_category(fact, product, promotion), "category", "total_net_revenue", "gross_margin", "gross_margin_pct")
    assert got == {("books", 50.0, 14.0, 0.28), ("toys", 17.57, 9.57, 0.5447)}


def test_basket_promotion_and_tier(star):
    fact, _, _, customer, promotion = star
    assert Mt.avg_basket_value(fact, promotion).first().avg_basket_value == 16.89
    assert rows(Mt.promotion_performance(fact, promotion), "promotion_type", "transaction_lines", "gross_revenue", "total_discount", "net_revenue") == {
        ("loyalty", 1, 30.0, 0.0, 30.0), ("no_promotion", 1, 20.0, 0.0, 20.0), ("bogo", 2, 20.08, 2.51, 17.57)
    }
    assert rows(Mt.revenue_by_loyalty_tier(fact, customer, promotion), "loyalty_tier", "total_net_revenue") == {
        ("bronze", 20.0), ("gold", 17.57)
    }


def test_skew_remedies_keep_null_store(star):
    fact, _, _, _, promotion = star
    expected = {(None, 30.0), (1, 28.79), (2, 8.79)}
    assert rows(Sk.salted_revenue_by_store(fact, promotion), "store_id", "total_net_revenue") == expected
    assert rows(Sk.split_revenue_by_store(fact, promotion), "store_id", "total_net_revenue") == expected


def test_customer_features(star):
    fact, store, product, customer, promotion = star
    f = {r.customer_id: r for r in Ft.customer_features(fact, store, product, customer, promotion).collect()}
    assert set(f) == {1, 2, 9}
    c1 = f[1]
    assert (c1.total_revenue, c1.total_discount, c1.primary_region) == (17.56, 2.52, "North")
    assert (c1.customer_tenure_days, c1.days_since_last_purchase, c1.churn_label) == (120, 60, 0)
    assert (f[2].days_since_last_purchase, f[2].churn_label, f[2].distinct_promotion_types) == (61, 1, 0)
    assert f[9].loyalty_tier is None and f[9].primary_region is None


def test_zero_revenue_gives_null_ratio_and_is_dropped(spark, star):
    fact, store, product, customer, promotion = star
    void = fact.where(F.col("transaction_id") == 3).withColumn("quantity", F.lit(0))
    f = Ft.customer_features(void, store, product, customer, promotion).first()
    assert f.total_revenue == 0.0 and f.gross_margin_pct is None
    assert Md.model_input(Ft.customer_features(void, store, product, customer, promotion, True)).count() == 0
