"""Stream semantics on a few made-up delivery files."""

import datetime as dt
import os

from tillroll.sources import schema as S
from tillroll.streaming import hourly as Hr
from tillroll.streaming import revenue as Rv
from tillroll.streaming.sources import sales_stream


def deliver(spark, landing, lines):
    """Write one delivery file of made-up sales lines."""
    rows = []
    for tid, store, ts, arrival in lines:
        rows.append((tid, store, 1, 5, None, 1, 10.0, ts, ts.date(), arrival))
    spark.createDataFrame(rows, S.FACT_SALES).coalesce(1).write.mode("append").parquet(landing)


def test_late_line_after_watermark_is_dropped(spark, tmp_path):
    store = spark.createDataFrame([(1, "US", "North", "standard")], S.DIM_STORE)
    promotion = spark.createDataFrame([(9, "bogo", 0.5)], S.DIM_PROMOTION)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    t = dt.datetime(2024, 5, 1, 10, 15)
    deliver(spark, landing, [(1, 1, t, t)])
    later = dt.datetime(2024, 5, 1, 14, 5)
    deliver(spark, landing, [(2, 1, later, later)])
    deliver(spark, landing, [(5, 1, later, later)])
    # arrives after the watermark (14:05 - 2h) has passed the 10:00-11:00 window
    deliver(spark, landing, [(3, 1, dt.datetime(2024, 5, 1, 10, 30), dt.datetime(2024, 5, 1, 14, 30))])
    deliver(spark, landing, [(4, 1, dt.datetime(2024, 5, 1, 18, 0), dt.datetime(2024, 5, 1, 18, 0))])
    Hr.hourly_revenue_watermarked(sales_stream(spark, landing, 1), store, promotion, out).awaitTermination()
    got = {(r.window_start, r.region): (r.transaction_lines, r.net_revenue) for r in Hr.hourly_revenue_table(spark, out).collect()}
    assert got[(dt.datetime(2024, 5, 1, 10, 0), "North")] == (1, 10.0)
    assert all(k[0] < dt.datetime(2024, 5, 1, 16, 0) for k in got)


def test_running_totals_count_repeats_and_late_lines(spark, tmp_path):
    promotion = spark.createDataFrame([(9, "bogo", 0.5)], S.DIM_PROMOTION)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    d1 = dt.datetime(2024, 2, 1, 9, 0)
    deliver(spark, landing, [(1, 1, d1, d1), (1, 1, d1, d1)])
    # a line for 1 February that arrives 40 days late still counts
    deliver(spark, landing, [(2, None, d1, d1 + dt.timedelta(days=40))])
    Rv.daily_revenue_stream(sales_stream(spark, landing, 1), promotion, out).awaitTermination()
    Rv.store_revenue_stream(sales_stream(spark, landing, 1), promotion, str(tmp_path / "stores")).awaitTermination()
    daily = {r.transaction_date: r.daily_net_revenue for r in Rv.daily_revenue_table(spark, out).collect()}
    assert daily == {dt.date(2024, 2, 1): 30.0}
    stores = {r.store_id: (r.transaction_lines, r.total_net_revenue) for r in Rv.store_revenue_table(spark, str(tmp_path / "stores")).collect()}
    assert stores == {1: (2, 20.0), None: (1, 10.0)}
    assert os.path.isdir(os.path.join(out, "checkpoint", "commits"))
