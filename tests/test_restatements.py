"""Marketing channels, restated monthly sales and answers served from the cache."""

import datetime as dt

import pytest

from strata.plans import cached_answers, channels, restatements, sales
from tests.compare import assert_same_rows

DAY = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("source", ["sf_dir", "odd_dir"])
def test_channels_and_cached_answers(spark, request, source):
    folder = request.getfixturevalue(source)
    assert_same_rows(channels.lead_channel_revenue(spark, folder), channels.LEAD_CHANNEL_REVENUE_SQL, folder)
    assert_same_rows(cached_answers.stale_cached_answers(spark, folder), cached_answers.STALE_CACHED_ANSWERS_SQL, folder)


def test_restatements(spark, odd_dir):
    assert_same_rows(restatements.sales_restatements(spark, odd_dir), restatements.SALES_RESTATEMENTS_SQL, odd_dir)


def test_late_lines_and_moved_orders_restate_months(spark, tmp_path):
    # Made-up orders: a gets a line two months late, b is bought again, the line of c comes before c.
    at = lambda month: DAY.replace(month=month)
    orders = spark.createDataFrame([(o, "c", "paid", at(m), None, None, None, None) for o, m in [("a", 1), ("b", 1), ("b", 2), ("c", 3)]],
                                   "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                                   "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
                                   "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    lines = spark.createDataFrame([("a", 1, 10.0, at(1)), ("a", 1, 10.0, at(1)), ("a", 2, 5.0, at(3)), ("b", 1, 7.0, at(1)), ("c", 1, 1.0, at(2))],
                                  "order_id string, order_item_id int, price double, shipping_limit_date timestamp_ntz")
    root = f"file://{tmp_path}/sales"
    rows = lambda: sorted((r.delivery_month, r.year_month, r.orders_before, r.orders_after, float(r.sales_before), float(r.sales_after))
                          for r in restatements.restatements(spark, root).collect())
    restatements.load_by_month(spark, root, orders, lines)
    want = [("2024-01", "2024-01", 0, 2, 0.0, 17.0), ("2024-02", "2024-01", 2, 1, 17.0, 10.0), ("2024-02", "2024-02", 0, 1, 0.0, 7.0),
            ("2024-03", "2024-01", 1, 1, 10.0, 15.0), ("2024-03", "2024-03", 0, 1, 0.0, 1.0)]
    assert rows() == want
    assert not restatements.load_delivery(spark, root, "2024-02", orders, lines) and rows() == want
    full = {tuple(r) for r in sales.build_monthly_sales(orders, lines).collect()}
    assert {(r.year_month, r.orders, r.sales) for r in restatements.published_sales(spark, root).collect()} == full


def test_latest_before_looks_into_earlier_days(spark):
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    asked = spark.createDataFrame([(1, "a", at(0)), (2, "a", at(1)), (3, "a", at(30)), (4, "a", at(90)), (5, "b", at(90)), (6, None, at(90))],
                                  "id int, k string, t timestamp_ntz")
    given = spark.createDataFrame([("a", at(0)), ("a", at(0)), ("a", at(29)), ("a", at(30)), (None, at(1))], "k string, t timestamp_ntz")
    got = {r.id: r.latest for r in cached_answers.latest_before(asked, given, "k", "t").collect()}
    assert got == {1: None, 2: at(0), 3: at(29), 4: at(30), 5: None, 6: None}
