import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import sales as s
from strata.sources.tables import SCHEMAS
from tests.compare import assert_same_rows

CASES = [
    (s.monthly_sales, s.MONTHLY_SALES_SQL),
    (s.period_comparison, s.PERIOD_COMPARISON_SQL),
    (s.growth_rate, s.GROWTH_RATE_SQL),
    (s.rolling_metric, s.ROLLING_METRIC_SQL),
    (s.pct_change_anomalies, s.PCT_CHANGE_ANOMALIES_SQL),
    (s.variance_to_target, s.VARIANCE_TO_TARGET_SQL),
    (s.zscore_anomalies, s.ZSCORE_ANOMALIES_SQL),
    (s.rolling_anomalies, s.ROLLING_ANOMALIES_SQL),
    (s.iqr_anomalies, s.IQR_ANOMALIES_SQL),
    (s.all_anomalies, s.ALL_ANOMALIES_SQL),
    (s.order_volume_by_month, s.ORDER_VOLUME_BY_MONTH_SQL),
    (s.payment_totals_by_year, s.PAYMENT_TOTALS_BY_YEAR_SQL),
    (s.marketing_leads_by_seller, s.MARKETING_LEADS_BY_SELLER_SQL),
    (s.category_sales, s.CATEGORY_SALES_SQL),
    (s.review_ratings, s.REVIEW_RATINGS_SQL),
    (s.payment_contribution, s.PAYMENT_CONTRIBUTION_SQL),
    (s.abc_classification, s.ABC_CLASSIFICATION_SQL),
    (s.seller_revenue_top_k, s.SELLER_REVENUE_TOP_K_SQL),
    (s.seller_funnel, s.SELLER_FUNNEL_SQL),
    (s.product_seller_features, s.PRODUCT_SELLER_FEATURES_SQL),
    (s.diagnostic_workflow, s.DIAGNOSTIC_WORKFLOW_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(fn(spark, d), sql, d)


def test_workflow_stops_at_a_step_that_fails_while_running(spark):
    # Made-up orders of one month, so there is nothing to compare; then a price that breaks every sum.
    when = dt.datetime(2024, 3, 1)
    orders = spark.createDataFrame([("a", "c", "paid", when, None, None, None, when)], SCHEMAS["market_orders"])
    items = spark.createDataFrame([("a", 1, "p", 5.0)], "order_id string, order_item_id int, product_id string, price double")
    products = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name string")
    rows = s.build_diagnostic_workflow(orders, items, products).collect()
    assert [(r.step, r.value, r.status) for r in rows] == [
        ("revenue", 5.0, "PARTIAL_SUCCESS"), ("order_count", 1.0, "PARTIAL_SUCCESS"), ("aov", 5.0, "PARTIAL_SUCCESS")]
    broken = items.withColumn("price", F.raise_error(F.lit("unreadable")).cast("double"))
    assert s.build_diagnostic_workflow(orders, broken, products).count() == 0


def test_growth_drivers_add_up(spark, odd_dir):
    got = s.revenue_growth_drivers(spark, odd_dir)
    assert_same_rows(got, s.REVENUE_GROWTH_DRIVERS_SQL, odd_dir)
    for r in got.collect():
        assert abs(r.volume_effect + r.price_effect + r.assortment_effect - (r.revenue - r.prev_revenue)) < 1e-6
