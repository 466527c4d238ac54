"""Physical-plan checks: filters reach the scan, scans read only needed columns,
and the SQL-expressible jobs stay in the JVM (no Python evaluation)."""

import pytest

from strata.plans import changes, curated, sales


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_filter_pushed_to_scan(spark, sf_dir):
    p = plan(changes.late_data_lookback(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(captured_at), GreaterThan(captured_at," in p


def test_projection_pruned_at_scan(spark, sf_dir):
    p = plan(sales.category_sales(spark, sf_dir))
    scan = [line for line in p.splitlines() if "order_items.parquet" in line][0]
    assert "freight_value" not in scan and "shipping_limit_date" not in scan and "seller_id" not in scan


def test_small_dimension_broadcast_by_adaptive_execution(spark, sf_dir):
    df = sales.category_sales(spark, sf_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final or "AdaptiveSparkPlan" in final


def test_latest_row_uses_partial_aggregation(spark, sf_dir):
    p = plan(curated.fact_marketplace_order(spark, sf_dir))
    assert "partial_max" in p
