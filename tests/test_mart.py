"""Batch runs publish all their tables or none."""

import datetime as dt

import pytest

from strata.plans import mart, quality, sales, warehouse
from strata.sources.tables import Sources
from tests.compare import assert_same_rows

AS_OF = dt.datetime(2025, 1, 3)


def test_mart_refresh(spark, odd_dir):
    assert_same_rows(mart.enterprise_mart_refresh(spark, odd_dir), mart.ENTERPRISE_MART_REFRESH_SQL, odd_dir)


def test_gates_see_the_columns_that_came(spark, odd_dir, tmp_path):
    folder = str(tmp_path)
    s = Sources(spark, odd_dir)
    for t in set(quality.GATED_KEYS) | set(quality.SOURCE_GATE_TABLES):
        df = s.delivered(t)
        if t == "sellers":
            df = df.withColumnRenamed("seller_id", "Seller-Id")
        if t == "closed_deals":
            df = df.drop("declared_monthly_revenue")
        if t == "order_items":
            df = df.withColumn("price", df.price.cast("string"))
        if t == "leads":
            df = df.limit(0)
        df.write.parquet(f"{folder}/{t}.parquet")
    keys = {r.table_name: (r.duplicate_rows, r.status) for r in quality.gate_pk_unique(spark, folder).collect()}
    assert keys["sellers"] == (None, "WARN") and keys["products"] == (0, "PASS")
    rules = {(r.table_name, r.gate_id): r.status for r in quality.table_rule_gates(spark, folder).collect()}
    assert rules["sellers", "naming"] == rules["sellers", "pk_unique"] == rules["leads", "row_floor"] == "FAIL"
    assert rules["buyers", "naming"] == rules["products", "row_floor"] == "PASS"
    contract = {(r.table_name, r.clause): r.status for r in quality.data_contract_check(spark, folder).collect()}
    assert contract["order_items", "column:price"] == "FAIL" and contract["order_items", "column:order_id"] == "PASS"
    gates = {r.gate_id: r.status for r in quality.build_source_gates(Sources(spark, folder)).collect()}
    assert gates["G11"] == gates["G4"] == "FAIL"


def test_mart_stages_the_types_of_its_sources(spark, sf_dir, tmp_path):
    lines = Sources(spark, sf_dir).lineitem
    wh = warehouse.Warehouse(str(tmp_path))
    warehouse.land(lines, "lineitem", wh, "r", warehouse.FULL_REFRESH_AS_OF, [], system="business")
    staged = spark.read.parquet(wh.table("staging", "stg_business_lineitem")).select(lines.columns)
    assert staged.dtypes == lines.dtypes and staged.exceptAll(lines).isEmpty()
