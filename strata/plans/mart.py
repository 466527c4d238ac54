"""The sales and purchasing mart: one batch run from the extracts to published tables.

Readers see the tables of a run all at once, and only when its keys are sound. Lines
that refer to nothing known are kept as findings; they don't stop a run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import wholesale as w
from strata.plans.warehouse import FULL_REFRESH_AS_OF, Warehouse, land, logged_run, typed, write_measured
from strata.session import together, work_path
from strata.sources.control import append_control, enforce, publish
from strata.sources.tables import Sources

AREA = "sales_and_purchasing"
SOURCES = ["customer", "supplier", "part", "orders", "lineitem", "nation", "region"]
# Keys that must be there and unique. Order lines have none: every row is a line.
MART_KEYS = {"customer": "c_custkey", "supplier": "s_suppkey", "part": "p_partkey", "orders": "o_orderkey"}
# Keys of a line and the tables that should know them.
LINE_REFERENCES = {"l_orderkey": "orders", "l_partkey": "part", "l_suppkey": "supplier"}

# Published tables: how they are built from the staged tables, and the column whose sum is reported.
FACTS = {
    "dim_customer": (lambda t: w.build_dim_customer(t["customer"], t["nation"], t["region"]), None),
    "dim_product": (lambda t: w.build_dim_product(t["part"]), None),
    "dim_supplier": (lambda t: w.build_dim_supplier(t["supplier"], t["nation"], t["region"]), None),
    "fact_sales_order": (lambda t: w.build_fact_sales_order(t["orders"], t["lineitem"]), "total_due_amount"),
    "sales_order_line": (lambda t: w.build_sales_order_line(t["orders"], t["lineitem"]), "line_total_usd"),
    "fact_purchase_order": (lambda t: w.build_fact_purchase_order(t["lineitem"], t["orders"]), "total_due_amount"),
}
# Rollups are built from the facts and dimensions of the same run.
MART_ROLLUPS = {
    "sales_by_year": (lambda t: w.build_sales_by_year(t["fact_sales_order"]), "total_sales_usd"),
    "product_sales_by_category": (lambda t: w.build_product_sales_by_category(t["sales_order_line"], t["dim_product"]), "total_revenue_usd"),
    "supplier_purchase_volume": (lambda t: w.volume_from_facts(t["fact_purchase_order"], t["dim_supplier"]), "total_purchased_usd"),
}


def key_gates(staged: dict[str, DataFrame]) -> DataFrame:
    """Missing and repeated keys of each keyed table."""
    found = reduce(DataFrame.unionByName, [staged[t].agg(
        F.lit(t).alias("table_name"), F.count_if(F.col(k).isNull()).alias("missing_keys"),
        (F.count(k) - F.count_distinct(k)).alias("repeated_keys")) for t, k in MART_KEYS.items()])
    return found.select("*", F.when(F.col("missing_keys") + F.col("repeated_keys") > 0, "FAIL").otherwise("PASS").alias("status"),
                        F.lit("CRITICAL").alias("severity"))


def line_findings(staged: dict[str, DataFrame]) -> DataFrame:
    """Lines whose order, part or supplier is missing or unknown, one row per line and reference.

    Lines are counted per key before they meet the known keys, so that one busy key is one row.
    """
    parts = []
    for column, table in LINE_REFERENCES.items():
        known = staged[table].select(F.col(MART_KEYS[table]).alias("key")).distinct()
        used = staged["lineitem"].groupBy(F.col(column).alias("key")).agg(F.count("*").alias("lines"))
        parts.append(used.join(known, "key", "left_anti").select(F.lit(f"unknown_{table}").alias("rule"), "key", "lines"))
    return reduce(DataFrame.unionByName, parts)


def refresh_mart(spark: SparkSession, tables: dict[str, DataFrame], wh: Warehouse, run_id: str, as_of: dt.datetime) -> DataFrame:
    """Land, stage, gate and publish; per published table its rows, its total amount and status.

    With a missing or repeated key nothing is published, and what was published before stays.
    """
    with logged_run(spark, run_id, as_of, wh.control):
        landed = together([partial(land, tables[t], t, wh, run_id, as_of, [], system="business") for t in SOURCES])
        staged = {t: typed(spark.read.parquet(wh.table("staging", f"stg_business_{t}")), t).select(tables[t].columns) for t in SOURCES}
        enforce(append_control(spark, "key_gates", key_gates(staged), run_id, wh.control), strict=False, name_col="table_name")
        append_control(spark, "integrity_findings", line_findings(staged), run_id, wh.control)
        shown, paths, measured = dict(staged), {}, {}
        for layer in (FACTS, MART_ROLLUPS):
            folder = f"{wh.root}/published/run={run_id}/{uuid.uuid4().hex[:8]}"
            built = {name: build(shown) for name, (build, _) in layer.items()}
            results = together([partial(write_measured, built[name], f"{folder}/{name}", amount) for name, (_, amount) in layer.items()])
            for name, result in zip(layer, results):
                paths[name], measured[name] = f"{folder}/{name}", result
                shown[name] = spark.read.schema(built[name].schema).parquet(paths[name])
        publish(spark, AREA, paths, run_id, wh.control)
        lineage = [(run_id, t, "source", "raw", n) for t, (n, _) in zip(SOURCES, landed)]
        lineage += [(run_id, t, "raw", "staging", n) for t, (_, n) in zip(SOURCES, landed)]
        lineage += [(run_id, t, "staging", "published", n) for t, (n, _) in measured.items()]
        append_control(spark, "lineage", spark.createDataFrame(
            lineage, "run_id string, table_name string, from_layer string, to_layer string, rows long"), run_id, wh.control)
    return spark.createDataFrame([(t, n, total, "published" if n else "empty") for t, (n, total) in measured.items()],
                                 "table_name string, row_count long, total_amount double, status string")


def enterprise_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole batch run of the sales and purchasing extracts into a fresh warehouse."""
    s = Sources(spark, source_dir)
    return refresh_mart(spark, {t: s.table(t) for t in SOURCES}, Warehouse(work_path(spark, "mart")), "mart-refresh", FULL_REFRESH_AS_OF)


_TABLES = {"dim_customer": (w.DIM_CUSTOMER_SQL, "NULL"), "dim_product": (w.DIM_PRODUCT_SQL, "NULL"), "dim_supplier": (w.DIM_SUPPLIER_SQL, "NULL"),
           "fact_sales_order": (w.FACT_SALES_ORDER_SQL, "sum(total_due_amount)"), "sales_order_line": (w.SALES_ORDER_LINE_SQL, "sum(line_total_usd)"),
           "fact_purchase_order": (w.FACT_PURCHASE_ORDER_SQL, "sum(total_due_amount)"), "sales_by_year": (w.SALES_BY_YEAR_SQL, "sum(total_sales_usd)"),
           "product_sales_by_category": (w.PRODUCT_SALES_BY_CATEGORY_SQL, "sum(total_revenue_usd)"),
           "supplier_purchase_volume": (w.SUPPLIER_PURCHASE_VOLUME_SQL, "sum(total_purchased_usd)")}
ENTERPRISE_MART_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({total} AS DOUBLE) AS total_amount, "
    f"CASE WHEN count(*) > 0 THEN 'published' ELSE 'empty' END AS status FROM ({sql})" for name, (sql, total) in _TABLES.items())
