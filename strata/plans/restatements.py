"""Monthly sales that are kept up to date delivery by delivery, with a ledger of what each one restates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import year_month
from strata.session import together, work_path
from strata.sources.control import append_control, control_path, read_if_present
from strata.sources.tables import Sources

ORDERS = "order_id string, order_purchase_timestamp timestamp_ntz, delivery string"
LINES = "order_id string, order_item_id int, price double, delivery string"
LEDGER = ("year_month string, orders_before long, orders_after long, sales_before decimal(38,2), "
          "sales_after decimal(38,2), delivery_month string")


def changed_months(orders: DataFrame, lines: DataFrame, delivery: str) -> DataFrame:
    """(year_month, orders, sales): by how much a delivery changes each month.

    ``orders`` and ``lines`` hold what has arrived so far. Only orders that the delivery touches are
    looked at: each leaves the month it counted in before and enters the one it counts in now.
    """
    new, old = F.col("delivery") == delivery, F.col("delivery") < delivery
    arrived = orders.unionByName(lines, allowMissingColumns=True)
    # Both groupings below keep to this partitioning by order.
    touched = arrived.join(arrived.where(new).select("order_id"), "order_id", "left_semi").repartition("order_id")
    bought, price = F.col("order_purchase_timestamp"), F.col("price").cast("decimal(20,2)")
    rows = touched.groupBy("order_id", "order_item_id").agg(
        F.max(F.when(old, bought)).alias("bought_before"), F.max(bought).alias("bought"),
        F.max(F.when(old, price)).alias("price_before"), F.max(price).alias("price"))
    per_order = rows.groupBy("order_id").agg(
        year_month(F.max("bought_before")).alias("month_before"), F.sum("price_before").alias("sales_before"),
        year_month(F.max("bought")).alias("month"), F.sum("price").alias("sales"))
    entry = lambda month, orders, sales: F.struct(month.alias("year_month"), F.lit(orders).alias("orders"), sales.alias("sales"))
    return per_order.select(F.inline(F.array(entry(F.col("month_before"), -1, -F.col("sales_before")), entry(F.col("month"), 1, F.col("sales"))))) \
        .where("year_month IS NOT NULL AND sales IS NOT NULL").groupBy("year_month") \
        .agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales")).where("orders != 0 OR sales != 0")


def figures(ledger: DataFrame) -> DataFrame:
    """The newest figures of each month in the ledger."""
    return ledger.groupBy("year_month").agg(F.max(F.struct("delivery_month", "orders_after", "sales_after")).alias("now"))


def load_delivery(spark: SparkSession, root: str, delivery: str, orders: DataFrame, lines: DataFrame) -> bool:
    """Take in one month's rows, restate the months they change, and only then advance the watermark.

    Deliveries come in order. One that the watermark has passed changes nothing and gives False; one
    that was interrupted starts again and replaces what it had written.
    """
    done = read_if_present(spark, control_path(spark, "watermarks", root), "delivery string")
    if done is not None and done.agg(F.max("delivery")).first()[0] >= delivery:
        return False
    together([lambda: orders.select("order_id", "order_purchase_timestamp").write.mode("overwrite").parquet(f"{root}/orders/delivery={delivery}"),
              lambda: lines.select("order_id", "order_item_id", "price").write.mode("overwrite").parquet(f"{root}/lines/delivery={delivery}")])
    change = changed_months(spark.read.schema(ORDERS).parquet(f"{root}/orders"), spark.read.schema(LINES).parquet(f"{root}/lines"), delivery)
    now = figures(restatements(spark, root).where(F.col("delivery_month") < delivery))
    orders_before, sales_before = F.coalesce("now.orders_after", F.lit(0)), F.coalesce("now.sales_after", F.lit(0))
    change.join(now, "year_month", "left").select(
        "year_month", orders_before.cast("long").alias("orders_before"), (orders_before + F.col("orders")).cast("long").alias("orders_after"),
        sales_before.cast("decimal(38,2)").alias("sales_before"), (sales_before + F.col("sales")).cast("decimal(38,2)").alias("sales_after")) \
        .write.mode("overwrite").parquet(f"{root}/ledger/delivery_month={delivery}")
    append_control(spark, "watermarks", spark.range(1, numPartitions=1).select(F.lit(delivery).alias("delivery")), root=root)
    return True


def restatements(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: every month that a delivery changed, with its figures before and after."""
    rows = read_if_present(spark, f"{root}/ledger", LEDGER)
    return spark.createDataFrame([], LEDGER) if rows is None else rows


def published_sales(spark: SparkSession, root: str) -> DataFrame:
    """The monthly figures as they stand: a delivery replaces those of the months it changed.

    Months that have lost all their orders are left out.
    """
    return figures(restatements(spark, root)).where("now.orders_after > 0").select(
        "year_month", F.col("now.orders_after").alias("orders"), F.col("now.sales_after").cast("double").alias("sales"))


def load_by_month(spark: SparkSession, root: str, market_orders: DataFrame, order_items: DataFrame) -> None:
    """Load the rows of each calendar month as one delivery, oldest first."""
    bought, shipped = "order_purchase_timestamp", "shipping_limit_date"
    months = market_orders.select(F.trunc(bought, "month").alias("m")).union(order_items.select(F.trunc(shipped, "month"))).distinct()
    for start in sorted(r.m for r in months.collect()):
        end = (start + dt.timedelta(days=31)).replace(day=1)
        within = lambda c: (F.col(c) >= F.lit(start).cast("timestamp_ntz")) & (F.col(c) < F.lit(end).cast("timestamp_ntz"))
        load_delivery(spark, root, start.strftime("%Y-%m"), market_orders.where(within(bought)), order_items.where(within(shipped)))


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How later deliveries changed monthly sales that had been published."""
    s, root = Sources(spark, source_dir), work_path(spark, "monthly_sales")
    load_by_month(spark, root, s.market_orders, s.order_items)
    return restatements(spark, root).select("delivery_month", "year_month", "orders_before", "orders_after",
                                            F.col("sales_before").cast("double").alias("sales_before"),
                                            F.col("sales_after").cast("double").alias("sales_after"))


SALES_RESTATEMENTS_SQL = """
WITH d AS (SELECT DISTINCT strftime(order_purchase_timestamp, '%Y-%m') AS m FROM market_orders
           UNION SELECT DISTINCT strftime(shipping_limit_date, '%Y-%m') FROM order_items),
o AS (SELECT d.m, order_id, strftime(max(order_purchase_timestamp), '%Y-%m') AS year_month
      FROM d JOIN market_orders ON strftime(order_purchase_timestamp, '%Y-%m') <= d.m GROUP BY 1, 2),
l AS (SELECT DISTINCT order_id, order_item_id, CAST(price AS DECIMAL(20,2)) AS price,
             strftime(shipping_limit_date, '%Y-%m') AS arrived FROM order_items),
f AS (SELECT o.m, o.year_month, count(DISTINCT order_id) AS orders, sum(price) AS sales
      FROM o JOIN l USING (order_id) WHERE l.arrived <= o.m GROUP BY 1, 2),
g AS (SELECT d.m, y.year_month, coalesce(f.orders, 0) AS orders, coalesce(f.sales, 0) AS sales
      FROM d CROSS JOIN (SELECT DISTINCT year_month FROM f) y LEFT JOIN f ON f.m = d.m AND f.year_month = y.year_month),
b AS (SELECT *, lag(orders, 1, 0) OVER w AS orders_before, lag(sales, 1, 0) OVER w AS sales_before
      FROM g WINDOW w AS (PARTITION BY year_month ORDER BY m))
SELECT m AS delivery_month, year_month, orders_before, orders AS orders_after, CAST(sales_before AS DOUBLE) AS sales_before,
       CAST(sales AS DOUBLE) AS sales_after
FROM b WHERE orders <> orders_before OR sales <> sales_before
"""
