"""Sales rollups, period series and the analytics built on them.

Rollups are the materialised aggregates of the marketplace (orders per month,
payments per year and type, category sales, review ratings, ...). Series
jobs start from ``monthly_sales`` or the daily order count and apply the
operators of ``strata.operators.analytics``.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import round_half_up, safe_decimal, year_month
from strata.operators import analytics as A
from strata.plans.curated import (
    FACT_CLOSED_DEAL_SQL, LINES_SQL, NORM, ORDERS_SQL, PAYMENTS_SQL,
    build_fact_marketplace_order, build_lines, build_payments,
)
from strata.session import ensure_checkpoint_dir
from strata.sources.tables import Sources

R2 = "CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)"
R4 = "CAST(round(CAST({x} AS DECIMAL(38,10)), 4) AS DOUBLE)"


def build_joined_lines(market_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct lines joined (inner) to curated orders: one row per line with its order's purchase time."""
    o = build_fact_marketplace_order(market_orders).select("order_id", "order_purchase_timestamp")
    return build_lines(order_items).join(o, "order_id")


JOINED_LINES_SQL = f"SELECT l.*, o.order_purchase_timestamp FROM ({LINES_SQL}) l JOIN ({ORDERS_SQL}) o USING (order_id)"

# --- monthly_sales and the monthly series --------------------------------------------


def build_monthly_sales(market_orders: DataFrame, order_items: DataFrame, year: int | None = None) -> DataFrame:
    j = build_joined_lines(market_orders, order_items)
    if year is not None:
        j = j.where(F.year("order_purchase_timestamp") == year)
    return j.groupBy(year_month("order_purchase_timestamp").alias("year_month")).agg(
        F.countDistinct("order_id").alias("orders"),
        round_half_up(F.sum(F.col("price").cast("decimal(20,2)")), 2).alias("sales"))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and item sales per purchase month."""
    s = Sources(spark, source_dir)
    return build_monthly_sales(s.market_orders, s.order_items)


MONTHLY_SALES_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(DISTINCT order_id) AS orders,
       CAST(round(sum(CAST(price AS DECIMAL(20,2))), 2) AS DOUBLE) AS sales
FROM ({JOINED_LINES_SQL}) GROUP BY 1
"""
SERIES_SQL = f"SELECT year_month, sales AS value FROM ({MONTHLY_SALES_SQL})"


def monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales(spark, source_dir).select("year_month", F.col("sales").alias("value"))


def period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last month of the monthly revenue series against the first."""
    return A.period_comparison(monthly_series(spark, source_dir), "year_month", "value")


PERIOD_COMPARISON_SQL = f"""
WITH s AS ({SERIES_SQL})
SELECT min(year_month) AS first_period, max(year_month) AS last_period,
       arg_min(value, year_month) AS first_value, arg_max(value, year_month) AS last_value,
       {R2.format(x='arg_max(value, year_month) - arg_min(value, year_month)')} AS absolute_change,
       CASE WHEN arg_min(value, year_month) = 0 THEN NULL ELSE
         {R2.format(x='(arg_max(value, year_month) - arg_min(value, year_month)) * 100 / abs(arg_min(value, year_month))')}
       END AS pct_change
FROM s
"""


def growth_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month and year-over-year growth of monthly item revenue."""
    return A.growth_rates(monthly_series(spark, source_dir), "year_month", "value")


def _pct_sql(cur, prev):
    return f"CASE WHEN {prev} IS NULL OR {prev} = 0 THEN NULL ELSE {R2.format(x=f'({cur} - {prev}) * 100 / abs({prev})')} END"


GROWTH_RATE_SQL = f"""
WITH s AS ({SERIES_SQL}),
k AS (SELECT year_month, value, strptime(year_month || '-01', '%Y-%m-%d')::DATE AS m FROM s)
SELECT a.year_month, a.value, p.value AS prev_value, {_pct_sql('a.value', 'p.value')} AS mom_pct,
       y.value AS prev_year_value, {_pct_sql('a.value', 'y.value')} AS yoy_pct
FROM k a LEFT JOIN k p ON p.m = a.m - INTERVAL 1 MONTH LEFT JOIN k y ON y.m = a.m - INTERVAL 12 MONTH
"""


def rolling_metric(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Trailing three-period mean of monthly item revenue."""
    return A.rolling_mean(monthly_series(spark, source_dir), n, "year_month", "value")


ROLLING_METRIC_SQL = f"""
SELECT year_month, value,
       {R2.format(x='avg(value) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')} AS rolling_mean,
       CAST(count(value) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS INTEGER) AS window_rows
FROM ({SERIES_SQL})
"""


def pct_change_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months whose item revenue changed more than 30 % against the previous month of the series."""
    return A.pct_change_anomalies(monthly_series(spark, source_dir), "year_month", "value", 30.0)


PCT_CHANGE_ANOMALIES_SQL = f"""
WITH s AS (SELECT year_month, value, lag(value) OVER (ORDER BY year_month) AS previous FROM ({SERIES_SQL}))
SELECT year_month, value AS observed, previous, {R2.format(x='(value - previous) * 100 / previous')} AS change_pct
FROM s WHERE previous IS NOT NULL AND previous <> 0 AND abs((value - previous) * 100 / previous) > 30
"""


def variance_to_target(spark: SparkSession, source_dir: str, uplift: float = 1.10) -> DataFrame:
    """Monthly revenue against last year's same month plus 10 %."""
    s = monthly_series(spark, source_dir)
    # The target of a month is derived from the same month one year earlier.
    last_year = s.select(
        F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 12), "yyyy-MM")
        .alias("year_month"), (F.lit(uplift) * F.col("value")).alias("target"))
    return A.variance_to_target(s.select("year_month", F.col("value").alias("actual")), last_year, "year_month")


VARIANCE_TO_TARGET_SQL = f"""
WITH k AS (SELECT year_month, value, strptime(year_month || '-01', '%Y-%m-%d')::DATE AS m FROM ({SERIES_SQL})),
t AS (SELECT a.year_month, a.value AS actual, 1.10 * y.value AS target
      FROM k a LEFT JOIN k y ON y.m = a.m - INTERVAL 12 MONTH)
SELECT year_month, actual, target, {R2.format(x='actual - target')} AS variance,
       CASE WHEN target = 0 THEN NULL ELSE {R2.format(x='(actual - target) * 100 / abs(target)')} END AS variance_pct,
       CASE WHEN target IS NULL THEN 'TARGET_UNAVAILABLE' ELSE 'OK' END AS status
FROM t
"""

# --- daily order series and its anomalies --------------------------------------------------


def daily_orders(market_orders: DataFrame) -> DataFrame:
    """(order_date, value) = orders of the curated order fact per purchase date (days with orders only)."""
    o = build_fact_marketplace_order(market_orders)
    return o.groupBy(F.to_date("order_purchase_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).cast("double").alias("value"))


DAILY_SQL = f"SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, CAST(count(*) AS DOUBLE) AS value FROM ({ORDERS_SQL}) GROUP BY 1"


def zscore_anomalies(spark: SparkSession, source_dir: str, threshold: float = 2.5) -> DataFrame:
    """Days whose order count is at least 2.5 population standard deviations from the mean."""
    return A.zscore_anomalies(daily_orders(Sources(spark, source_dir).market_orders), "order_date", "value",
                              threshold)


ZSCORE_ANOMALIES_SQL = f"""
WITH s AS ({DAILY_SQL}), st AS (SELECT avg(value) AS mu, stddev_pop(value) AS sd, count(*) AS n FROM s)
SELECT order_date, value AS observed, {R4.format(x='mu')} AS baseline_mean, {R4.format(x='sd')} AS std_dev,
       {R4.format(x='(value - mu) / sd')} AS z_score,
       CASE WHEN mu = 0 THEN 0.0 ELSE {R2.format(x='(value - mu) * 100 / mu')} END AS deviation_pct
FROM s, st WHERE n >= 3 AND sd > 0 AND abs((value - mu) / sd) >= 2.5
"""


def rolling_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days deviating at least 20 % from the mean of the five preceding days of the series."""
    return A.rolling_anomalies(daily_orders(Sources(spark, source_dir).market_orders), "order_date", "value")


ROLLING_ANOMALIES_SQL = f"""
WITH s AS (SELECT order_date, value, row_number() OVER (ORDER BY order_date) AS rn,
                  avg(value) OVER (ORDER BY order_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS base
           FROM ({DAILY_SQL}))
SELECT order_date, value AS observed, {R4.format(x='base')} AS baseline_rolling_mean,
       {R2.format(x='abs(value - base) * 100 / base')} AS deviation_pct
FROM s WHERE rn > 5 AND base <> 0 AND abs(value - base) * 100 / base >= 20
"""


def iqr_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days outside the interquartile fences of the daily order series."""
    return A.iqr_anomalies(daily_orders(Sources(spark, source_dir).market_orders), "order_date", "value")


IQR_ANOMALIES_SQL = f"""
WITH s AS ({DAILY_SQL}),
q AS (SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, count(*) AS n FROM s)
SELECT order_date, value AS observed, {R4.format(x='q1 - 1.5 * (q3 - q1)')} AS lower_fence,
       {R4.format(x='q3 + 1.5 * (q3 - q1)')} AS upper_fence
FROM s, q WHERE n >= 10 AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
"""


def all_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-score and rolling-deviation anomalies of the daily order series, tagged by method."""
    daily = daily_orders(Sources(spark, source_dir).market_orders)
    z = A.zscore_anomalies(daily, "order_date", "value").select(
        F.lit("z_score").alias("method"), "order_date", "observed", "deviation_pct")
    r = A.rolling_anomalies(daily, "order_date", "value").select(
        F.lit("rolling_deviation").alias("method"), "order_date", "observed", "deviation_pct")
    return z.unionByName(r)


ALL_ANOMALIES_SQL = f"""
SELECT 'z_score' AS method, order_date, observed, deviation_pct FROM ({ZSCORE_ANOMALIES_SQL})
UNION ALL
SELECT 'rolling_deviation', order_date, observed, deviation_pct FROM ({ROLLING_ANOMALIES_SQL})
"""

# --- rollups --------------------------------------------------------------------------------


def build_order_volume_by_month(market_orders: DataFrame) -> DataFrame:
    o = build_fact_marketplace_order(market_orders)
    return o.groupBy("order_year", "order_month", year_month("order_purchase_timestamp").alias("year_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"))


def order_volume_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rollup: orders per purchase month with delivered and canceled counts."""
    return build_order_volume_by_month(Sources(spark, source_dir).market_orders)


ORDER_VOLUME_BY_MONTH_SQL = f"""
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month,
       strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS total_orders,
       count(*) FILTER (WHERE {NORM.format(c='order_status')} = 'delivered') AS delivered_orders,
       count(*) FILTER (WHERE {NORM.format(c='order_status')} = 'canceled') AS canceled_orders
FROM ({ORDERS_SQL}) GROUP BY 1, 2, 3
"""


def build_payment_totals_by_year(market_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    o = build_fact_marketplace_order(market_orders).select("order_id", "order_year")
    p = build_payments(order_payments).join(o, "order_id")
    v = F.col("payment_value").cast("decimal(20,2)")
    return p.groupBy("order_year", "payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        round_half_up(F.sum(v), 2).alias("total_value"),
        round_half_up(F.sum(v) / F.count(F.lit(1)), 2).alias("avg_value"))


def payment_totals_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rollup: payment count, total and mean per purchase year and payment type."""
    s = Sources(spark, source_dir)
    return build_payment_totals_by_year(s.market_orders, s.order_payments)


PAYMENT_TOTALS_BY_YEAR_SQL = f"""
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year, p.payment_type, count(*) AS payment_count,
       CAST(round(sum(CAST(p.payment_value AS DECIMAL(20,2))), 2) AS DOUBLE) AS total_value,
       {R2.format(x='sum(CAST(p.payment_value AS DECIMAL(20,2))) / count(*)')} AS avg_value
FROM ({PAYMENTS_SQL}) p JOIN ({ORDERS_SQL}) o USING (order_id) GROUP BY 1, 2
"""


def build_marketing_leads_by_seller(closed_deals: DataFrame, sellers: DataFrame) -> DataFrame:
    d = closed_deals.select("mql_id", "seller_id", "business_segment", "lead_type",
                            safe_decimal("declared_monthly_revenue").alias("_rev"))
    j = d.join(sellers.select("seller_id", "seller_city", "seller_state"), "seller_id")
    return j.groupBy("seller_city", "seller_state", "business_segment", "lead_type").agg(
        F.countDistinct("mql_id").alias("deals"), round_half_up(F.avg("_rev"), 2).alias("avg_declared_revenue"))


def marketing_leads_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rollup: closed deals and mean declared revenue per seller city, state, segment and lead type."""
    s = Sources(spark, source_dir)
    return build_marketing_leads_by_seller(s.closed_deals, s.sellers)


MARKETING_LEADS_BY_SELLER_SQL = f"""
SELECT s.seller_city, s.seller_state, d.business_segment, d.lead_type, count(DISTINCT d.mql_id) AS deals,
       {R2.format(x='avg(d.declared_monthly_revenue)')} AS avg_declared_revenue
FROM ({FACT_CLOSED_DEAL_SQL}) d JOIN sellers s USING (seller_id) GROUP BY 1, 2, 3, 4
"""


def build_category_sales(order_items: DataFrame, products: DataFrame) -> DataFrame:
    lines = build_lines(order_items).join(products.select("product_id", "product_category_name"), "product_id")
    p = F.col("price").cast("decimal(20,2)")
    return lines.groupBy("product_category_name").agg(
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("units"),
        round_half_up(F.sum(p), 2).alias("revenue"),
        round_half_up(F.sum(p) / F.count(F.lit(1)), 2).alias("avg_price"))


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rollup: distinct orders, units, revenue and mean price per product category."""
    s = Sources(spark, source_dir)
    return build_category_sales(s.order_items, s.products)


CATEGORY_SALES_SQL = f"""
SELECT p.product_category_name, count(DISTINCT l.order_id) AS orders, count(*) AS units,
       CAST(round(sum(CAST(l.price AS DECIMAL(20,2))), 2) AS DOUBLE) AS revenue,
       {R2.format(x='sum(CAST(l.price AS DECIMAL(20,2))) / count(*)')} AS avg_price
FROM ({LINES_SQL}) l JOIN products p USING (product_id) GROUP BY 1
"""


def build_review_ratings(order_reviews: DataFrame) -> DataFrame:
    per = order_reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count"))
    t = A.with_total(per, "review_count")
    return t.select("review_score", "review_count",
                    round_half_up(F.col("review_count") * 100.0 / F.col("_total"), 2).alias("share_pct"))


def review_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rollup: reviews per score and each score's share of all reviews."""
    return build_review_ratings(Sources(spark, source_dir).order_reviews)


REVIEW_RATINGS_SQL = f"""
SELECT review_score, count(*) AS review_count,
       {R2.format(x='count(*) * 100.0 / (SELECT count(*) FROM order_reviews)')} AS share_pct
FROM order_reviews GROUP BY 1
"""

# --- payment contribution, seller analytics --------------------------------------------------


def payment_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of total payment value contributed by each payment type."""
    p = build_payments(Sources(spark, source_dir).order_payments)
    per = p.groupBy("payment_type").agg(F.sum(F.col("payment_value").cast("decimal(20,2)")).alias("v"))
    return A.contribution(per, "payment_type", "v")


PAYMENT_CONTRIBUTION_SQL = f"""
WITH per AS (SELECT payment_type, coalesce(sum(CAST(payment_value AS DECIMAL(20,2))), 0) AS v
             FROM ({PAYMENTS_SQL}) GROUP BY 1)
SELECT payment_type, CAST(round(v, 2) AS DOUBLE) AS value,
       CASE WHEN (SELECT sum(v) FROM per) <= 0 THEN 0.0
            ELSE {R2.format(x='v * 100 / (SELECT sum(v) FROM per)')} END AS contribution_pct
FROM per
"""


def build_seller_revenue(order_items: DataFrame) -> DataFrame:
    """Per seller over distinct lines: exact revenue (decimal) and distinct orders."""
    return build_lines(order_items).groupBy("seller_id").agg(
        F.sum(F.col("price").cast("decimal(20,2)")).alias("revenue"),
        F.countDistinct("order_id").alias("orders"))


def abc_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pareto ABC class of each seller by item revenue."""
    rev = build_seller_revenue(Sources(spark, source_dir).order_items).select("seller_id", "revenue")
    return A.abc_classes(rev, "seller_id", "revenue")


ABC_CLASSIFICATION_SQL = f"""
WITH r AS (SELECT seller_id, sum(CAST(price AS DECIMAL(20,2))) AS revenue FROM ({LINES_SQL}) GROUP BY 1),
c AS (SELECT seller_id, revenue,
             sum(revenue) OVER (ORDER BY revenue DESC, seller_id ASC ROWS UNBOUNDED PRECEDING) AS cum,
             sum(revenue) OVER () AS total FROM r),
p AS (SELECT seller_id, CAST(revenue AS DOUBLE) AS revenue, CAST(round(cum, 2) AS DOUBLE) AS cumulative_value,
             CASE WHEN total = 0 THEN 0.0 ELSE {R2.format(x='cum * 100 / total')} END AS cumulative_pct FROM c)
SELECT *, CASE WHEN cumulative_pct <= 80 THEN 'A' WHEN cumulative_pct <= 95 THEN 'B' ELSE 'C' END AS abc_class
FROM p
"""


def seller_revenue_top_k(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top 10 sellers by item revenue, with order counts."""
    rev = build_seller_revenue(Sources(spark, source_dir).order_items)
    # orderBy + limit plans as a distributed top-k: each task keeps its best k rows.
    top = rev.orderBy(F.col("revenue").desc(), F.col("seller_id").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    ranked = top.withColumn("seller_rank", F.row_number().over(w).cast("int"))
    return ranked.select("seller_rank", "seller_id", round_half_up("revenue", 2).alias("revenue"), "orders")


SELLER_REVENUE_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS seller_rank, seller_id,
       CAST(round(revenue, 2) AS DOUBLE) AS revenue, orders
FROM (SELECT seller_id, sum(CAST(price AS DECIMAL(20,2))) AS revenue, count(DISTINCT order_id) AS orders
      FROM ({LINES_SQL}) GROUP BY 1)
ORDER BY revenue DESC, seller_id LIMIT 10
"""


def seller_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller acquisition funnel: leads, won deals, won sellers that sold."""
    s = Sources(spark, source_dir)
    leads = s.leads.select("mql_id").distinct()
    deals = s.closed_deals.select("mql_id", "seller_id", F.lit(True).alias("_won"))
    selling = build_lines(s.order_items).select("seller_id").distinct().withColumn("_sells", F.lit(True))
    j = leads.join(deals, "mql_id", "left").join(selling, "seller_id", "left")
    counts = j.agg(F.countDistinct("mql_id").alias("c1"),
                   F.countDistinct(F.when(F.col("_won"), F.col("mql_id"))).alias("c2"),
                   F.countDistinct(F.when(F.col("_sells"), F.col("mql_id"))).alias("c3"))
    stages = counts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("stage_no"), F.lit("lead").alias("stage"), F.col("c1").alias("count")),
        F.struct(F.lit(2).alias("stage_no"), F.lit("won").alias("stage"), F.col("c2").alias("count")),
        F.struct(F.lit(3).alias("stage_no"), F.lit("selling").alias("stage"), F.col("c3").alias("count"))))
        .alias("s")).select("s.*")
    return A.funnel(stages)


SELLER_FUNNEL_SQL = f"""
WITH l AS (SELECT DISTINCT mql_id FROM leads),
c AS (SELECT count(*) AS c1,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM closed_deals d WHERE d.mql_id = l.mql_id)) AS c2,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM closed_deals d JOIN order_items i USING (seller_id)
                                           WHERE d.mql_id = l.mql_id)) AS c3
      FROM l),
s AS (SELECT 1 AS stage_no, 'lead' AS stage, c1 AS count FROM c UNION ALL SELECT 2, 'won', c2 FROM c
      UNION ALL SELECT 3, 'selling', c3 FROM c),
r AS (SELECT stage_no, stage, count, first_value(count) OVER (ORDER BY stage_no) AS f,
             coalesce(lag(count) OVER (ORDER BY stage_no), count) AS p FROM s)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, count,
       CASE WHEN f = 0 THEN 0.0 ELSE {R2.format(x='count * 100.0 / f')} END AS overall_conversion_pct,
       CASE WHEN p = 0 THEN 0.0 ELSE {R2.format(x='count * 100.0 / p')} END AS stage_conversion_pct,
       {R2.format(x='100 - CASE WHEN p = 0 THEN 0.0 ELSE round(CAST(count * 100.0 / p AS DECIMAL(38,10)), 2) END')}
         AS dropoff_pct
FROM r
"""


def product_seller_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product units sold and seller sales value as feature rows at their own grain."""
    lines = build_lines(Sources(spark, source_dir).order_items)
    prod = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("product").alias("grain"), F.col("product_id").alias("entity_id"),
        F.lit("product_units_sold").alias("feature_name"), "value")
    sell = lines.groupBy("seller_id").agg(
        round_half_up(F.sum(F.col("price").cast("decimal(20,2)")), 2).alias("value")).select(
        F.lit("seller").alias("grain"), F.col("seller_id").alias("entity_id"),
        F.lit("seller_sales_value").alias("feature_name"), "value")
    return prod.unionByName(sell)


PRODUCT_SELLER_FEATURES_SQL = f"""
SELECT 'product' AS grain, product_id AS entity_id, 'product_units_sold' AS feature_name,
       CAST(count(*) AS DOUBLE) AS value
FROM ({LINES_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'seller', seller_id, 'seller_sales_value', CAST(round(sum(CAST(price AS DECIMAL(20,2))), 2) AS DOUBLE)
FROM ({LINES_SQL}) GROUP BY seller_id
"""


# --- diagnostic_workflow -------------------------------------------------------------------

DIAGNOSTIC_STEPS = ["revenue", "order_count", "aov", "period_comparison", "category_contribution"]


def build_diagnostic_workflow(market_orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Five diagnostic steps over one base of joined lines, as (step, key, metric, value, status).

    Steps run in order. If one fails, it and the later ones are left out
    and every row carries status PARTIAL_SUCCESS.
    """
    spark = market_orders.sparkSession
    ensure_checkpoint_dir(spark)
    base = build_joined_lines(market_orders, order_items).select(
        "order_id", "product_id", F.col("price").cast("decimal(20,2)").alias("p"),
        year_month("order_purchase_timestamp").alias("year_month"))

    def revenue():
        return base.agg(F.lit("revenue").alias("step"), F.lit("all").alias("key"), F.lit("revenue").alias("metric"),
                        round_half_up(F.sum("p"), 2).alias("value"))

    def order_count():
        return base.agg(F.lit("order_count").alias("step"), F.lit("all").alias("key"),
                        F.lit("orders").alias("metric"), F.count_distinct("order_id").cast("double").alias("value"))

    def aov_series():
        return base.groupBy("year_month").agg(
            round_half_up(F.sum("p") / F.count_distinct("order_id"), 2).alias("value"))

    def aov():
        return aov_series().select(F.lit("aov").alias("step"), F.col("year_month").alias("key"),
                                   F.lit("aov").alias("metric"), "value")

    def comparison():
        if aov_series().count() < 2:
            raise ValueError("a comparison needs two months")
        pc = A.period_comparison(aov_series(), "year_month", "value")
        return pc.select(F.explode(F.array(
            F.struct(F.lit("absolute_change").alias("metric"), F.col("absolute_change").alias("value")),
            F.struct(F.lit("pct_change").alias("metric"), F.col("pct_change").alias("value")))).alias("m")) \
            .select(F.lit("period_comparison").alias("step"), F.lit("all").alias("key"), "m.metric", "m.value")

    def contribution():
        cat = base.join(products.select("product_id", "product_category_name"), "product_id") \
            .groupBy("product_category_name").agg(F.sum("p").alias("v"))
        c = A.contribution(cat, "product_category_name", "v")
        return c.select(F.lit("category_contribution").alias("step"), F.col("product_category_name").alias("key"),
                        F.lit("contribution_pct").alias("metric"), F.col("contribution_pct").alias("value"))

    parts, status = [], "SUCCESS"
    for step in (revenue, order_count, aov, comparison, contribution):
        try:
            parts.append(step().checkpoint())       # runs the step, so that it fails here if it fails
        except (PySparkException, Py4JJavaError, ValueError):
            # A failed step leaves the later steps out.
            status = "PARTIAL_SUCCESS"
            break
    out = spark.createDataFrame([], "step string, key string, metric string, value double")
    for p in parts:
        out = out.unionByName(p.withColumn("value", F.col("value").cast("double")))
    return out.withColumn("value", F.col("value").cast("double")).withColumn("status", F.lit(status))


def diagnostic_workflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue diagnostic: revenue, orders, monthly order value, first-vs-last change, category shares."""
    s = Sources(spark, source_dir)
    return build_diagnostic_workflow(s.market_orders, s.order_items, s.products)


DIAGNOSTIC_WORKFLOW_SQL = f"""
WITH b AS (SELECT order_id, product_id, CAST(price AS DECIMAL(20,2)) AS p,
                  strftime(order_purchase_timestamp, '%Y-%m') AS year_month FROM ({JOINED_LINES_SQL})),
a AS (SELECT year_month, {R2.format(x='sum(p) / count(DISTINCT order_id)')} AS value FROM b GROUP BY 1),
pc AS (SELECT arg_min(value, year_month) AS f, arg_max(value, year_month) AS l FROM a),
c AS (SELECT product_category_name, coalesce(sum(p), 0) AS v FROM b JOIN products USING (product_id) GROUP BY 1)
SELECT 'revenue' AS step, 'all' AS key, 'revenue' AS metric, CAST(round(sum(p), 2) AS DOUBLE) AS value,
       'SUCCESS' AS status FROM b
UNION ALL SELECT 'order_count', 'all', 'orders', CAST(count(DISTINCT order_id) AS DOUBLE), 'SUCCESS' FROM b
UNION ALL SELECT 'aov', year_month, 'aov', value, 'SUCCESS' FROM a
UNION ALL SELECT 'period_comparison', 'all', 'absolute_change', {R2.format(x='l - f')}, 'SUCCESS' FROM pc
UNION ALL SELECT 'period_comparison', 'all', 'pct_change',
       CASE WHEN f = 0 THEN NULL ELSE {R2.format(x='(l - f) * 100 / abs(f)')} END, 'SUCCESS' FROM pc
UNION ALL SELECT 'category_contribution', product_category_name, 'contribution_pct',
       CASE WHEN (SELECT sum(v) FROM c) <= 0 THEN 0.0 ELSE {R2.format(x='v * 100 / (SELECT sum(v) FROM c)')} END,
       'SUCCESS' FROM c
"""

# --- revenue_growth_drivers ----------------------------------------------------------------


def build_revenue_growth_drivers(market_orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Change of revenue against the same month a year earlier, split into volume, price and assortment.

    Both months of a comparison are put on the later one, so a product's two sides meet in one
    aggregation instead of a join. NULL is one product and one category like others.
    """
    lines = build_joined_lines(market_orders, order_items).join(
        products.select("product_id", "product_category_name"), "product_id", "left")
    sold = lines.groupBy(year_month("order_purchase_timestamp").alias("year_month"), "product_category_name", "product_id").agg(
        F.count("*").alias("units"), F.sum("price").alias("revenue"))
    a_year_on = F.concat((F.left("year_month", F.lit(4)).cast("int") + 1).cast("string"), F.right("year_month", F.lit(3)))
    months = sold.select("year_month").distinct()
    compared = months.join(months.select(a_year_on.alias("year_month")), "year_month")
    nothing = F.lit(0)
    now = sold.select("year_month", "product_category_name", "product_id", F.col("units").alias("u1"), F.col("revenue").alias("r1"),
                      nothing.cast("long").alias("u0"), nothing.cast("double").alias("r0"))
    then = sold.select(a_year_on, "product_category_name", "product_id", nothing.cast("long"), nothing.cast("double"), "units", "revenue")
    pairs = now.union(then).join(compared, "year_month").groupBy("year_month", "product_category_name", "product_id").agg(
        *[F.sum(c).alias(c) for c in ("u1", "r1", "u0", "r0")])
    both = (F.col("u1") > 0) & (F.col("u0") > 0)
    old_price = F.try_divide("r0", "u0")

    def total(effect):
        return F.coalesce(F.sum(effect), F.lit(0.0))

    effects = pairs.groupBy("year_month", "product_category_name").agg(
        F.sum("r1").alias("revenue"), F.sum("r0").alias("prev_revenue"),
        total(F.when(both, (F.col("u1") - F.col("u0")) * old_price)).alias("volume_effect"),
        total(F.when(both, F.col("r1") - old_price * F.col("u1"))).alias("price_effect"),
        total(F.when(~both, F.col("r1") - F.col("r0"))).alias("assortment_effect"))
    earlier = pairs.groupBy("year_month").agg(F.abs(F.sum("r0")).alias("_all"))
    return effects.join(earlier, "year_month").select(
        *effects.columns, (F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.col("_all")) * 100).alias("growth_points"))


def revenue_growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which categories drove revenue growth over last year's month, and whether by volume, price or assortment."""
    s = Sources(spark, source_dir)
    return build_revenue_growth_drivers(s.market_orders, s.order_items, s.products)


REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH l AS (SELECT CAST(year(order_purchase_timestamp) AS INTEGER) * 12 + month(order_purchase_timestamp) AS m, j.product_id, j.price,
                  p.product_category_name AS cat FROM ({JOINED_LINES_SQL}) j LEFT JOIN products p ON p.product_id = j.product_id),
g AS (SELECT m, cat, product_id, count(*) AS u, sum(price) AS r FROM l GROUP BY ALL),
k AS (SELECT DISTINCT m FROM g WHERE m - 12 IN (SELECT m FROM g)),
j AS (SELECT coalesce(a.m, b.m + 12) AS m, CASE WHEN a.m IS NULL THEN b.cat ELSE a.cat END AS cat, a.u AS u1, a.r AS r1, b.u AS u0, b.r AS r0
      FROM g a FULL JOIN g b ON b.m + 12 = a.m AND coalesce(b.cat, '-') = coalesce(a.cat, '-') AND coalesce(b.product_id, '-') = coalesce(a.product_id, '-')),
e AS (SELECT m, cat, coalesce(sum(r1), 0) AS revenue, coalesce(sum(r0), 0) AS prev,
             coalesce(sum((u1 - u0) * r0 / u0), 0) AS volume, coalesce(sum((r1 / u1 - r0 / u0) * u1), 0) AS price,
             coalesce(sum(CASE WHEN u0 IS NULL THEN r1 WHEN u1 IS NULL THEN -r0 END), 0) AS assortment
      FROM j WHERE m IN (SELECT m FROM k) GROUP BY 1, 2)
SELECT CAST((m - 1) // 12 AS VARCHAR) || '-' || lpad(CAST((m - 1) % 12 + 1 AS VARCHAR), 2, '0') AS year_month, cat AS product_category_name,
       revenue, prev AS prev_revenue, volume AS volume_effect, price AS price_effect, assortment AS assortment_effect,
       (revenue - prev) / nullif(abs(sum(prev) OVER (PARTITION BY m)), 0) * 100 AS growth_points
FROM e
"""
