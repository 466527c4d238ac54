"""Fulfilment analytics: late deliveries, seller hand-over breaches, installment mix, review answer times.

Both start from the curated order fact (one row per order) so repeated
extract rows never count twice; lines are the distinct order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import round_half_up, year_month
from strata.operators.ordering import exact_percentiles, join_null_safe, positions
from strata.plans.curated import (
    FACT_CLOSED_DEAL_SQL, LINES_SQL, ORDERS_SQL, build_fact_closed_deal, build_fact_marketplace_order, build_lines,
    build_orders, build_payments,
)
from strata.sources.tables import Sources

R2 = "CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)"

# --- late_delivery_by_state ------------------------------------------------------------


def build_late_delivery_by_state(market_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per buyer state and purchase month: delivered orders, late ones and the late share in percent.

    Delivered = normalised status 'delivered' with a delivery date; late = the
    delivery date falls after the estimated date (calendar dates).
    """
    o = build_fact_marketplace_order(market_orders).where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
    b = buyers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    late = F.to_date("order_delivered_customer_date") > F.col("estimated_delivery_date")
    agg = o.join(b, "customer_id").groupBy(
        "customer_state", year_month("order_purchase_timestamp").alias("year_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late).alias("late_orders"))
    return agg.withColumn("late_pct", round_half_up(F.col("late_orders") * 100.0 / F.col("delivered_orders"), 2))


def late_delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered orders arriving after the estimated date, per buyer state and purchase month."""
    s = Sources(spark, source_dir)
    return build_late_delivery_by_state(s.market_orders, s.buyers)


LATE_DELIVERY_BY_STATE_SQL = f"""
SELECT b.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                              > CAST(o.order_estimated_delivery_date AS DATE)) AS late_orders,
       {R2.format(x="count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE) > "
                    "CAST(o.order_estimated_delivery_date AS DATE)) * 100.0 / count(*)")} AS late_pct
FROM ({ORDERS_SQL}) o JOIN (SELECT DISTINCT customer_id, customer_state FROM buyers) b USING (customer_id)
WHERE lower(regexp_replace(o.order_status, '^\\s+|\\s+$', '', 'g')) = 'delivered'
  AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""

# --- seller_sla_breaches ----------------------------------------------------------------


def build_seller_sla_breaches(market_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per seller and month of the shipping limit: lines handed to the carrier after the limit.

    Lines join the curated orders (inner); a line counts as measured when its
    order has a carrier date. breach_share_pct is the seller's share of all
    breaches of that month.
    """
    o = build_fact_marketplace_order(market_orders).select("order_id", "order_delivered_carrier_date")
    lines = build_lines(order_items).select("order_id", "seller_id", "shipping_limit_date").join(o, "order_id")
    measured = lines.where(F.col("order_delivered_carrier_date").isNotNull())
    breach = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per = measured.groupBy("seller_id", year_month("shipping_limit_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("measured_lines"), F.count_if(breach).alias("breaches"))
    month_totals = per.groupBy("year_month").agg(F.sum("breaches").alias("_month_breaches"))
    j = per.join(month_totals, "year_month")
    return j.select("seller_id", "year_month", "measured_lines", "breaches",
                    round_half_up(F.col("breaches") * 100.0 / F.col("measured_lines"), 2).alias("breach_pct"),
                    F.when(F.col("_month_breaches") == 0, F.lit(0.0)).otherwise(
                        round_half_up(F.col("breaches") * 100.0 / F.col("_month_breaches"), 2))
                    .alias("breach_share_pct"))


def seller_sla_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines handed to the carrier after the seller's shipping limit, per seller and month."""
    s = Sources(spark, source_dir)
    return build_seller_sla_breaches(s.market_orders, s.order_items)


SELLER_SLA_BREACHES_SQL = f"""
WITH l AS (SELECT DISTINCT order_id, order_item_id, seller_id, shipping_limit_date FROM order_items),
p AS (SELECT l.seller_id, strftime(l.shipping_limit_date, '%Y-%m') AS year_month, count(*) AS measured_lines,
             count(*) FILTER (WHERE o.order_delivered_carrier_date > l.shipping_limit_date) AS breaches
      FROM l JOIN ({ORDERS_SQL}) o USING (order_id) WHERE o.order_delivered_carrier_date IS NOT NULL GROUP BY 1, 2),
m AS (SELECT year_month, sum(breaches) AS mb FROM p GROUP BY 1)
SELECT seller_id, year_month, measured_lines, breaches, {R2.format(x='breaches * 100.0 / measured_lines')} AS breach_pct,
       CASE WHEN mb = 0 THEN 0.0 ELSE {R2.format(x='breaches * 100.0 / mb')} END AS breach_share_pct
FROM p JOIN m USING (year_month)
"""


# --- payment_installment_mix ---------------------------------------------------------------


def installment_band(n):
    return (F.when(n <= 1, "1").when(n <= 3, "2-3").when(n <= 6, "4-6").otherwise("7+"))


def build_payment_installment_mix(market_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Per purchase year, payment type and installment band: orders, payments and value.

    Payments are the distinct payments of curated orders (inner join); zero
    installments fall in band '1'.
    """
    o = build_fact_marketplace_order(market_orders).select("order_id", "order_year")
    p = build_payments(order_payments).join(o, "order_id")
    return p.groupBy("order_year", "payment_type",
                     installment_band(F.col("payment_installments")).alias("installment_band")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("payments"),
        round_half_up(F.sum(F.col("payment_value").cast("decimal(20,2)")), 2).alias("value"))


def payment_installment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, payments and value per purchase year, payment type and installment band."""
    s = Sources(spark, source_dir)
    return build_payment_installment_mix(s.market_orders, s.order_payments)


PAYMENT_INSTALLMENT_MIX_SQL = f"""
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year, p.payment_type,
       CASE WHEN p.payment_installments <= 1 THEN '1' WHEN p.payment_installments <= 3 THEN '2-3'
            WHEN p.payment_installments <= 6 THEN '4-6' ELSE '7+' END AS installment_band,
       count(DISTINCT p.order_id) AS orders, count(*) AS payments,
       CAST(round(sum(CAST(p.payment_value AS DECIMAL(20,2))), 2) AS DOUBLE) AS value
FROM (SELECT DISTINCT * FROM order_payments) p JOIN ({ORDERS_SQL}) o USING (order_id) GROUP BY 1, 2, 3
"""

# --- review_response_time -----------------------------------------------------------------------


def build_review_response_time(order_reviews: DataFrame) -> DataFrame:
    """Hours from review creation to answer per score and creation month: count, exact p50 and p90.

    Percentiles are exact (linear interpolation between closest ranks) and
    ranked in range-partitioned slices, so a busy month is not one task.
    """
    r = order_reviews.dropDuplicates(["review_id", "order_id"]).select(
        F.concat_ws("/", "review_id", "order_id").alias("_id"), "review_score",
        F.date_format("review_creation_date", "yyyy-MM").alias("year_month"),
        (F.timestamp_diff("MICROSECOND", "review_creation_date", "review_answer_timestamp") / 3.6e9).alias("hours"))
    p = exact_percentiles(r, ["review_score", "year_month"], "hours", "_id", [0.5, 0.9])
    return p.select("review_score", "year_month", F.col("requests").cast("bigint").alias("reviews"),
                    round_half_up("p50", 2).alias("p50_hours"), round_half_up("p90", 2).alias("p90_hours"))


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review answer time in hours per score and month: exact median and 90th percentile."""
    return build_review_response_time(Sources(spark, source_dir).order_reviews)


REVIEW_RESPONSE_TIME_SQL = """
WITH r AS (SELECT DISTINCT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
           FROM order_reviews)
SELECT review_score, strftime(review_creation_date, '%Y-%m') AS year_month, count(*) AS reviews,
       CAST(round(CAST(quantile_cont((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3.6e9, 0.5)
                       AS DECIMAL(38,10)), 2) AS DOUBLE) AS p50_hours,
       CAST(round(CAST(quantile_cont((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3.6e9, 0.9)
                       AS DECIMAL(38,10)), 2) AS DOUBLE) AS p90_hours
FROM r WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL GROUP BY 1, 2
"""


# --- seller_cohort_revenue -----------------------------------------------------------------------


def build_seller_cohort_revenue(closed_deals: DataFrame, market_orders: DataFrame,
                                order_items: DataFrame) -> DataFrame:
    """Revenue of won sellers by acquisition month (earliest won deal) and months since winning.

    Lines join the curated orders for their purchase month; months before the
    win are left out. One row per (cohort, month_offset) with sales.
    """
    won = build_fact_closed_deal(closed_deals).where(F.col("won_at").isNotNull()) \
        .groupBy("seller_id").agg(F.trunc(F.to_date(F.min("won_at")), "month").alias("cohort_m"))
    o = build_fact_marketplace_order(market_orders).select("order_id", "order_purchase_timestamp")
    lines = build_lines(order_items).select("order_id", "seller_id", "price").join(o, "order_id") \
        .join(won, "seller_id")
    m = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    off = F.months_between(m, F.col("cohort_m")).cast("int")
    j = lines.withColumn("month_offset", off).where(F.col("month_offset") >= 0)
    return j.groupBy(F.date_format("cohort_m", "yyyy-MM").alias("cohort"), "month_offset").agg(
        F.count_distinct("seller_id").alias("active_sellers"),
        round_half_up(F.sum(F.col("price").cast("decimal(20,2)")), 2).alias("revenue"))


def seller_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per seller acquisition month and months since the deal was won."""
    s = Sources(spark, source_dir)
    return build_seller_cohort_revenue(s.closed_deals, s.market_orders, s.order_items)


SELLER_COHORT_REVENUE_SQL = f"""
WITH won AS (SELECT seller_id, date_trunc('month', min(won_at))::DATE AS cohort_m
             FROM ({FACT_CLOSED_DEAL_SQL}) WHERE won_at IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT order_id, order_item_id, seller_id, price FROM order_items),
j AS (SELECT w.cohort_m, l.seller_id, l.price,
             CAST(date_diff('month', w.cohort_m, date_trunc('month', o.order_purchase_timestamp)::DATE) AS INTEGER)
               AS month_offset
      FROM l JOIN ({ORDERS_SQL}) o USING (order_id) JOIN won w USING (seller_id))
SELECT strftime(cohort_m, '%Y-%m') AS cohort, month_offset, count(DISTINCT seller_id) AS active_sellers,
       CAST(round(sum(CAST(price AS DECIMAL(20,2))), 2) AS DOUBLE) AS revenue
FROM j WHERE month_offset >= 0 GROUP BY 1, 2
"""


# --- buyer_state_flows ----------------------------------------------------------------------------


def build_buyer_state_flows(market_orders: DataFrame, buyers: DataFrame, order_items: DataFrame,
                            sellers: DataFrame) -> DataFrame:
    """Per (buyer state, seller state, purchase month): orders, lines and item value, and whether
    the flow stays within one state. An order with sellers in several states counts in each flow."""
    o = build_fact_marketplace_order(market_orders).select("order_id", "customer_id", "order_purchase_timestamp")
    b = buyers.select("customer_id", F.upper(F.regexp_replace("customer_state", r"^\s+|\s+$", ""))
                      .alias("buyer_state")).dropDuplicates(["customer_id"])
    s = sellers.select("seller_id", F.upper(F.regexp_replace("seller_state", r"^\s+|\s+$", ""))
                       .alias("seller_state")).dropDuplicates(["seller_id"])
    lines = build_lines(order_items).select("order_id", "seller_id", "price")
    j = lines.join(o, "order_id").join(b, "customer_id").join(s, "seller_id")
    return j.groupBy("buyer_state", "seller_state", year_month("order_purchase_timestamp").alias("year_month")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        round_half_up(F.sum(F.col("price").cast("decimal(20,2)")), 2).alias("value")) \
        .withColumn("same_state", F.col("buyer_state") == F.col("seller_state"))


def buyer_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and item value flowing from seller states to buyer states per month."""
    s = Sources(spark, source_dir)
    return build_buyer_state_flows(s.market_orders, s.buyers, s.order_items, s.sellers)


_UT = r"upper(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"
BUYER_STATE_FLOWS_SQL = f"""
WITH l AS (SELECT DISTINCT order_id, order_item_id, seller_id, price FROM order_items),
b AS (SELECT customer_id, any_value({_UT.format(c='customer_state')}) AS buyer_state FROM buyers GROUP BY 1),
s AS (SELECT seller_id, any_value({_UT.format(c='seller_state')}) AS seller_state FROM sellers GROUP BY 1)
SELECT b.buyer_state, s.seller_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
       count(DISTINCT l.order_id) AS orders, count(*) AS lines,
       CAST(round(sum(CAST(l.price AS DECIMAL(20,2))), 2) AS DOUBLE) AS value,
       b.buyer_state = s.seller_state AS same_state
FROM l JOIN ({ORDERS_SQL}) o USING (order_id) JOIN b USING (customer_id) JOIN s USING (seller_id)
GROUP BY 1, 2, 3
"""

# --- freight_share_by_category -----------------------------------------------------------------


def heaviest_tenth(products: DataFrame) -> DataFrame:
    """Per category, the least weight of its heaviest tenth, equal weights being treated alike.

    Products are counted per weight first, and the counts are summed from the heaviest down, so a
    category with very many products is no more than its distinct weights.
    """
    weighed = products.where("product_weight_g is not null").groupBy("product_category_name", "product_weight_g").agg(
        F.count("*").alias("n"))
    ranked = positions(weighed, ["product_category_name"], [F.desc("product_weight_g")], value="n")
    known = weighed.groupBy("product_category_name").agg(F.sum("n").alias("known"))
    heavier = F.col("_cum") - F.col("n")
    return join_null_safe(ranked, known, ["product_category_name"]).where(10 * heavier < F.col("known")).groupBy(
        "product_category_name").agg(F.min("product_weight_g").alias("heavy_from"))


def build_freight_share_by_category(order_items: DataFrame, products: DataFrame, market_orders: DataFrame) -> DataFrame:
    marked = join_null_safe(products, heaviest_tenth(products), ["product_category_name"], "left").select(
        "product_id", "product_category_name",
        F.coalesce(F.col("product_weight_g") >= F.col("heavy_from"), F.lit(False)).alias("heavy"))
    months = build_orders(market_orders).select("order_id", year_month("order_purchase_timestamp").alias("year_month"))
    lines = build_lines(order_items).join(months, "order_id").join(marked, "product_id", "left")
    sums = lines.groupBy("product_category_name", "year_month").agg(
        F.sum("price").alias("item_value"), F.sum("freight_value").alias("freight_value"),
        F.coalesce(F.sum(F.when(F.col("heavy"), F.col("freight_value"))), F.lit(0.0)).alias("_heavy"))
    return sums.select("product_category_name", "year_month", "item_value", "freight_value",
                       F.try_divide("freight_value", "item_value").alias("freight_share"),
                       F.try_divide("_heavy", "freight_value").alias("heavy_freight_share"))


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight as a share of item value per category and month, and the share of it that heavy products cause."""
    s = Sources(spark, source_dir)
    return build_freight_share_by_category(s.order_items, s.products, s.market_orders)


FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH h AS (SELECT product_id, 10 * (SELECT count(*) FROM products q WHERE q.product_weight_g > p.product_weight_g
                    AND q.product_category_name IS NOT DISTINCT FROM p.product_category_name)
                  < (SELECT count(q.product_weight_g) FROM products q
                     WHERE q.product_category_name IS NOT DISTINCT FROM p.product_category_name) AS heavy
           FROM products p WHERE product_weight_g IS NOT NULL),
l AS (SELECT i.*, strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, p.product_category_name, coalesce(h.heavy, false) AS heavy
      FROM ({LINES_SQL}) i JOIN ({ORDERS_SQL}) o USING (order_id) LEFT JOIN products p USING (product_id) LEFT JOIN h USING (product_id))
SELECT product_category_name, year_month, sum(price) AS item_value, sum(freight_value) AS freight_value,
       sum(freight_value) / nullif(sum(price), 0) AS freight_share,
       coalesce(sum(freight_value) FILTER (heavy), 0) / nullif(sum(freight_value), 0) AS heavy_freight_share
FROM l GROUP BY 1, 2
"""
