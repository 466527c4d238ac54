"""Curated (gold) facts and views of the marketplace warehouse.

Each ``build_*`` function turns source DataFrames into one curated table;
the same-named function of ``(spark, source_dir)`` reads the sources and
calls it. The ``*_SQL`` constants state the same results in plain SQL over
the source tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import (
    blank_to_null_trimmed, days_fractional, normalize_status, parse_date, parse_ts_or_date,
    round_half_up, safe_decimal, surrogate,
)
from strata.operators.dedup import distinct_on, latest_per_key
from strata.sources.tables import Sources

# --- shared building blocks -------------------------------------------------

# SQL fragments shared by the plain-SQL statements of the results (DuckDB dialect).
ORDERS_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_purchase_timestamp DESC NULLS LAST,
         order_status DESC NULLS LAST, order_approved_at DESC NULLS LAST) AS rn
  FROM market_orders) WHERE rn = 1
"""
NORM = r"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"
LINES_SQL = "SELECT DISTINCT * FROM order_items"
PAYMENTS_SQL = "SELECT DISTINCT * FROM order_payments"


def build_orders(market_orders: DataFrame) -> DataFrame:
    """One row per order_id: the latest purchase row (ties: greatest status, then approval time)."""
    return latest_per_key(market_orders, ["order_id"],
                          ["order_purchase_timestamp", "order_status", "order_approved_at"])


def build_lines(order_items: DataFrame) -> DataFrame:
    """Distinct order lines; repeated rows with the same (order_id, order_item_id) are copies."""
    return distinct_on(order_items, ["order_id", "order_item_id"])


def build_payments(order_payments: DataFrame) -> DataFrame:
    """Distinct payments; repeated rows with the same (order_id, payment_sequential) are copies."""
    return distinct_on(order_payments, ["order_id", "payment_sequential"])


# Builders of facts and dimensions take ``staged`` tables, which have one row per key, as they are.

# --- fact_marketplace_order ---------------------------------------------------

def build_fact_marketplace_order(market_orders: DataFrame, staged: bool = False) -> DataFrame:
    o = market_orders if staged else build_orders(market_orders)
    return o.select(
        surrogate("mkt_order_", "order_id").alias("order_sk"),
        "order_id", "customer_id",
        normalize_status("order_status").alias("order_status"),
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date",
        F.to_date("order_estimated_delivery_date").alias("estimated_delivery_date"),
        F.year("order_purchase_timestamp").alias("order_year"),
        F.month("order_purchase_timestamp").alias("order_month"),
    )


def fact_marketplace_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated order fact: one clean row per order."""
    return build_fact_marketplace_order(Sources(spark, source_dir).market_orders)


FACT_ORDER_SQL = f"""
SELECT 'mkt_order_' || order_id AS order_sk, order_id, customer_id,
       {NORM.format(c='order_status')} AS order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date,
       CAST(order_estimated_delivery_date AS DATE) AS estimated_delivery_date,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month
FROM ({ORDERS_SQL})
"""

# --- fact_marketplace_order_item ---------------------------------------------


def build_fact_marketplace_order_item(order_items: DataFrame, staged: bool = False) -> DataFrame:
    lines = order_items if staged else build_lines(order_items)
    return lines.select(
        surrogate("mkt_oi_", "order_id", "order_item_id").alias("order_item_sk"),
        "order_id", "order_item_id",
        surrogate("mkt_prod_", "product_id").alias("product_sk"),
        surrogate("mkt_seller_", "seller_id").alias("seller_sk"),
        "shipping_limit_date", "price", "freight_value",
    )


def fact_marketplace_order_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated order-line fact with composite and dimension surrogate keys."""
    return build_fact_marketplace_order_item(Sources(spark, source_dir).order_items)


FACT_ORDER_ITEM_SQL = f"""
SELECT 'mkt_oi_' || order_id || '_' || CAST(order_item_id AS VARCHAR) AS order_item_sk,
       order_id, order_item_id, 'mkt_prod_' || product_id AS product_sk,
       'mkt_seller_' || seller_id AS seller_sk, shipping_limit_date, price, freight_value
FROM ({LINES_SQL})
"""

# --- fact_closed_deal / fact_marketing_lead ----------------------------------


def build_fact_closed_deal(closed_deals: DataFrame) -> DataFrame:
    return closed_deals.select(
        "mql_id", "seller_id", surrogate("mkt_seller_", "seller_id").alias("seller_sk"),
        "sdr_id", "sr_id", parse_ts_or_date("won_date").alias("won_at"),
        "business_segment", "lead_type", "lead_behaviour_profile", "business_type",
        "declared_product_catalog_size",
        safe_decimal("declared_monthly_revenue").alias("declared_monthly_revenue"),
    )


def fact_closed_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated closed-deal fact: typed win time and safely parsed revenue."""
    return build_fact_closed_deal(Sources(spark, source_dir).closed_deals)


TRIM_SQL = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
SAFE_DECIMAL_SQL = (r"CASE WHEN regexp_full_match(" + TRIM_SQL + r", '[+-]?[0-9]+(\.[0-9]+)?') "
                    r"THEN TRY_CAST(" + TRIM_SQL + " AS DOUBLE) END")
WON_AT_SQL = (r"CASE WHEN regexp_full_match(" + TRIM_SQL + r", '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
              r"THEN try_strptime(" + TRIM_SQL + r", '%Y-%m-%d %H:%M:%S') "
              r"WHEN regexp_full_match(" + TRIM_SQL + r", '\d{{4}}-\d{{2}}-\d{{2}}') "
              r"THEN try_strptime(" + TRIM_SQL + r", '%Y-%m-%d') END")

FACT_CLOSED_DEAL_SQL = f"""
SELECT mql_id, seller_id, 'mkt_seller_' || seller_id AS seller_sk, sdr_id, sr_id,
       {WON_AT_SQL.format(c='won_date')} AS won_at,
       business_segment, lead_type, lead_behaviour_profile, business_type,
       declared_product_catalog_size,
       {SAFE_DECIMAL_SQL.format(c='declared_monthly_revenue')} AS declared_monthly_revenue
FROM closed_deals
"""


def build_fact_marketing_lead(leads: DataFrame) -> DataFrame:
    return leads.select(
        "mql_id", parse_date("first_contact_date").alias("first_contact_date"),
        "landing_page_id", blank_to_null_trimmed("origin").alias("lead_origin"),
    )


def fact_marketing_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated marketing lead fact: typed first contact, blank origins nulled."""
    return build_fact_marketing_lead(Sources(spark, source_dir).leads)


LEAD_DATE_SQL = (r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') "
                 r"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
LEAD_ORIGIN_SQL = (r"CASE WHEN " + TRIM_SQL + r" IN ('', 'nan', 'None', 'null') THEN NULL ELSE "
                   + TRIM_SQL + " END")

FACT_MARKETING_LEAD_SQL = f"""
SELECT mql_id, {LEAD_DATE_SQL.format(c='first_contact_date')} AS first_contact_date, landing_page_id,
       {LEAD_ORIGIN_SQL.format(c='origin')} AS lead_origin
FROM leads
"""

# --- order_payment_summary ------------------------------------------------------


def build_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order of the (distinct) payments: exact total, count and primary type."""
    return payments.groupBy("order_id").agg(
        F.sum(F.col("payment_value").cast("decimal(20,2)")).alias("_total"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max_by("payment_type", F.struct("payment_value", "payment_type")).alias("primary_payment_type"),
    )


def build_order_payment_summary(market_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    orders = market_orders.select("order_id").distinct()
    per_order = build_payment_totals(build_payments(order_payments))
    return orders.join(per_order, "order_id", "left").select(
        "order_id",
        round_half_up("_total", 2).alias("payment_total"),
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        "primary_payment_type",
    )


def order_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: payment total, payment count and the type of the largest payment."""
    s = Sources(spark, source_dir)
    return build_order_payment_summary(s.market_orders, s.order_payments)


PAY_PER_ORDER_SQL = f"""
SELECT order_id, sum(CAST(payment_value AS DECIMAL(20,2))) AS total, count(*) AS payment_count,
       arg_max(payment_type, (payment_value, payment_type)) AS primary_payment_type
FROM ({PAYMENTS_SQL}) GROUP BY order_id
"""

ORDER_PAYMENT_SUMMARY_SQL = f"""
SELECT o.order_id, CAST(round(p.total, 2) AS DOUBLE) AS payment_total,
       coalesce(p.payment_count, 0) AS payment_count, p.primary_payment_type
FROM (SELECT DISTINCT order_id FROM market_orders) o
LEFT JOIN ({PAY_PER_ORDER_SQL}) p USING (order_id)
"""

# --- delivery_performance --------------------------------------------------------


def build_delivery_performance(market_orders: DataFrame) -> DataFrame:
    o = build_orders(market_orders)
    delivered = o.where((normalize_status("order_status") == "delivered")
                        & F.col("order_delivered_customer_date").isNotNull())
    return delivered.select(
        "order_id",
        days_fractional("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"))
        .alias("is_late_delivery"),
    )


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered order: fractional delivery days and the late flag."""
    return build_delivery_performance(Sources(spark, source_dir).market_orders)


DELIVERY_PERFORMANCE_SQL = f"""
SELECT order_id,
       CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS DOUBLE)
           / 86400000000.0 AS delivery_days,
       CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
           AS is_late_delivery
FROM ({ORDERS_SQL})
WHERE {NORM.format(c='order_status')} = 'delivered' AND order_delivered_customer_date IS NOT NULL
"""

# --- marketing_funnel_view ---------------------------------------------------------


def build_marketing_funnel_view(leads: DataFrame, closed_deals: DataFrame) -> DataFrame:
    lead = build_fact_marketing_lead(leads)
    deal = build_fact_closed_deal(closed_deals).select(
        "mql_id", "seller_id", "business_segment", "won_at", F.lit(True).alias("_won"))
    j = lead.join(deal, "mql_id", "left")
    return j.select(
        "mql_id", "first_contact_date", "lead_origin",
        F.coalesce("_won", F.lit(False)).alias("is_won"),
        "seller_id", "business_segment", "won_at",
        F.datediff(F.to_date("won_at"), F.col("first_contact_date")).alias("days_to_win"),
    )


def marketing_funnel_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lead with its deal, won flag and days to win."""
    s = Sources(spark, source_dir)
    return build_marketing_funnel_view(s.leads, s.closed_deals)


MARKETING_FUNNEL_VIEW_SQL = f"""
WITH l AS ({FACT_MARKETING_LEAD_SQL}), d AS ({FACT_CLOSED_DEAL_SQL})
SELECT l.mql_id, l.first_contact_date, l.lead_origin, d.mql_id IS NOT NULL AS is_won,
       d.seller_id, d.business_segment, d.won_at,
       CAST(date_diff('day', l.first_contact_date, CAST(d.won_at AS DATE)) AS INTEGER) AS days_to_win
FROM l LEFT JOIN d USING (mql_id)
"""


# --- marketplace dimensions and remaining facts ----------------------------------------

COUNTRY = "BR"   # all marketplace parties are domestic


def zip5(c: str) -> F.Column:
    """Five-digit zip prefix: trimmed and left-padded with zeros lost by the extract."""
    t = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[0-9]{1,5}$"), F.lpad(t, 5, "0"))


def build_dim_marketplace_customer(buyers: DataFrame, staged: bool = False) -> DataFrame:
    b = buyers if staged else distinct_on(buyers, ["customer_id"])
    return b.select(surrogate("mkt_cust_", "customer_id").alias("customer_sk"), "customer_id",
                    surrogate("mkt_person_", "customer_unique_id").alias("person_sk"), "customer_unique_id",
                    zip5("customer_zip_code_prefix").alias("zip_code_prefix"),
                    F.lower(F.regexp_replace("customer_city", r"^\s+|\s+$", "")).alias("city"),
                    F.upper(F.regexp_replace("customer_state", r"^\s+|\s+$", "")).alias("state"),
                    F.lit(COUNTRY).alias("country"))


def dim_marketplace_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer dimension: one row per per-order buyer id, with the person behind it and a clean address."""
    return build_dim_marketplace_customer(Sources(spark, source_dir).buyers)


ZIP5_SQL = r"CASE WHEN regexp_full_match(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '[0-9]{{1,5}}') THEN lpad(regexp_replace({c}, '^\s+|\s+$', '', 'g'), 5, '0') END"
DIM_MARKETPLACE_CUSTOMER_SQL = f"""
SELECT 'mkt_cust_' || customer_id AS customer_sk, customer_id, 'mkt_person_' || customer_unique_id AS person_sk,
       customer_unique_id, {ZIP5_SQL.format(c='customer_zip_code_prefix')} AS zip_code_prefix,
       lower({TRIM_SQL.format(c='customer_city')}) AS city, upper({TRIM_SQL.format(c='customer_state')}) AS state,
       'BR' AS country
FROM (SELECT DISTINCT * FROM buyers)
"""


def build_dim_marketplace_seller(sellers: DataFrame, staged: bool = False) -> DataFrame:
    s = sellers if staged else distinct_on(sellers, ["seller_id"])
    return s.select(surrogate("mkt_seller_", "seller_id").alias("seller_sk"), "seller_id",
                    zip5("seller_zip_code_prefix").alias("zip_code_prefix"),
                    F.lower(F.regexp_replace("seller_city", r"^\s+|\s+$", "")).alias("city"),
                    F.upper(F.regexp_replace("seller_state", r"^\s+|\s+$", "")).alias("state"),
                    F.lit(COUNTRY).alias("country"))


def dim_marketplace_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension with a clean address."""
    return build_dim_marketplace_seller(Sources(spark, source_dir).sellers)


DIM_MARKETPLACE_SELLER_SQL = f"""
SELECT 'mkt_seller_' || seller_id AS seller_sk, seller_id, {ZIP5_SQL.format(c='seller_zip_code_prefix')} AS zip_code_prefix,
       lower({TRIM_SQL.format(c='seller_city')}) AS city, upper({TRIM_SQL.format(c='seller_state')}) AS state,
       'BR' AS country
FROM (SELECT DISTINCT * FROM sellers)
"""


def build_dim_marketplace_product(products: DataFrame, staged: bool = False) -> DataFrame:
    p = products if staged else distinct_on(products, ["product_id"])
    return p.select(surrogate("mkt_prod_", "product_id").alias("product_sk"), "product_id",
                    F.coalesce("product_category_name", F.lit("unknown")).alias("category_name"),
                    *[F.col(c).try_cast("int").alias(n) for c, n in (
                        ("product_name_length", "name_length"), ("product_description_length", "description_length"),
                        ("product_photos_qty", "photos_count"))],
                    F.col("product_weight_g").alias("weight_grams"), F.col("product_length_cm").alias("length_cm"),
                    F.col("product_height_cm").alias("height_cm"), F.col("product_width_cm").alias("width_cm"),
                    (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
                    .alias("volume_cm3"))


def dim_marketplace_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: typed measurements, volume, 'unknown' for a missing category."""
    return build_dim_marketplace_product(Sources(spark, source_dir).products)


DIM_MARKETPLACE_PRODUCT_SQL = """
SELECT 'mkt_prod_' || product_id AS product_sk, product_id, coalesce(product_category_name, 'unknown') AS category_name,
       TRY_CAST(product_name_length AS INTEGER) AS name_length,
       TRY_CAST(product_description_length AS INTEGER) AS description_length,
       TRY_CAST(product_photos_qty AS INTEGER) AS photos_count, product_weight_g AS weight_grams,
       product_length_cm AS length_cm, product_height_cm AS height_cm, product_width_cm AS width_cm,
       product_length_cm * product_height_cm * product_width_cm AS volume_cm3
FROM (SELECT DISTINCT * FROM products)
"""


def build_fact_marketplace_payment(order_payments: DataFrame, staged: bool = False) -> DataFrame:
    p = order_payments if staged else build_payments(order_payments)
    return p.select(surrogate("mkt_pay_", "order_id", "payment_sequential").alias("payment_sk"),
                    surrogate("mkt_order_", "order_id").alias("order_sk"), "order_id", "payment_sequential",
                    "payment_type", "payment_installments", "payment_value")


def fact_marketplace_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact: one row per (order, payment sequence), repeats removed."""
    return build_fact_marketplace_payment(Sources(spark, source_dir).order_payments)


FACT_MARKETPLACE_PAYMENT_SQL = f"""
SELECT 'mkt_pay_' || order_id || '_' || CAST(payment_sequential AS VARCHAR) AS payment_sk,
       'mkt_order_' || order_id AS order_sk, order_id, payment_sequential, payment_type, payment_installments,
       payment_value
FROM ({PAYMENTS_SQL})
"""

def build_fact_marketplace_review(order_reviews: DataFrame, staged: bool = False) -> DataFrame:
    r = order_reviews if staged else order_reviews.dropDuplicates(["review_id", "order_id"])
    band = F.when(F.col("review_score") >= 4, "positive").when(F.col("review_score") == 3, "neutral") \
        .when(F.col("review_score") >= 1, "negative")
    has = [F.coalesce(F.length(F.regexp_replace(c, r"^\s+|\s+$", "")) > 0, F.lit(False))
           for c in ("review_comment_title", "review_comment_message")]
    return r.select(surrogate("mkt_review_", "review_id", "order_id").alias("review_sk"), "review_id", "order_id",
                    surrogate("mkt_order_", "order_id").alias("order_sk"), "review_score", band.alias("sentiment"),
                    has[0].alias("has_title"), has[1].alias("has_message"),
                    F.to_date("review_creation_date").alias("review_date"),
                    F.col("review_answer_timestamp").alias("answered_at"),
                    (F.timestamp_diff("MICROSECOND", "review_creation_date", "review_answer_timestamp") / 3.6e9)
                    .alias("answer_hours"))


def fact_marketplace_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact with sentiment band, comment flags and answer time in hours."""
    return build_fact_marketplace_review(Sources(spark, source_dir).order_reviews)


_HAS = "coalesce(length(" + TRIM_SQL + ") > 0, false)"
FACT_MARKETPLACE_REVIEW_SQL = f"""
SELECT 'mkt_review_' || review_id || '_' || order_id AS review_sk, review_id, order_id, 'mkt_order_' || order_id AS order_sk,
       review_score,
       CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral'
            WHEN review_score >= 1 THEN 'negative' END AS sentiment,
       {_HAS.format(c='review_comment_title')} AS has_title, {_HAS.format(c='review_comment_message')} AS has_message,
       CAST(review_creation_date AS DATE) AS review_date, review_answer_timestamp AS answered_at,
       (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3.6e9 AS answer_hours
FROM (SELECT DISTINCT * FROM order_reviews)
"""


def build_review_sentiment(order_reviews: DataFrame) -> DataFrame:
    """Per sentiment band and review month: reviews, share with a written message, mean answer hours."""
    f = build_fact_marketplace_review(order_reviews)
    return f.groupBy("sentiment", F.date_format("review_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        round_half_up(F.avg(F.col("has_message").cast("double")) * 100, 2).alias("with_message_pct"),
        round_half_up(F.avg("answer_hours"), 2).alias("avg_answer_hours"))


def review_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review sentiment per month: reviews, share with a message and mean answer time."""
    return build_review_sentiment(Sources(spark, source_dir).order_reviews)


REVIEW_SENTIMENT_SQL = f"""
SELECT sentiment, strftime(review_date, '%Y-%m') AS year_month, count(*) AS reviews,
       CAST(round(CAST(avg(CAST(has_message AS DOUBLE)) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) AS with_message_pct,
       CAST(round(CAST(avg(answer_hours) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_answer_hours
FROM ({FACT_MARKETPLACE_REVIEW_SQL}) GROUP BY 1, 2
"""
