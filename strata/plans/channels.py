"""What marketing channels bring in: leads, sellers won and what these sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import round_half_up
from strata.operators.dedup import distinct_on
from strata.plans.curated import FACT_MARKETING_LEAD_SQL, build_fact_marketing_lead
from strata.sources.tables import Sources


def build_lead_channel_revenue(leads: DataFrame, closed_deals: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per lead origin; a seller won through several origins counts in each.

    Lines are summed per seller before anything is joined, so a seller with many lines is one row there.
    """
    sold = distinct_on(order_items.select("order_id", "order_item_id", "seller_id", "price"), ["order_id", "order_item_id"]) \
        .groupBy("seller_id").agg(F.sum(F.col("price").cast("decimal(20,2)")).alias("revenue"))
    deals = closed_deals.select(F.col("mql_id").alias("won_id"), "seller_id")
    touched = build_fact_marketing_lead(leads).select("mql_id", "lead_origin").join(
        deals, F.col("mql_id") == F.col("won_id"), "left")
    per_seller = touched.groupBy("lead_origin", "seller_id").agg(F.count("*").alias("leads"), F.count("won_id").alias("won"))
    return per_seller.join(sold, "seller_id", "left").groupBy("lead_origin").agg(
        F.sum("leads").alias("leads"), F.sum("won").alias("won_deals"), (F.sum("won") / F.sum("leads")).alias("win_rate"),
        F.count("revenue").alias("selling_sellers"),
        F.coalesce(round_half_up(F.sum("revenue"), 2), F.lit(0.0)).alias("item_revenue"))


def lead_channel_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads, won deals, selling sellers and their item revenue per marketing channel."""
    s = Sources(spark, source_dir)
    return build_lead_channel_revenue(s.leads, s.closed_deals, s.order_items)


LEAD_CHANNEL_REVENUE_SQL = f"""
WITH l AS ({FACT_MARKETING_LEAD_SQL}),
d AS (SELECT l.lead_origin, l.mql_id, c.mql_id AS won_id, c.seller_id FROM l LEFT JOIN closed_deals c USING (mql_id)),
r AS (SELECT seller_id, sum(CAST(price AS DECIMAL(20,2))) AS revenue
      FROM (SELECT DISTINCT order_id, order_item_id, seller_id, price FROM order_items) GROUP BY 1),
s AS (SELECT lead_origin, count(*) AS n, sum(revenue) AS revenue
      FROM (SELECT DISTINCT lead_origin, seller_id FROM d) JOIN r USING (seller_id) GROUP BY 1)
SELECT g.lead_origin, g.leads, g.won_deals, g.won_deals / g.leads AS win_rate, coalesce(s.n, 0) AS selling_sellers,
       CAST(coalesce(s.revenue, 0) AS DOUBLE) AS item_revenue
FROM (SELECT lead_origin, count(*) AS leads, count(won_id) AS won_deals FROM d GROUP BY 1) g
LEFT JOIN s ON s.lead_origin IS NOT DISTINCT FROM g.lead_origin
"""
