"""Referential integrity of the marketplace sources.

Orphans are found with ``left_anti`` joins (the parent side is reduced to
its distinct keys first, so hot keys on the child side never meet a
multiplied parent). Counts for several checks are computed as separate
aggregates and stacked, one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import Sources

# --- integrity_exceptions / integrity_summary ------------------------------------------


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(key)).distinct()
    return child.join(keys, key, "left_anti")


def build_integrity_exceptions(s: Sources) -> DataFrame:
    orders = s.market_orders
    items = s.order_items.select("order_id", "order_item_id").distinct()
    pays = s.order_payments.select("order_id", "payment_sequential").distinct()
    revs = s.order_reviews.select("review_id", "order_id").distinct()
    deals = s.closed_deals.select("mql_id", "seller_id")

    def rule(df, name, domain, key):
        return df.select(F.lit(name).alias("rule"), F.lit(domain).alias("domain"), key.alias("record_key"),
                         F.lit("HIGH" if domain == "marketplace" else "MEDIUM").alias("severity"))

    parts = [
        rule(_orphans(items, "order_id", orders, "order_id"), "orphan_order_item", "marketplace",
             F.concat_ws("/", "order_id", F.col("order_item_id").cast("string"))),
        rule(_orphans(pays, "order_id", orders, "order_id"), "orphan_payment", "marketplace",
             F.concat_ws("/", "order_id", F.col("payment_sequential").cast("string"))),
        rule(_orphans(revs, "order_id", orders, "order_id"), "orphan_review", "marketplace",
             F.concat_ws("/", "review_id", "order_id")),
        rule(_orphans(deals.where(F.col("seller_id").isNotNull()), "seller_id", s.sellers, "seller_id"),
             "orphan_deal_seller", "marketing", F.col("mql_id")),
        rule(_orphans(deals, "mql_id", s.leads, "mql_id"), "orphan_deal_lead", "marketing", F.col("mql_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def integrity_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All referential-integrity findings as one table: rule, domain and child record."""
    return build_integrity_exceptions(Sources(spark, source_dir))


INTEGRITY_EXCEPTIONS_SQL = """
SELECT DISTINCT * FROM (
SELECT 'orphan_order_item' AS rule, 'marketplace' AS domain,
       order_id || '/' || CAST(order_item_id AS VARCHAR) AS record_key, 'HIGH' AS severity
FROM (SELECT DISTINCT order_id, order_item_id FROM order_items) c
WHERE NOT EXISTS (SELECT 1 FROM market_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'orphan_payment', 'marketplace', order_id || '/' || CAST(payment_sequential AS VARCHAR), 'HIGH'
FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments) c
WHERE NOT EXISTS (SELECT 1 FROM market_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'orphan_review', 'marketplace', review_id || '/' || order_id, 'HIGH'
FROM (SELECT DISTINCT review_id, order_id FROM order_reviews) c
WHERE NOT EXISTS (SELECT 1 FROM market_orders p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'orphan_deal_seller', 'marketing', mql_id, 'MEDIUM' FROM closed_deals c
WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)
UNION ALL
SELECT 'orphan_deal_lead', 'marketing', mql_id, 'MEDIUM' FROM closed_deals c
WHERE NOT EXISTS (SELECT 1 FROM leads p WHERE p.mql_id = c.mql_id))
"""

SUMMARY_RULES = [("orphan_order_items", "orphan_order_item"), ("orphan_payments", "orphan_payment"),
                 ("orphan_reviews", "orphan_review"), ("orphan_deal_sellers", "orphan_deal_seller"),
                 ("orphan_deal_leads", "orphan_deal_lead")]


def build_integrity_summary(exceptions: DataFrame) -> DataFrame:
    agg = exceptions.agg(*[F.count_if(F.col("rule") == r).alias(c) for c, r in SUMMARY_RULES])
    return agg.withColumn("all_clear", sum((F.col(c) for c, _ in SUMMARY_RULES), F.lit(0)) == 0)


def integrity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row orphan counts per rule for the warehouse integrity gate."""
    return build_integrity_summary(integrity_exceptions(spark, source_dir))


INTEGRITY_SUMMARY_SQL = f"""
SELECT {', '.join(f"count(*) FILTER (WHERE rule = '{r}') AS {c}" for c, r in SUMMARY_RULES)},
       count(*) = 0 AS all_clear
FROM ({INTEGRITY_EXCEPTIONS_SQL})
"""

# --- fk_checks ----------------------------------------------------------------------------


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = [
    ForeignKey("items_order", "order_items", "order_id", "market_orders", "order_id"),
    ForeignKey("payments_order", "order_payments", "order_id", "market_orders", "order_id"),
    ForeignKey("reviews_order", "order_reviews", "order_id", "market_orders", "order_id"),
    ForeignKey("orders_buyer", "market_orders", "customer_id", "buyers", "customer_id"),
    ForeignKey("items_product", "order_items", "product_id", "products", "product_id"),
    ForeignKey("items_seller", "order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("deals_seller", "closed_deals", "seller_id", "sellers", "seller_id"),
    ForeignKey("deals_lead", "closed_deals", "mql_id", "leads", "mql_id"),
]


def fk_check(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: orphan_rows (non-NULL keys without parent, repeats counted) and null_rows.

    Rows are counted per key before the join, so a key that very many rows share is one row there.
    """
    parents = parent.select(F.col(parent_column).alias("_k")).distinct().withColumn("_found", F.lit(True))
    keys = child.groupBy(F.col(column).alias("_k")).agg(F.count("*").alias("_n")).join(parents, "_k", "left")

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

    return keys.agg(rows_where(F.col("_k").isNotNull() & F.col("_found").isNull()).alias("orphan_rows"),
                    rows_where(F.col("_k").isNull()).alias("null_rows"))


def build_fk_checks(s: Sources, fks: list[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    out = None
    for fk in fks:
        r = fk_check(s.table(fk.child), fk.column, s.table(fk.parent), fk.parent_column) \
            .select(F.lit(fk.name).alias("check_name"), "orphan_rows", "null_rows")
        out = r if out is None else out.unionByName(r)
    return out.withColumn("status", F.when(F.col("orphan_rows") == 0, "PASS").otherwise("FAIL"))


def fk_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named foreign-key checks: orphan and NULL counts with pass or fail."""
    return build_fk_checks(Sources(spark, source_dir))


FK_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{fk.name}' AS check_name,
       count(*) FILTER (WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})) AS orphan_rows,
       count(*) FILTER (WHERE c.{fk.column} IS NULL) AS null_rows,
       CASE WHEN count(*) FILTER (WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS
         (SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})) = 0 THEN 'PASS' ELSE 'FAIL' END
         AS status
FROM {fk.child} c""" for fk in FOREIGN_KEYS)

# --- key_match_rate -------------------------------------------------------------------------


def build_key_match_rate(closed_deals: DataFrame, sellers: DataFrame) -> DataFrame:
    keys = closed_deals.where(F.col("seller_id").isNotNull()).select("seller_id").distinct()
    known = sellers.select("seller_id").distinct().withColumn("_m", F.lit(True))
    j = keys.join(known, "seller_id", "left")
    agg = j.agg(F.count(F.lit(1)).alias("total_keys"), F.count_if(F.col("_m").isNotNull()).alias("matched_keys"))
    return agg.select(
        "total_keys", "matched_keys", (F.col("total_keys") - F.col("matched_keys")).alias("orphan_keys"),
        F.when(F.col("total_keys") > 0,
               F.round((F.col("matched_keys") / F.col("total_keys")).cast("decimal(38,10)"), 4).cast("double"))
        .alias("match_rate"),
        (F.col("total_keys") == F.col("matched_keys")).alias("passed"))


def key_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well closed deals link to sellers: distinct keys matched and orphaned, match rate."""
    s = Sources(spark, source_dir)
    return build_key_match_rate(s.closed_deals, s.sellers)


KEY_MATCH_RATE_SQL = """
WITH k AS (SELECT DISTINCT seller_id FROM closed_deals WHERE seller_id IS NOT NULL),
m AS (SELECT count(*) AS total_keys,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = k.seller_id)) AS matched_keys
      FROM k)
SELECT total_keys, matched_keys, total_keys - matched_keys AS orphan_keys,
       CASE WHEN total_keys > 0 THEN CAST(round(CAST(matched_keys / total_keys AS DECIMAL(38,10)), 4) AS DOUBLE) END
         AS match_rate,
       total_keys = matched_keys AS passed
FROM m
"""
