"""Status history of orders, from the order snapshot and the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import normalize_status
from strata.operators.versions import state_versions
from strata.plans.changes import LOG_SQL, SNAPSHOT_SQL, build_change_log, build_order_snapshot
from strata.sources.tables import Sources


def build_order_status_history(order_changes: DataFrame, market_orders: DataFrame) -> DataFrame:
    """Versions of each order's status; a deleted order has none until it comes back."""
    nothing = F.lit(None)
    first = build_order_snapshot(market_orders).select(
        "order_id", nothing.cast("long").alias("change_seq"), F.lit(True).alias("present"),
        F.col("status").alias("order_status"), nothing.cast("timestamp_ntz").alias("captured_at"))
    present = F.col("op") != "DELETE"
    later = build_change_log(order_changes).select(
        "order_id", "change_seq", present.alias("present"), F.when(present, normalize_status("order_status")).alias("order_status"),
        "captured_at")
    return state_versions(first.union(later), "order_id", "change_seq", ["order_status"], "captured_at", "present").select(
        "order_id", "version", "order_status", "valid_from", "valid_to", "is_current")


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status an order has had, with the time it was valid."""
    s = Sources(spark, source_dir)
    return build_order_status_history(s.order_changes, s.market_orders)


ORDER_STATUS_HISTORY_SQL = rf"""
WITH e AS (
  SELECT order_id, -1 AS seq, true AS present, status AS st, CAST(NULL AS TIMESTAMP) AS since FROM {SNAPSHOT_SQL}
  UNION ALL
  SELECT order_id, change_seq, op <> 'DELETE', CASE WHEN op <> 'DELETE' THEN lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) END,
         captured_at FROM {LOG_SQL}),
p AS (SELECT *, row_number() OVER w AS n, lag(present) OVER w AS was, lag(st) OVER w AS old FROM e
      WINDOW w AS (PARTITION BY order_id ORDER BY seq)),
c AS (SELECT *, lead(since) OVER w AS until, lead(seq) OVER w IS NULL AS last FROM p
      WHERE n = 1 OR present <> was OR st IS DISTINCT FROM old WINDOW w AS (PARTITION BY order_id ORDER BY seq))
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY seq) AS INTEGER) AS version, st AS order_status,
       since AS valid_from, until AS valid_to, last AS is_current
FROM c WHERE present
"""
