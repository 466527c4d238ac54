"""Removal of orders from the warehouse that the order system has deleted."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import normalize_op
from strata.operators.dedup import latest_per_key
from strata.plans.warehouse import ROLLUPS, write_counted
from strata.session import work_path
from strata.sources.control import append_control, new_run_id, publish, published
from strata.sources.tables import PRIMARY_KEYS, Sources

# The orders and what depends on them.
ORDER_TABLES = ["market_orders", "order_items", "order_payments", "order_reviews"]


def deleted_orders(order_changes: DataFrame) -> DataFrame:
    """Ids of orders whose newest change is a deletion."""
    log = order_changes.select("order_id", "change_seq", normalize_op("op").alias("op"))
    return latest_per_key(log, ["order_id"], ["change_seq"]).where("op = 'DELETE'").select("order_id")


def purge_deleted(spark: SparkSession, area: str, gone: Callable[[str], DataFrame], run_id: str,
                  tables: list[str] = ORDER_TABLES, root: str | None = None) -> DataFrame:
    """Remove the rows of deleted orders from the published tables of ``area``, and report each table.

    ``gone`` gives the ids that a table's source has deleted. A table whose source can't be read
    stays as it is, with status 'unread'. Deleted keys go to the control table ``deleted_keys``. The
    purged tables and the rollups built from them become visible together.
    """
    current, purged, rows = published(spark, area, root), {}, []
    for name in tables:
        keys = F.struct(*PRIMARY_KEYS[name])
        try:
            ids = gone(name).where("order_id is not null").distinct().withColumn("_gone", F.lit(True))
            marked = current[name].join(ids, "order_id", "left").withColumn("_gone", F.coalesce("_gone", F.lit(False)))
            per_key = marked.groupBy(keys.alias("key"), "_gone").agg(F.count("*").alias("n"))
            kept, removed, lines = per_key.agg(F.count_if(~F.col("_gone")), F.count_if("_gone"),
                                               F.coalesce(F.sum(F.when(F.col("_gone"), F.col("n"))), F.lit(0))).first()
        except (PySparkException, Py4JJavaError):
            rows.append((name, None, None, None, None, "unread"))
            continue
        if lines:
            append_control(spark, "deleted_keys", per_key.where("_gone").select(
                F.lit(name).alias("table_name"), F.to_json("key").alias("key")), run_id=run_id, root=root)
            purged[name] = work_path(spark, area, name)
            write_counted(marked.where("not _gone").select(current[name].columns), purged[name])
        rows.append((name, kept + removed, removed, kept, lines, "purged" if lines else "clean"))
    if purged:
        now = current | {name: spark.read.parquet(path) for name, path in purged.items()}
        for name, (build, inputs) in ROLLUPS.items():
            if set(inputs) & set(purged) and set(inputs) <= set(now):
                purged[name] = work_path(spark, area, name)
                write_counted(build(now), purged[name])
        publish(spark, area, purged, run_id, root)
    return spark.createDataFrame(rows, "table_name string, keys_before long, deleted_keys long, keys_after long, "
                                       "rows_removed long, status string")


def deletion_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order tables into a fresh warehouse and purge what the change log says is deleted."""
    s, root, area = Sources(spark, source_dir), work_path(spark, "control"), "orders"
    paths = {name: work_path(spark, area, name) for name in [*ORDER_TABLES, "buyers", "products"]}
    for name, path in paths.items():
        write_counted(s.table(name), path)
    publish(spark, area, paths, new_run_id(), root)

    @cache
    def deleted() -> DataFrame:
        # Every table asks for the same ids; the change log is searched for them once.
        path = work_path(spark, area, "deleted_orders")
        write_counted(deleted_orders(s.order_changes), path)
        return spark.read.parquet(path)

    return purge_deleted(spark, area, lambda name: deleted(), new_run_id(), root=root)


_GONE = r"""(SELECT order_id FROM order_changes GROUP BY order_id
  HAVING upper(regexp_replace(arg_max(op, change_seq), '^\s+|\s+$', '', 'g')) = 'DELETE')"""
DELETION_RECONCILIATION_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, count(DISTINCT k) AS keys_before, count(DISTINCT k) FILTER (gone) AS deleted_keys,
       count(DISTINCT k) FILTER (NOT gone) AS keys_after, count(*) FILTER (gone) AS rows_removed,
       CASE WHEN count(*) FILTER (gone) > 0 THEN 'purged' ELSE 'clean' END AS status
FROM (SELECT ({', '.join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in PRIMARY_KEYS[t])}, 1) AS k,
             coalesce(order_id IN {_GONE}, false) AS gone FROM {t})""" for t in ORDER_TABLES)
