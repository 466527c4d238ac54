"""Loading deliveries whose columns change over time into one table."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans.governance import schema_drift
from strata.plans.warehouse import write_counted
from strata.sources.control import append_control, read_control

STRICTNESS = ["NONE", "ALLOW", "WARN", "BLOCK"]
LOG = "delivery int, action string, schema_version int, rows_delivered long, rows_loaded long, columns string"


def history(spark: SparkSession, root: str) -> list:
    """What became of each delivery, in order: one row each, with the schema (JSON) that holds since."""
    log = read_control(spark, "deliveries", root)
    return [] if log is None else log.orderBy("delivery").collect()


def load_delivery(spark: SparkSession, root: str, delivery: int, path: str, key: list[str]) -> None:
    """Judge the schema of the files at ``path`` against the table's, then load them or set them aside.

    Column names are compared and stored in lower case. The log row comes last: a delivery that has
    one is not loaded again, and one that was interrupted replaces what it had written.
    """
    before = history(spark, root)
    if any(r["delivery"] == delivery for r in before):
        return
    rows = spark.read.parquet(path)
    rows = rows.toDF(*[c.lower() for c in rows.columns])
    action, version, columns = "NONE", 1, rows.schema.json()
    if before:
        drift = schema_drift(spark, StructType.fromJson(json.loads(before[-1]["columns"])), rows.schema, key, key)
        found = drift.select("change", "action").distinct().collect()
        action = max((r["action"] for r in found), key=STRICTNESS.index)
        version = before[-1]["schema_version"] + (action != "BLOCK" and any(r["change"] != "unchanged" for r in found))
    if action == "BLOCK":
        columns = before[-1]["columns"]
    folder = f"blocked/delivery={delivery}" if action == "BLOCK" else f"table/version={version}/delivery={delivery}"
    count = write_counted(rows, f"{root}/{folder}")
    if not before or version > before[-1]["schema_version"]:
        append_control(spark, "schema_versions", spark.createDataFrame([(version, delivery, columns)], "version int, delivery int, columns string"), root=root)
    append_control(spark, "deliveries", spark.createDataFrame(
        [(delivery, action, version, count, 0 if action == "BLOCK" else count, columns)], LOG).coalesce(1), root=root)


def loaded(spark: SparkSession, root: str) -> DataFrame:
    """All loaded rows with their ``delivery``; columns that a delivery lacked are NULL, types are the widest."""
    versions = sorted({r["schema_version"] for r in history(spark, root)})
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [spark.read.parquet(f"{root}/table/version={v}") for v in versions])


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery: how its schema was judged, and the rows and values that were loaded."""
    values = loaded(spark, root).groupBy("delivery").agg(F.sum("price").alias("item_value"), F.sum("freight_value").alias("freight_value"))
    return read_control(spark, "deliveries", root).join(values, "delivery", "left").select(
        "delivery", "action", "schema_version", "rows_delivered", "rows_loaded", "item_value", "freight_value")
