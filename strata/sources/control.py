"""Control tables: append-only Parquet tables of gate results, runs, watermarks and lineage.

They live under ``<checkpoint root>/strata-control/<table>`` (the shared
folder named by ``spark.checkpoint.dir``), or under an explicit folder.
Each appended batch is written to its own ``run_id=<id>/batch=<id>`` folder,
so concurrent runs never overwrite each other and a batch is read back alone.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def control_path(spark: SparkSession, table: str, root: str | None = None) -> str:
    return f"{(root or checkpoint_root(spark) + '/strata-control').rstrip('/')}/{table}"


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_control(spark: SparkSession, table: str, rows: DataFrame, run_id: str | None = None,
                   root: str | None = None) -> DataFrame:
    """Append ``rows`` to a control table as the batch of ``run_id`` and return that batch as read back.

    Each batch lands in its own ``run_id=<id>/batch=<id>`` folder of the table,
    so concurrent runs (and several appends of one run) never share a
    temporary output folder, and the whole table reads as one partitioned
    table with ``run_id`` and ``batch`` columns.
    """
    run_id = run_id or new_run_id()
    path = f"{control_path(spark, table, root)}/run_id={run_id}/batch={new_run_id()}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet table, or None where nothing has been written yet; any other trouble is an error."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_control(spark: SparkSession, table: str, root: str | None = None) -> DataFrame | None:
    """All batches of a control table, or None before the first one."""
    return read_if_present(spark, control_path(spark, table, root))


def publish(spark: SparkSession, area: str, paths: dict[str, str], run_id: str, root: str | None = None) -> None:
    """Let readers of ``area`` see these tables from now on, all at once.

    A run writes its tables to folders of its own. Readers ask ``published`` where the tables
    lie, and that answer changes with one small file. A run that fails before it publishes
    changes nothing. Tables of the area that the run did not write stay where they are.
    """
    before = _publications(spark, area, root)
    edition = before[0]["edition"] + 1 if before else 1
    everything = {r["table_name"]: r["path"] for r in before} | paths
    rows = spark.createDataFrame([(area, edition, t, p) for t, p in everything.items()],
                                 "area string, edition long, table_name string, path string")
    append_control(spark, "publications", rows.coalesce(1), run_id=run_id, root=root)


def _publications(spark: SparkSession, area: str, root: str | None) -> list:
    """The rows of the newest edition: one for each table of the area."""
    log = read_control(spark, "publications", root)
    if log is None:
        return []
    log = log.where(F.col("area") == area)
    newest = log.agg(F.max("edition")).first()[0]
    return log.where(F.col("edition") == newest).collect() if newest else []


def published(spark: SparkSession, area: str, root: str | None = None) -> dict[str, DataFrame]:
    """The tables of ``area`` as last published; none before the first time."""
    return {r["table_name"]: spark.read.parquet(r["path"]) for r in _publications(spark, area, root)}


class GateFailure(RuntimeError):
    """Raised when a blocking gate fails in strict mode."""


BLOCKING_SEVERITIES = ("CRITICAL", "HIGH")


def enforce(results: DataFrame, strict: bool, status_col: str = "status", severity_col: str | None = "severity",
            name_col: str | None = None) -> None:
    """Raise ``GateFailure`` when a gate failed and is blocking (strict mode, or CRITICAL/HIGH severity).

    The results of one gate run are a handful of rows, so collecting them is bounded.
    """
    failed = results.where(F.col(status_col) == "FAIL")
    if severity_col and not strict:
        failed = failed.where(F.col(severity_col).isin(*BLOCKING_SEVERITIES))
    bad = failed.limit(20).collect()
    if bad and (strict or severity_col):
        names = [str(r[name_col]) if name_col else str(r) for r in bad]
        raise GateFailure(f"blocking gates failed: {', '.join(names)}")
