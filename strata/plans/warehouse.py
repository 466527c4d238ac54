"""Warehouse loads: raw landing with provenance, staging, curated publication,
snapshot reloads, partitioned sinks, rollup refresh, the source registry,
file manifests and discovery, and watermark extraction from operational
databases.

Layers are folders of Parquet tables under one warehouse root (``raw/``,
``staging/``, ``curated/``, ``rollups/``) with control tables beside them.
Every layer write replaces its table whole (or only its partitions), so a
rerun with the same input leaves the same rows. Row counts are taken with
``observe()`` during the writes instead of extra jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.columns import null_tokens_to_null, payload_hash, snake_case
from strata.operators.analytics import with_one_row
from strata.operators.dedup import latest_per_key
from strata.plans import curated, sales
from strata.plans.governance import SIGNAL_WATERMARKS, table_signal_row
from strata.plans.integrity import build_integrity_exceptions
from strata.session import together, work_path
from strata.sources.control import append_control, enforce, new_run_id, publish, published, read_control, read_if_present
from strata.sources.tables import EXTRACT_TABLES, PRIMARY_KEYS, SCHEMAS, Sources, table_path

PROVENANCE = ["_run_id", "_ingested_at", "_source_system", "_source_table", "_batch_id", "_payload_hash"]
SOURCE_SYSTEMS = {"market_orders": "market", "order_items": "market", "order_payments": "market",
                  "order_reviews": "market", "buyers": "market", "sellers": "market", "products": "market",
                  "leads": "marketing", "closed_deals": "marketing", "order_changes": "order_system",
                  "question_log": "assistant", "audit_log": "warehouse"}


# Ids and hashes are hexadecimal text, which this packs to about half its length.
COMPRESSION = "zstd"


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write ``df`` and return its row count, observed during the write."""
    obs = Observation()
    w = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return int(obs.get["n"])


# Load dispositions: replace the table, add to it, or write only into an empty target.
DISPOSITIONS = {"TRUNCATE": "overwrite", "APPEND": "append", "EMPTY": "errorifexists"}


def write_table(df: DataFrame, path: str, disposition: str = "TRUNCATE",
                partition_by: list[str] | None = None) -> int:
    """Write with a load disposition and return the rows written (observed during the write)."""
    return write_counted(df, path, DISPOSITIONS[disposition.upper()], partition_by)


# --- raw landing ----------------------------------------------------------------------------


def add_provenance(df: DataFrame, run_id: str, as_of: dt.datetime, system: str, table: str,
                   batch_id: int = 1) -> DataFrame:
    """Header columns of the raw layer plus a payload hash over the business columns."""
    business = [c for c in df.columns if not c.startswith("_")]
    return df.withColumns({
        "_run_id": F.lit(run_id), "_ingested_at": F.lit(as_of).cast("timestamp_ntz"),
        "_source_system": F.lit(system), "_source_table": F.lit(table),
        "_batch_id": F.lit(batch_id).cast("int"), "_payload_hash": payload_hash(business)})


def as_text(df: DataFrame) -> DataFrame:
    """Every business column as text, the way raw extracts are landed."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def all_text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


# A line that is one whole row: every field is free of quotes, or quoted from end to end.
_FIELD = r'(?:"(?:[^"\\\r]++|\\.)*+"|[^",\r]*+)'
WHOLE_ROW = rf"^(?!\s+$){_FIELD}(?:,{_FIELD})*+\r?$"


def rows_are_lines(spark: SparkSession, csv_path: str) -> bool:
    """Whether no field of a CSV file holds a line break, so that several tasks can read parts of the file."""
    return spark.read.option("lineSep", "\n").text(csv_path).where(~F.col("value").rlike(WHOLE_ROW)).isEmpty()


@dataclass
class IngestResult:
    rows_written: int
    status: str
    table: DataFrame


def ingest_csv(spark: SparkSession, csv_path: str, columns: list[str], target: str, run_id: str,
               as_of: dt.datetime, source_system: str, source_table: str, mode: str = "overwrite",
               audit_root: str | None = None) -> IngestResult:
    """Land a delivered CSV file as an all-text raw table with provenance and payload hashes.

    The file is read with an explicit all-text schema (never inferred); an
    empty field is NULL, text is kept untrimmed. Only a file with line breaks
    within fields is read by one task. ``mode`` is "overwrite" for
    snapshots and "append" for increments. An audit row is appended.
    """
    raw = spark.read.schema(all_text_schema(columns)).option("header", True).option("mode", "PERMISSIVE") \
        .option("multiLine", not rows_are_lines(spark, csv_path)).csv(csv_path)
    landed = add_provenance(raw, run_id, as_of, source_system, source_table).drop("_batch_id")
    n = write_counted(landed, target, mode)
    status = "ok" if n else "empty"
    audit = spark.range(1).select(F.lit(source_system).alias("source_system"), F.lit(source_table).alias("table"),
                                  F.lit(n).cast("long").alias("rows_written"), F.lit(status).alias("status"),
                                  F.lit(as_of).cast("timestamp_ntz").alias("ingested_at"))
    append_control(spark, "ingestion_audit", audit, run_id=run_id, root=audit_root)
    return IngestResult(n, status, spark.read.parquet(target).where(F.col("_run_id") == run_id))


# --- staging -----------------------------------------------------------------------------------


def one_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """The greatest row per key by ``order``; without it, rows with equal keys must be copies."""
    return latest_per_key(df, keys, order).select(*df.columns) if order else df.dropDuplicates(keys)


def cleaned(df: DataFrame) -> DataFrame:
    """snake_case names, and null tokens to NULL in business columns."""
    renamed = df.toDF(*[snake_case(c) for c in df.columns])
    return renamed.select(*[null_tokens_to_null(c).alias(c) if t == "string" and not c.startswith("_")
                            else F.col(c) for c, t in renamed.dtypes])


def build_staging(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """snake_case names, one row per key (keys compared exactly, as landed), null tokens to NULL.

    With ``order`` the kept row is the greatest by it (deterministic);
    without, rows with equal keys must be copies. Text other than the null
    tokens is kept untouched.
    """
    return cleaned(one_per_key(df.toDF(*[snake_case(c) for c in df.columns]), [snake_case(k) for k in keys], order))


def staging_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging table of buyers (stg_market_buyers), replaced whole; an empty input writes nothing."""
    target = work_path(spark, "staging", "stg_market_buyers")
    buyers = as_text(Sources(spark, source_dir).buyers)
    staged = build_staging(buyers, ["customer_id"])
    empty = staged.isEmpty()
    rows = 0 if empty else write_counted(staged, target)
    append_control(spark, "staging_runs", spark.createDataFrame(
        [("stg_market_buyers", "skipped" if empty else "written", rows)], "table_name string, status string, rows long"))
    return spark.createDataFrame([], staged.schema) if empty else spark.read.schema(staged.schema).parquet(target)


_NT = r"CASE WHEN regexp_replace({c}, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'None', 'null') THEN NULL ELSE {c} END"
STAGING_BUILD_SQL = f"""
SELECT DISTINCT ON (customer_id) * FROM (
  SELECT {', '.join(_NT.format(c=c) + ' AS ' + c for c in SCHEMAS['buyers'].fieldNames())} FROM buyers)
"""

# --- snapshot reload and partitioned sink --------------------------------------------------------


def reload_snapshot(df: DataFrame, target: str, run_id: str) -> int:
    """Replace the target with the current extract (never append); returns rows written."""
    return write_counted(df.distinct().withColumn("_run_id", F.lit(run_id)), target, "overwrite")


RELOAD_RUN_IDS = ["sellers-reload-1", "sellers-reload-2"]


def snapshot_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers reloaded twice into one target: the result equals a single reload with the last run id."""
    target = work_path(spark, "raw", "sellers")
    sellers = Sources(spark, source_dir).sellers
    for run_id in RELOAD_RUN_IDS:
        reload_snapshot(sellers, target, run_id)
    return spark.read.parquet(target)


SNAPSHOT_RELOAD_SQL = "SELECT DISTINCT *, 'sellers-reload-2' AS _run_id FROM sellers"


def write_partitioned(df: DataFrame, target: str, date_col: str, cluster_col: str, ts_col: str,
                      slices: int | None = None) -> int:
    """Write partitioned by ``date_col`` (from ``ts_col``), rows sorted by ``cluster_col`` in each file.

    Range partitioning on (date, key) spreads a busy date over several
    files instead of one task, and each file is sorted by the key.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_date = df.withColumn(date_col, F.to_date(ts_col))
    laid = with_date.repartitionByRange(n, date_col, cluster_col).sortWithinPartitions(date_col, cluster_col)
    return write_counted(laid, target, "overwrite", partition_by=[date_col])


def partitioned_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw change table written by ingest date and clustered by order id, read back."""
    target = work_path(spark, "raw", "order_changes")
    write_partitioned(Sources(spark, source_dir).order_changes, target, "ingest_date", "order_id", "captured_at")
    cols = list(SCHEMAS["order_changes"].fieldNames()) + ["ingest_date"]
    return spark.read.parquet(target).select(*cols)


PARTITIONED_SINK_SQL = "SELECT *, CAST(captured_at AS DATE) AS ingest_date FROM order_changes"

# --- full batch refresh ----------------------------------------------------------------------------

def typed(staged: DataFrame, name: str) -> DataFrame:
    """Staged text cast back to the declared types (text that does not parse becomes NULL)."""
    schema = SCHEMAS[name]
    return staged.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
                         *[c for c in staged.columns if c.startswith("_")])


@dataclass
class Warehouse:
    """Folder layout of one warehouse. Its facts and dimensions are found through ``published``."""
    root: str

    def table(self, layer: str, name: str) -> str:
        """Folder of one raw or staging table."""
        return f"{self.root}/{layer}/{name}.parquet"

    @property
    def control(self) -> str:
        return f"{self.root}/control"


@contextmanager
def logged_run(spark: SparkSession, run_id: str, as_of: dt.datetime, root: str) -> Iterator[None]:
    """Append the start and the finish of a run, failed runs included, to the control table ``runs``."""
    def log(event: str, status: str | None) -> None:
        append_control(spark, "runs", spark.range(1).select(
            F.lit(run_id).alias("run_id"), F.lit(event).alias("event"), F.lit(status).cast("string").alias("status"),
            F.lit(as_of).cast("timestamp_ntz").alias("at")), run_id=run_id, root=root)

    log("start", None)
    try:
        yield
    except Exception:
        log("finish", "failed")
        raise
    log("finish", "success")


def write_measured(df: DataFrame, path: str, amount: str | None = None) -> tuple[int, float | None]:
    """Write ``df``; its number of rows and the sum of the column ``amount``, both observed during the write."""
    obs = Observation()
    sums = [F.sum(amount).alias("total")] if amount else []
    df.observe(obs, F.count(F.lit(1)).alias("n"), *sums).write.option("compression", COMPRESSION).parquet(path)
    return int(obs.get["n"]), obs.get.get("total")


def land(src: DataFrame, name: str, wh: Warehouse, run_id: str, as_of: dt.datetime, keys: list[str],
         order: list[str] | None = None, system: str | None = None) -> tuple[int, int]:
    """Replace a table's raw copy (text with provenance) and its staging table; the rows of both.

    Without ``keys`` every row is staged, with the types of its source. Rows are compared without their provenance, which follows from the row and the run and is added again to those kept.
    """
    system = system or SOURCE_SYSTEMS[name]
    traced = partial(add_provenance, run_id=run_id, as_of=as_of, system=system, table=name)
    raw, staging = wh.table("raw", name), wh.table("staging", f"stg_{system}_{name}")
    text = traced(as_text(src))
    raw_rows = write_counted(text, raw)
    landed = src.sparkSession.read.schema(text.schema).parquet(raw)
    return raw_rows, write_counted(cleaned(traced(one_per_key(landed.select(src.columns), keys, order))) if keys else typed(landed, name), staging)


# What each extract is published as: name, builder from its staging table and key.
CURATED = {
    "market_orders": ("fact_marketplace_order", partial(curated.build_fact_marketplace_order, staged=True), ["order_id"]),
    "order_items": ("fact_marketplace_order_item", partial(curated.build_fact_marketplace_order_item, staged=True), ["order_id", "order_item_id"]),
    "order_payments": ("fact_marketplace_payment", partial(curated.build_fact_marketplace_payment, staged=True), ["order_id", "payment_sequential"]),
    "order_reviews": ("fact_marketplace_review", partial(curated.build_fact_marketplace_review, staged=True), ["review_id", "order_id"]),
    "buyers": ("dim_marketplace_customer", partial(curated.build_dim_marketplace_customer, staged=True), ["customer_id"]),
    "sellers": ("dim_marketplace_seller", partial(curated.build_dim_marketplace_seller, staged=True), ["seller_id"]),
    "products": ("dim_marketplace_product", partial(curated.build_dim_marketplace_product, staged=True), ["product_id"]),
    "leads": ("fact_marketing_lead", curated.build_fact_marketing_lead, ["mql_id"]),
    "closed_deals": ("fact_closed_deal", curated.build_fact_closed_deal, ["mql_id"]),
}
# Which of several rows with one key is staged; rows of the other tables are copies.
STAGED_ORDER = {"market_orders": ["order_purchase_timestamp", "order_status", "order_approved_at"]}


def staged_tables(spark: SparkSession, wh: Warehouse, tables: list[str]) -> dict[str, DataFrame]:
    """The staging tables with the types of their sources."""
    return {t: typed(spark.read.parquet(wh.table("staging", f"stg_{SOURCE_SYSTEMS[t]}_{t}")), t) for t in tables}


def refresh_warehouse(spark: SparkSession, source_dir: str, wh: Warehouse, run_id: str, as_of: dt.datetime,
                      tables: list[str] = EXTRACT_TABLES, with_rollups: bool = True) -> DataFrame:
    """Land and stage the extracts, build facts and dimensions, gate and publish them, refresh the rollups.

    Facts and dimensions are written to a folder of the run and become visible together, once every
    gate has passed. A run that fails leaves the published tables as they were.
    """
    s = Sources(spark, source_dir)
    with logged_run(spark, run_id, as_of, wh.control):
        landed = together([partial(land, s.table(t), t, wh, run_id, as_of, PRIMARY_KEYS[t], STAGED_ORDER.get(t)) for t in tables])
        staged = staged_tables(spark, wh, tables)
        paths = {CURATED[t][0]: f"{wh.root}/curated/run={run_id}/{uuid.uuid4().hex[:8]}/{CURATED[t][0]}" for t in tables}
        written = together([partial(write_counted, CURATED[t][1](staged[t]), paths[CURATED[t][0]]) for t in tables])
        counts = [(t, raw, stage, rows, "success" if raw else "empty") for t, (raw, stage), rows in zip(tables, landed, written)]
        # One job over the keys of all new tables.
        gates = reduce(DataFrame.unionByName, [spark.read.parquet(paths[CURATED[t][0]]).agg(
            F.lit(t).alias("table_name"), (F.count("*") - F.count_distinct(F.struct(*CURATED[t][2]))).alias("repeated_keys"),
            (F.lit(stage) - F.count("*")).alias("lost_rows")) for t, _, stage, _, _ in counts])
        failed = (F.col("repeated_keys") > 0) | (F.col("lost_rows") != 0)
        results = append_control(spark, "publication_gates", gates.select(
            "*", F.when(failed, "FAIL").otherwise("PASS").alias("status"), F.lit("CRITICAL").alias("severity")), run_id, wh.control)
        enforce(results, strict=False, name_col="table_name")
        publish(spark, "marketplace", paths, run_id, wh.control)
        if with_rollups:
            refresh_rollups(spark, staged, wh.root + "/rollups", as_of, force=True, control_root=wh.control)
        lineage = [(run_id, t, a, b, n) for t, raw, stage, rows, _ in counts
                   for a, b, n in (("source", "raw", raw), ("raw", "staging", stage), ("staging", "curated", rows))]
        append_control(spark, "lineage", spark.createDataFrame(
            lineage, "run_id string, table_name string, from_layer string, to_layer string, rows long"), run_id, wh.control)
    return spark.createDataFrame(counts, "table_name string, raw_rows long, staged_rows long, curated_rows long, status string")


FULL_REFRESH_AS_OF = dt.datetime(2025, 1, 3)


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole batch run of the nine extracts; per-table raw, staged and curated row counts."""
    wh = Warehouse(work_path(spark, "warehouse"))
    return refresh_warehouse(spark, source_dir, wh, "full-refresh", FULL_REFRESH_AS_OF)


WAREHOUSE_FULL_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS raw_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS staged_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS curated_rows, "
    f"CASE WHEN (SELECT count(*) FROM {t}) > 0 THEN 'success' ELSE 'empty' END AS status"
    for t, k in ((t, PRIMARY_KEYS[t]) for t in EXTRACT_TABLES))

# --- rollup refresh ---------------------------------------------------------------------------------

# Rollups with their builder and input tables.
ROLLUPS = {
    "order_volume_by_month": (lambda t: sales.build_order_volume_by_month(t["market_orders"]), ["market_orders"]),
    "payment_totals_by_year": (lambda t: sales.build_payment_totals_by_year(t["market_orders"], t["order_payments"]),
                               ["market_orders", "order_payments"]),
    "marketing_leads_by_seller": (lambda t: sales.build_marketing_leads_by_seller(t["closed_deals"], t["sellers"]),
                                  ["closed_deals", "sellers"]),
    "category_sales": (lambda t: sales.build_category_sales(t["order_items"], t["products"]),
                       ["order_items", "products"]),
    "review_ratings": (lambda t: sales.build_review_ratings(t["order_reviews"]), ["order_reviews"]),
}
ROLLUP_INPUTS = sorted({t for _, ins in ROLLUPS.values() for t in ins})
SIGNAL_COLUMNS = {**SIGNAL_WATERMARKS, "order_items": "shipping_limit_date", "order_payments": "payment_sequential",
                  "buyers": "customer_id", "products": "product_id", "closed_deals": "won_date",
                  "sellers": "seller_id"}


def refresh_rollups(spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of: dt.datetime,
                    force: bool = False, control_root: str | None = None) -> DataFrame:
    """Rebuild each rollup whose inputs changed (or all with ``force``), one failure not stopping the rest.

    Each rebuilt rollup replaces its table whole and is stamped with
    ``as_of``; unchanged ones keep their rows and stamp and report
    ``skipped``. New input signals are stored after the refresh.
    """
    ctl = control_root or root + "/_control"
    inputs = {t: tables[t] for t in ROLLUP_INPUTS if t in tables}
    signals = None
    for t, df in inputs.items():
        sig = table_signal_row(df, t, SIGNAL_COLUMNS[t]).withColumn("max_watermark",
                                                                      F.col("max_watermark").cast("string"))
        signals = sig if signals is None else signals.unionByName(sig)
    current = signals.collect()   # one small row per input table, one job
    cur = {r.table_name: (r.row_count, r.max_watermark, r.checksum) for r in current}
    signals_log, registry_table = read_control(spark, "rollup_signals", ctl), read_control(spark, "rollup_registry", ctl)
    stored = {}
    if signals_log is not None:
        last_run = signals_log.agg(F.max("stored_at")).first()[0]
        stored = {r.table_name: (r.row_count, r.max_watermark, r.checksum)
                  for r in signals_log.where(F.col("stored_at") == last_run).collect()}
    registry = {r.rollup_name: r for r in registry_table.collect()} if registry_table is not None else {}
    rows = []
    for name, (build, ins) in ROLLUPS.items():
        changed = force or name not in registry or registry[name].status == "failed" or any(stored.get(t) != cur.get(t) for t in ins)
        if not changed:
            old = registry[name]
            rows.append((name, "skipped", old.row_count, old.last_refreshed))
            continue
        try:
            n = write_counted(build(tables), f"{root}/{name}")
            rows.append((name, "refreshed", n, as_of))
        except Exception:  # isolate the failure; the other rollups still run
            old = registry.get(name)
            rows.append((name, "failed", old.row_count if old else None, old.last_refreshed if old else None))
    result = spark.createDataFrame(rows, "rollup_name string, status string, row_count long, "
                                         "last_refreshed timestamp_ntz")
    result.write.mode("overwrite").parquet(f"{ctl}/rollup_registry")
    spark.createDataFrame([(t, *v, as_of) for t, v in cur.items()],
                          "table_name string, row_count long, max_watermark string, checksum string, "
                          "stored_at timestamp_ntz").write.mode("append").parquet(f"{ctl}/rollup_signals")
    return spark.read.parquet(f"{ctl}/rollup_registry")


ROLLUP_AS_OF = dt.datetime(2025, 1, 3)


def rollup_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six marketplace rollups (forced) and report rows and refresh time."""
    s = Sources(spark, source_dir)
    tables = {t: s.table(t) for t in ROLLUP_INPUTS}
    return refresh_rollups(spark, tables, work_path(spark, "rollups"), ROLLUP_AS_OF, force=True)


# --- source registry ----------------------------------------------------------------------------------

# Sources of the warehouse: (name, kind, description).
REGISTRY_SOURCES = [
    ("market", "files", "marketplace order extracts"),
    ("marketing", "files", "seller acquisition funnel"),
    ("order_system", "database", "change log of the order system"),
    ("assistant", "files", "question log of the analytics assistant"),
    ("warehouse", "control", "warehouse audit log"),
]
# Incremental tables and their watermark column; the others are reloaded whole.
REGISTRY_WATERMARKS = {"order_changes": "captured_at", "question_log": "asked_at", "audit_log": "occurred_at"}


def build_registry(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    src = spark.createDataFrame(REGISTRY_SOURCES, "source_name string, kind string, description string")
    rows = []
    for t, keys in PRIMARY_KEYS.items():
        present = spark.read.parquet(table_path(source_dir, t)).columns     # footer only
        rows.append((SOURCE_SYSTEMS[t], t, ",".join(keys), REGISTRY_WATERMARKS.get(t), f"{t}*.parquet",
                     "incremental" if t in REGISTRY_WATERMARKS else "snapshot", len(present),
                     all(k in present for k in keys)))
    tables = spark.createDataFrame(rows, "source_name string, table_name string, primary_key string, "
                                         "watermark_column string, file_pattern string, load_mode string, "
                                         "columns int, keys_present boolean")
    return src, tables


def register_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the source registry into the sources and source_tables control tables (replaced whole)."""
    root = work_path(spark, "control")
    src, tables = build_registry(spark, source_dir)
    src.write.mode("overwrite").parquet(f"{root}/sources")
    tables.write.mode("overwrite").parquet(f"{root}/source_tables")
    return spark.read.parquet(f"{root}/source_tables")


# --- file manifest and discovery ------------------------------------------------------------------------


def list_files(spark: SparkSession, folder: str, with_content: bool = False) -> DataFrame:
    """Files under ``folder`` (recursively) as (path, file_name, size_bytes[, content]), listed by Spark."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    cols = [F.col("path"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
            F.col("length").alias("size_bytes")]
    return df.select(*cols, *(["content"] if with_content else []))


# Larger Parquet files are hashed line by line, so that no task holds a whole one.
WHOLE_FILE_BYTES = 256 * 1024 * 1024


def sha256_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of one file from its lines (start of their part of the file, size of the file, bytes), in file order."""
    digest, done, at, size = hashlib.sha256(), -1, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        starts, size = [at, *batch["start"].to_pylist()], batch["size"][0].as_py()
        if any(a > b for a, b in zip(starts, starts[1:])):
            raise ValueError("the parts of the file came out of order")
        data = (b"" if done < 0 else b"\n") + b"\n".join(batch["line"].to_pylist())
        digest.update(data)
        done, at = max(done, 0) + len(data), starts[-1]
    if done == size - 1:    # the last line ends with a line break, too
        digest.update(b"\n")
    elif done != size:
        raise ValueError(f"read {done} of {size} bytes")
    yield pa.RecordBatch.from_pydict({"sha256": [digest.hexdigest()]})


def large_file_hash(spark: SparkSession, path: str) -> DataFrame:
    """(sha256) of one file of any size. The hash is one chain over all bytes, so a single task reads them, a batch of lines at a time."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_size").alias("size"),
                        F.col("value").cast("binary").alias("line")).coalesce(1).mapInArrow(sha256_of_lines, "sha256 string")


def build_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    whole = lambda files: files.select("file_name", "size_bytes", F.sha2("content", 256).alias("sha256"))
    manifest = whole(list_files(spark, folder, with_content=True).where(F.col("size_bytes") <= WHOLE_FILE_BYTES))
    for file in list_files(spark, folder).where(F.col("size_bytes") > WHOLE_FILE_BYTES).collect():
        path = re.sub(r"([\[\]{}*?\\])", r"\\\1", file.path)
        manifest = manifest.union(large_file_hash(spark, path).select(F.lit(file.file_name), F.lit(file.size_bytes).cast("long"), "sha256")
                                  if file.file_name.endswith(".parquet") else whole(list_files(spark, path, with_content=True)))
    return manifest


def file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name, size and SHA-256 of every delivered file; the manifest is written next to the raw layer."""
    manifest = build_file_manifest(spark, source_dir)
    target = work_path(spark, "raw", "_manifest")
    write_counted(manifest, target)
    return spark.read.parquet(target)


def build_file_discovery(spark: SparkSession, files: DataFrame, registry: list[str]) -> DataFrame:
    """Match table T to 'T*.parquet': case-sensitive first, else ignoring case; first name in order wins.

    Each file name is expanded to its prefixes, which are equi-joined to the
    registry names (no pattern cross join).
    """
    names = files.where(F.lower("file_name").endswith(".parquet")).select("file_name")
    pre = names.select("file_name", F.explode(F.sequence(F.lit(1), F.length("file_name"))).alias("n")) \
        .select("file_name", F.substring("file_name", 1, F.col("n")).alias("prefix"))
    reg = spark.createDataFrame([(t,) for t in registry], "table_name string")
    exact = pre.where(F.col("file_name").endswith(".parquet")).join(F.broadcast(reg), pre.prefix == reg.table_name) \
        .groupBy("table_name").agg(F.min("file_name").alias("exact"))
    loose = pre.join(F.broadcast(reg.withColumn("_l", F.lower("table_name"))), F.lower(pre.prefix) == F.col("_l")) \
        .groupBy("table_name").agg(F.min("file_name").alias("loose"))
    j = reg.join(exact, "table_name", "left").join(loose, "table_name", "left") \
        .select("table_name", F.coalesce("exact", "loose").alias("matched_file"))
    j = j.withColumn("status", F.when(F.col("matched_file").isNotNull(), "found").otherwise("missing"))
    summary = j.agg(F.count_if(F.col("status") == "found").alias("_f"), F.count(F.lit(1)).alias("_n"))
    run = F.when(F.col("_f") == F.col("_n"), "ok").when(F.col("_f") == 0, "no_files").otherwise("partial")
    return with_one_row(j, summary).select("table_name", "matched_file", "status", run.alias("run_status"))


def file_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry tables matched to the files of a landing folder by name pattern."""
    return build_file_discovery(spark, list_files(spark, source_dir), EXTRACT_TABLES)


# --- watermark extraction from operational databases ----------------------------------------------------


def jdbc_extract(spark: SparkSession, url: str, table: str, watermark_column: str,
                 watermark: dt.datetime | None, partition_column: str, lower: int, upper: int,
                 partitions: int, fetch_size: int = 5000, properties: dict | None = None,
                 lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Read a table over JDBC by watermark: the predicate is pushed to the database, the
    key range is split into ``partitions`` parallel range queries, and rows arrive in
    ``fetch_size`` batches."""
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=table, partitionColumn=partition_column, lowerBound=str(lower),
        upperBound=str(upper), numPartitions=str(partitions), fetchsize=str(fetch_size), **(properties or {}))
    df = reader.load()
    if watermark is not None:
        df = df.where(F.col(watermark_column) > F.lit(watermark - lookback).cast("timestamp_ntz"))
    return df


def extract_by_watermark(source: DataFrame, watermark_column: str, watermark: dt.datetime | None,
                         key: str, partitions: int, batch_size: int, run_id: str, as_of: dt.datetime,
                         system: str, table: str, lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Incremental extract into the raw layer shape: watermark filter (pushed to the scan),
    key-range parallelism, fetch-batch numbers and provenance columns."""
    rows = source if watermark is None else source.where(
        F.col(watermark_column) > F.lit(watermark - lookback).cast("timestamp_ntz"))
    ranged = rows.repartitionByRange(partitions, key)
    batch = F.floor((F.row_number().over(Window.partitionBy(F.spark_partition_id()).orderBy(key)) - 1)
                    / batch_size).cast("int")
    with_batch = ranged.withColumn("_range", F.spark_partition_id()).withColumn("_fetch_batch", batch)
    return add_provenance(with_batch, run_id, as_of, system, table).drop("_batch_id")


EXTRACT_WATERMARK = dt.datetime(2024, 6, 30)


def jdbc_incremental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Watermark extract of the order-system change log into the raw layer (here from its Parquet export)."""
    target = work_path(spark, "raw", "order_changes_increment")
    src = Sources(spark, source_dir).order_changes
    out = extract_by_watermark(src, "captured_at", EXTRACT_WATERMARK, "change_seq", 8, 5000, "extract-1",
                               FULL_REFRESH_AS_OF, "order_system", "order_changes")
    write_counted(out, target, "append")
    return spark.read.parquet(target)


# --- post-load warehouse gates ---------------------------------------------------------------------------

MIN_TABLES_PER_LAYER = 9


MIN_CURATED_SHARE = 0.99


def warehouse_gates(spark: SparkSession, wh: Warehouse, tables: list[str]) -> DataFrame:
    """Gates over a loaded warehouse: layer completeness, row floors, provenance, curated vs raw, orphans, sources."""
    shown = published(spark, "marketplace", wh.control)
    raw = {t: read_if_present(spark, wh.table("raw", t)) for t in tables}
    layers = {"raw": raw.values(), "staging": [read_if_present(spark, wh.table("staging", f"stg_{SOURCE_SYSTEMS[t]}_{t}")) for t in tables],
              "curated": [shown.get(CURATED[t][0]) for t in tables]}
    gates = []
    for layer, frames in layers.items():
        present = sum(f is not None for f in frames)
        gates.append((f"{layer}_tables", f"{layer} layer has its tables", present >= min(MIN_TABLES_PER_LAYER, len(tables)), float(present)))
    # Distinct keys landed and rows published, of all tables in one job.
    known = [t for t in tables if raw[t] is not None]
    zero = F.lit(0).cast("long")
    parts = [raw[t].agg(F.lit(t).alias("t"), F.count_distinct(F.struct(*PRIMARY_KEYS[t])).alias("raw"), zero.alias("cur")) for t in known]
    parts += [shown[CURATED[t][0]].agg(F.lit(t).alias("t"), zero.alias("raw"), F.count("*").alias("cur")) for t in tables if CURATED[t][0] in shown]
    sums = {r["t"]: (r["raw"], r["cur"]) for r in reduce(DataFrame.unionByName, parts).groupBy("t").agg(
        F.sum("raw").alias("raw"), F.sum("cur").alias("cur")).collect()} if parts else {}
    rows = [sums.get(t, (0, 0)) for t in tables]
    fewest = min(cur for _, cur in rows)
    gates.append(("row_floor", "every curated table has rows", fewest > 0, float(fewest)))
    traced = sum(set(PROVENANCE) <= set(raw[t].columns) for t in known)
    gates.append(("provenance", "raw tables carry provenance columns", traced == len(tables), float(traced)))
    ratio = min(cur / keys if keys else 1.0 for keys, cur in rows)
    gates.append(("curated_vs_raw", f"curated rows at least {MIN_CURATED_SHARE} of distinct raw keys", ratio >= MIN_CURATED_SHARE, round(ratio, 4)))
    if len(known) == len(tables):
        orphans = build_integrity_exceptions(SimpleNamespace(**staged_tables(spark, wh, tables))).count()
        gates.append(("orphans", "integrity views are empty", orphans == 0, float(orphans)))
    systems = {SOURCE_SYSTEMS[t] for t, (_, cur) in zip(tables, rows) if cur > 0}
    gates.append(("active_sources", "every source delivers rows", systems == {SOURCE_SYSTEMS[t] for t in tables}, float(len(systems))))
    return spark.createDataFrame([(g, n, "PASS" if ok else "FAIL", m) for g, n, ok, m in gates],
                                 "gate_id string, gate_name string, status string, metric double")


def warehouse_gate_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the extracts into a fresh warehouse, then run the post-load gates on it."""
    wh = Warehouse(work_path(spark, "warehouse"))
    refresh_warehouse(spark, source_dir, wh, "gate-run", FULL_REFRESH_AS_OF, with_rollups=False)
    results = warehouse_gates(spark, wh, EXTRACT_TABLES)
    return append_control(spark, "warehouse_gates", results, run_id=new_run_id(), root=wh.control)
