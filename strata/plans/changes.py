"""Change data capture and incremental loads of the order system.

The change log (``order_changes``) carries one row per captured change with
its log position ``change_seq`` (ascending with capture time). Jobs here turn
it into change events, apply it to the order snapshot, compare snapshots,
read it incrementally behind a watermark with a lookback, cut it into
bounded batches, apply layer retention, and run the batch-by-batch sync into
a current-orders table with gates, reconciliation and a restartable
watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import normalize_op, normalize_status, payload_hash
from strata.operators.analytics import with_one_row
from strata.operators.dedup import distinct_on, latest_per_key
from strata.operators.merge import check_unique, latest_event_per_key, merge_frames
from strata.operators.ordering import positions
from strata.session import together, work_path
from strata.sources.control import GateFailure, append_control, new_run_id, publish, read_control, read_if_present
from strata.sources.tables import Sources

KNOWN_OPS = ["INSERT", "UPDATE", "DELETE", "READ"]


def build_order_snapshot(market_orders: DataFrame) -> DataFrame:
    """(order_id, status): normalised status of the latest-purchase row (ties: greatest normalised status)."""
    o = market_orders.select("order_id", "order_purchase_timestamp",
                             normalize_status("order_status").alias("status"))
    return latest_per_key(o, ["order_id"], ["order_purchase_timestamp", "status"]).select("order_id", "status")


def build_change_log(order_changes: DataFrame) -> DataFrame:
    """Distinct log positions with the operation normalised (unknown operations become INSERT)."""
    op = normalize_op("op")
    return distinct_on(order_changes, ["change_seq"]).withColumn(
        "op", F.when(op.isin(KNOWN_OPS), op).otherwise(F.lit("INSERT")))


SNAPSHOT_SQL = r"""(SELECT order_id, arg_max(st, (order_purchase_timestamp, st)) AS status FROM (
   SELECT order_id, order_purchase_timestamp, lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS st
   FROM market_orders) GROUP BY 1)"""
LOG_SQL = r"""(SELECT change_seq, CASE WHEN o IN ('INSERT', 'UPDATE', 'DELETE', 'READ') THEN o ELSE 'INSERT' END AS op,
   order_id, order_status, order_total, changed_at, captured_at FROM (
   SELECT DISTINCT *, upper(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS o FROM order_changes))"""

# --- cdc_events -----------------------------------------------------------------------------


def build_cdc_events(order_changes: DataFrame, market_orders: DataFrame) -> DataFrame:
    log = build_change_log(order_changes)
    snap = build_order_snapshot(market_orders).withColumnRenamed("status", "_snap")
    j = log.join(snap, "order_id", "left")
    is_del = F.col("op") == "DELETE"
    return j.select(
        "change_seq", "op", "order_id",
        F.when(F.col("op").isin("UPDATE", "DELETE"), F.col("_snap")).alias("before_status"),
        F.when(~is_del, F.col("order_status")).alias("after_status"),
        F.when(~is_del, F.col("order_total")).alias("after_total"), "changed_at")


def cdc_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change events with operation, key, before image (from the snapshot) and after image."""
    s = Sources(spark, source_dir)
    return build_cdc_events(s.order_changes, s.market_orders)


CDC_EVENTS_SQL = f"""
SELECT l.change_seq, l.op, l.order_id,
       CASE WHEN l.op IN ('UPDATE', 'DELETE') THEN s.status END AS before_status,
       CASE WHEN l.op <> 'DELETE' THEN l.order_status END AS after_status,
       CASE WHEN l.op <> 'DELETE' THEN l.order_total END AS after_total, l.changed_at
FROM {LOG_SQL} l LEFT JOIN {SNAPSHOT_SQL} s USING (order_id)
"""

# --- cdc_apply_orders -------------------------------------------------------------------------


def last_changes(order_changes: DataFrame) -> DataFrame:
    """The last event of every order in the log, as the source of a merge."""
    log = build_change_log(order_changes)
    last = latest_per_key(log.select("order_id", "change_seq", "op", "order_status"), ["order_id"], ["change_seq"])
    return last.select("order_id", normalize_status("order_status").alias("order_status"),
                       F.lit("log").alias("origin"), (F.col("op") == "DELETE").alias("_delete"))


def build_cdc_apply(order_changes: DataFrame, market_orders: DataFrame) -> DataFrame:
    """Snapshot merged with the last event per order: deletes remove, everything else upserts."""
    target = build_order_snapshot(market_orders).select(
        "order_id", F.col("status").alias("order_status"), F.lit("snapshot").alias("origin"))
    return merge_frames(target, last_changes(order_changes), ["order_id"], delete_flag="_delete")


def apply_to_published(spark: SparkSession, order_changes: DataFrame, market_orders: DataFrame, root: str | None = None) -> DataFrame:
    """Write the merged orders and publish them in one step; readers see the old or the new table, never a mix.

    A merge source with a repeated key is refused before anything is written.
    """
    check_unique(last_changes(order_changes), ["order_id"])
    path = work_path(spark, "applied_orders")
    merged = build_cdc_apply(order_changes, market_orders)
    merged.write.parquet(path)
    publish(spark, "applied_orders", {"orders": path}, new_run_id(), root)
    return spark.read.schema(merged.schema).parquet(path)


def cdc_apply_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order snapshot after applying the change log (last event per order wins)."""
    s = Sources(spark, source_dir)
    return apply_to_published(spark, s.order_changes, s.market_orders)


CDC_APPLY_SQL = f"""
WITH last AS (SELECT order_id, r.op AS op, r.st AS st FROM (
                SELECT order_id, arg_max({{'op': op, 'st': lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g'))}},
                                         change_seq) AS r FROM {LOG_SQL} GROUP BY 1))
SELECT s.order_id, s.status AS order_status, 'snapshot' AS origin FROM {SNAPSHOT_SQL} s
WHERE s.order_id NOT IN (SELECT order_id FROM last)
UNION ALL
SELECT order_id, st, 'log' FROM last WHERE op <> 'DELETE'
"""

# --- hash_change_detect ----------------------------------------------------------------------


def compare_snapshots(previous: DataFrame, current: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Classify keys I (new), D (gone), U (payload hash differs) or N (equal) between two snapshots."""
    p = previous.select(key, payload_hash(value_cols).alias("_ph"), *[F.col(c).alias(f"prev_{c}") for c in value_cols])
    c = current.select(key, payload_hash(value_cols).alias("_ch"), *[F.col(c).alias(f"curr_{c}") for c in value_cols])
    j = p.join(c, key, "full")
    change = (F.when(F.col("_ph").isNull(), "I").when(F.col("_ch").isNull(), "D")
              .when(F.col("_ph") != F.col("_ch"), "U").otherwise("N"))
    return j.select(key, change.alias("change"), *[f"prev_{v}" for v in value_cols],
                    *[f"curr_{v}" for v in value_cols])


def hash_change_detect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order snapshot before and after the change log, classified by key and payload hash."""
    s = Sources(spark, source_dir)
    prev = build_order_snapshot(s.market_orders)
    curr = build_cdc_apply(s.order_changes, s.market_orders).select("order_id", F.col("order_status").alias("status"))
    return compare_snapshots(prev, curr, "order_id", ["status"]).select(
        "order_id", "change", F.col("prev_status"), F.col("curr_status"))


HASH_CHANGE_DETECT_SQL = f"""
WITH p AS {SNAPSHOT_SQL}, c AS ({CDC_APPLY_SQL})
SELECT coalesce(p.order_id, c.order_id) AS order_id,
       CASE WHEN p.order_id IS NULL THEN 'I' WHEN c.order_id IS NULL THEN 'D'
            WHEN p.status IS DISTINCT FROM c.order_status THEN 'U' ELSE 'N' END AS change,
       p.status AS prev_status, c.order_status AS curr_status
FROM p FULL JOIN c ON p.order_id = c.order_id
"""

# --- deleted_keys ------------------------------------------------------------------------------

SAMPLE_SIZE = 100


def build_deleted_keys(target_keys: DataFrame, source_keys: DataFrame, key: str) -> DataFrame:
    """Target keys missing from the source: counts and the first 100 in ascending order."""
    t = target_keys.select(key).distinct()
    s = source_keys.select(key).distinct()
    gone = t.join(s, key, "left_anti")
    counts = with_one_row(with_one_row(t.agg(F.count(F.lit(1)).alias("target_keys")),
                                       s.agg(F.count(F.lit(1)).alias("source_keys"))),
                          gone.agg(F.count(F.lit(1)).alias("deleted_count")))
    # Distributed top-100, then a list of at most 100 keys.
    sample = gone.orderBy(key).limit(SAMPLE_SIZE).agg(F.array_sort(F.collect_list(key)).alias("sample"))
    return with_one_row(counts, sample).select(
        "target_keys", "source_keys", "deleted_count",
        F.coalesce("sample", F.array().cast("array<string>")).alias("sample"))


def deleted_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids present in the warehouse but deleted in the source extract."""
    s = Sources(spark, source_dir)
    target = s.market_orders.select("order_id")
    log = s.order_changes.select("order_id", "change_seq", normalize_op("op").alias("op"))
    last = latest_per_key(log, ["order_id"], ["change_seq"])
    deleted = last.where(F.col("op") == "DELETE").select("order_id")
    source = target.join(deleted, "order_id", "left_anti")
    return build_deleted_keys(target, source, "order_id")


DELETED_KEYS_SQL = r"""
WITH t AS (SELECT DISTINCT order_id FROM market_orders),
d AS (SELECT order_id FROM (SELECT order_id, arg_max(upper(regexp_replace(op, '^\s+|\s+$', '', 'g')), change_seq) AS op
                            FROM order_changes GROUP BY 1) WHERE op = 'DELETE'),
g AS (SELECT order_id FROM t WHERE order_id IN (SELECT order_id FROM d))
SELECT (SELECT count(*) FROM t) AS target_keys, (SELECT count(*) FROM t) - (SELECT count(*) FROM g) AS source_keys,
       (SELECT count(*) FROM g) AS deleted_count,
       coalesce((SELECT list(order_id ORDER BY order_id) FROM (SELECT order_id FROM g ORDER BY order_id LIMIT 100)),
                []::VARCHAR[]) AS sample
"""

# --- late_data_lookback ---------------------------------------------------------------------------

LOOKBACK = dt.timedelta(minutes=5)
SYNC_WATERMARK = dt.datetime(2024, 6, 30)


def incremental_read(df: DataFrame, column: str, watermark: dt.datetime | None,
                     lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Rows with ``column`` > watermark - lookback (everything without a watermark); pushed down to the scan."""
    if watermark is None:
        return df
    return df.where(F.col(column) > F.lit(watermark - lookback).cast("timestamp_ntz"))


def late_data_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-log rows newer than the stored watermark minus a 5-minute lookback."""
    return incremental_read(Sources(spark, source_dir).order_changes, "captured_at", SYNC_WATERMARK)


LATE_DATA_LOOKBACK_SQL = """
SELECT * FROM order_changes WHERE captured_at > TIMESTAMP '2024-06-30 00:00:00' - INTERVAL 5 MINUTE
"""

# --- batch_extract -----------------------------------------------------------------------------------

BATCH_SIZE = 5000
BATCH_ORDER = ["captured_at", "change_seq", "op", "order_id"]


def build_batch_extract(df: DataFrame, order: list[str], seq: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Number rows in ``order`` (distributed), cut into batches of ``batch_size``, one summary row per batch."""
    pos = positions(df.select(*dict.fromkeys(order + [seq])), [], order)
    b = pos.withColumn("batch_index", F.floor((F.col("_pos") - 1) / batch_size).cast("bigint"))
    per = b.groupBy("batch_index").agg(F.count(F.lit(1)).alias("record_count"),
                                       F.min_by(seq, "_pos").alias(f"first_{seq}"),
                                       F.max_by(seq, "_pos").alias(f"last_{seq}"))
    last = per.agg(F.max("batch_index").alias("_last"))
    return with_one_row(per, last).select(
        "batch_index", "record_count", f"first_{seq}", f"last_{seq}",
        (F.col("batch_index") < F.col("_last")).alias("has_more"))


def batch_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change log cut into numbered batches of 5000 rows with counts and a has-more flag."""
    return build_batch_extract(Sources(spark, source_dir).order_changes, BATCH_ORDER, "change_seq")


BATCH_EXTRACT_SQL = """
WITH p AS (SELECT change_seq, row_number() OVER (ORDER BY captured_at, change_seq, op, order_id) AS pos
           FROM order_changes),
b AS (SELECT (pos - 1) // 5000 AS batch_index, count(*) AS record_count, arg_min(change_seq, pos) AS first_change_seq,
             arg_max(change_seq, pos) AS last_change_seq FROM p GROUP BY 1)
SELECT CAST(batch_index AS BIGINT) AS batch_index, record_count, first_change_seq, last_change_seq,
       batch_index < (SELECT max(batch_index) FROM b) AS has_more FROM b
"""

# --- retention_filter ------------------------------------------------------------------------------

RETENTION_AS_OF = dt.datetime(2025, 1, 3)
# Days kept per layer; curated data is kept forever.
RETENTION_DAYS = {"raw": 365, "staging": 180, "control": 90, "curated": None}


def retained(df: DataFrame, column: str, as_of: dt.datetime, layer: str = "raw") -> DataFrame:
    days = RETENTION_DAYS[layer]
    if days is None:
        return df
    return df.where(F.col(column) >= F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz"))


def apply_retention(spark: SparkSession, path: str, partition_col: str, column: str, as_of: dt.datetime,
                    layer: str = "raw") -> int:
    """Rewrite only the date partitions of a partitioned table that hold expired rows; returns rows removed.

    Partitions whose rows are all expired are rewritten empty; later
    partitions are untouched (dynamic partition overwrite).
    """
    days = RETENTION_DAYS[layer]
    if days is None:
        return 0
    cutoff = as_of - dt.timedelta(days=days)
    table = spark.read.parquet(path)
    touched = table.where(F.col(partition_col) <= F.lit(cutoff.date()))
    removed = touched.where(F.col(column) < F.lit(cutoff).cast("timestamp_ntz")).count()
    if removed:
        # Materialise the kept rows before their partitions are overwritten.
        keep = touched.where(F.col(column) >= F.lit(cutoff).cast("timestamp_ntz")).checkpoint(eager=True)
        dates = [r[0] for r in touched.select(partition_col).distinct().collect()]
        keep.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
        kept_dates = {r[0] for r in keep.select(partition_col).distinct().collect()}
        # Partitions left with no rows at all are replaced by empty ones.
        nothing = spark.createDataFrame([], table.drop(partition_col).schema)
        together([nothing.write.mode("overwrite").format("parquet").option("path", f"{path}/{partition_col}={d}").save
                  for d in set(dates) - kept_dates])
    return removed


def retention_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw change-log rows kept by a 365-day retention before 2025-01-03 (boundary rows kept)."""
    return retained(Sources(spark, source_dir).order_changes, "captured_at", RETENTION_AS_OF, "raw")


RETENTION_FILTER_SQL = """
SELECT * FROM order_changes WHERE captured_at >= TIMESTAMP '2025-01-03 00:00:00' - INTERVAL 365 DAY
"""

# --- incremental_order_sync --------------------------------------------------------------------------

STATE_VALUES = ["order_status", "order_total", "changed_at"]


def change_events(batch: DataFrame) -> DataFrame:
    """Change events (key, values, log position) with DELETE as a tombstone flag."""
    return distinct_on(batch, ["change_seq"]).select(
        "order_id", "change_seq", *STATE_VALUES, (normalize_op("op") == "DELETE").alias("is_deleted"))


def current_orders(state: DataFrame) -> DataFrame:
    return state.where(~F.col("is_deleted")).select(
        "order_id", "order_status", "order_total", "changed_at", F.col("change_seq").alias("last_change_seq"))


def month_bounds(spark: SparkSession, log: DataFrame, column: str) -> list[dt.datetime | None]:
    """Batch upper bounds: each calendar-month start from the first to the last month, then None (the rest)."""
    lo, hi = log.agg(F.min(column), F.max(column)).collect()[0]
    if lo is None:
        return []
    bounds, m = [], dt.datetime(lo.year, lo.month, 1)
    while m <= hi:
        nxt = dt.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
        bounds.append(nxt)
        m = nxt
    return bounds[:-1] + [None]


STATE_COLUMNS = ["order_id", "order_status", "order_total", "changed_at", "change_seq", "is_deleted"]
STATE_SCHEMA = ("order_id string, order_status string, order_total double, changed_at timestamp_ntz, "
                "change_seq long, is_deleted boolean")


def store_changes(events: DataFrame, root: str, batch_id: int) -> int:
    """Write a batch's newest event per order to its own partition of the change table; returns the orders in it.

    A batch that is written again replaces what it wrote before.
    """
    obs = Observation()
    latest_event_per_key(events.select(*STATE_COLUMNS), "order_id", "change_seq").select(*STATE_COLUMNS).observe(
        obs, F.count(F.lit(1)).alias("n"), F.count_if(F.col("order_id").isNull()).alias("nulls")) \
        .write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
    if obs.get["nulls"]:
        raise GateFailure(f"batch {batch_id} holds changes without an order")
    return obs.get["n"]


def order_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest event per order over all batches, deletions included."""
    rows = read_if_present(spark, f"{root}/changes")
    if rows is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return latest_event_per_key(rows.select(*STATE_COLUMNS), "order_id", "change_seq").select(*STATE_COLUMNS)


def advance_watermark(spark: SparkSession, root: str, batch_id: int, watermark: dt.datetime, rows_read: int, orders: int) -> None:
    """Record that everything up to ``watermark`` is in the change table. Call it last."""
    row = spark.createDataFrame([(batch_id, watermark, rows_read, orders)], "batch_id long, watermark timestamp_ntz, rows_read long, orders long")
    append_control(spark, "watermarks", row.coalesce(1), root=f"{root}/control")


def last_watermark(spark: SparkSession, root: str) -> tuple[int, dt.datetime | None]:
    """The last finished batch and the watermark reached; (0, None) before the first."""
    history = read_control(spark, "watermarks", f"{root}/control")
    last = history.agg(F.max("batch_id"), F.max("watermark")).first() if history is not None else (None, None)
    return last[0] or 0, last[1]


def sync_orders(spark: SparkSession, order_changes: DataFrame, root: str, run_id: str = "sync", stop_after: int | None = None) -> None:
    """Batch-by-batch sync of the change log into a table of changes, from which ``order_state`` reads the orders.

    Each batch reads rows with captured_at > last watermark - 5 minutes and <= the batch bound and
    stages them with provenance columns. Every row needs a log position and an order, and as many
    rows must be read back from staging as came from the source. Only then does the watermark
    advance. A restart resumes from it; rows read again are harmless, because the newest log
    position per order wins.
    """
    batch_id, watermark = last_watermark(spark, root)
    for done, bound in enumerate(b for b in month_bounds(spark, order_changes, "captured_at")
                                 if watermark is None or b is None or b > watermark):
        if done == stop_after:
            break
        batch = incremental_read(order_changes, "captured_at", watermark)
        if bound is not None:
            batch = batch.where(F.col("captured_at") <= F.lit(bound).cast("timestamp_ntz"))
        staged_path, read, back = f"{root}/staged/batch_id={batch_id + 1}", Observation(), Observation()
        staged = batch.withColumns({"_run_id": F.lit(run_id), "_payload_hash": payload_hash(list(batch.columns))})
        staged.observe(read, F.count(F.lit(1)).alias("n"), F.max("captured_at").alias("wm"),
                       F.count_if(F.col("change_seq").isNull()).alias("null_seq")).write.mode("overwrite").parquet(staged_path)
        if read.get["n"] == 0:
            continue
        batch_id += 1
        again = spark.read.schema(staged.schema).parquet(staged_path).observe(back, F.count(F.lit(1)).alias("n"))
        orders = store_changes(change_events(again), root, batch_id)
        if read.get["null_seq"] or back.get["n"] != read.get["n"]:
            raise GateFailure(f"batch {batch_id}: {read.get['n']} rows read, {back.get['n']} staged, "
                              f"{read.get['null_seq']} without a log position")
        watermark = max(read.get["wm"], watermark or read.get["wm"])
        advance_watermark(spark, root, batch_id, watermark, read.get["n"], orders)


def incremental_order_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders after syncing the whole change log batch by batch."""
    root = work_path(spark, "current_orders")
    sync_orders(spark, Sources(spark, source_dir).order_changes, root)
    return current_orders(order_state(spark, root))


INCREMENTAL_ORDER_SYNC_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM order_changes),
last AS (SELECT order_id, arg_max({'op': upper(regexp_replace(op, '^\s+|\s+$', '', 'g')), 'st': order_status,
                                  'tot': order_total, 'ca': changed_at}, change_seq) AS r,
                max(change_seq) AS last_change_seq
         FROM l GROUP BY 1)
SELECT order_id, r.st AS order_status, r.tot AS order_total, r.ca AS changed_at, last_change_seq FROM last
WHERE r.op <> 'DELETE'
"""
