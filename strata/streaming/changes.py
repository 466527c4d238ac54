"""Structured Streaming jobs over the order change log.

* ``run_dedup``: each log position passed on once, in whatever order files
  arrive. A micro-batch is compared with the rows already stored for its span of
  capture times, so there is no streaming state and nothing is too late.
* ``run_hourly_counts``: changes per hour of occurrence and operation, counted
  per micro-batch and added up when read.
* ``run_order_stream``: the streaming twin of the batch order sync: the newest
  event per order of each micro-batch goes into the same table of changes.

Every micro-batch writes to a partition of its own. One that is replayed after a
failure replaces it, so together with the checkpointed offsets each row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import normalize_op
from strata.plans.changes import advance_watermark, change_events, current_orders, order_state, store_changes
from strata.session import work_path
from strata.sources.control import read_if_present
from strata.sources.tables import SCHEMAS

LOG_COLUMNS = SCHEMAS["order_changes"].fieldNames()


def stream_path(source_dir: str, name: str) -> str:
    """Glob of a table's delivered files in a landing folder (the file source watches a pattern)."""
    return f"{source_dir.rstrip('/')}/{name}*.parquet"


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["order_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- stream_dedup_changes ------------------------------------------------------------------

def append_new_changes(batch: DataFrame, batch_id: int, sink: str) -> DataFrame:
    """Store the micro-batch's log positions that earlier ones did not bring; returns them.

    Each micro-batch has a folder of its own, so a replay replaces what it wrote.
    Repeated rows share their capture time: only that span of the sink is read.
    """
    spark, new = batch.sparkSession, batch.select(*LOG_COLUMNS).dropDuplicates(["change_seq"])
    if batch_id > 0:
        span = batch.agg(F.min("captured_at").alias("a"), F.max("captured_at").alias("b")).first()
        stored = spark.read.schema(SCHEMAS["order_changes"]).parquet(sink).where(F.col("batch_id") < batch_id)
        inside = F.col("captured_at").isNull()
        if span["a"] is not None:
            inside = inside | F.col("captured_at").between(F.lit(span["a"]), F.lit(span["b"]))
        new = new.join(stored.where(inside).select("change_seq"), "change_seq", "left_anti").select(*LOG_COLUMNS)
    folder = f"{sink}/batch_id={batch_id}"
    new.write.mode("overwrite").parquet(folder)
    return spark.read.schema(SCHEMAS["order_changes"]).parquet(folder)


def run_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> None:
    """Append the de-duplicated rows to the raw change table (checkpointed, restartable)."""
    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_changes(batch, batch_id, sink)

    q = read_change_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(append) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)


def stream_dedup_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change log consumed as a stream, each log position once."""
    root = work_path(spark, "stream_dedup")
    run_dedup(spark, stream_path(source_dir, "order_changes"), f"{root}/raw_changes", f"{root}/_checkpoint")
    return spark.read.schema(SCHEMAS["order_changes"]).parquet(f"{root}/raw_changes").select(*LOG_COLUMNS)


# --- change_rate_by_hour --------------------------------------------------------------------


COUNTS = "window_start timestamp_ntz, op string, changes long"


def run_hourly_counts(spark: SparkSession, source: str, root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Count new changes per hour and operation; returns the counts of all micro-batches so far."""
    def count(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "changed_at").cast("timestamp_ntz").alias("window_start")
        append_new_changes(batch, batch_id, f"{root}/seen").groupBy(hour, normalize_op("op").alias("op")).agg(
            F.count(F.lit(1)).alias("changes")).write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")

    run_available(read_change_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(count)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    counts = read_if_present(spark, f"{root}/counts")
    if counts is None:
        return spark.createDataFrame([], COUNTS)
    return counts.groupBy("window_start", "op").agg(F.sum("changes").alias("changes"))


def change_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming count of distinct changes per hour of occurrence and operation."""
    root = work_path(spark, "change_rate")
    return run_hourly_counts(spark, stream_path(source_dir, "order_changes"), root, f"{root}/_checkpoint")


# --- streaming_order_changes ----------------------------------------------------------------


def run_order_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Fold new changes into the table of changes under ``root``; the watermark follows each finished micro-batch."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        obs = Observation()
        orders = store_changes(change_events(batch.observe(obs, F.count(F.lit(1)).alias("n"), F.max("captured_at").alias("wm"))), root, batch_id)
        if obs.get["n"]:
            advance_watermark(spark, root, batch_id, obs.get["wm"], obs.get["n"], orders)

    run_available(read_change_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(fold)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def streaming_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders maintained from the change log as a stream, restartable from its checkpoint."""
    root = work_path(spark, "order_stream")
    run_order_stream(spark, stream_path(source_dir, "order_changes"), root, f"{root}/_checkpoint")
    return current_orders(order_state(spark, root))


# The final results in plain SQL (DuckDB).
STREAM_DEDUP_CHANGES_SQL = "SELECT DISTINCT * FROM order_changes"
CHANGE_RATE_BY_HOUR_SQL = r"""
SELECT date_trunc('hour', changed_at) AS window_start, upper(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op,
       count(DISTINCT change_seq) AS changes
FROM order_changes GROUP BY 1, 2
"""
