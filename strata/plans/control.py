"""Control-plane views over the warehouse audit log.

The audit log records run starts and finishes, quality-gate results,
watermark advances and schema changes, with a JSON detail per event. The jobs
here fold it into run history, per-table quality status, current
watermarks, alerts and lineage. Every fold is a ``groupBy`` with
conditional aggregates, computed partially before the shuffle; "newest event"
picks use ``max(struct(occurred_at, event_id, ...))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from strata.operators.dedup import distinct_on
from strata.operators.ordering import join_null_safe
from strata.sources.tables import Sources

DETAIL_SCHEMA = StructType([StructField(n, t, True) for n, t in [
    ("gate_id", StringType()), ("gate_name", StringType()), ("severity", StringType()),
    ("passed", BooleanType()), ("metric", DoubleType()), ("column", StringType()),
    ("last_value", StringType()), ("value_type", StringType()), ("status", StringType()),
    ("rows_read", LongType()), ("rows_written", LongType()), ("error_message", StringType()),
    ("stage", StringType()), ("triggered_by", StringType()),
]])


def build_events(audit_log: DataFrame) -> DataFrame:
    """Distinct events (repeats share event_id and are identical) with the JSON detail parsed as ``d``."""
    return distinct_on(audit_log, ["event_id"]).withColumn(
        "d", F.from_json("event_detail", DETAIL_SCHEMA))


EVENTS_SQL = "SELECT DISTINCT * FROM audit_log"
J = "json_extract_string(event_detail, '$.{k}')"
PASSED = "CAST(json_extract(event_detail, '$.passed') AS BOOLEAN)"


def _is(t: str):
    return F.col("event_type") == t


# --- run_history -------------------------------------------------------------------


def build_run_history(events: DataFrame) -> DataFrame:
    start = F.min(F.when(_is("run_start"), F.struct("occurred_at", "event_id", "source_name", "table_name")))
    finish = F.max(F.when(_is("run_finish"), F.struct(
        "occurred_at", "event_id", F.col("d.status").alias("status"),
        F.col("d.rows_read").alias("rows_read"), F.col("d.rows_written").alias("rows_written"))))
    runs = events.groupBy("run_id").agg(
        start.alias("s"), finish.alias("f"),
        F.count_if(_is("quality_gate") & (F.col("d.passed") == F.lit(False))).alias("gates_failed"))
    return runs.select(
        "run_id", F.col("s.source_name").alias("source_name"), F.col("s.table_name").alias("table_name"),
        F.col("s.occurred_at").alias("started_at"), F.col("f.occurred_at").alias("completed_at"),
        F.when(F.col("f").isNull(), F.lit("running")).otherwise(F.col("f.status")).alias("status"),
        F.col("f.rows_read").alias("rows_read"), F.col("f.rows_written").alias("rows_written"),
        "gates_failed")


def run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per load run from its start, gate and finish events."""
    return build_run_history(build_events(Sources(spark, source_dir).audit_log))


RUN_HISTORY_SQL = f"""
WITH e AS ({EVENTS_SQL}),
s AS (SELECT run_id, arg_min(source_name, (occurred_at, event_id)) AS source_name,
             arg_min(table_name, (occurred_at, event_id)) AS table_name, min(occurred_at) AS started_at
      FROM e WHERE event_type = 'run_start' GROUP BY 1),
f AS (SELECT run_id, max(occurred_at) AS completed_at,
             arg_max({J.format(k='status')}, (occurred_at, event_id)) AS status,
             arg_max(CAST({J.format(k='rows_read')} AS BIGINT), (occurred_at, event_id)) AS rows_read,
             arg_max(CAST({J.format(k='rows_written')} AS BIGINT), (occurred_at, event_id)) AS rows_written
      FROM e WHERE event_type = 'run_finish' GROUP BY 1),
g AS (SELECT run_id, count(*) FILTER (WHERE event_type = 'quality_gate' AND {PASSED} = false) AS gates_failed
      FROM e GROUP BY 1)
SELECT g.run_id, s.source_name, s.table_name, s.started_at, f.completed_at,
       CASE WHEN f.run_id IS NULL THEN 'running' ELSE f.status END AS status, f.rows_read, f.rows_written,
       g.gates_failed
FROM g LEFT JOIN s USING (run_id) LEFT JOIN f USING (run_id)
"""


def build_last_successful_run(history: DataFrame) -> DataFrame:
    ok = F.col("status") == "success"
    return history.groupBy("source_name").agg(
        F.max(F.when(ok, F.col("completed_at"))).alias("last_success_at"),
        F.count_if(ok).alias("successful_runs"),
        F.count_if(F.col("status").isin("failed", "partial")).alias("failed_runs"))


def last_successful_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: time of the last successful run and counts of successful and failed runs."""
    return build_last_successful_run(run_history(spark, source_dir))


LAST_SUCCESSFUL_RUN_SQL = f"""
SELECT source_name, max(completed_at) FILTER (WHERE status = 'success') AS last_success_at,
       count(*) FILTER (WHERE status = 'success') AS successful_runs,
       count(*) FILTER (WHERE status IN ('failed', 'partial')) AS failed_runs
FROM ({RUN_HISTORY_SQL}) GROUP BY 1
"""

# --- quality_status ------------------------------------------------------------------


def build_quality_status(events: DataFrame) -> DataFrame:
    gates = events.where(_is("quality_gate")).groupBy("source_name", "table_name", F.col("d.gate_id").alias("gate_id")) \
        .agg(F.max(F.struct("occurred_at", "event_id", F.col("d.passed").alias("passed"))).alias("n"))
    per_table = gates.groupBy("source_name", "table_name").agg(
        F.count(F.lit(1)).alias("_gates"),
        F.array_sort(F.collect_list(F.when(F.col("n.passed") == F.lit(False), F.col("gate_id")))).alias("failing_gates"))
    tables = events.select("source_name", "table_name").distinct()
    j = join_null_safe(tables, per_table, ["source_name", "table_name"], "left")
    status = (F.when(F.size(F.coalesce("failing_gates", F.array())) > 0, "FAIL")
              .when(F.coalesce("_gates", F.lit(0)) > 0, "PASS").otherwise("UNKNOWN"))
    return j.select("source_name", "table_name", status.alias("status"),
                    F.coalesce("failing_gates", F.array().cast("array<string>")).alias("failing_gates"))


def quality_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current quality status per table from the newest result of each gate."""
    return build_quality_status(build_events(Sources(spark, source_dir).audit_log))


QUALITY_STATUS_SQL = f"""
WITH e AS ({EVENTS_SQL}),
g AS (SELECT source_name, table_name, {J.format(k='gate_id')} AS gate_id,
             arg_max({PASSED}, (occurred_at, event_id)) AS passed
      FROM e WHERE event_type = 'quality_gate' GROUP BY 1, 2, 3),
t AS (SELECT source_name, table_name, count(*) AS n,
             list_sort(list(gate_id) FILTER (WHERE passed = false)) AS failing FROM g GROUP BY 1, 2),
k AS (SELECT DISTINCT source_name, table_name FROM e)
SELECT k.source_name, k.table_name,
       CASE WHEN len(coalesce(t.failing, [])) > 0 THEN 'FAIL' WHEN coalesce(t.n, 0) > 0 THEN 'PASS'
            ELSE 'UNKNOWN' END AS status,
       coalesce(t.failing, []::VARCHAR[]) AS failing_gates
FROM k LEFT JOIN t ON k.source_name IS NOT DISTINCT FROM t.source_name
                  AND k.table_name IS NOT DISTINCT FROM t.table_name
"""

# --- current_watermark ------------------------------------------------------------------


def build_current_watermark(events: DataFrame) -> DataFrame:
    newest = events.where(_is("watermark")).groupBy("source_name", "table_name").agg(
        F.max(F.struct("occurred_at", "event_id", F.col("d.column").alias("c"),
                       F.col("d.last_value").alias("v"), "run_id")).alias("n"))
    return newest.select("source_name", "table_name", F.col("n.c").alias("watermark_column"),
                         F.col("n.v").alias("last_value"), F.col("n.occurred_at").alias("updated_at"),
                         F.col("n.run_id").alias("run_id"))


def current_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current watermark per source table: the newest recorded value."""
    return build_current_watermark(build_events(Sources(spark, source_dir).audit_log))


CURRENT_WATERMARK_SQL = f"""
SELECT source_name, table_name, arg_max({J.format(k='column')}, (occurred_at, event_id)) AS watermark_column,
       arg_max({J.format(k='last_value')}, (occurred_at, event_id)) AS last_value,
       max(occurred_at) AS updated_at, arg_max(run_id, (occurred_at, event_id)) AS run_id
FROM ({EVENTS_SQL}) WHERE event_type = 'watermark' GROUP BY 1, 2
"""

# --- watermark_advance_audit ------------------------------------------------------------------


def build_watermark_advance_audit(events: DataFrame) -> DataFrame:
    per_run = events.groupBy("run_id").agg(
        F.count_if(_is("quality_gate")).alias("_gates"),
        F.count_if(_is("quality_gate") & (F.col("d.passed") == F.lit(False))).alias("_failed"),
        F.count_if(_is("quality_gate") & F.col("d.passed").isNull()).alias("_unknown"),
        F.count_if(_is("watermark")).alias("_wm"))
    hist = build_run_history(events).select("run_id", F.col("status").alias("finish_status"))
    j = per_run.where(F.col("_gates") > 0).join(hist, "run_id")
    all_passed = (F.col("_failed") == 0) & (F.col("_unknown") == 0)
    advanced = F.col("_wm") > 0
    return j.select("run_id", all_passed.alias("all_gates_passed"), advanced.alias("advanced"), "finish_status",
                    (advanced & (~all_passed | (F.col("finish_status") != "success"))).alias("violation"))


def watermark_advance_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs that advanced a watermark although a gate failed or the run did not succeed."""
    return build_watermark_advance_audit(build_events(Sources(spark, source_dir).audit_log))


WATERMARK_ADVANCE_AUDIT_SQL = f"""
WITH e AS ({EVENTS_SQL}),
r AS (SELECT run_id, bool_and(coalesce({PASSED}, false)) FILTER (WHERE event_type = 'quality_gate') AS all_passed,
             count(*) FILTER (WHERE event_type = 'quality_gate') AS gates,
             count(*) FILTER (WHERE event_type = 'watermark') > 0 AS advanced
      FROM e GROUP BY 1)
SELECT r.run_id, r.all_passed AS all_gates_passed, r.advanced, h.status AS finish_status,
       r.advanced AND (NOT r.all_passed OR h.status <> 'success') AS violation
FROM r JOIN ({RUN_HISTORY_SQL}) h USING (run_id) WHERE r.gates > 0
"""

# --- alerts_from_results ------------------------------------------------------------------

PAGING_SEVERITIES = ["CRITICAL", "HIGH"]


def build_alerts(events: DataFrame) -> DataFrame:
    failed = events.where(_is("quality_gate") & (F.col("d.passed") == F.lit(False)))
    key = F.concat_ws(":", "source_name", "table_name", F.col("d.gate_id"))
    a = failed.groupBy(key.alias("dedup_key")).agg(
        F.max(F.struct("occurred_at", "event_id", F.col("d.severity").alias("sev"))).alias("n"),
        F.min("occurred_at").alias("first_seen"), F.max("occurred_at").alias("last_seen"),
        F.count(F.lit(1)).alias("occurrences"))
    return a.select("dedup_key", F.col("n.sev").alias("severity"), "first_seen", "last_seen", "occurrences",
                    F.coalesce(F.col("n.sev").isin(PAGING_SEVERITIES), F.lit(False)).alias("page"))


def alerts_from_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts from failed gates, one per source:table:gate, paging on critical and high severity."""
    return build_alerts(build_events(Sources(spark, source_dir).audit_log))


ALERTS_FROM_RESULTS_SQL = f"""
SELECT concat_ws(':', source_name, table_name, {J.format(k='gate_id')}) AS dedup_key,
       arg_max({J.format(k='severity')}, (occurred_at, event_id)) AS severity,
       min(occurred_at) AS first_seen, max(occurred_at) AS last_seen, count(*) AS occurrences,
       coalesce(arg_max({J.format(k='severity')}, (occurred_at, event_id)) IN ('CRITICAL', 'HIGH'), false) AS page
FROM ({EVENTS_SQL}) WHERE event_type = 'quality_gate' AND {PASSED} = false GROUP BY 1
"""

# --- audit_tail ------------------------------------------------------------------------------


def build_audit_tail(events: DataFrame, n: int = 100) -> DataFrame:
    order = [F.col("occurred_at").desc(), F.col("event_id").desc()]
    top = events.orderBy(*order).limit(n)   # distributed top-n
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("tail_pos"),
                      "event_id", "event_type", "run_id", "source_name", "table_name", "severity",
                      "event_detail", "occurred_at")


def audit_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most recent audit events, newest first."""
    return build_audit_tail(build_events(Sources(spark, source_dir).audit_log))


AUDIT_TAIL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurred_at DESC, event_id DESC) AS INTEGER) AS tail_pos,
       event_id, event_type, run_id, source_name, table_name, severity, event_detail, occurred_at
FROM ({EVENTS_SQL}) ORDER BY occurred_at DESC, event_id DESC LIMIT 100
"""

# --- lineage_events -------------------------------------------------------------------------

LAYERS = ["source", "raw", "staging", "curated"]


def build_lineage(events: DataFrame) -> DataFrame:
    """Per run: one lineage row per layer hop (source->raw->staging->curated) and a JSON event.

    Dataset names follow the warehouse layout: ``source.<source>.<table>``,
    ``raw.<source>_<table>``, ``staging.stg_<source>_<table>`` and
    ``curated.<table>``. Row counts come from the run's finish detail.
    """
    h = build_run_history(events).where(F.col("source_name").isNotNull())
    names = {
        "source": F.concat_ws(".", F.lit("source"), "source_name", "table_name"),
        "raw": F.concat(F.lit("raw."), F.col("source_name"), F.lit("_"), F.col("table_name")),
        "staging": F.concat(F.lit("staging.stg_"), F.col("source_name"), F.lit("_"), F.col("table_name")),
        "curated": F.concat(F.lit("curated."), F.col("table_name")),
    }
    hops = F.array(*[F.struct(F.lit(i + 1).alias("hop"), F.lit(a).alias("from_layer"), F.lit(b).alias("to_layer"),
                              names[a].alias("input_dataset"), names[b].alias("output_dataset"))
                     for i, (a, b) in enumerate(zip(LAYERS, LAYERS[1:]))])
    event = F.to_json(F.struct(
        F.col("run_id").alias("runId"), F.col("status").alias("eventType"),
        F.col("completed_at").cast("string").alias("eventTime"),
        F.array(*[F.struct(names[x].alias("name"), F.lit(x).alias("layer")) for x in LAYERS[:-1]]).alias("inputs"),
        F.array(*[F.struct(names[x].alias("name"), F.lit(x).alias("layer")) for x in LAYERS[1:]]).alias("outputs"),
        F.col("rows_read").alias("rowsRead"), F.col("rows_written").alias("rowsWritten")))
    return h.select("run_id", "source_name", "table_name", "started_at", "completed_at", "status",
                    "rows_read", "rows_written", event.alias("event_json"), F.explode(hops).alias("h")) \
        .select("run_id", "h.hop", "h.from_layer", "h.to_layer", "h.input_dataset", "h.output_dataset",
                "rows_read", "rows_written", "status", "started_at", "completed_at", "event_json")


def lineage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lineage per run across source, raw, staging and curated layers, as rows and JSON events."""
    return build_lineage(build_events(Sources(spark, source_dir).audit_log))
