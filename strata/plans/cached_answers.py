"""Whether answers from the assistant's cache were still true when they were given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import micros_between, strip_ws
from strata.operators.analytics import with_one_row
from strata.plans.control import RUN_HISTORY_SQL, build_events, build_run_history
from strata.plans.questions import QUESTION_CACHE_MATCHES_SQL, build_question_cache_matches
from strata.sources.tables import Sources

LIFETIME_SECONDS = 3600


def latest_before(asked: DataFrame, given: DataFrame, key: str, at: str) -> DataFrame:
    """``asked`` (key, at, ...) with ``latest``: the newest ``at`` of ``given`` for the key before its own.

    Times are looked up within a day first and else in the newest earlier day, so that a task
    holds one day of a key and never its whole history.
    """
    both = asked.withColumn("_given", F.lit(None).cast("timestamp_ntz")).unionByName(
        given.select(key, at).distinct().withColumn("_given", F.col(at)), allowMissingColumns=True) \
        .withColumns({"_day": F.to_date(at), "_micros": F.unix_micros(F.col(at).cast("timestamp")), "_asks": F.col("_given").isNull()})
    same_day = Window.partitionBy(key, "_day").orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_key").orderBy("_on").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_on")).agg(F.max("_given").alias("_last")) \
        .withColumn("_before", F.max("_last").over(earlier))
    found = both.withColumn("_today", F.max("_given").over(same_day)).where("_asks")
    return found.join(days, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_on")), "left").select(
        *asked.columns, F.coalesce("_today", "_before").alias("latest"))


def reloads_by_day(runs: DataFrame, last_day: DataFrame) -> DataFrame:
    """For each day up to ``last_day`` the loads of that day and every table's last load before it.

    Its size follows from the calendar and the number of tables, not from the number of requests.
    """
    loads = runs.where("status = 'success' AND rows_written > 0").select("table_name", "completed_at")
    per_day = loads.groupBy("table_name", F.to_date("completed_at").alias("day")).agg(
        F.collect_set("completed_at").alias("times"), F.max("completed_at").alias("last"))
    spans = with_one_row(per_day.groupBy("table_name").agg(F.min("day").alias("first")), last_day).where("first <= last_day")
    calendar = spans.select("table_name", F.explode(F.sequence("first", "last_day")).alias("day"))
    before = Window.partitionBy("table_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return calendar.join(per_day, ["table_name", "day"], "left").withColumn("before", F.max("last").over(before)) \
        .groupBy("day").agg(F.collect_list(F.struct("before", "times")).alias("loads"))


def build_stale_cached_answers(question_log: DataFrame, audit_log: DataFrame) -> DataFrame:
    text = F.lower(strip_ws("question")).alias("text")
    hits = question_log.where("cache_hit").select("request_id", "asked_at", text)
    answers = question_log.where("NOT cache_hit AND status = 'success'").select(text, "asked_at").distinct()
    pairs = build_question_cache_matches(question_log)
    # Both directions from one pass over the pairs.
    links = pairs.select(F.inline(F.array(*[F.struct(F.col(x).alias("text"), F.col(y).alias("other"))
                                            for x, y in (("text_a", "text_b"), ("text_b", "text_a"))])))
    usable = answers.union(answers.join(links, "text").select(F.col("other").alias("text"), "asked_at"))
    served = latest_before(hits, usable, "text", "asked_at").select("request_id", "asked_at", F.col("latest").alias("answered_at"))
    days = reloads_by_day(build_run_history(build_events(audit_log)), hits.agg(F.to_date(F.max("asked_at")).alias("last_day")))
    answered, asked = F.col("answered_at"), F.col("asked_at")
    between = lambda t: (t > answered) & (t <= asked)
    reloaded = F.size(F.filter("loads", lambda x: F.coalesce(between(x["before"]), F.lit(False))
                               | F.exists(F.coalesce(x["times"], F.array().cast("array<timestamp_ntz>")), between)))
    judged = served.join(days, F.to_date("asked_at") == F.col("day"), "left").withColumn(
        "reloaded_tables", F.when(answered.isNotNull(), F.when(F.col("loads").isNull(), 0).otherwise(reloaded)).cast("long"))
    return judged.select(
        "request_id", "asked_at", "answered_at", "reloaded_tables",
        F.when(answered.isNull(), "unknown").when(F.col("reloaded_tables") > 0, "outdated")
        .when(micros_between("answered_at", "asked_at") > LIFETIME_SECONDS * 1_000_000, "expired").otherwise("valid").alias("verdict"))


def stale_cached_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cached answers that the data had outdated, or that were too old, when they were served."""
    s = Sources(spark, source_dir)
    return build_stale_cached_answers(s.question_log, s.audit_log)


STALE_CACHED_ANSWERS_SQL = rf"""
WITH pairs AS MATERIALIZED ({QUESTION_CACHE_MATCHES_SQL}), runs AS MATERIALIZED ({RUN_HISTORY_SQL}),
q AS (SELECT *, lower(regexp_replace(question, '^\s+|\s+$', '', 'g')) AS text FROM question_log),
links AS (SELECT text_a AS text, text_b AS other FROM pairs UNION SELECT text_b, text_a FROM pairs
          UNION SELECT text, text FROM q),
served AS (SELECT h.request_id, h.asked_at, max(a.asked_at) AS answered_at
           FROM q h LEFT JOIN links l ON l.text = h.text
           LEFT JOIN q a ON a.text = l.other AND NOT a.cache_hit AND a.status = 'success' AND a.asked_at < h.asked_at
           WHERE h.cache_hit GROUP BY 1, 2),
judged AS (SELECT s.*, CASE WHEN answered_at IS NOT NULL THEN
             (SELECT count(DISTINCT table_name) FROM runs r WHERE r.status = 'success' AND r.rows_written > 0
              AND r.completed_at > s.answered_at AND r.completed_at <= s.asked_at) END AS reloaded_tables FROM served s)
SELECT *, CASE WHEN answered_at IS NULL THEN 'unknown' WHEN reloaded_tables > 0 THEN 'outdated'
               WHEN asked_at - answered_at > INTERVAL {LIFETIME_SECONDS} SECOND THEN 'expired' ELSE 'valid' END AS verdict
FROM judged
"""
