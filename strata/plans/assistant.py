"""Operational analytics of the analytics assistant's question log.

Latency percentiles, pass rates per category, stage time shares, monthly
cost and cache-hit ratio, and the per-user rate limiter (sliding counts and
admission replay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import pct, round_half_up, year_month
from strata.operators.analytics import with_one_row
from strata.operators.ordering import exact_percentiles
from strata.operators.rate import admit, sliding_counts
from strata.sources.tables import Sources

R2 = "CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)"
PERCENTILES = [0.5, 0.9, 0.99]

# --- latency percentiles ---------------------------------------------------------


def build_latency_percentiles(question_log: DataFrame) -> DataFrame:
    """Exact p50/p90/p99 per category plus an 'ALL' row (ranks computed in range-partitioned slices)."""
    q = question_log.select("request_id", "category", "latency_ms")
    per_cat = exact_percentiles(q, ["category"], "latency_ms", "request_id", PERCENTILES)
    overall = exact_percentiles(q.withColumn("category", F.lit("ALL")), ["category"], "latency_ms",
                                "request_id", PERCENTILES)
    cols = ["category", F.col("requests").cast("bigint").alias("requests"),
            F.col("p50").alias("p50"), F.col("p90").alias("p90"), F.col("p99").alias("p99")]
    return per_cat.select(*cols).unionByName(overall.select(*cols))


def latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer latency p50, p90, p99 per question category and overall."""
    return build_latency_percentiles(Sources(spark, source_dir).question_log)


LATENCY_PERCENTILES_SQL = """
SELECT category, count(latency_ms) AS requests, quantile_cont(latency_ms, 0.5) AS p50,
       quantile_cont(latency_ms, 0.9) AS p90, quantile_cont(latency_ms, 0.99) AS p99
FROM question_log WHERE latency_ms IS NOT NULL GROUP BY category
UNION ALL
SELECT 'ALL', count(latency_ms), quantile_cont(latency_ms, 0.5), quantile_cont(latency_ms, 0.9),
       quantile_cont(latency_ms, 0.99)
FROM question_log WHERE latency_ms IS NOT NULL
"""


def build_approx_latency_percentiles(question_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based percentiles per (category, status): mergeable partial aggregates, rank error 1/accuracy."""
    q = question_log.where(F.col("latency_ms").isNotNull())
    approx = F.percentile_approx("latency_ms", PERCENTILES, accuracy)
    agg = q.groupBy("category", "status").agg(F.count(F.lit(1)).alias("requests"), approx.alias("_p"))
    return agg.select("category", "status", "requests",
                      *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate latency percentiles per category and status for very large logs."""
    return build_approx_latency_percentiles(Sources(spark, source_dir).question_log)


# --- pass rates, stage shares, cost, cache --------------------------------------------


def build_category_pass_rates(question_log: DataFrame) -> DataFrame:
    agg = question_log.groupBy("category").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "success").alias("passed"))
    return agg.select("category", "total", "passed", (F.col("total") - F.col("passed")).alias("failed"),
                      pct(F.col("passed"), F.col("total")).alias("pass_pct"))


def category_pass_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions, successes, failures and pass rate per category."""
    return build_category_pass_rates(Sources(spark, source_dir).question_log)


CATEGORY_PASS_RATES_SQL = f"""
SELECT category, count(*) AS total, count(*) FILTER (WHERE status = 'success') AS passed,
       count(*) - count(*) FILTER (WHERE status = 'success') AS failed,
       {R2.format(x="count(*) FILTER (WHERE status = 'success') * 100.0 / count(*)")} AS pass_pct
FROM question_log GROUP BY 1
"""

STAGES = ["route", "ground", "compile", "execute", "answer"]


def build_stage_latency_shares(question_log: DataFrame) -> DataFrame:
    totals = question_log.agg(*[F.sum(f"stage_ms.{s}_ms").alias(s) for s in STAGES])
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(s).alias("stage"), F.col(s).cast("double").alias("total_ms"))
        for i, s in enumerate(STAGES)])).alias("r")).select("r.*")
    # Five rows: the share and bottleneck need only a one-row total and a max.
    summary = rows.agg(F.sum("total_ms").alias("_all"),
                       F.min_by("_i", F.struct(-F.coalesce("total_ms", F.lit(float("-inf"))), "_i")).alias("_top"))
    j = with_one_row(rows, summary)
    return j.orderBy("_i").select(
        "stage", "total_ms", pct(F.col("total_ms"), F.col("_all")).alias("share_pct"),
        (F.col("_i") == F.col("_top")).alias("is_bottleneck"))


def stage_latency_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of total assistant time per stage and the bottleneck stage."""
    return build_stage_latency_shares(Sources(spark, source_dir).question_log)


STAGE_LATENCY_SHARES_SQL = f"""
WITH t AS (SELECT {', '.join(f"sum(stage_ms.{s}_ms) AS {s}" for s in STAGES)} FROM question_log),
r AS ({' UNION ALL '.join(f"SELECT {i} AS i, '{s}' AS stage, CAST({s} AS DOUBLE) AS total_ms FROM t"
                          for i, s in enumerate(STAGES))}),
a AS (SELECT sum(total_ms) AS s_all, arg_min(i, (-coalesce(total_ms, -1e308), i)) AS top FROM r)
SELECT stage, total_ms, {R2.format(x='total_ms * 100.0 / s_all')} AS share_pct, i = top AS is_bottleneck
FROM r, a
"""

BYTES_PER_TIB = 2 ** 40
USD_PER_TIB = 6.25
USD_PER_M_TOKENS_IN = 0.15
USD_PER_M_TOKENS_OUT = 0.60


def build_scan_cost(question_log: DataFrame) -> DataFrame:
    agg = question_log.groupBy(year_month("asked_at").alias("year_month")).agg(
        F.coalesce(F.sum("bytes_scanned"), F.lit(0)).cast("bigint").alias("bytes_scanned"),
        F.coalesce(F.sum("tokens_in"), F.lit(0)).alias("_tin"),
        F.coalesce(F.sum("tokens_out"), F.lit(0)).alias("_tout"))
    q = F.col("bytes_scanned").cast("double") / BYTES_PER_TIB * USD_PER_TIB
    t = (F.col("_tin").cast("double") / 1e6 * USD_PER_M_TOKENS_IN
         + F.col("_tout").cast("double") / 1e6 * USD_PER_M_TOKENS_OUT)
    return agg.select("year_month", "bytes_scanned", round_half_up(q, 6).alias("query_cost_usd"),
                      round_half_up(t, 6).alias("token_cost_usd"), round_half_up(q + t, 6).alias("total_cost_usd"))


def scan_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly assistant cost from bytes scanned and model tokens."""
    return build_scan_cost(Sources(spark, source_dir).question_log)


_Q = "CAST(coalesce(sum(bytes_scanned), 0) AS DOUBLE) / 1099511627776 * 6.25"
_T = ("CAST(coalesce(sum(tokens_in), 0) AS DOUBLE) / 1e6 * 0.15 + "
      "CAST(coalesce(sum(tokens_out), 0) AS DOUBLE) / 1e6 * 0.60")
SCAN_COST_SQL = f"""
SELECT strftime(asked_at, '%Y-%m') AS year_month, CAST(coalesce(sum(bytes_scanned), 0) AS BIGINT) AS bytes_scanned,
       CAST(round(CAST({_Q} AS DECIMAL(38,12)), 6) AS DOUBLE) AS query_cost_usd,
       CAST(round(CAST({_T} AS DECIMAL(38,12)), 6) AS DOUBLE) AS token_cost_usd,
       CAST(round(CAST({_Q} + {_T} AS DECIMAL(38,12)), 6) AS DOUBLE) AS total_cost_usd
FROM question_log GROUP BY 1
"""


def build_cache_hit_ratio(question_log: DataFrame) -> DataFrame:
    agg = question_log.groupBy(year_month("asked_at").alias("year_month")).agg(
        F.count_if(F.col("cache_hit") == F.lit(True)).alias("hits"),
        F.count_if(F.col("cache_hit") == F.lit(False)).alias("misses"))
    n = F.col("hits") + F.col("misses")
    return agg.select("year_month", "hits", "misses",
                      F.when(n == 0, F.lit(0.0)).otherwise(round_half_up(F.col("hits") / n, 4)).alias("hit_ratio"))


def cache_hit_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly answer-cache hit ratio."""
    return build_cache_hit_ratio(Sources(spark, source_dir).question_log)


CACHE_HIT_RATIO_SQL = """
SELECT strftime(asked_at, '%Y-%m') AS year_month, count(*) FILTER (WHERE cache_hit) AS hits,
       count(*) FILTER (WHERE NOT cache_hit) AS misses,
       CASE WHEN count(cache_hit) = 0 THEN 0.0 ELSE
         CAST(round(CAST(count(*) FILTER (WHERE cache_hit) * 1.0 / count(cache_hit) AS DECIMAL(38,10)), 4) AS DOUBLE)
       END AS hit_ratio
FROM question_log GROUP BY 1
"""

# --- rate limiting -----------------------------------------------------------------------

RATE_LIMIT = 10
RATE_WINDOW_SECONDS = 60


def build_sliding_rate(question_log: DataFrame) -> DataFrame:
    q = question_log.select("request_id", "user_id", "asked_at")
    c = sliding_counts(q, "user_id", "asked_at", RATE_WINDOW_SECONDS)
    return c.select("request_id", "user_id", "asked_at", "window_count",
                    (F.col("window_count") > RATE_LIMIT).alias("over_limit"))


def sliding_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per user in the 60 seconds up to each request, flagged above 10."""
    return build_sliding_rate(Sources(spark, source_dir).question_log)


SLIDING_RATE_SQL = """
SELECT a.request_id, a.user_id, a.asked_at, count(*) AS window_count, count(*) > 10 AS over_limit
FROM question_log a JOIN question_log b ON a.user_id = b.user_id
  AND b.asked_at BETWEEN a.asked_at - INTERVAL 60 SECOND AND a.asked_at
GROUP BY 1, 2, 3
"""


def build_rate_admission(question_log: DataFrame) -> DataFrame:
    q = question_log.select("request_id", "user_id", "asked_at")
    return admit(q, "user_id", "asked_at", "request_id", RATE_LIMIT, RATE_WINDOW_SECONDS).select(
        "request_id", "user_id", "asked_at", "admitted")


def rate_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate-limiter replay: at most 10 admitted requests per user per 60 s; refusals do not count."""
    return build_rate_admission(Sources(spark, source_dir).question_log)
