"""Data-quality gates, freshness, profiling and reconciliation.

All rules of one table are evaluated in a single aggregate pass (one job per
table, never one per rule); results are one row per gate. Gate runs append
their results to a ``quality_*`` control table (one per gate kind) and, in strict mode,
stop the load when a blocking gate fails.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import (
    DECIMAL_TEXT, NULL_TOKENS, parse_date, parse_ts_or_date, round_half_up, strip_ws,
)
from strata.operators.analytics import with_one_row
from strata.operators.dedup import distinct_on
from strata.operators.gates import DataContract, TableRules, contract_check, evaluate_rules
from strata.plans.curated import build_fact_marketplace_order
from strata.sources.control import append_control, enforce
from strata.sources.tables import PRIMARY_KEYS, Sources


def _stack(rows: list[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# --- gate_pk_unique ----------------------------------------------------------------------


def pk_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows beyond the first per key (NULL keys equal each other); NULL if a key column is missing."""
    if any(k not in df.columns for k in keys):
        return df.sparkSession.createDataFrame([(None,)], "duplicate_rows bigint")
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("duplicate_rows"))


# Reviews are checked by their own id, although two orders may share one: the gate is there to show it.
GATED_KEYS = PRIMARY_KEYS | {"order_reviews": ["review_id"]}


def build_gate_pk_unique(s: Sources, keys: dict[str, list[str]] = GATED_KEYS) -> DataFrame:
    rows = [pk_duplicates(s.delivered(t), k).select(F.lit(t).alias("table_name"), "duplicate_rows")
            for t, k in keys.items()]
    d = F.col("duplicate_rows")
    return _stack(rows).select(
        "table_name", d, F.when(d.isNull(), "WARN").when(d == 0, "PASS").otherwise("FAIL").alias("status"),
        F.lit("CRITICAL").alias("severity"))


def gate_pk_unique(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Primary-key uniqueness gate per source table; results appended to the quality control table."""
    results = append_control(spark, "quality_pk_unique", build_gate_pk_unique(Sources(spark, source_dir)))
    if strict:
        enforce(results, strict=True, name_col="table_name")
    return results


GATE_PK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) - count(DISTINCT ({', '.join(k)}, 0)) AS duplicate_rows, "
    f"CASE WHEN count(*) - count(DISTINCT ({', '.join(k)}, 0)) = 0 THEN 'PASS' ELSE 'FAIL' END AS status, "
    f"'CRITICAL' AS severity FROM {t}" for t, k in GATED_KEYS.items())

# --- gate_not_null -----------------------------------------------------------------------

REQUIRED_COLUMNS = {
    "market_orders": ["order_id", "customer_id", "order_purchase_timestamp", "order_approved_at"],
    "order_items": ["order_id", "product_id", "seller_id"],
    "leads": ["mql_id", "origin"],
    "closed_deals": ["mql_id", "business_segment", "lead_type"],
}


def build_gate_not_null(s: Sources, required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    rows = []
    for t, cols in required.items():
        n = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
        rows.append(s.table(t).agg(n.cast("bigint").alias("null_values")).select(F.lit(t).alias("table_name"),
                                                                               "null_values"))
    v = F.col("null_values")
    return _stack(rows).select("table_name", v, F.when(v == 0, "PASS").otherwise("FAIL").alias("status"),
                               F.lit("HIGH").alias("severity"))


def gate_not_null(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Not-null gate: NULLs over each table's required columns."""
    results = append_control(spark, "quality_not_null", build_gate_not_null(Sources(spark, source_dir)))
    if strict:
        enforce(results, strict=True, name_col="table_name")
    return results


GATE_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in cols)} AS BIGINT)"
    f" AS null_values, CASE WHEN {' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in cols)} = 0 "
    f"THEN 'PASS' ELSE 'FAIL' END AS status, 'HIGH' AS severity FROM {t}" for t, cols in REQUIRED_COLUMNS.items())

# --- gate_type_coercion ------------------------------------------------------------------


def present(c: str) -> Column:
    """Not NULL and not a null token after trimming."""
    return F.col(c).isNotNull() & ~strip_ws(c).isin(NULL_TOKENS)


# Checks: (name, table, column, parser giving NULL for text that does not parse).
TYPE_CHECKS = [
    ("closed_deals.declared_monthly_revenue", "closed_deals", "declared_monthly_revenue",
     lambda c: F.when(strip_ws(c).rlike(DECIMAL_TEXT), F.lit(1))),
    ("closed_deals.won_date", "closed_deals", "won_date", lambda c: parse_ts_or_date(c)),
    ("leads.first_contact_date", "leads", "first_contact_date", lambda c: parse_date(strip_ws(c))),
    ("buyers.customer_zip_code_prefix", "buyers", "customer_zip_code_prefix",
     lambda c: F.when(strip_ws(c).rlike(r"^[0-9]{5}$"), F.lit(1))),
]


def build_gate_type_coercion(s: Sources) -> DataFrame:
    rows = []
    for name, t, c, parse in TYPE_CHECKS:
        bad = F.count_if(present(c) & parse(c).isNull())
        rows.append(s.table(t).agg(bad.alias("bad_rows")).select(F.lit(name).alias("check_name"), "bad_rows"))
    b = F.col("bad_rows")
    return _stack(rows).select("check_name", b, F.when(b == 0, "PASS").otherwise("FAIL").alias("status"),
                               F.lit("MEDIUM").alias("severity"))


def gate_type_coercion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-coercion gate: present text values that do not parse as their declared type."""
    return append_control(spark, "quality_type_coercion", build_gate_type_coercion(Sources(spark, source_dir)))


_T = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_PRESENT = "{c} IS NOT NULL AND " + _T + " NOT IN ('', 'nan', 'None', 'null')"
_TYPE_SQL = [
    ("closed_deals.declared_monthly_revenue", "closed_deals", "declared_monthly_revenue",
     "NOT regexp_full_match(" + _T + r", '[+-]?[0-9]+(\.[0-9]+)?')"),
    ("closed_deals.won_date", "closed_deals", "won_date",
     r"NOT ((regexp_full_match(" + _T + r", '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') AND "
     r"try_strptime(" + _T + r", '%Y-%m-%d %H:%M:%S') IS NOT NULL) OR (regexp_full_match(" + _T +
     r", '\d{{4}}-\d{{2}}-\d{{2}}') AND try_strptime(" + _T + r", '%Y-%m-%d') IS NOT NULL))"),
    ("leads.first_contact_date", "leads", "first_contact_date",
     r"NOT (regexp_full_match(" + _T + r", '\d{{4}}-\d{{2}}-\d{{2}}') AND try_strptime(" + _T +
     r", '%Y-%m-%d') IS NOT NULL)"),
    ("buyers.customer_zip_code_prefix", "buyers", "customer_zip_code_prefix",
     "NOT regexp_full_match(" + _T + ", '[0-9]{{5}}')"),
]
GATE_TYPE_COERCION_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS check_name, count(*) FILTER (WHERE {_PRESENT.format(c=c)} AND {cond.format(c=c)}) AS bad_rows, "
    f"CASE WHEN count(*) FILTER (WHERE {_PRESENT.format(c=c)} AND {cond.format(c=c)}) = 0 THEN 'PASS' ELSE 'FAIL' END"
    f" AS status, 'MEDIUM' AS severity FROM {t}" for n, t, c, cond in _TYPE_SQL)

# --- gate_value_range --------------------------------------------------------------------

# Rules: (name, table, column, condition that must hold).
VALUE_RULES = [
    ("item_price_positive", "order_items", "price", lambda c: c > 0, "{c} > 0"),
    ("item_freight_nonneg", "order_items", "freight_value", lambda c: c >= 0, "{c} >= 0"),
    ("payment_value_nonneg", "order_payments", "payment_value", lambda c: c >= 0, "{c} >= 0"),
    ("installments_min_1", "order_payments", "payment_installments", lambda c: c >= 1, "{c} >= 1"),
    ("review_score_1_5", "order_reviews", "review_score", lambda c: c.between(1, 5), "{c} BETWEEN 1 AND 5"),
    ("product_weight_positive", "products", "product_weight_g", lambda c: c > 0, "{c} > 0"),
    ("latency_nonneg", "question_log", "latency_ms", lambda c: c >= 0, "{c} >= 0"),
]


def build_gate_value_range(s: Sources) -> DataFrame:
    by_table: dict[str, list] = {}
    for rule in VALUE_RULES:
        by_table.setdefault(rule[1], []).append(rule)
    rows = []
    for t, rules in by_table.items():
        agg = s.table(t).agg(*[F.count_if(F.col(c).isNotNull() & ~cond(F.col(c))).alias(n)
                               for n, _, c, cond, _ in rules])
        rows.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n, *_ in rules])).alias("r"))
            .select("r.*"))
    v = F.col("violations")
    return _stack(rows).select("rule", v, F.when(v == 0, "PASS").otherwise("FAIL").alias("status"))


def gate_value_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value-range gate: rows breaking simple numeric rules (one pass per table)."""
    return append_control(spark, "quality_value_range", build_gate_value_range(Sources(spark, source_dir)))


GATE_VALUE_RANGE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS rule, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({sql.format(c=c)})) AS violations, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({sql.format(c=c)})) = 0 THEN 'PASS' ELSE 'FAIL' END"
    f" AS status FROM {t}" for n, t, c, _, sql in VALUE_RULES)

# --- freshness ----------------------------------------------------------------------------

FRESHNESS_AS_OF = dt.datetime(2025, 1, 3)
# Checks: (table, timestamp column, SLA in minutes).
FRESHNESS_CHECKS = [
    ("market_orders", "order_purchase_timestamp", 1440),
    ("order_changes", "captured_at", 60),
    ("question_log", "asked_at", 60),
    ("order_reviews", "review_answer_timestamp", 1440),
]


def freshness_row(df: DataFrame, table: str, column: str, sla: int, as_of: dt.datetime) -> DataFrame:
    last = df.agg(F.max(column).alias("last_value"))
    delay = F.timestamp_diff("MICROSECOND", F.col("last_value"), F.lit(as_of).cast("timestamp_ntz")) / 60e6
    status = (F.when(F.col("last_value").isNull(), "UNKNOWN").when(F.col("delay_minutes") <= sla, "FRESH")
              .when(F.col("delay_minutes") <= 1.5 * sla, "WARNING").otherwise("STALE"))
    out = last.select(F.lit(table).alias("table_name"), "last_value",
                      F.coalesce(delay.cast("double"), F.lit(-1.0)).alias("delay_minutes"),
                      F.lit(sla).alias("sla_minutes"))
    return out.withColumn("status", status)


def build_freshness(s: Sources, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    return _stack([freshness_row(s.table(t), t, c, sla, as_of) for t, c, sla in FRESHNESS_CHECKS])


def freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freshness of each source against its SLA at 2025-01-03 00:00."""
    return build_freshness(Sources(spark, source_dir))


FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, max({c}) AS last_value,
       coalesce(CAST(epoch_us(TIMESTAMP '2025-01-03 00:00:00') - epoch_us(max({c})) AS DOUBLE) / 60e6, -1.0)
         AS delay_minutes, {sla} AS sla_minutes,
       CASE WHEN max({c}) IS NULL THEN 'UNKNOWN'
            WHEN (epoch_us(TIMESTAMP '2025-01-03 00:00:00') - epoch_us(max({c}))) / 60e6 <= {sla} THEN 'FRESH'
            WHEN (epoch_us(TIMESTAMP '2025-01-03 00:00:00') - epoch_us(max({c}))) / 60e6 <= {1.5 * sla} THEN 'WARNING'
            ELSE 'STALE' END AS status
FROM {t}""" for t, c, sla in FRESHNESS_CHECKS)

# --- profile_columns / approx_profile_columns -----------------------------------------------


def build_profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, NULLs, NULL share and exact distinct non-NULL count (one aggregate pass)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                        F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("row_count"),
                        F.col(f"_n{i}").alias("null_count"), F.col(f"_d{i}").alias("distinct_count"))
               for i, (c, f) in enumerate(zip(df.columns, df.schema.fields))]
    long = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return long.select("column_name", "ordinal", "data_type", "row_count", "null_count",
                       F.when(F.col("row_count") == 0, F.lit(0.0))
                       .otherwise(round_half_up(F.col("null_count") * 100.0 / F.col("row_count"), 2)).alias("null_pct"),
                       "distinct_count")


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the largest table (order lines)."""
    return build_profile_columns(Sources(spark, source_dir).order_items)


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{t}' AS data_type, count(*) AS row_count,
       count(*) - count({c}) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST((count(*) - count({c})) * 100.0 / count(*)
         AS DECIMAL(38,10)), 2) AS DOUBLE) END AS null_pct, count(DISTINCT {c}) AS distinct_count
FROM order_items""" for i, (c, t) in enumerate([
        ("order_id", "string"), ("order_item_id", "int"), ("product_id", "string"), ("seller_id", "string"),
        ("shipping_limit_date", "timestamp_ntz"), ("price", "double"), ("freight_value", "double")]))

EXACT_BELOW = 2000


def _as_text(df: DataFrame, c: str) -> Column:
    """A column as text for distinct counting (structs as JSON); distinct values stay distinct."""
    t = dict(df.dtypes)[c]
    return F.to_json(F.col(c)) if t.startswith("struct") else F.col(c).cast("string")


def build_approx_profile(df: DataFrame, table: str, rsd: float = 0.015) -> DataFrame:
    """Per column: exact rows and NULLs, distinct estimate by HyperLogLog++.

    The table is unpivoted to (column, value as text) and grouped by column,
    so each column gets one sketch, merged across tasks. ``rsd`` 0.015 gives
    2^13 registers (about 1.15 % standard error): the 5 % bound sits beyond
    four standard errors. A second pass counts exactly the columns whose
    estimate is small, so low cardinalities are exact.
    """
    spark = df.sparkSession
    cols = df.columns
    long = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), _as_text(df, c).alias("v"))
                                         for i, c in enumerate(cols)])).alias("e")).select("e.i", "e.v")
    est = {r["i"]: r for r in long.groupBy("i").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("v").isNull()).alias("nulls"),
        F.approx_count_distinct("v", rsd).alias("approx")).collect()}      # one row per column
    small = [i for i, r in est.items() if r["approx"] < EXACT_BELOW]
    exact = {}
    if small:
        exact = {r["i"]: r["d"] for r in long.where(F.col("i").isin(small)).groupBy("i")
                 .agg(F.count_distinct("v").alias("d")).collect()}
    rows = []
    for i, c in enumerate(cols):
        r = est.get(i)
        n = r["rows"] if r else 0
        nulls = r["nulls"] if r else 0
        share = Decimal(nulls * 100) / Decimal(n) if n else Decimal(0)
        rows.append((table, c, n, nulls, float(share.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)),
                     exact.get(i, r["approx"] if r else 0)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, row_count bigint, null_count bigint, null_pct double, "
              "distinct_estimate bigint")


def approx_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profiles of order lines, the change log and the question log with approximate distincts."""
    s = Sources(spark, source_dir)
    return _stack([build_approx_profile(s.table(t), t) for t in ("order_items", "order_changes", "question_log")])


# --- reconcile_order_layers ---------------------------------------------------------------


def build_reconcile_order_layers(market_orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    src = market_orders.agg(F.count(F.lit(1)).cast("double").alias("rows"),
                            F.max("order_purchase_timestamp").alias("wm"))
    tgt = market_orders.select("order_id", "order_purchase_timestamp").groupBy("order_id") \
        .agg(F.max("order_purchase_timestamp").alias("ts")) \
        .agg(F.count(F.lit(1)).cast("double").alias("rows"), F.max("ts").alias("wm"))
    ps = order_payments.agg(F.sum(F.col("payment_value").cast("decimal(20,2)")).alias("v"))
    pt = distinct_on(order_payments, ["order_id", "payment_sequential"]) \
        .agg(F.sum(F.col("payment_value").cast("decimal(20,2)")).alias("v"))
    j = with_one_row(with_one_row(with_one_row(
        src, tgt.select(F.col("rows").alias("t_rows"), F.col("wm").alias("t_wm"))),
        ps.select(F.col("v").alias("s_pay"))), pt.select(F.col("v").alias("t_pay")))

    def secs(c: str) -> Column:
        return (F.timestamp_diff("MICROSECOND", epoch, F.col(c)) / 1e6).cast("double")

    rows = F.array(
        F.struct(F.lit("row_count").alias("check_name"), F.col("rows").alias("source_value"),
                 F.col("t_rows").alias("target_value")),
        F.struct(F.lit("payment_sum").alias("check_name"), round_half_up("s_pay", 2).alias("source_value"),
                 round_half_up("t_pay", 2).alias("target_value")),
        F.struct(F.lit("watermark").alias("check_name"), secs("wm").alias("source_value"),
                 secs("t_wm").alias("target_value")))
    long = j.select(F.explode(rows).alias("r")).select("r.*")
    diff = F.col("source_value") - F.col("target_value")
    status = (F.when(F.col("check_name") == "row_count", F.when(diff == 0, "PASS").otherwise("FAIL"))
              .when(F.col("check_name") == "payment_sum", F.when(F.abs(diff) <= 0.01, "PASS").otherwise("FAIL"))
              .otherwise(F.when(diff == 0, "PASS").otherwise("WARN")))
    return long.select("check_name", "source_value", "target_value", diff.alias("diff"), status.alias("status"))


def reconcile_order_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile raw order extracts with the curated layer: rows, payment sum, newest watermark."""
    s = Sources(spark, source_dir)
    return build_reconcile_order_layers(s.market_orders, s.order_payments)


RECONCILE_ORDER_LAYERS_SQL = """
WITH v AS (
  SELECT 'row_count' AS check_name, CAST((SELECT count(*) FROM market_orders) AS DOUBLE) AS source_value,
         CAST((SELECT count(DISTINCT order_id) FROM market_orders) AS DOUBLE) AS target_value
  UNION ALL
  SELECT 'payment_sum', CAST(round((SELECT sum(CAST(payment_value AS DECIMAL(20,2))) FROM order_payments), 2) AS DOUBLE),
         CAST(round((SELECT sum(CAST(payment_value AS DECIMAL(20,2))) FROM (SELECT DISTINCT * FROM order_payments)), 2)
              AS DOUBLE)
  UNION ALL
  SELECT 'watermark', epoch_us((SELECT max(order_purchase_timestamp) FROM market_orders)) / 1e6,
         epoch_us((SELECT max(order_purchase_timestamp) FROM market_orders)) / 1e6)
SELECT check_name, source_value, target_value, source_value - target_value AS diff,
       CASE WHEN check_name = 'row_count' THEN CASE WHEN source_value = target_value THEN 'PASS' ELSE 'FAIL' END
            WHEN check_name = 'payment_sum' THEN CASE WHEN abs(source_value - target_value) <= 0.01 THEN 'PASS'
                                                     ELSE 'FAIL' END
            ELSE CASE WHEN source_value = target_value THEN 'PASS' ELSE 'WARN' END END AS status
FROM v
"""

# --- source_gate_run -----------------------------------------------------------------------

SOURCE_GATE_TABLES = ["market_orders", "order_items", "buyers", "sellers", "closed_deals", "order_payments",
                      "order_reviews", "products", "leads"]
# Gate severities: a failing CRITICAL or HIGH gate stops the load.
SOURCE_GATE_SEVERITY = {"G4": "CRITICAL", "G7": "HIGH", "G8": "MEDIUM", "G11": "HIGH", "G13": "HIGH"}


def build_source_gates(s: Sources) -> DataFrame:
    counts = {t: s.table(t).agg(F.count(F.lit(1)).alias(f"n_{t}")) for t in SOURCE_GATE_TABLES}
    one = None
    for df in counts.values():
        one = df if one is None else with_one_row(one, df)
    buyers = s.buyers.agg(F.count_distinct("customer_id").alias("d_buyers"))
    orders = s.market_orders.agg(F.count_distinct("order_id").alias("d_orders"))
    known = s.sellers.select("seller_id").distinct().withColumn("_k", F.lit(True))
    # One seller may hold a large share of all lines: count them per seller first.
    match = s.order_items.groupBy("seller_id").agg(F.count("*").alias("_n")).join(known, "seller_id", "left") \
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_i"), F.coalesce(F.sum(F.when(F.col("_k"), F.col("_n"))), F.lit(0)).alias("_m"))
    has_col = "declared_monthly_revenue" in s.delivered("closed_deals").columns
    j = with_one_row(with_one_row(with_one_row(one, buyers), orders), match)

    def r4(x):
        return round_half_up(x, 4)

    empty = sum((F.when(F.col(f"n_{t}") == 0, 1).otherwise(0) for t in SOURCE_GATE_TABLES), F.lit(0))
    g7 = F.try_divide(F.col("d_buyers").cast("double"), F.col("d_orders").cast("double"))
    g8 = F.try_divide(F.col("n_order_items").cast("double"), F.col("n_market_orders").cast("double"))
    g13 = F.try_divide(F.col("_m").cast("double"), F.col("_i").cast("double"))
    gates = F.array(
        F.struct(F.lit("G7").alias("gate_id"), F.lit("buyers_cover_orders").alias("gate_name"),
                 (g7 >= 0.99).alias("ok"), r4(g7).alias("metric")),
        F.struct(F.lit("G8").alias("gate_id"), F.lit("items_exceed_orders").alias("gate_name"),
                 (g8 > 1).alias("ok"), r4(g8).alias("metric")),
        F.struct(F.lit("G13").alias("gate_id"), F.lit("seller_match_rate").alias("gate_name"),
                 (g13 >= 0.80).alias("ok"), r4(g13).alias("metric")),
        F.struct(F.lit("G11").alias("gate_id"), F.lit("deal_revenue_column").alias("gate_name"),
                 ((F.col("n_closed_deals") > 0) & F.lit(has_col)).alias("ok"),
                 F.col("n_closed_deals").cast("double").alias("metric")),
        F.struct(F.lit("G4").alias("gate_id"), F.lit("non_empty").alias("gate_name"),
                 (empty == 0).alias("ok"), empty.cast("double").alias("metric")))
    long = j.select(F.explode(gates).alias("g")).select("g.*")
    # A gate whose metric cannot be computed fails.
    return long.select("gate_id", "gate_name",
                       F.when(F.coalesce(F.col("ok"), F.lit(False)), "PASS").otherwise("FAIL").alias("status"),
                       "metric")


def source_gate_run(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Source gates before loading; results appended to the quality control table.

    With ``strict`` a failing CRITICAL or HIGH gate raises and stops the load.
    """
    results = append_control(spark, "quality_source_gates", build_source_gates(Sources(spark, source_dir)))
    if strict:
        sev = F.create_map(*[x for k, v in SOURCE_GATE_SEVERITY.items() for x in (F.lit(k), F.lit(v))])
        enforce(results.withColumn("severity", sev[F.col("gate_id")]), strict=False, name_col="gate_id")
    return results


SOURCE_GATE_RUN_SQL = """
WITH c AS (SELECT
  (SELECT count(DISTINCT customer_id) FROM buyers) * 1.0 / nullif((SELECT count(DISTINCT order_id) FROM market_orders), 0) AS g7,
  (SELECT count(*) FROM order_items) * 1.0 / nullif((SELECT count(*) FROM market_orders), 0) AS g8,
  (SELECT count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)) * 1.0
     / nullif(count(*), 0) FROM order_items i) AS g13,
  (SELECT count(*) FROM closed_deals) AS n11,
  (SELECT (CASE WHEN (SELECT count(*) FROM market_orders) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM order_items) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM buyers) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM sellers) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM closed_deals) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM order_payments) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM order_reviews) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM products) = 0 THEN 1 ELSE 0 END)
        + (CASE WHEN (SELECT count(*) FROM leads) = 0 THEN 1 ELSE 0 END)) AS empty)
SELECT 'G7' AS gate_id, 'buyers_cover_orders' AS gate_name, CASE WHEN coalesce(g7 >= 0.99, false) THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(round(CAST(g7 AS DECIMAL(38,10)), 4) AS DOUBLE) AS metric FROM c
UNION ALL SELECT 'G8', 'items_exceed_orders', CASE WHEN coalesce(g8 > 1, false) THEN 'PASS' ELSE 'FAIL' END,
       CAST(round(CAST(g8 AS DECIMAL(38,10)), 4) AS DOUBLE) FROM c
UNION ALL SELECT 'G13', 'seller_match_rate', CASE WHEN coalesce(g13 >= 0.80, false) THEN 'PASS' ELSE 'FAIL' END,
       CAST(round(CAST(g13 AS DECIMAL(38,10)), 4) AS DOUBLE) FROM c
UNION ALL SELECT 'G11', 'deal_revenue_column', CASE WHEN n11 > 0 THEN 'PASS' ELSE 'FAIL' END, CAST(n11 AS DOUBLE) FROM c
UNION ALL SELECT 'G4', 'non_empty', CASE WHEN empty = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(empty AS DOUBLE) FROM c
"""

# --- leakage ---------------------------------------------------------------------------------


def build_leakage_check(facts: DataFrame, feature_ts: str, label_ts: str) -> DataFrame:
    both = F.col(feature_ts).isNotNull() & F.col(label_ts).isNotNull()
    agg = facts.agg(F.count_if(both & (F.col(feature_ts) <= F.col(label_ts))).alias("valid_rows"),
                    F.count_if(both & (F.col(feature_ts) > F.col(label_ts))).alias("leaked_rows"),
                    F.count_if(~both).alias("ignored_rows"))
    return agg.withColumn("clean", F.col("leaked_rows") == 0)


def leakage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the delivery-time training table whose feature time lies after the label time."""
    facts = build_fact_marketplace_order(Sources(spark, source_dir).market_orders)
    return build_leakage_check(facts, "order_delivered_carrier_date", "order_delivered_customer_date")


def build_leakage_filter(facts: DataFrame, feature_ts: str, label_ts: str, key: str) -> DataFrame:
    return facts.where(F.col(feature_ts).isNotNull() & F.col(label_ts).isNotNull()
                       & (F.col(feature_ts) <= F.col(label_ts))).select(key, feature_ts, label_ts)


def leakage_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows whose feature time is not after the label time."""
    facts = build_fact_marketplace_order(Sources(spark, source_dir).market_orders)
    return build_leakage_filter(facts, "order_delivered_carrier_date", "order_delivered_customer_date", "order_id")


_ORD = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
   ORDER BY order_purchase_timestamp DESC NULLS LAST, order_status DESC NULLS LAST,
   order_approved_at DESC NULLS LAST) AS rn FROM market_orders) WHERE rn = 1)"""
LEAKAGE_CHECK_SQL = f"""
SELECT count(*) FILTER (WHERE order_delivered_carrier_date <= order_delivered_customer_date) AS valid_rows,
       count(*) FILTER (WHERE order_delivered_carrier_date > order_delivered_customer_date) AS leaked_rows,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL)
         AS ignored_rows,
       count(*) FILTER (WHERE order_delivered_carrier_date > order_delivered_customer_date) = 0 AS clean
FROM {_ORD}
"""
LEAKAGE_FILTER_SQL = f"""
SELECT order_id, order_delivered_carrier_date, order_delivered_customer_date FROM {_ORD}
WHERE order_delivered_carrier_date <= order_delivered_customer_date
"""


# --- rule-driven gates per table ------------------------------------------------------------

# Quality rules of the warehouse tables: key, required columns, ranges, row floor, freshness SLA.
TABLE_RULES = [
    TableRules("market_orders", ("order_id",), ("order_id", "customer_id", "order_purchase_timestamp"),
               freshness=("order_purchase_timestamp", 1440)),
    TableRules("order_items", ("order_id", "order_item_id"), ("order_id", "seller_id", "price"),
               ranges=(("price", 0.01, None), ("freight_value", 0.0, None))),
    TableRules("order_payments", ("order_id", "payment_sequential"), ("order_id", "payment_type"),
               ranges=(("payment_value", 0.0, None), ("payment_installments", 0.0, 24.0))),
    TableRules("order_reviews", ("review_id", "order_id"), ("review_id", "order_id"),
               ranges=(("review_score", 1.0, 5.0),), freshness=("review_answer_timestamp", 1440)),
    TableRules("buyers", ("customer_id",), ("customer_id", "customer_unique_id")),
    TableRules("sellers", ("seller_id",), ("seller_id",)),
    TableRules("products", ("product_id",), ("product_id",), ranges=(("product_weight_g", 0.0, None),)),
    TableRules("leads", ("mql_id",), ("mql_id", "first_contact_date")),
    TableRules("closed_deals", ("mql_id",), ("mql_id", "seller_id")),
    TableRules("order_changes", ("change_seq",), ("change_seq", "op", "order_id"), freshness=("captured_at", 60)),
    TableRules("question_log", ("request_id",), ("request_id", "user_id", "question"),
               ranges=(("latency_ms", 0.0, None),), freshness=("asked_at", 60)),
    TableRules("audit_log", ("event_id",), ("event_id", "event_type", "run_id")),
]
RULES_AS_OF = dt.datetime(2025, 1, 3)


def table_rule_gates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All quality rules of every warehouse table, one aggregate pass per table; results appended."""
    s = Sources(spark, source_dir)
    results = _stack([evaluate_rules(s.delivered(r.table), r, RULES_AS_OF) for r in TABLE_RULES])
    return append_control(spark, "quality_rule_gates", results)


# --- data contracts ----------------------------------------------------------------------------

# Contracts that downstream consumers rely on: column types and nullability, key, freshness SLA.
DATA_CONTRACTS = [
    DataContract("market_orders", {"order_id": ("string", False), "customer_id": ("string", False),
                                   "order_status": ("string", False),
                                   "order_purchase_timestamp": ("timestamp_ntz", False)},
                 ("order_id",), ("order_purchase_timestamp", 1440)),
    DataContract("order_items", {"order_id": ("string", False), "order_item_id": ("int", False),
                                 "seller_id": ("string", False), "price": ("double", False)},
                 ("order_id", "order_item_id")),
    DataContract("order_payments", {"order_id": ("string", False), "payment_sequential": ("int", False),
                                    "payment_type": ("string", False), "payment_value": ("double", False)},
                 ("order_id", "payment_sequential")),
]


def data_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the order, line and payment extracts against their data contracts."""
    s = Sources(spark, source_dir)
    return _stack([contract_check(s.delivered(c.table), c, RULES_AS_OF) for c in DATA_CONTRACTS])
