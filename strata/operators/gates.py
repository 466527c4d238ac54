"""Quality rules per table, evaluated in one aggregate pass per table.

A ``TableRules`` entry names the table's key, required columns, numeric
ranges, a row floor and a freshness SLA. ``evaluate_rules`` turns all of them
into aggregate expressions over the table, runs them as one job, and unpivots
the single result row into one row per gate:
(table_name, gate_id, gate_name, status, severity, metric, message).
An unverifiable gate (missing column) fails; there is no skip.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAKE = re.compile(r"^_?[a-z][a-z0-9_]*$")


@dataclass(frozen=True)
class TableRules:
    table: str
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    ranges: tuple[tuple[str, float | None, float | None], ...] = ()
    min_rows: int = 1
    freshness: tuple[str, int] | None = None          # (timestamp column, SLA minutes)
    severities: dict[str, str] = field(default_factory=dict)


DEFAULT_SEVERITY = {"schema_nonempty": "CRITICAL", "row_floor": "HIGH", "pk_unique": "CRITICAL",
                    "not_null": "HIGH", "value_range": "MEDIUM", "naming": "LOW", "freshness": "HIGH"}


def evaluate_rules(df: DataFrame, rules: TableRules, as_of: dt.datetime) -> DataFrame:
    spark = df.sparkSession
    cols = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]

    missing_key = [k for k in rules.primary_key if k not in cols]
    if rules.primary_key and not missing_key:
        aggs.append((F.count(F.lit(1)) - F.count_distinct(F.struct(*rules.primary_key))).alias("pk_dups"))
    present_nn = [c for c in rules.not_null if c in cols]
    if present_nn:
        aggs.append(sum((F.count_if(F.col(c).isNull()) for c in present_nn), F.lit(0)).alias("nulls"))
    for i, (c, lo, hi) in enumerate(rules.ranges):
        if c in cols:
            bad = F.lit(False)
            if lo is not None:
                bad = bad | (F.col(c) < lo)
            if hi is not None:
                bad = bad | (F.col(c) > hi)
            aggs.append(F.count_if(F.col(c).isNotNull() & bad).alias(f"range_{i}"))
    if rules.freshness and rules.freshness[0] in cols:
        aggs.append(F.max(rules.freshness[0]).alias("last_ts"))
    r = df.agg(*aggs).collect()[0]               # one row of metrics for the whole table

    def sev(g: str) -> str:
        return rules.severities.get(g, DEFAULT_SEVERITY[g])

    rows = [("schema_nonempty", "table has columns", len(df.columns) >= 1, float(len(df.columns)), ""),
            ("row_floor", f"at least {rules.min_rows} rows", r["rows"] >= rules.min_rows, float(r["rows"]), "")]
    if rules.primary_key:
        if missing_key:
            rows.append(("pk_unique", "primary key unique", False, None, f"missing key columns {missing_key}"))
        else:
            rows.append(("pk_unique", "primary key unique", r["pk_dups"] == 0, float(r["pk_dups"]),
                         "rows beyond the first per key"))
    if rules.not_null:
        miss = [c for c in rules.not_null if c not in cols]
        ok = not miss and (r["nulls"] if present_nn else 0) == 0
        rows.append(("not_null", "required columns filled", ok, float(r["nulls"]) if present_nn else None,
                     f"missing columns {miss}" if miss else "NULL values in required columns"))
    for i, (c, lo, hi) in enumerate(rules.ranges):
        name = f"{c} in [{lo}, {hi}]"
        if c not in cols:
            rows.append(("value_range", name, False, None, f"missing column {c}"))
        else:
            rows.append(("value_range", name, r[f"range_{i}"] == 0, float(r[f"range_{i}"]), "rows out of range"))
    bad_names = [c for c in df.columns if not SNAKE.match(c)]
    rows.append(("naming", "snake_case column names", not bad_names, float(len(bad_names)), ",".join(bad_names)))
    if rules.freshness:
        c, sla = rules.freshness
        last = r["last_ts"] if c in cols else None
        delay = (as_of - last).total_seconds() / 60 if last is not None else None
        ok = delay is not None and delay <= sla
        rows.append(("freshness", f"{c} within {sla} minutes", ok, delay,
                     "no timestamp" if delay is None else ("WARNING" if delay <= 1.5 * sla else "")))
    out = [(rules.table, g, n, "PASS" if ok else "FAIL", sev(g), m, msg) for g, n, ok, m, msg in rows]
    return spark.createDataFrame(out, "table_name string, gate_id string, gate_name string, status string, "
                                      "severity string, metric double, message string")


@dataclass(frozen=True)
class DataContract:
    """Columns a consumer relies on: name -> (Spark simple type, nullable), the key and a freshness SLA."""
    table: str
    columns: dict[str, tuple[str, bool]]
    primary_key: tuple[str, ...]
    freshness: tuple[str, int] | None = None


def contract_check(df: DataFrame, contract: DataContract, as_of: dt.datetime) -> DataFrame:
    """One row per contract clause: required column present with its type, nullability, key, freshness.

    Schema clauses are checked from the schema; data clauses (NULLs in
    non-nullable columns, key uniqueness, newest timestamp) in one aggregate.
    """
    spark = df.sparkSession
    types = dict(df.dtypes)
    rows = []
    for c, (t, _) in contract.columns.items():
        rows.append((f"column:{c}", c in types and types[c] == t,
                     f"expected {t}, found {types.get(c, 'missing')}"))
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c, (_, nullable) in contract.columns.items()
            if not nullable and c in types]
    if contract.primary_key and all(k in types for k in contract.primary_key):
        aggs.append((F.count(F.lit(1)) - F.count_distinct(F.struct(*contract.primary_key))).alias("dups"))
    if contract.freshness and contract.freshness[0] in types:
        aggs.append(F.max(contract.freshness[0]).alias("last_ts"))
    r = df.agg(*aggs).collect()[0] if aggs else {}
    for c, (_, nullable) in contract.columns.items():
        if not nullable:
            n = r[f"n_{c}"] if c in types else None
            rows.append((f"not_null:{c}", n == 0, f"{n} NULL values" if n is not None else "missing column"))
    if contract.primary_key:
        d = r["dups"] if all(k in types for k in contract.primary_key) else None
        rows.append(("primary_key", d == 0, f"{d} rows beyond the first per key" if d is not None else "missing key"))
    if contract.freshness:
        c, sla = contract.freshness
        last = r["last_ts"] if c in types else None
        delay = (as_of - last).total_seconds() / 60 if last is not None else None
        rows.append(("freshness", delay is not None and delay <= sla,
                     f"{delay:.1f} minutes old, SLA {sla}" if delay is not None else "no timestamp"))
    return spark.createDataFrame([(contract.table, clause, "PASS" if ok else "FAIL", detail)
                                  for clause, ok, detail in rows],
                                 "table_name string, clause string, status string, detail string")


def numeric_totals(df: DataFrame) -> DataFrame:
    """One row: the sum of every numeric column."""
    nums = [c for c, t in df.dtypes if t in ("int", "bigint", "double", "float", "smallint", "tinyint")
            or t.startswith("decimal")]
    return df.agg(*[F.sum(c).alias(c) for c in nums])
