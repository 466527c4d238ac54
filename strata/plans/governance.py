"""Governance jobs: personal-data classification and masking, PII in free
text, dataset snapshots and change signals, schema drift and the semantic
catalog (draft and validation).

Masking and PII detection are column expressions (regex, substring), so
they run inside the scan's generated code. Checksums are order-independent
aggregates of per-row 64-bit hashes, combined with exact decimal sums, so
they neither depend on partitioning nor overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.columns import strip_ws
from strata.plans.semantic import AGGREGATIONS, MARKETPLACE, Catalog, marketplace_frames
from strata.sources.control import GateFailure, append_control, read_control
from strata.sources.tables import WAREHOUSE_TABLES, Sources, table_path

# --- classify_pii / mask_pii ----------------------------------------------------------------

# Personal-data registry, in match order: (key, sensitivity, must be masked).
PII_REGISTRY = [
    ("email", "RESTRICTED", True),
    ("phone", "CONFIDENTIAL", True),
    ("ssn", "RESTRICTED", True),
    ("first_name", "CONFIDENTIAL", True),
    ("last_name", "CONFIDENTIAL", True),
    ("contact_name", "CONFIDENTIAL", True),
    ("address_line1", "CONFIDENTIAL", True),
    ("postal_code", "INTERNAL", False),
]


def schema_columns(spark: SparkSession, source_dir: str, tables: list[str]) -> DataFrame:
    """(table_name, column_name, ordinal, data_type) from the Parquet footers of the tables."""
    rows = []
    for t in tables:
        for i, f in enumerate(spark.read.parquet(table_path(source_dir, t)).schema.fields, start=1):
            rows.append((t, f.name, i, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")


def matched_pii_key(name: Column) -> Column:
    """Registry key equal to the name, else the first key (registry order) it contains; else NULL."""
    n = F.lower(F.trim(name))
    expr = None
    for key, *_ in PII_REGISTRY:
        expr = F.when(n == key, F.lit(key)) if expr is None else expr.when(n == key, F.lit(key))
    for key, *_ in PII_REGISTRY:
        expr = expr.when(n.contains(key), F.lit(key))
    return expr


def classify(columns: DataFrame) -> DataFrame:
    reg = columns.sparkSession.createDataFrame(PII_REGISTRY, "matched_key string, sensitivity string, mask boolean")
    k = columns.withColumn("matched_key", matched_pii_key(F.col("column_name")))
    # The registry is a fixed list of eight keys: a bounded broadcast side.
    j = k.join(F.broadcast(reg), "matched_key", "left")
    return j.select("table_name", "column_name", F.col("matched_key").isNotNull().alias("is_pii"),
                    F.coalesce("sensitivity", F.lit("INTERNAL")).alias("sensitivity"),
                    F.coalesce("mask", F.lit(False)).alias("masking_required"), "matched_key")


def classify_pii(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every column of the twelve warehouse tables as personal data or not."""
    return classify(schema_columns(spark, source_dir, WAREHOUSE_TABLES))


def _pii_case(col: str) -> str:
    n = f"lower(trim({col}))"
    exact = " ".join(f"WHEN {n} = '{k}' THEN '{k}'" for k, *_ in PII_REGISTRY)
    contains = " ".join(f"WHEN contains({n}, '{k}') THEN '{k}'" for k, *_ in PII_REGISTRY)
    return f"CASE {exact} {contains} END"


CLASSIFY_PII_SQL = f"""
WITH c AS (
  {' UNION ALL '.join(f"SELECT '{t}' AS table_name, column_name FROM (DESCRIBE {t})" for t in WAREHOUSE_TABLES)}),
r AS (SELECT * FROM (VALUES {', '.join(f"('{k}', '{s}', {str(m).lower()})" for k, s, m in PII_REGISTRY)})
      v(matched_key, sensitivity, mask)),
k AS (SELECT table_name, column_name, {_pii_case('column_name')} AS matched_key FROM c)
SELECT table_name, column_name, matched_key IS NOT NULL AS is_pii, coalesce(sensitivity, 'INTERNAL') AS sensitivity,
       coalesce(mask, false) AS masking_required, matched_key
FROM k LEFT JOIN r USING (matched_key)
"""


def mask_email(c: Column) -> Column:
    v = strip_ws(c)
    at = F.instr(v, "@")
    local = F.substring_index(v, "@", 1)
    domain = F.substring(v, at + 1, F.length(v))
    masked_local = F.when(F.length(local) <= 1, F.lit("***")).otherwise(F.concat(F.substring(local, 1, 1),
                                                                                 F.lit("***")))
    with_at = F.concat(masked_local, F.lit("@"), domain)
    without = F.concat(F.substring(v, 1, 1), F.lit("***@***.com"))
    return F.when(c.isNull() | (v == ""), c).when(at > 0, with_at).otherwise(without)


def mask_phone(c: Column) -> Column:
    v = strip_ws(c)
    digits = F.regexp_replace(v, r"[^0-9]", "")
    return F.when(c.isNull() | (v == ""), c).when(F.length(digits) >= 4, F.concat(
        F.lit("***-***-"), F.substring(digits, -4, 4))).otherwise(F.lit("***-***-****"))


def mask_ssn(c: Column) -> Column:
    v = strip_ws(c)
    return F.when(c.isNull() | (v == ""), c).otherwise(F.lit("***-**-****"))


def mask_initial(c: Column) -> Column:
    v = strip_ws(c)
    return F.when(c.isNull() | (v == ""), c).otherwise(F.concat(F.substring(v, 1, 1), F.lit("***")))


MASKS = {"email": mask_email, "phone": mask_phone, "ssn": mask_ssn, "first_name": mask_initial,
         "last_name": mask_initial, "contact_name": mask_initial, "address_line1": mask_initial}


def mask_columns(df: DataFrame, classes: dict[str, str]) -> DataFrame:
    """Apply the mask of each column's matched registry key (columns not listed pass unchanged)."""
    return df.select(*[MASKS[classes[c]](F.col(c)).alias(c) if classes.get(c) in MASKS else F.col(c)
                       for c in df.columns])


def mask_pii(spark: SparkSession, source_dir: str) -> DataFrame:
    """The question log with personal columns masked before it leaves the warehouse."""
    q = Sources(spark, source_dir).question_log.select("request_id", "user_id", "user_email", "asked_at", "question")
    # Classification of a handful of column names: decided once, on the driver, from the schema.
    classes = {}
    for c in q.columns:
        n = c.strip().lower()
        key = next((k for k, *_ in PII_REGISTRY if n == k), None) or \
            next((k for k, *_ in PII_REGISTRY if k in n), None)
        if key and dict((k, m) for k, _, m in PII_REGISTRY)[key]:
            classes[c] = key
    return mask_columns(q, classes)


_V = r"regexp_replace(user_email, '^\s+|\s+$', '', 'g')"
MASK_PII_SQL = f"""
SELECT request_id, user_id,
  CASE WHEN user_email IS NULL OR {_V} = '' THEN user_email
       WHEN strpos({_V}, '@') > 0 THEN
         (CASE WHEN length(split_part({_V}, '@', 1)) <= 1 THEN '***'
               ELSE substring(split_part({_V}, '@', 1), 1, 1) || '***' END)
         || '@' || substring({_V}, strpos({_V}, '@') + 1)
       ELSE substring({_V}, 1, 1) || '***@***.com' END AS user_email,
  asked_at, question
FROM question_log
"""

# --- text_pii_scan / text_pii_redact -------------------------------------------------------

# PII kinds found in free text, in redaction order.
TEXT_PII_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
    ("tax_id", r"\d{3}\.\d{3}\.\d{3}-\d{2}"),
    ("phone", r"(\(\d{2}\)\s?)?\d{4,5}-\d{4}"),
]
REDACTION = "***REDACTED_PII***"


def _matches_with_positions(text: str, pattern: str) -> Column:
    """Array of (start, matched) for leftmost non-overlapping matches; start is 1-based.

    Each match is the first occurrence of its text at or after the end of the
    previous match, because the patterns carry no look-around or anchors.
    """
    esc = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(
        f"aggregate(regexp_extract_all({text}, '{esc}', 0), "
        f"named_struct('nxt', 1, 'out', cast(array() as array<struct<start:int,matched:string>>)), "
        f"(acc, m) -> named_struct('nxt', locate(m, {text}, acc.nxt) + length(m), "
        f"'out', concat(acc.out, array(named_struct('start', locate(m, {text}, acc.nxt), 'matched', m))))).out")


def build_text_pii_scan(order_reviews: DataFrame) -> DataFrame:
    fields = order_reviews.select("review_id", "order_id", F.explode(F.array(
        F.struct(F.lit("title").alias("field"), F.col("review_comment_title").alias("t")),
        F.struct(F.lit("message").alias("field"), F.col("review_comment_message").alias("t")))).alias("f")) \
        .select("review_id", "order_id", "f.field", "f.t").where(F.col("t").isNotNull())
    found = fields.select("review_id", "order_id", "field", F.explode(F.array(*[
        F.struct(F.lit(k).alias("pii_type"), _matches_with_positions("t", p).alias("ms"))
        for k, p in TEXT_PII_PATTERNS])).alias("k"))
    return found.select("review_id", "order_id", "field", "k.pii_type", F.explode("k.ms").alias("m")) \
        .select("review_id", "order_id", "field", "pii_type", F.col("m.start").alias("start"),
                F.col("m.matched").alias("matched"))


def text_pii_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail addresses, phone numbers and tax numbers found in review texts, with positions."""
    return build_text_pii_scan(Sources(spark, source_dir).order_reviews)


def build_text_pii_redact(order_reviews: DataFrame) -> DataFrame:
    # findings counts the matches of each stage on the text the previous stages produced.
    stage, count = F.col("review_comment_message"), F.lit(0)
    for _, p in TEXT_PII_PATTERNS:
        count = count + F.size(F.regexp_extract_all(stage, F.lit(p), 0))
        stage = F.regexp_replace(stage, p, REDACTION)
    return order_reviews.where(F.col("review_comment_message").isNotNull()).select(
        "review_id", "order_id", stage.alias("redacted_message"), count.cast("int").alias("findings"))


def text_pii_redact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review messages with e-mails, tax and phone numbers replaced by a redaction marker."""
    return build_text_pii_redact(Sources(spark, source_dir).order_reviews)


def _redact_sql():
    stage, count = "review_comment_message", []
    for _, p in TEXT_PII_PATTERNS:
        count.append(f"len(regexp_extract_all({stage}, '{p}'))")
        stage = f"regexp_replace({stage}, '{p}', '{REDACTION}', 'g')"
    return stage, " + ".join(count)


TEXT_PII_REDACT_SQL = f"""
SELECT review_id, order_id, {_redact_sql()[0]} AS redacted_message, CAST({_redact_sql()[1]} AS INTEGER) AS findings
FROM order_reviews WHERE review_comment_message IS NOT NULL
"""

# --- checksums, snapshots and change signals -------------------------------------------------


def row_hashes(df: DataFrame) -> tuple[Column, Column]:
    """Two independent 64-bit hashes per row over all columns (NULL flags included, so NULLs never collide)."""
    cols = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    return F.xxhash64(*cols), F.xxhash64(F.lit("strata-row"), *cols)


def content_checksum(df: DataFrame) -> Column:
    """Aggregate: an order- and partitioning-independent checksum of the multiset of rows.

    Combines the row count, the exact (decimal) sum of one row hash and the
    sum and xor of a second one; repeats change the sums, so they are seen.
    """
    h1, h2 = row_hashes(df)
    parts = [F.count(F.lit(1)).cast("string"), F.coalesce(F.sum(h1.cast("decimal(38,0)")), F.lit(0)).cast("string"),
             F.coalesce(F.sum(h2.cast("decimal(38,0)")), F.lit(0)).cast("string"),
             F.coalesce(F.bit_xor(h2), F.lit(0)).cast("string")]
    return F.sha2(F.concat_ws(":", *parts), 256)


def build_snapshot_checksum(tables: dict[str, DataFrame]) -> DataFrame:
    rows = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                   content_checksum(df).alias("checksum")) for name, df in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def snapshot_checksum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot records (row count, order-independent checksum) stored next to the dataset version."""
    s = Sources(spark, source_dir)
    snap = build_snapshot_checksum({"order_items": s.order_items, "closed_deals": s.closed_deals})
    stamped = snap.withColumn("dataset_version", F.lit(source_dir.rstrip("/")))
    return append_control(spark, "dataset_snapshots", stamped).drop("dataset_version")


# Watermark column of each table that carries change signals.
SIGNAL_WATERMARKS = {"market_orders": "order_purchase_timestamp", "order_changes": "captured_at",
                     "question_log": "asked_at", "audit_log": "occurred_at",
                     "order_reviews": "review_answer_timestamp"}


def table_signal_row(df: DataFrame, name: str, watermark: str) -> DataFrame:
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  F.max(watermark).alias("max_watermark"), content_checksum(df).alias("checksum"))


def build_table_signals(tables: dict[str, DataFrame], watermarks: dict[str, str] = SIGNAL_WATERMARKS) -> DataFrame:
    rows = [table_signal_row(df, n, watermarks[n]) for n, df in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def table_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change signal per table: rows, newest watermark and content checksum."""
    s = Sources(spark, source_dir)
    return build_table_signals({t: s.table(t) for t in ("market_orders", "order_changes", "question_log",
                                                        "audit_log")})


def changed_tables(current: DataFrame, stored: DataFrame, force: bool = False) -> DataFrame:
    """Which tables changed since the stored signals, and the first reason that applies."""
    st = stored.select("table_name", F.col("row_count").alias("s_rows"), F.col("max_watermark").alias("s_wm"),
                       F.col("checksum").alias("s_sum"), F.lit(True).alias("_stored"))
    j = current.join(st, "table_name", "left")
    reason = (F.when(F.col("_stored").isNull(), "initial")
              .when(~F.col("max_watermark").eqNullSafe(F.col("s_wm")), "watermark")
              .when(F.col("row_count") != F.col("s_rows"), "row_count")
              .when(F.col("checksum") != F.col("s_sum"), "checksum")
              .otherwise("unchanged"))
    if force:
        reason = F.lit("forced")
    return j.select("table_name", (reason != "unchanged").alias("changed"), reason.alias("reason"))


# --- schema drift -----------------------------------------------------------------------------

# Type changes that only widen (allowed), in Spark simple-type names.
WIDENINGS = [("int", "bigint"), ("int", "double"), ("bigint", "double"), ("float", "double"),
             ("date", "timestamp"), ("date", "timestamp_ntz")]


def schema_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    rows = [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, type string")


def schema_drift(spark: SparkSession, previous: StructType, incoming: StructType,
                 previous_key: list[str], incoming_key: list[str]) -> DataFrame:
    """Column-level drift between two schemas; names compare ignoring case."""
    p = schema_frame(spark, previous).withColumnRenamed("type", "prev_type")
    c = schema_frame(spark, incoming).withColumnRenamed("type", "curr_type")
    wid = spark.createDataFrame(WIDENINGS, "prev_type string, curr_type string").withColumn("_widen", F.lit(True))
    j = p.join(c, "column_name", "full").join(wid, ["prev_type", "curr_type"], "left")
    change = (F.when(F.col("prev_type").isNull(), "added").when(F.col("curr_type").isNull(), "dropped")
              .when(F.col("prev_type") != F.col("curr_type"), "type_changed").otherwise("unchanged"))
    action = (F.when(change == "added", "ALLOW").when(change == "dropped", "WARN")
              .when(change == "unchanged", "NONE").when(F.col("_widen"), "ALLOW").otherwise("BLOCK"))
    out = j.select("column_name", "prev_type", "curr_type", change.alias("change"), action.alias("action"))
    if [k.lower() for k in previous_key] != [k.lower() for k in incoming_key]:
        key_row = spark.createDataFrame(
            [("*key*", ",".join(previous_key), ",".join(incoming_key), "key_changed", "BLOCK")], out.schema)
        out = out.unionByName(key_row)
    return out


def record_schema_version(spark: SparkSession, table: str, incoming: StructType, drift: DataFrame,
                          strict: bool = True, root: str | None = None) -> int:
    """Append a schema-version row when anything changed; returns the version now current.

    In strict mode a schema with a blocked change stops the load and becomes no version; otherwise it is accepted.
    """
    found = {(r["change"] != "unchanged", r["action"]) for r in drift.select("change", "action").distinct().collect()}
    history = read_control(spark, "schema_versions", root)
    last = history.where(F.col("table_name") == table).agg(F.max("version")).first()[0] if history is not None else None
    if strict and any(action == "BLOCK" for _, action in found):
        raise GateFailure(f"schema drift blocks the load of {table}")
    if last is not None and not any(changed for changed, _ in found):
        return last
    version = (last or 0) + 1
    summary = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in incoming.fields)
    append_control(spark, "schema_versions", spark.createDataFrame(
        [(table, version, summary)], "table_name string, version int, summary string"), root=root)
    return version


# --- catalog draft and validation --------------------------------------------------------------

MEASURE_TYPES = ["int", "bigint", "double"]


def build_catalog_draft(columns: DataFrame) -> DataFrame:
    """Draft roles per column: numeric non-key columns are SUM measures, the rest dimensions;
    a column named ``*_id`` relates to the other table whose first column has that name."""
    is_key = F.col("column_name").endswith("_id") | F.col("column_name").endswith("_seq")
    role = F.when(F.col("data_type").isin(MEASURE_TYPES) & ~is_key, "measure").otherwise("dimension")
    firsts = columns.where(F.col("ordinal") == 1).select(F.col("table_name").alias("related_table"),
                                                         F.col("column_name").alias("_first"))
    rel = columns.where(F.col("column_name").endswith("_id")).alias("c").join(
        firsts.alias("f"), (F.col("c.column_name") == F.col("f._first"))
        & (F.col("c.table_name") != F.col("f.related_table"))) \
        .groupBy("c.table_name", "c.column_name").agg(F.min("related_table").alias("related_table"))
    out = columns.join(rel, ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name", role.alias("role"),
                      F.when(role == "measure", F.lit("SUM")).alias("aggregation"), "related_table")


def catalog_draft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draft a semantic catalog from the schemas of the twelve warehouse tables."""
    return build_catalog_draft(schema_columns(spark, source_dir, WAREHOUSE_TABLES))


CATALOG_DRAFT_SQL = f"""
WITH c AS ({' UNION ALL '.join(
    f"SELECT '{t}' AS table_name, column_name, column_type, row_number() OVER () AS ordinal FROM (DESCRIBE {t})"
    for t in WAREHOUSE_TABLES)}),
t AS (SELECT table_name, column_name,
             CASE WHEN column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
                   AND NOT (column_name LIKE '%\\_id' ESCAPE '\\' OR column_name LIKE '%\\_seq' ESCAPE '\\')
                  THEN 'measure' ELSE 'dimension' END AS role, ordinal FROM c)
SELECT t.table_name, t.column_name, t.role, CASE WHEN t.role = 'measure' THEN 'SUM' END AS aggregation,
       (SELECT min(f.table_name) FROM c f WHERE f.ordinal = 1 AND f.column_name = t.column_name
          AND f.table_name <> t.table_name AND t.column_name LIKE '%\\_id' ESCAPE '\\') AS related_table
FROM t
"""


def build_catalog_validate(spark: SparkSession, frames: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    """One row per catalog check: object, check, status ('PASS'/'FAIL'/'WARN') and detail.

    Checks: entities exist; measure and dimension columns exist on their
    entity; aggregations are allowed; ratio metrics refer to known measures
    (divisions are always NULL-guarded); relationship keys exist on both
    sides; each entity's declared key is unique in the data (its grain).
    """
    rows = []
    cols = {name: set(df.columns) for name, df in frames.items()}
    for name in catalog.entities:
        rows.append(("entity", name, "exists", name in frames, ""))
    for m in catalog.measures.values():
        rows.append(("measure", m.name, "column_exists", m.column in cols.get(m.entity, set()),
                     f"{m.entity}.{m.column}"))
        rows.append(("measure", m.name, "aggregation_allowed", m.agg in AGGREGATIONS, m.agg))
    for d in list(catalog.dimensions.values()) + list(catalog.time_dimensions.values()):
        rows.append(("dimension", d.name, "column_exists", d.column in cols.get(d.entity, set()),
                     f"{d.entity}.{d.column}"))
    for mt in catalog.metrics.values():
        ok = mt.numerator in catalog.measures and mt.denominator in catalog.measures
        rows.append(("metric", mt.name, "guarded_division", ok, f"{mt.numerator} / nullif({mt.denominator}, 0)"))
    for r in catalog.relationships:
        ok = r.many_key in cols.get(r.many, set()) and r.one_key in cols.get(r.one, set())
        rows.append(("relationship", f"{r.many}->{r.one}", "keys_exist", ok, f"{r.many_key} = {r.one_key}"))
    grains = []
    for name, e in catalog.entities.items():
        if name not in frames or not set(e.key) <= cols[name]:
            rows.append(("entity", name, "key_unique", False, f"{','.join(e.key)}: no such table or column"))
            continue
        dup = frames[name].agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*e.key))).alias("d"))
        grains.append(dup.select(F.lit("entity").alias("kind"), F.lit(name).alias("object"),
                                 F.lit("key_unique").alias("check"),
                                 F.when(F.col("d") == 0, "PASS").otherwise("WARN").alias("status"),
                                 F.concat(F.lit(f"{','.join(e.key)}: "), F.col("d").cast("string"),
                                          F.lit(" rows beyond the first")).alias("detail")))
    static = spark.createDataFrame(
        [(k, n, c, "PASS" if ok else "FAIL", d) for k, n, c, ok, d in rows],
        "kind string, object string, check string, status string, detail string")
    out = static
    for g in grains:
        out = out.unionByName(g)
    return out


def catalog_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the semantic catalog against the warehouse tables and their data."""
    return build_catalog_validate(spark, marketplace_frames(spark, source_dir), MARKETPLACE)
