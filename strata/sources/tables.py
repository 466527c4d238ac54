"""Source tables of the marketplace warehouse and their declared schemas.

Sources are always read with an explicit schema (never inferred), so that a
changed file fails loudly instead of silently changing types. Parquet scans
keep column pruning and filter pushdown, because every plan selects only the
columns it needs from these frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, FloatType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, B, TS = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "market_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "buyers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", D),
        ("product_description_length", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "leads": _schema(
        ("mql_id", S), ("first_contact_date", S), ("landing_page_id", S), ("origin", S)),
    "closed_deals": _schema(
        ("mql_id", S), ("seller_id", S), ("sdr_id", S), ("sr_id", S), ("won_date", S),
        ("business_segment", S), ("lead_type", S), ("lead_behaviour_profile", S),
        ("has_company", B), ("has_gtin", B), ("average_stock", S), ("business_type", S),
        ("declared_product_catalog_size", D), ("declared_monthly_revenue", S)),
    "order_changes": _schema(
        ("change_seq", L), ("op", S), ("order_id", S), ("order_status", S), ("order_total", D),
        ("changed_at", TS), ("captured_at", TS)),
    "question_log": _schema(
        ("request_id", L), ("user_id", L), ("user_email", S), ("asked_at", TS), ("question", S),
        ("category", S), ("status", S), ("cache_hit", B), ("latency_ms", D),
        ("bytes_scanned", L), ("tokens_in", I), ("tokens_out", I),
        ("stage_ms", StructType([StructField(f"{s}_ms", D, True) for s in
                                 ("route", "ground", "compile", "execute", "answer")]))),
    "audit_log": _schema(
        ("event_id", S), ("event_type", S), ("run_id", S), ("source_name", S), ("table_name", S),
        ("actor", S), ("severity", S), ("event_detail", S), ("occurred_at", TS)),
    "embeddings": _schema(("vec_id", L), ("embedding", ArrayType(FloatType(), True)), ("label", I)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
    "customer": _schema(
        ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S)),
    "supplier": _schema(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D)),
    "part": _schema(
        ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I), ("p_retailprice", D)),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D), ("o_orderdate", TS),
        ("o_orderpriority", S)),
    "lineitem": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", D),
        ("l_extendedprice", D), ("l_discount", D), ("l_tax", D), ("l_returnflag", S), ("l_linestatus", S),
        ("l_shipdate", TS)),
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "region": _schema(("r_regionkey", I), ("r_name", S)),
}

# Primary keys of the source tables (used by staging, gates and merges).
PRIMARY_KEYS: dict[str, list[str]] = {
    "market_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
    "buyers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "leads": ["mql_id"],
    "closed_deals": ["mql_id"],
    "order_changes": ["change_seq"],
    "question_log": ["request_id"],
    "audit_log": ["event_id"],
}

# The twelve tables of the marketplace warehouse, in registry order.
WAREHOUSE_TABLES = list(PRIMARY_KEYS)

# The nine marketplace and marketing extracts loaded by a full batch run.
EXTRACT_TABLES = ["market_orders", "order_items", "order_payments", "order_reviews", "buyers",
                  "sellers", "products", "leads", "closed_deals"]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """Lazy accessor for the source tables of one folder: ``Sources(spark, d).market_orders``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_source(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def delivered(self, name: str) -> DataFrame:
        """The table as its file has it, with whatever columns and types came, for checks of just these."""
        return self.spark.read.parquet(table_path(self.source_dir, name))
