"""Contiguous shards of nearly equal byte size.

Rows are sorted by key across partitions. The partitions' totals give every
partition the number of bytes before it, and with the running sums inside the
partitions every row its place on one line of bytes, which is cut at equal
distances. A row belongs to the shard that holds its middle, so a shard misses
its share by at most half a row at either end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import documents, stored

SHARDS = 16


def text_bytes(text: str = "text"):
    """UTF-8 bytes of a text and one for its end; NULL has only the end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shards(docs: DataFrame, count: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as ``row``, with ``size``, ``shard`` (0 to count-1) and ``slot``, gapless from 0 in each shard.

    NULL keys come first; rows of one key are ordered by their text's hash. With
    fewer rows than shards some shards stay empty.
    """
    order = [f"row.{key}", "tie", "place"]
    rows = stored(docs.select(F.struct("*").alias("row"), text_bytes(text).alias("size"), F.xxhash64(text).alias("tie"),
                              F.monotonically_increasing_id().alias("place"))
                  .repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("row", "size", F.monotonically_increasing_id().alias("id")), "sorted")
    part, nth = F.shiftright("id", 33), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = rows.select("id", "size", part.alias("part"))
    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(sizes.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", "bytes", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")), "totals")
    total = parts.agg(F.sum("bytes")).first()[0] or 1
    running = F.sum("size").over(Window.partitionBy("part").orderBy("id"))
    middle = F.col("bytes_before") + F.col("end") - F.col("size") / 2
    cut = sizes.withColumn("end", running).join(F.broadcast(parts), "part").select(
        F.least(F.floor(middle * count / total), F.lit(count - 1)).cast("int").alias("shard"), "id",
        (F.col("rows_before") + nth).alias("at"))
    cuts = cut.groupBy("shard").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("at").alias("first_at"))
    placed = rows.withColumn("part", part).join(F.broadcast(parts), "part").join(
        F.broadcast(cuts), F.col("id").between(F.col("first"), F.col("last")))
    return placed.select("row", "size", "shard", (F.col("rows_before") + nth - F.col("first_at")).alias("slot"))


def write_shards(docs: DataFrame, path: str, count: int = SHARDS, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` under ``path``, one folder ``shard=N`` for each shard."""
    shards(docs, count, key, text).select("row.*", "shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of about equal bytes."""
    placed = shards(documents(spark, source_dir).select("doc_id", "text"))
    return placed.select("row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
