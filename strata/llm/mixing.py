"""Mixing sources to target weights by copying or leaving out whole documents.

A source that is to supply t of its s words needs t/s copies of each document on
average. The whole part is taken as it is; fractional parts are rounded in
dependence on each other. Two documents meet, and words are moved from one
to the other, in a random direction with chances that keep every expected number
of copies, until one of the two is whole. The source's total of words never
changes. Blocks of documents are rounded at the same time; each leaves at most one
fraction, and these meet again, many blocks at a time, until one is left of each
source. It is rounded together with the one other document that then brings the
total nearest to the target.

All choices follow from hashes of the documents' keys: reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import documents, stored

WEIGHTS = (5, 2, 1)
VOLUME = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 2000
BLOCKS_TOGETHER = 256
WORD = r"[^\x20\x09-\x0D]+"

BLOCK = "source_rank int, blocks long, block long, id long, size long, share double, chance double, whole int"


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME,
            most: float = MOST_COPIES) -> DataFrame:
    """Add ``source_rank`` and ``target`` to one row per source with its ``source_size``.

    Sources, in code point order with NULL last, weigh ``weights``, repeating, and
    share ``volume`` times all sizes. A target stops at ``most`` times its source's
    size; what is cut off goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = stored(sizes.withColumn("source_rank", F.row_number().over(order)).withColumn(
        "weight", F.element_at(cycle, ((F.col("source_rank") - 1) % len(weights) + 1).cast("int"))), "sources")
    full = most * F.col("source_size") / F.col("weight")
    level, before = 0.0, -1.0
    while level > before:
        before, free = level, full > level
        r = ranked.agg(F.sum("source_size").alias("all"), F.sum(F.when(~free, most * F.col("source_size"))).alias("cut"),
                       F.sum(F.when(free, F.col("weight"))).alias("weight")).first()
        if r["weight"]:
            level = max(level, (volume * (r["all"] or 0) - (r["cut"] or 0)) / r["weight"])
    return ranked.withColumn("target", F.when(full > level, F.lit(level) * F.col("weight"))
                             .otherwise(most * F.col("source_size")).cast("double")).drop("weight")


def rounded(block: pd.DataFrame) -> pd.DataFrame:
    """Round the fractional ``share`` of each document to ``whole``, 0 or 1.

    The one left over gets -1, unless this is the source's only block.
    """
    block = block.sort_values(["size", "chance", "id"], ascending=[False, True, True], ignore_index=True)
    sizes, chances = block["size"].tolist(), block["chance"].tolist()
    shares, whole, held = block["share"].tolist(), [-1] * len(block), None
    for new in range(len(block)):
        if held is None:
            held = new
            continue
        a, b, p, q = sizes[held], sizes[new], shares[held], shares[new]
        fill, drain = (1 - p) * a, p * a
        give, take = q * b, (1 - q) * b
        up, down = min(fill, give), min(drain, take)
        if chances[new] * (up + down) < down:
            shares[held], shares[new] = p + up / a, q - up / b
            ended = [(held, 1)] * (fill <= give) + [(new, 0)] * (give <= fill)
        else:
            shares[held], shares[new] = p - down / a, q + down / b
            ended = [(held, 0)] * (drain <= take) + [(new, 1)] * (take <= drain)
        for i, value in ended:
            whole[i] = value
        left = [i for i in (held, new) if whole[i] < 0]
        held = left[0] if left else None
    if held is not None and block["blocks"].iloc[0] == 1:
        change = [0] + [s if w == 0 else -s for s, w in zip(sizes, whole)]
        change[held + 1] = 0
        whole[held], turned = min(((r, i) for r in (0, 1) for i in range(len(change))),
                                  key=lambda x: abs((x[0] - shares[held]) * sizes[held] + change[x[1]]))
        if change[turned]:
            whole[turned - 1] = 1 - whole[turned - 1]
    return block.assign(share=shares, whole=np.array(whole, "int32"))


def copies(docs: DataFrame, size: Column | str = "size", key: str = "doc_id", source: str = "source",
           weights: Sequence[float] = WEIGHTS, volume: float = VOLUME) -> DataFrame:
    """``docs`` as ``row``, with ``size``, ``source_size``, ``target`` and ``copies`` (0 to 2).

    A row of size 0 has no part in any total and stays once. Repeated rows are
    rounded each on their own.
    """
    size = F.col(size) if isinstance(size, str) else size
    rows = stored(docs.select(F.struct("*").alias("row"), size.cast("long").alias("size"), F.col(source).alias("source"),
                              F.monotonically_increasing_id().alias("id")), "rows")
    counted = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = stored(targets(counted, weights, volume), "targets")
    of = sources.withColumnRenamed("source", "s")
    joined = rows.select("id", "size", "source", F.xxhash64(f"row.{key}", "size").alias("hash")).join(
        of, F.col("source").eqNullSafe(F.col("s")))
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    whole = F.floor(share).cast("int")
    split = F.ceil(F.col("n") / BLOCK_ROWS)
    table = stored(joined.select(
        "source_rank", split.alias("blocks"), F.pmod("hash", split).alias("block"), "id", "size", (share - whole).alias("share"),
        (F.pmod(F.xxhash64("hash"), F.lit(1 << 40)) / float(1 << 40)).alias("chance"), whole.alias("whole")), "shares")
    extra = table.where("share = 0").select("id", F.lit(0).alias("extra"))
    left = table.where("share > 0").withColumn("whole", F.lit(-1))
    while not left.isEmpty():
        done = stored(left.groupBy("source_rank", "block").applyInPandas(rounded, BLOCK), "rounded")
        extra = extra.union(done.where("whole >= 0").select("id", F.col("whole").alias("extra")))
        left = done.where("whole < 0").withColumns({
            "blocks": F.ceil(F.col("blocks") / BLOCKS_TOGETHER), "block": F.floor(F.col("block") / BLOCKS_TOGETHER),
            "chance": F.pmod(F.xxhash64("chance"), F.lit(1 << 40)) / float(1 << 40)})
    number = table.select("id", "whole", "source_rank").join(extra, "id").select(
        F.col("id").alias("at"), (F.col("whole") + F.col("extra")).alias("copies"), "source_rank")
    return rows.join(number, rows["id"] == number["at"]).join(
        sources.select("source_rank", "source_size", "target"), "source_rank").select(
        "row", "size", "source_size", "target", "copies")


def word_count(text: str = "text"):
    """Words of a text: runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    found = copies(docs, word_count(text), key, source)
    return found.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = documents(spark, source_dir).select("doc_id", "source", word_count().alias("words"))
    return copies(docs, "words").select("row.doc_id", "size", "source_size", "target",
                                        (F.col("size") * F.col("copies")).alias("taken"))
