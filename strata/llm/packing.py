"""Packing token sequences of bounded length with as little padding as possible.

How many pieces there are of each length is all that a good packing depends on,
and that histogram is small however large the corpus. A packing is a choice of
configurations (how many pieces of each length share a sequence) and how often
each is used. The fractional problem, a linear program with one constraint per
length, is solved by multiplicative weights: lengths that are poorly covered
become dear, and a knapsack over the prices finds the next configuration. Whole
multiples of the configurations are kept, and the few pieces left over are packed
best fit, longest first. Spark then ranks the pieces of each length and gives
every rank its place.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import documents, stored
from strata.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
ROUNDS = 400
STEP = 0.2

Packing = list[tuple[dict[int, int], int]]


def best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Counter:
    """The multiset of lengths within ``capacity`` that has the greatest total price."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        worth = best[room - lengths[:fits]] + prices[:fits]
        top = int(worth.argmax())
        if worth[top] > best[room - 1]:
            best[room], choice[room] = worth[top], top
        else:
            best[room] = best[room - 1]
    chosen, room = Counter(), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            length = int(lengths[choice[room]])
            chosen[length] += 1
            room -= length
    return chosen


def fractional_packing(histogram: dict[int, int], capacity: int) -> list[tuple[Counter, float]]:
    """Configurations and how often to use them so that every length is covered about once."""
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths], float)
    at = {int(n): i for i, n in enumerate(lengths)}
    weights, covered, used = np.ones(len(lengths)), np.zeros(len(lengths)), defaultdict(float)
    for _ in range(ROUNDS):
        found = best_configuration(lengths, weights / counts, capacity)
        where = np.array([at[n] for n in found])
        share = np.array([found[n] for n in found]) / counts[where]
        times = 1 / share.max()
        used[tuple(sorted(found.items()))] += times
        covered[where] += times * share
        weights[where] *= np.exp(-STEP * times * share)
        weights /= weights.max()
    scale = max(1.0, float(np.average(covered, weights=counts * lengths)))
    return [(Counter(dict(c)), times / scale) for c, times in used.items()]


def best_fit(left: dict[int, int], capacity: int) -> Packing:
    """Longest first, each piece into the fullest sequence with room; equal sequences move together."""
    by_room: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room = next((r for r in range(length, capacity) if by_room.get(r)), None)
            if room is None:
                each = min(capacity // length, count)
                made = count // each
                by_room[capacity - each * length].append(({length: each}, made))
                count -= each * made
            else:
                config, made = by_room[room].pop()
                each = min(room // length, count)
                now = min(made, count // each)
                if made > now:
                    by_room[room].append((config, made - now))
                by_room[room - each * length].append((config | {length: config.get(length, 0) + each}, now))
                count -= each * now
    return [x for group in by_room.values() for x in group]


def packing(histogram: dict[int, int], capacity: int) -> Packing:
    """Configurations with whole numbers of uses that hold exactly the pieces of ``histogram``."""
    left, out = dict(histogram), []
    if left:
        for config, times in sorted(fractional_packing(histogram, capacity), key=lambda x: -x[1]):
            whole = min([int(times), *(left[n] // k for n, k in config.items())])
            if whole:
                out.append((dict(config), whole))
                for n, k in config.items():
                    left[n] -= k * whole
    return out + best_fit({n: k for n, k in left.items() if k}, capacity)


def places(packed: Packing) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, which ranks of its pieces go where: length, first and end rank, pieces a sequence, first sequence, first offset."""
    rank, sequence, out = Counter(), 0, []
    for config, times in packed:
        offset = 0
        for length, each in config.items():
            out.append((length, rank[length], rank[length] + each * times, each, sequence, offset))
            rank[length] += each * times
            offset += each * length
        sequence += times
    return out


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies.

    Every length must be from 1 to ``capacity``. Repeated rows are pieces of
    their own. No pieces give no rows.
    """
    spark = pieces.sparkSession
    rows = stored(pieces.select(F.struct("*").alias("row"), F.col(length).cast("int").alias("n"),
                                F.monotonically_increasing_id().alias("id")), "pieces")
    ids = rows.select("id", "n", F.shiftright("id", 33).alias("part"))
    counts = stored(ids.groupBy("part", "n").count(), "lengths")
    histogram = {r["n"]: r["k"] for r in counts.groupBy("n").agg(F.sum("count").alias("k")).collect()}
    table = spark.createDataFrame(places(packing(histogram, capacity)),
                                  "n int, first long, end long, each long, sequence long, start long")
    before = Window.partitionBy("n").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = counts.select("part", "n", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skipped"))
    within = F.row_number().over(Window.partitionBy("part", "n").orderBy("id")) - 1
    ranked = ids.withColumn("k", within).join(skipped, ["part", "n"]).select("id", "n", (F.col("k") + F.col("skipped")).alias("rank"))
    nth = F.col("rank") - F.col("first")
    put = ranked.join(F.broadcast(table), (ranked["n"] == table["n"]) & F.col("rank").between(F.col("first"), F.col("end") - 1)).select(
        F.col("id").alias("at"), (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("start") + nth % F.col("each") * table["n"]).alias("offset"))
    return rows.join(put, rows["id"] == put["at"]).select("row.*", "sequence_id", "offset")


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each text's token ids with ``end_id`` after them, cut only where longer than ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit ids. NULL texts count as empty
    and give the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end, most = np.array([end_id], "<u4").tobytes(), 4 * capacity

    @F.pandas_udf("array<binary>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(definition.value)
        for batch in batches:
            whole = (encode(t) + end for t in batch)
            yield pd.Series([[ids[i:i + most] for i in range(0, len(ids), most)] for ids in whole])

    pieces = docs.select(F.col(key), F.posexplode(cut(text)).alias("piece", "ids"))
    return pieces.select(key, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                         (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 2048 tokens."""
    return packed_digest(documents(spark, source_dir))


def packed_digest(docs: DataFrame) -> DataFrame:
    """Where the pieces of ``docs`` lie, with a checksum in place of their ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer_file)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
