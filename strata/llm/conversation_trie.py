"""A prefix tree of conversations, built by cutting them at half depth.

What starts alike is stored (and can be computed) once. The tree follows the layout of
van Emde Boas: sequences are cut at half depth; the part above the cut gets a name, equal
parts the same; the tree above and the forests below, whose roots carry these names, are
built the same way, all at the same time. So the prefixes of a sequence of n turns
are named by at most log2(n) names each, whatever lies between, and no task has to
walk along a whole conversation. Totals go the other way: trees of one turn are
grafted onto each other, then those of two, four and more, and each graft carries the
totals of the forests below a cut to the nodes above it.

A name is 128 bits, the exclusive or of hashes of the turns with their places, so
that the names of two parts give that of both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.operators.ordering import positions

WORD = r"[^\x20\x09-\x0D]+"
#: Conversations that start with turns of the first one of their family.
FAMILY = 20
SHARED = 4
IDS_A_ROW = 1000

NODE = ["depth", "a", "b"]


def turns(conversations: DataFrame) -> DataFrame:
    """Turns as ``seq``, ``place`` (from 1), two hashes of role and text, and ``words``.

    NULL roles and texts are empty, NULL turns come first; turns with one number are ordered by
    their hashes. Rows without ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").alias("seq"), "turn", F.xxhash64(F.lit(1), role, text).alias("h1"),
        F.xxhash64(F.lit(2), text, role).alias("h2"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    return positions(rows, ["seq"], ["turn", "h1", "h2"]).select("seq", F.col("_pos").alias("place"), "h1", "h2", "words")


def branched(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace the first turns of every conversation by those of the first one of its family.

    A conversation's id tells how many turns it takes over, 0 to 3. Returns the turns with their
    conversation's ``length`` and the lengths of all conversations, of those without turns too.
    """
    taken = F.crc32(F.col("seq").cast("string").cast("binary")) % SHARED
    lengths = rows.groupBy("seq").agg(F.max("place").alias("own"))
    heads = lengths.select(F.col("seq").alias("head"), F.col("own").alias("there"))
    convs = stored(lengths.withColumn("taken", taken).withColumn("head", F.col("seq") - F.col("seq") % FAMILY).join(heads, "head", "left").select(
        "seq", "head", "taken", F.least("taken", F.coalesce("there", F.lit(0))).alias("got"), "own").withColumn(
        "length", F.greatest(F.col("own") - F.col("taken"), F.lit(0)) + F.col("got")), "lengths")
    own = rows.where(F.col("place") > taken).join(convs.select("seq", "taken", "got", "length"), "seq").select(
        "seq", (F.col("place") - F.col("taken") + F.col("got")).alias("place"), "h1", "h2", "words", "length")
    first = rows.where(F.col("place") < SHARED).withColumnRenamed("seq", "head")
    inherited = convs.where("got > 0").select("seq", "head", "got", "length").join(first, "head").where("place <= got").select(
        "seq", "place", "h1", "h2", "words", "length")
    return own.union(inherited), convs.select("seq", "length")


def paths(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """The node (``depth``, ``a``, ``b``) and its parent (``up_a``, ``up_b``) for every prefix of every sequence, the empty one included."""
    at = F.col("place") - 1
    turn = stored(rows.select("seq", at.alias("at"), "length", "words", F.xxhash64(at, "h1", "h2").alias("a"),
                              F.xxhash64("h2", at, "h1").alias("b")), "turns")
    # The part above a cut: blocks of 1, 2, 4, ... turns that turns of the same sequence follow.
    levels = F.expr("filter(sequence(0, length(bin(length))), "
                    "k -> shiftright(at, k) % 2 = 0 and shiftleft(shiftright(at, k) + 1, k) < length)")
    above = turn.select("seq", "at", "a", "b", F.explode(levels).alias("level")).groupBy(
        "seq", "level", F.expr("shiftright(at, level)").alias("block")).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    # Below a cut everything starts with the part above it.
    cuts = F.expr("filter(sequence(0, length(bin(at))), k -> shiftright(at, k) % 2 = 1)")
    before = turn.select("seq", "at", F.explode(cuts).alias("level")).withColumn("block", F.expr("shiftright(at, level) - 1")).join(
        above, ["seq", "level", "block"]).select("seq", "at", "a", "b")
    unknown = F.lit(None).cast("long")
    named = turn.select("seq", "at", "a", "b", F.col("a").alias("own_a"), F.col("b").alias("own_b"), "words", "length").union(
        before.select("*", unknown, unknown, unknown, unknown)).groupBy("seq", "at").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("own_a").alias("own_a"), F.max("own_b").alias("own_b"),
        F.max("words").alias("words"), F.max("length").alias("length"))
    zero = F.lit(0).cast("long")
    roots = lengths.select("seq", zero.alias("depth"), zero.alias("a"), zero.alias("b"), unknown.alias("up_a"), unknown.alias("up_b"),
                           zero.alias("words"), (F.col("length") == 0).alias("ends"))
    return roots.union(named.select("seq", (F.col("at") + 1).alias("depth"), "a", "b", F.expr("a ^ own_a"), F.expr("b ^ own_b"), "words",
                                    F.col("length") == F.col("at") + 1))


def subtree_totals(nodes: DataFrame, path: DataFrame, values: list[str], deepest: int) -> DataFrame:
    """Sums of ``values`` over the subtree of every node, as ``depth``, ``a``, ``b`` and the sums.

    After round k, trees of 2^k levels are complete. The next round grafts those that start at
    the middle of twice that depth onto the leaf above them, and adds their totals to
    all nodes above, which are prefixes of any sequence that passes.
    """
    sums = [F.sum(v).alias(v) for v in values]
    found = nodes.select("seq", *NODE, "up_a", "up_b", *values)
    steps = path.select("seq", *NODE, "up_a", "up_b")
    half = 1
    while half <= deepest:
        forests = found.where(F.col("depth") % (2 * half) == half).groupBy((F.col("depth") - 1).alias("leaf"), "up_a", "up_b").agg(
            F.min("seq").alias("seq"), *sums).select("seq", F.floor(F.col("leaf") / half).alias("block"), *values)
        above = steps.withColumn("block", F.floor(F.col("depth") / half)).where("block % 2 = 0")
        added = forests.join(above, ["seq", "block"]).groupBy(*NODE, "up_a", "up_b").agg(F.min("seq").alias("seq"), *sums)
        found = found.union(stored(added.select(found.columns), "grafted"))
        half *= 2
    return found.groupBy(*NODE).agg(*sums)


def listed(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join ids of one node that follow each other, at most ``IDS_A_ROW`` to a row."""
    for batch in rows:
        run = (batch[NODE] != batch[NODE].shift()).any(axis=1).cumsum()
        part = batch.groupby([run, batch.index // IDS_A_ROW], sort=False)
        yield part.agg(depth=("depth", "first"), a=("a", "first"), b=("b", "first"), first=("seq", "first"),
                       ids=("seq", lambda s: ",".join(map(str, s.tolist())))).reset_index(drop=True)


def hashed(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each node, whose rows come in order."""
    node, sha = None, None
    for batch in rows:
        out = []
        for depth, a, b, ids in zip(batch.depth, batch.a, batch.b, batch.ids):
            if (depth, a, b) != node:
                if node:
                    out.append((*node, sha.hexdigest()))
                node, sha = (depth, a, b), hashlib.sha256(ids.encode())
            else:
                sha.update(b"," + ids.encode())
        yield pd.DataFrame(out, columns=[*NODE, "ends_sha256"]).astype(dict.fromkeys(NODE, "int64"))
    if node:
        yield pd.DataFrame([(*node, sha.hexdigest())], columns=[*NODE, "ends_sha256"])


def end_digests(path: DataFrame) -> DataFrame:
    """The hash of the ids of all sequences that end at a node, ascending. Long lists are streamed, never held."""
    order = [*NODE, "seq"]
    rows = path.where("ends").select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        listed, "depth long, a long, b long, first long, ids string")
    return rows.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInPandas(
        hashed, "depth long, a long, b long, ends_sha256 string")


def prefix_tree(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row per distinct prefix of the sequences.

    ``rows`` has ``seq``, ``place`` (gapless from 1), ``h1``, ``h2``, ``words`` and the sequence's ``length``;
    ``lengths`` lists all sequences. ``saved_tokens`` tells the words that need not be
    stored again below a node. No sequences, no nodes.
    """
    path = stored(paths(rows, lengths), "paths")
    nodes = path.groupBy(*NODE).agg(F.min("seq").alias("seq"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
                                    F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                   .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(nodes, path, ["n_leaves", "saved_tokens"], deepest)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("seq").alias("parent_seq"))
    nobody = hashlib.sha256().hexdigest()
    return nodes.drop("n_leaves", "saved_tokens").join(totals, NODE).join(end_digests(path), NODE, "left").join(
        parents, ["depth", "up_a", "up_b"], "left").select(
        "seq", "depth", "parent_seq", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))


def conversation_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prefix tree of all conversations, each of which starts with turns of the first one of its family."""
    rows, lengths = branched(stored(turns(spark.read.parquet(f"{source_dir}/conversations.parquet")), "placed"))
    return prefix_tree(rows, lengths).withColumnsRenamed({"seq": "conv_id", "parent_seq": "parent_conv_id"})
