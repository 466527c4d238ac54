"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint: a bit is set when more than half of the
text's word shingles have it set in their XXH64. Texts whose fingerprints differ
in at most ``max_bits`` bits are linked, and links are followed to groups.

The search is exact. Fingerprints that differ in at most d bits agree on at
least one choice of blocks of their bits, so each fingerprint is routed once per
choice to the fingerprints with the same blocks. There they are sorted by their
rank in the Gray code, which puts similar ones side by side, and cut into leaves
of bounded size. A leaf's upper node holds the bits that all its members share;
two leaves are compared only when the differences accumulated over the shared
bits of both leave room for a link. A crowded route becomes many leaves, and
so many tasks. Leaves report one link per pair of linked clusters, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import documents, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
LEAF = 256
ROUTE_ROWS = 4096
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42)
                  for i in range(at, min(total, at + SHINGLES_AT_ONCE))]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """Columns ``id`` and ``fp``, one row per row of ``docs``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(key).alias("id"), of(F.col(text).cast("binary")).alias("fp"))


def block_masks(count: int, max_bits: int) -> list[int]:
    """Bit masks such that any two values within ``max_bits`` bits agree under at least one.

    The bits are cut into blocks; ``max_bits`` differences touch at most as many
    blocks, so the others agree. More blocks make longer common parts: they are
    added while the expected number of values per common part is above
    ``ROUTE_ROWS``.
    """
    for blocks in range(max_bits + 1, max_bits + 5):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        equal = blocks - max_bits
        if count >> (64 * equal // blocks) <= ROUTE_ROWS:
            break
    return [sum(c) - (1 << 64) * (sum(c) >> 63) for c in combinations(parts, equal)]


def gray_rank(value: Column) -> Column:
    """Position of a 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of differing bits of every pair of 64-bit values."""
    return np.bitwise_count((left[:, None] ^ right[None, :]).view(np.uint64))


def clusters(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each member, the first member that it is linked to, directly or through others."""
    label = np.arange(len(members))
    near = apart(members, members) <= max_bits
    if np.count_nonzero(near) == len(members):
        return members
    while True:
        lower = np.where(near, label[None, :], len(members)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return members[label]
        label = lower


def leaves(rows: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Cut sorted (route, part, rank, fp) rows into leaves of one route and part."""
    rest = None

    def cut(frame: pd.DataFrame, last: bool) -> tuple[pd.DataFrame, pd.DataFrame]:
        route, part = frame.route.to_numpy(), frame.part.to_numpy()
        change = (route[1:] != route[:-1]) | (part[1:] != part[:-1])
        starts = np.flatnonzero(np.append(True, change)) if len(frame) else np.array([], int)
        ends = np.append(starts[1:], len(frame))
        out, fps, done = [], frame.fp.to_numpy(), 0
        for a, b in zip(starts, ends):
            for i in range(a, b, LEAF):
                j = min(b, i + LEAF)
                if j == len(frame) and not last:
                    break
                done, own = j, fps[i:j]
                same = ~(np.bitwise_or.reduce(own) ^ np.bitwise_and.reduce(own))
                out.append((frame.route[i], frame.part[i], frame["rank"][i], own, clusters(own, max_bits), same))
        table = pd.DataFrame(out, columns=["route", "part", "rank", "members", "heads", "same"])
        return table, frame[done:].reset_index(drop=True)

    for batch in rows:
        frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        table, rest = cut(frame, last=False)
        yield table
    if rest is not None and len(rest):
        yield cut(rest, last=True)[0]


def links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all values of ``fp`` (distinct) within ``max_bits`` bits."""
    masks = block_masks(values.count(), max_bits)
    routes = F.explode(F.array(*[F.struct(F.lit(i).alias("route"), F.col("fp").bitwiseAND(F.lit(m)).alias("part"))
                                 for i, m in enumerate(masks)]))
    routed = values.select("fp", gray_rank(F.col("fp")).alias("rank"), routes.alias("r")).select("r.*", "rank", "fp")
    order = ["route", "part", "rank"]
    nodes = stored(
        routed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
            lambda rows: leaves(rows, max_bits),
            "route int, part long, rank long, members array<long>, heads array<long>, same long"), "leaves")
    inner = nodes.select(F.inline(F.arrays_zip("members", "heads"))).toDF("a", "b").where("a <> b")

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def between(ma: pd.Series, ha: pd.Series, mb: pd.Series, hb: pd.Series) -> pd.Series:
        out = []
        for a, x, b, y in zip(ma, ha, mb, hb):
            i, j = np.nonzero(apart(a, b) <= max_bits)
            out.append([{"a": int(p), "b": int(q)} for p, q in set(zip(x[i].tolist(), y[j].tolist()))])
        return pd.Series(out)

    left, right = nodes.alias("l"), nodes.alias("r")
    differing = F.bit_count(F.element_at("l.members", 1).bitwiseXOR(F.element_at("r.members", 1))
                            .bitwiseAND(F.col("l.same")).bitwiseAND(F.col("r.same")))
    pairs = left.join(right, (F.col("l.route") == F.col("r.route")) & (F.col("l.part") == F.col("r.part"))
                      & (F.col("l.rank") < F.col("r.rank")) & (differing <= max_bits))
    outer = pairs.select(F.inline(between("l.members", "l.heads", "r.members", "r.heads")))
    return inner.union(outer.where("a <> b")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: nodes share a root when a chain of edges (a, b) joins them.

    In each round every node moves to the neighbour (or itself) that comes first
    in a random order, and the edges move along. About half of the nodes
    disappear per round, chains included.
    """
    edges, roots, turn = stored(edges, "edges"), None, 0
    while not edges.isEmpty():
        turn += 1
        first = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("to"))
        both = edges.union(edges.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.min(first("b")).alias("n"))
                       .select(F.col("a").alias("at"), F.least(first("a"), F.col("n"))["to"].alias("to")), "moves")
        if roots is None:
            roots = moves.toDF("node", "root")
        else:
            roots = stored(roots.join(moves, roots["root"] == moves["at"], "left")
                           .select("node", F.coalesce("to", "root").alias("root")), "roots")
        a, b = moves.toDF("a", "x"), moves.toDF("b", "y")
        edges = stored(edges.join(a, "a").join(b, "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    return edges.toDF("node", "root") if roots is None else roots


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its key, ``fp``, the group's smallest key and ``group``.

    ``group`` is a fingerprint that names the group. NULL texts count as empty;
    empty texts have fingerprint 0. Rows with a NULL key take part: the smallest
    key of their group ignores them, and is NULL only when no row has a key.
    Repeated rows stay. Other columns of ``docs`` are not read.
    """
    marked = stored(fingerprints(docs, key, text, shingle_words), "fingerprints")
    values = stored(marked.groupBy("fp").agg(F.min("id").alias("least")), "values")
    roots = connected(links(values.select("fp"), max_bits))
    named = values.join(roots, values["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("group"))
    smallest = named.groupBy("group").agg(F.min("least").alias("smallest"))
    groups = stored(named.join(smallest, "group").select(F.col("fp").alias("value"), "group", "smallest"), "groups")
    return marked.join(groups, marked["fp"] == groups["value"]).select(
        F.col("id").alias(key), "fp", F.col("smallest").alias("component_id"), "group")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, one per near-duplicate group: that with the smallest key.

    Of rows that share this key the least in column order stays. A key that
    stands on several texts counts in the group of each: rows find their group by
    fingerprint.
    """
    groups = near_duplicate_groups(docs, key, text, shingle_words, max_bits)
    keep = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).select(
        F.col(key).alias("k"), F.col("fp").alias("f"), "group").distinct()
    rows = fingerprints(docs.select(F.struct("*").alias("row"), F.col(text).alias("t")), "row", "t", shingle_words)
    found = rows.join(keep, (rows["fp"] == keep["f"]) & rows[f"id.{key}"].eqNullSafe(keep["k"]))
    return found.groupBy("group").agg(F.min("id").alias("row")).select("row.*")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, source_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
