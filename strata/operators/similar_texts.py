"""Similar texts by the cosine of their character trigram counts.

Texts are dealt to blocks, and every two blocks meet in one group, where a matrix product
compares all their texts. A task holds two blocks at a time, however many texts
there are or resemble each other. Work grows with the square of the number of distinct texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Means over all blocks; long texts make blocks of fewer texts.
TEXTS_PER_BLOCK = 1_000
CHARACTERS_PER_BLOCK = 2_000_000
GRAMS_AT_ONCE = 4_096
NO_CHARACTER = 0x1FFFFF     # above all code points


def gram_codes(text: str) -> np.ndarray:
    """Each 3-character substring as a number; a text shorter than 3 is one gram, itself."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    if len(points) < 3:
        points = np.append(points, np.full(3 - len(points), NO_CHARACTER))
    return points[:-2] << 42 | points[1:-1] << 21 | points[2:]


def cosines(texts: list[str], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of the trigram counts of each text in ``left`` with each in ``right`` (positions in ``texts``)."""
    codes = [gram_codes(t) for t in texts]
    sizes = [len(c) for c in codes]
    vocabulary, gram = np.unique(np.concatenate(codes), return_inverse=True)
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], np.repeat(np.arange(len(texts)), sizes)[order]
    exact = np.float32 if max(sizes) < 4_096 else np.float64     # sums of products stay whole numbers below 2^24
    dot, squares = np.zeros((len(left), len(right))), np.zeros(len(texts))
    for start in range(0, len(vocabulary), GRAMS_AT_ONCE):
        width = min(GRAMS_AT_ONCE, len(vocabulary) - start)
        a, b = np.searchsorted(gram, [start, start + width])
        counts = np.bincount(owner[a:b] * width + gram[a:b] - start, minlength=len(texts) * width) \
            .reshape(len(texts), width).astype(exact)
        dot += counts[left] @ counts[right].T
        squares += np.einsum("ij,ij->i", counts, counts)
    norm = np.sqrt(squares)
    return dot / (norm[left][:, None] * norm[right])


def pairs_of(near: np.ndarray, cosine: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    i, j = np.nonzero(near)
    return pd.DataFrame({"a": left[i], "b": right[j], "cosine": cosine[i, j]})


def links_of(near: np.ndarray, cosine: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """At most one link per text, which together connect the same texts as all pairs do."""
    group = np.arange(len(right))
    for row in near:
        met = np.unique(group[row])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    i = np.flatnonzero(near.any(axis=1))
    j = np.flatnonzero(group != np.arange(len(right)))
    return pd.DataFrame({"a": np.concatenate([left[i], right[j]]),
                         "b": np.concatenate([right[group[near[i].argmax(axis=1)]], right[group[j]]])})


def _meet(texts: DataFrame, threshold: float, found: Callable, schema: str) -> DataFrame:
    """``found`` for every two blocks of ``texts`` (id, text, kind); only texts of one kind are compared."""
    count, characters = texts.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(count // TEXTS_PER_BLOCK, characters // CHARACTERS_PER_BLOCK) + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .select("id", "text", "kind", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, block = rows["id"].to_numpy(), rows["block"].to_numpy()
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not (len(left) and len(right)):
            return pd.DataFrame()
        cosine = cosines(rows["text"].tolist(), left, right)
        near = cosine >= threshold
        return found(np.triu(near, 1) if low == high else near, cosine, ids[left], ids[right])

    return dealt.repartition(4 * blocks, "low", "high").groupBy("low", "high", "kind").applyInPandas(compare, schema)


def similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """(a, b, cosine): ids of every two ``texts`` (id, text, kind) of one kind with cosine >= threshold, once."""
    return _meet(texts, threshold, pairs_of, "a long, b long, cosine double")


def similar_links(texts: DataFrame, threshold: float) -> DataFrame:
    """(a, b): links that connect the same texts as ``similar_pairs``, without naming every pair of a large group."""
    return _meet(texts, threshold, links_of, "a long, b long")
