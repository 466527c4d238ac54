"""Exact dense-vector nearest neighbours for a set of query vectors.

Candidates stay distributed; the query vectors travel to every task in
bounded chunks (the chunk size is checked, and more queries simply mean more
passes). Each task scores its candidates against the chunk with one NumPy
matrix product per Arrow batch and keeps only its best ``k`` per query, so no
query x candidate pair list is ever materialised; a final aggregation merges
the per-task top-k lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on query values shipped to the tasks per pass (float64 values).
MAX_QUERY_VALUES_PER_PASS = 8_000_000


def _partial_topk(qids: np.ndarray, qmat: np.ndarray, k: int, floor: float | None):
    """Per-task scorer; self-contained (NumPy and pandas only) so tasks need no package import."""

    def normalise(m: np.ndarray) -> np.ndarray:
        n = np.linalg.norm(m, axis=1)
        out = np.zeros_like(m)
        nz = n > 0
        out[nz] = m[nz] / n[nz, None]
        return out

    qn = normalise(qmat)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[tuple[float, int]]] = {int(q): [] for q in qids}
        for pdf in batches:
            if pdf.empty:
                continue
            ids = pdf["vec_id"].to_numpy()
            cand = normalise(np.vstack([np.asarray(v, dtype=np.float64) for v in pdf["embedding"]]))
            scores = qn @ cand.T                              # (queries, candidates)
            for qi, q in enumerate(qids):
                s = scores[qi]
                mask = ids != q
                if floor is not None:
                    mask &= s >= floor
                idx = np.nonzero(mask)[0]
                if idx.size == 0:
                    continue
                # Highest cosine first, ties by smaller vec_id; keep the first k.
                order = np.lexsort((ids[idx], -s[idx]))[:k]
                merged = best[int(q)] + [(float(s[idx[o]]), int(ids[idx[o]])) for o in order]
                merged.sort(key=lambda t: (-t[0], t[1]))
                best[int(q)] = merged[:k]
        rows = [(q, vid, cos) for q, lst in best.items() for cos, vid in lst]
        yield pd.DataFrame(rows, columns=["query_id", "vec_id", "cosine"])
    return run


def cosine_topk(candidates: DataFrame, queries: DataFrame, k: int, floor: float | None = None) -> DataFrame:
    """(query_id, rank, vec_id, cosine): the k most similar candidates per query.

    ``candidates``: (vec_id, embedding array); ``queries``: (query_id, embedding).
    A candidate never matches its own id; a zero vector has cosine 0.
    Ties in cosine go to the smaller vec_id.
    """
    spark = candidates.sparkSession
    cand = candidates.where(F.col("embedding").isNotNull()).select("vec_id", "embedding")
    q = queries.where(F.col("embedding").isNotNull())
    dims_row = q.select(F.max(F.size("embedding")).alias("d"), F.count(F.lit(1)).alias("n")).collect()[0]
    if not dims_row["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, cosine double")
    per_pass = max(1, MAX_QUERY_VALUES_PER_PASS // max(1, dims_row["d"]))
    # Hash chunks sized for half a pass on average, so a chunk stays within one pass's bound.
    n_chunks = 1 if dims_row["n"] <= per_pass else int(-(-2 * dims_row["n"] // per_pass))
    ranked_q = q.withColumn("_chunk", F.pmod(F.xxhash64("query_id"), F.lit(n_chunks)))
    parts = []
    for chunk in range(n_chunks):
        # One bounded chunk of query vectors (at most MAX_QUERY_VALUES_PER_PASS values).
        rows = ranked_q.where(F.col("_chunk") == chunk).select("query_id", "embedding").collect()
        qids = np.array([r.query_id for r in rows], dtype=np.int64)
        qmat = np.vstack([np.asarray(r.embedding, dtype=np.float64) for r in rows])
        parts.append(cand.mapInPandas(_partial_topk(qids, qmat, k, floor),
                                      "query_id long, vec_id long, cosine double"))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    # At most k rows per query per task reach this window.
    w = Window.partitionBy("query_id").orderBy(F.col("cosine").desc(), F.col("vec_id").asc())
    return merged.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "cosine")
