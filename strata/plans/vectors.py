"""Dense-vector similarity over the embeddings table: top-k neighbours and match ambiguity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.vectors import cosine_topk
from strata.sources.tables import Sources

TOP_K = 5
MIN_COSINE = 0.30


def label_queries(embeddings: DataFrame) -> DataFrame:
    """One query per label: the vector with the smallest vec_id (NULL embeddings skipped)."""
    e = embeddings.where(F.col("embedding").isNotNull())
    first = e.groupBy("label").agg(F.min("vec_id").alias("query_id"))
    return first.join(e.select(F.col("vec_id").alias("query_id"), "embedding"), "query_id")


def embedding_cosine_topk(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each label's query vector, the five most similar other vectors with cosine >= 0.30."""
    e = Sources(spark, source_dir).embeddings
    top = cosine_topk(e, label_queries(e), TOP_K, MIN_COSINE)
    return top.select("query_id", "rank", "vec_id", F.round("cosine", 6).alias("cosine"))


def build_match_ambiguity(top2: DataFrame, queries: DataFrame) -> DataFrame:
    agg = top2.groupBy("query_id").agg(F.max(F.when(F.col("rank") == 1, F.col("cosine"))).alias("best"),
                                       F.max(F.when(F.col("rank") == 2, F.col("cosine"))).alias("second"))
    j = queries.select("query_id").join(agg, "query_id", "left")
    status = (F.when(F.col("best").isNull(), "none").when(F.col("best") < 0.25, "low")
              .when(F.col("second").isNotNull() & (F.col("best") - F.col("second") < 0.08) & (F.col("best") < 0.85),
                    "tie").otherwise("clear"))
    return j.select("query_id", F.round("best", 6).alias("best"), F.round("second", 6).alias("second"),
                    status.alias("status"))


def match_ambiguity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge each query's best matches as clear, low confidence, tie or none."""
    e = Sources(spark, source_dir).embeddings
    q = label_queries(e)
    return build_match_ambiguity(cosine_topk(e, q, 2, None), q)


_COS = """WITH e AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings WHERE embedding IS NOT NULL),
q AS (SELECT e.vec_id AS query_id, e.v FROM e JOIN (SELECT label, min(vec_id) AS m FROM e GROUP BY label) f
      ON e.vec_id = f.m),
s AS (SELECT q.query_id, c.vec_id,
             CASE WHEN list_dot_product(q.v, q.v) = 0 OR list_dot_product(c.v, c.v) = 0 THEN 0.0
                  ELSE list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v)))
             END AS cosine
      FROM q JOIN e c ON c.vec_id <> q.query_id)"""

EMBEDDING_COSINE_TOPK_SQL = f"""
{_COS}
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, round(cosine, 6) AS cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, vec_id) AS rank FROM s
  WHERE cosine >= 0.30) WHERE rank <= 5
"""

MATCH_AMBIGUITY_SQL = f"""
{_COS},
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, vec_id) AS rk FROM s),
b AS (SELECT q.query_id, max(cosine) FILTER (WHERE rk = 1) AS best, max(cosine) FILTER (WHERE rk = 2) AS second
      FROM q LEFT JOIN r USING (query_id) GROUP BY 1)
SELECT query_id, round(best, 6) AS best, round(second, 6) AS second,
       CASE WHEN best IS NULL THEN 'none' WHEN best < 0.25 THEN 'low'
            WHEN second IS NOT NULL AND best - second < 0.08 AND best < 0.85 THEN 'tie' ELSE 'clear' END AS status
FROM b
"""
