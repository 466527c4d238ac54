"""Text jobs over the assistant's questions: injection flags, parameter
extraction, intent routing, near-duplicate matching for the answer cache,
grounding to the semantic catalog and keyword tagging.

Patterns are matched with built-in regex and array functions. Near-duplicate
questions are compared block by block (see ``strata.operators.similar_texts``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import strip_ws
from strata.operators.components import connected
from strata.operators.similar_texts import similar_links, similar_pairs
from strata.functions.text import (
    INJECTION_PATTERNS, NEGATION_REGEX, ROUTE_RULES, VAGUE_WORDS, WORKFLOW_RULES,
    char_trigrams, ci, first_match_label, words,
)
from strata.plans.semantic import MARKETPLACE, Catalog
from strata.session import ensure_checkpoint_dir
from strata.sources.tables import Sources

# --- injection_flags -------------------------------------------------------------------


def build_injection_flags(question_log: DataFrame) -> DataFrame:
    hits = [F.col("question").rlike(ci(p)) for p in INJECTION_PATTERNS]
    first = None
    for i, h in enumerate(hits, start=1):
        first = F.when(h, F.lit(i)) if first is None else first.when(h, F.lit(i))
    count = sum((h.cast("int") for h in hits), F.lit(0))
    return question_log.select("request_id", (count > 0).alias("flagged"), first.cast("int").alias("first_pattern"),
                               count.cast("int").alias("patterns_matched"))


def injection_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag questions containing any of eight prompt-injection signatures."""
    return build_injection_flags(Sources(spark, source_dir).question_log)


_HITS = [f"regexp_matches(question, '{p}', 'i')" for p in INJECTION_PATTERNS]
INJECTION_FLAGS_SQL = f"""
SELECT request_id, ({' OR '.join(_HITS)}) AS flagged,
       CAST(CASE {' '.join(f'WHEN {h} THEN {i}' for i, h in enumerate(_HITS, start=1))} END AS INTEGER) AS first_pattern,
       CAST({' + '.join(f'CAST({h} AS INTEGER)' for h in _HITS)} AS INTEGER) AS patterns_matched
FROM question_log
"""

# --- question_parameters ----------------------------------------------------------------

DEFAULT_TOP_N = 5


def build_question_parameters(question_log: DataFrame) -> DataFrame:
    q = F.lower(F.col("question"))
    digits = F.regexp_extract(q, r"top\s*(\d+)", 1)
    top_n = F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(DEFAULT_TOP_N))
    year = F.regexp_extract(F.col("question"), r"\b((?:19|20)\d{2})\b", 1)
    return question_log.select("request_id", top_n.alias("top_n"),
                               F.when(year != "", year.cast("int")).alias("year"))


def question_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The requested top-N limit (default 5) and the year mentioned in each question."""
    return build_question_parameters(Sources(spark, source_dir).question_log)


QUESTION_PARAMETERS_SQL = r"""
SELECT request_id,
       coalesce(TRY_CAST(nullif(regexp_extract(lower(question), 'top\s*(\d+)', 1), '') AS INTEGER), 5) AS top_n,
       TRY_CAST(nullif(regexp_extract(question, '\b((?:19|20)\d{2})\b', 1), '') AS INTEGER) AS year
FROM question_log
"""

# --- text_routing --------------------------------------------------------------------------


def build_text_routing(question_log: DataFrame) -> DataFrame:
    """Intent class by ordered patterns; analytical questions get a workflow hint.

    The first rule that fits decides. A question is ambiguous when it has a vague
    word such as 'sales' and nothing that settles which measure is meant.
    """
    q = strip_ws("question")
    vague = F.coalesce(*[F.when(q.rlike(ci(rf"\b{word}\b")) & ~q.rlike(ci(settled)), F.lit(word))
                         for word, settled in VAGUE_WORDS])
    intent = F.coalesce(first_match_label(q, ROUTE_RULES), F.when(vague.isNotNull(), F.lit("ambiguous")), F.lit("analytical"))
    hint = F.when(intent == "analytical", first_match_label(q, WORKFLOW_RULES))
    return question_log.select("request_id", "question", intent.alias("intent"),
                               F.when(intent == "ambiguous", vague).alias("ambiguous_term"),
                               hint.alias("workflow_hint"))


def text_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route each question to an intent class with a workflow hint."""
    return build_text_routing(Sources(spark, source_dir).question_log)


# --- question_cache_matches ------------------------------------------------------------------

CACHE_THRESHOLD = 0.92


TEXTS_PER_TASK = 10_000


def spread(texts: DataFrame, key: str) -> DataFrame:
    """Texts dealt by ``key`` to tasks of about ``TEXTS_PER_TASK`` each: their features take many times the room of the texts."""
    return texts.repartition(texts.count() // TEXTS_PER_TASK + 1, key)


def numbered(texts: DataFrame) -> DataFrame:
    """``texts`` with an ``id`` per row that stays the same however often they are read."""
    ensure_checkpoint_dir(texts.sparkSession)
    return texts.withColumn("id", F.monotonically_increasing_id()).checkpoint()


def near_duplicate_pairs(texts: DataFrame, threshold: float, text: str = "text", kind: Column | None = None) -> DataFrame:
    """Pairs (text_a < text_b) with trigram-count cosine >= threshold, exactly; with ``kind``, only pairs that agree in it."""
    rows = numbered(texts.select(F.col(text).alias("text"), (F.lit("") if kind is None else kind).alias("kind")).where("text IS NOT NULL"))
    named = [rows.select(F.col("id").alias(side), F.col("text").alias(f"_{side}")) for side in "ab"]
    return similar_pairs(rows, threshold).join(named[0], "a").join(named[1], "b") \
        .select(F.least("_a", "_b").alias("text_a"), F.greatest("_a", "_b").alias("text_b"), "cosine")


def negations(text: str) -> Column:
    """The distinct negation words of a text, in order."""
    return F.array_join(F.array_sort(F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(NEGATION_REGEX), 1))), ",")


def build_question_cache_matches(question_log: DataFrame, threshold: float = CACHE_THRESHOLD) -> DataFrame:
    texts = question_log.select(F.lower(strip_ws("question")).alias("text")).distinct()
    return near_duplicate_pairs(texts, threshold, kind=negations("text")).withColumn("cosine", F.round("cosine", 6))


def question_cache_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate questions for the answer cache (trigram cosine >= 0.92, same negations)."""
    return build_question_cache_matches(Sources(spark, source_dir).question_log)


QUESTION_CACHE_MATCHES_SQL = r"""
WITH t AS (SELECT DISTINCT lower(regexp_replace(question, '^\s+|\s+$', '', 'g')) AS text FROM question_log),
g AS (SELECT text, gram, count(*) AS c FROM (
        SELECT text, CASE WHEN length(text) < 3 THEN text ELSE substring(text, i, 3) END AS gram
        FROM t, range(1, greatest(length(text) - 1, 2)) r(i)) GROUP BY 1, 2),
n AS (SELECT text, sqrt(sum(c * c)) AS norm FROM g GROUP BY 1),
d AS (SELECT a.text AS text_a, b.text AS text_b, sum(a.c * b.c) AS dot
      FROM g a JOIN g b ON a.gram = b.gram AND a.text < b.text GROUP BY 1, 2),
s AS (SELECT text_a, text_b, dot / (na.norm * nb.norm) AS cosine FROM d
      JOIN n na ON na.text = d.text_a JOIN n nb ON nb.text = d.text_b),
neg AS (SELECT text, list_sort(list_distinct(regexp_extract_all(text,
          '\b(not|outside|except|excluding|without|other\s+than|non|neither|nor)\b', 1))) AS ws FROM t)
SELECT text_a, text_b, round(cosine, 6) AS cosine FROM s
JOIN neg x ON x.text = s.text_a JOIN neg y ON y.text = s.text_b
WHERE cosine >= 0.92 AND x.ws = y.ws
"""

# --- failing_question_groups -------------------------------------------------------------------


def build_failing_question_groups(question_log: DataFrame) -> DataFrame:
    """Requests and failures per group of questions that small rewordings lead between."""
    per_text = numbered(question_log.groupBy(F.lower(strip_ws("question")).alias("text")).agg(
        F.count("*").alias("requests"), F.count_if(~F.col("status").eqNullSafe("success")).alias("failed"),
        F.max("asked_at").alias("last_asked_at")))
    texts = per_text.where("text IS NOT NULL").select("id", "text", negations("text").alias("kind"))
    groups = connected(similar_links(texts, CACHE_THRESHOLD), "a", "b")
    return per_text.join(groups, per_text["id"] == groups["node"], "left").groupBy(F.coalesce("root", "id").alias("group")).agg(
        F.min("text").alias("group_question"), F.count("*").alias("wordings"), F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed"), (F.sum("failed") / F.sum("requests")).alias("fail_rate"),
        F.max("last_asked_at").alias("last_asked_at")).drop("group")


def failing_question_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of nearly equal questions and how often the assistant fails each."""
    return build_failing_question_groups(Sources(spark, source_dir).question_log)


FAILING_QUESTION_GROUPS_SQL = rf"""
WITH RECURSIVE pairs AS MATERIALIZED ({QUESTION_CACHE_MATCHES_SQL}),
links AS (SELECT text_a AS a, text_b AS b FROM pairs UNION ALL SELECT text_b, text_a FROM pairs),
reach AS (SELECT DISTINCT a, a AS b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
roots AS (SELECT a AS text, min(b) AS root FROM reach GROUP BY 1),
q AS (SELECT lower(regexp_replace(question, '^\s+|\s+$', '', 'g')) AS text, status, asked_at FROM question_log)
SELECT coalesce(root, q.text) AS group_question, count(DISTINCT q.text) AS wordings, count(*) AS requests,
       count(*) FILTER (status IS DISTINCT FROM 'success') AS failed,
       count(*) FILTER (status IS DISTINCT FROM 'success') / count(*) AS fail_rate, max(asked_at) AS last_asked_at
FROM q LEFT JOIN roots ON roots.text = q.text GROUP BY 1
"""

# --- weighted_text_match ------------------------------------------------------------------

# Feature weights: words, adjacent word pairs and character trigrams.
WORD_WEIGHT, PAIR_WEIGHT, GRAM_WEIGHT = 1.0, 1.5, 0.3
MATCH_MIN_COSINE = 0.15


def catalog_entries(spark: SparkSession, catalog: Catalog = MARKETPLACE) -> DataFrame:
    """(kind, name, text) for every entity, measure, metric and dimension of the catalog."""
    rows = []
    for kind, items in (("entity", catalog.entities), ("measure", catalog.measures),
                        ("metric", catalog.metrics), ("dimension", catalog.dimensions)):
        for name, item in items.items():
            rows.append((kind, name, f"{name.replace('_', ' ')} {item.description}".strip()))
    return spark.createDataFrame(rows, "kind string, name string, text string")


def weighted_features(df: DataFrame, id_cols: list[str], text: str) -> DataFrame:
    """(ids..., feature, weight): words, word pairs and trigrams with their weights, summed per feature."""
    ws = words(F.col(text))
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(ws) - 1, F.lit(1))),
                        lambda i: F.concat_ws(" ", F.element_at(ws, i), F.element_at(ws, i + 1)))
    pairs = F.when(F.size(ws) >= 2, pairs).otherwise(F.array().cast("array<string>"))
    grams = char_trigrams(F.lower(F.col(text)))
    feats = F.concat(
        F.transform(ws, lambda x: F.struct(F.concat(F.lit("w:"), x).alias("f"), F.lit(WORD_WEIGHT).alias("wt"))),
        F.transform(pairs, lambda x: F.struct(F.concat(F.lit("p:"), x).alias("f"), F.lit(PAIR_WEIGHT).alias("wt"))),
        F.transform(grams, lambda x: F.struct(F.concat(F.lit("g:"), x).alias("f"), F.lit(GRAM_WEIGHT).alias("wt"))))
    return df.select(*id_cols, F.explode(feats).alias("x")).groupBy(*id_cols, F.col("x.f").alias("feature")) \
        .agg(F.sum("x.wt").alias("weight"))


def build_weighted_text_match(question_log: DataFrame, entries: DataFrame) -> DataFrame:
    """Best catalog entry per question by weighted feature cosine (> 0.15), or none."""
    qf = weighted_features(spread(question_log.select("request_id", "question"), "request_id"), ["request_id"], "question")
    ef = weighted_features(entries, ["kind", "name"], "text")
    qn = qf.groupBy("request_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("qn"))
    en = ef.groupBy("kind", "name").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("en"))
    # The catalog is a configuration of a few dozen entries: a bounded broadcast side.
    dots = qf.join(F.broadcast(ef.withColumnRenamed("weight", "ew")), "feature") \
        .groupBy("request_id", "kind", "name").agg(F.sum(F.col("weight") * F.col("ew")).alias("dot"))
    scored = dots.join(qn, "request_id").join(F.broadcast(en), ["kind", "name"]) \
        .withColumn("score", F.col("dot") / (F.col("qn") * F.col("en"))).where(F.col("score") > MATCH_MIN_COSINE)
    best = scored.groupBy("request_id").agg(F.max(F.struct("score", F.col("name").alias("n"), "kind")).alias("b"))
    return question_log.select("request_id", "question").join(best, "request_id", "left").select(
        "request_id", "question", F.col("b.kind").alias("matched_kind"), F.col("b.n").alias("matched_name"),
        F.round("b.score", 6).alias("score"))


def weighted_text_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ground each question to its best catalog entry by weighted word, pair and trigram similarity."""
    return build_weighted_text_match(Sources(spark, source_dir).question_log, catalog_entries(spark))


# --- entity_text_tags -------------------------------------------------------------------------

# Keyword rules: a word or phrase in the question tags it with (kind, name).
TAG_RULES = [
    ("order", "entity", "orders"), ("orders", "entity", "orders"), ("purchase", "entity", "orders"),
    ("item", "entity", "order_lines"), ("items", "entity", "order_lines"), ("line", "entity", "order_lines"),
    ("payment", "entity", "payments"), ("payments", "entity", "payments"), ("paid", "entity", "payments"),
    ("customer", "entity", "buyers"), ("customers", "entity", "buyers"), ("buyer", "entity", "buyers"),
    ("product", "entity", "products"), ("products", "entity", "products"),
    ("seller", "entity", "sellers"), ("sellers", "entity", "sellers"),
    ("state", "dimension", "customer_state"), ("city", "dimension", "customer_city"),
    ("category", "dimension", "product_category_name"), ("categories", "dimension", "product_category_name"),
    ("status", "dimension", "order_status"), ("payment type", "dimension", "payment_type"),
    ("revenue", "measure", "revenue"), ("sales", "measure", "revenue"), ("freight", "measure", "freight"),
    ("units", "measure", "units"), ("order count", "measure", "order_count"),
    ("average order value", "metric", "average_order_value"), ("aov", "metric", "average_order_value"),
    ("installments", "measure", "payment_installments"),
]


def build_entity_text_tags(question_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Tags per question: question words and 2-3 word phrases equi-joined to the keyword rules."""
    ws = words(F.col("question"))
    n = F.size(ws)

    def ngrams(k: int):
        return F.when(n >= k, F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))),
                                          lambda i: F.array_join(F.slice(ws, i, k), " "))) \
            .otherwise(F.array().cast("array<string>"))

    phrases = F.flatten(F.array(ngrams(1), ngrams(2), ngrams(3)))
    toks = question_log.select("request_id", F.explode(F.array_distinct(phrases)).alias("keyword"))
    # The rules are a fixed configuration: a bounded broadcast side.
    tagged = toks.join(F.broadcast(rules), "keyword")
    agg = tagged.groupBy("request_id").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("kind") == k, F.col("name")))).alias(f"{k}_tags")
          for k in ("entity", "dimension", "measure", "metric")])
    return question_log.select("request_id").join(agg, "request_id", "left").select(
        "request_id", *[F.coalesce(f"{k}_tags", F.array().cast("array<string>")).alias(f"{k}_tags")
                        for k in ("entity", "dimension", "measure", "metric")])


def entity_text_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag questions with the entities, dimensions, measures and metrics they mention."""
    rules = spark.createDataFrame(TAG_RULES, "keyword string, kind string, name string")
    return build_entity_text_tags(Sources(spark, source_dir).question_log, rules)
