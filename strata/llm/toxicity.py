"""Toxicity scores from a classifier that is indifferent to which group a text mentions.

A logistic model is fitted on labelled texts. Beside the usual loss it pays for
every change of score that replacing the identity terms of a text by those of
another group would cause, so that naming a group is not mistaken for an insult.
Texts that name no group are compared with themselves after one was put in.
A text is described by the words and word beginnings that it holds and by how
large a share of its words they are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import documents

#: Words for groups of people; one is replaced by the next of its line.
IDENTITY_TERMS = (
    ("women", "men", "muslims", "christians", "jews", "immigrants", "gays", "blacks", "whites", "asians"),
    ("woman", "man", "muslim", "christian", "jewish", "immigrant", "gay", "black", "white", "asian"),
    ("frauen", "männer", "muslime", "christen", "juden", "einwanderer", "schwarze", "homosexuelle"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "noirs", "homosexuels"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "negros", "homosexuales"),
)
SWAP = {word: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, word in enumerate(line)}

TRAINING_ROWS_PER_CLASS = 2500
FEATURES = 300
STEMS = range(4, 9)
INDIFFERENCE = 10.0
SHRINKAGE = 0.5
EDGES = ".,;:!?\"'()[]{}|#$%&*<>-_/"
KEPT_WORDS = 300_000


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [word] + [word[:n] + "-" for n in STEMS if n < len(word)]


def counted(text: str | None) -> Counter:
    """How often each lower-cased word occurs."""
    words = Counter((text or "").lower().split())
    bare: Counter = Counter()
    for word, n in words.items():
        bare[word.strip(EDGES)] += n
    del bare[""]
    return bare


def swapped(words: Counter) -> Counter:
    """The same text with every identity term replaced by that of another group."""
    return Counter({SWAP.get(w, w): n for w, n in words.items()})


def counterfactual(words: Counter, number: int) -> Counter:
    """The text with its identity terms replaced or, if it has none, with one added; ``number`` chooses which."""
    if SWAP.keys() & words.keys():
        return swapped(words)
    return words + Counter([list(SWAP)[number % len(SWAP)]])


def described(found: dict[int, int], total: int, size: int) -> np.ndarray:
    """Presence and share of words (full from 2 in 100) of each feature."""
    row = np.zeros(2 * size)
    for i, n in found.items():
        row[i], row[size + i] = 1.0, min(1.0, 50.0 * n / total)
    return row


class ToxicityModel:
    """A fitted classifier; small enough to be sent to every task."""

    def __init__(self, names: list[str], weights: np.ndarray, bias: float):
        self.names, self.weights, self.bias = names, weights, bias

    def score(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index, size, known = {f: i for i, f in enumerate(self.names)}, len(self.names), {}
        for batch in texts:
            out = []
            for text in batch:
                words, found = (text or "").lower().split(), Counter()
                for word in words:
                    hits = known.get(word)
                    if hits is None:
                        if len(known) >= KEPT_WORDS:
                            known.clear()
                        hits = known[word] = [index[f] for f in features_of(word.strip(EDGES)) if f in index]
                    for i in hits:
                        found[i] += 1
                margin = self.bias + sum(
                    self.weights[i] + self.weights[size + i] * min(1.0, 50.0 * n / len(words)) for i, n in found.items())
                out.append(1 / (1 + math.exp(-max(-500.0, min(500.0, margin)))))
            yield pd.Series(out, dtype="float64")


def fitted(texts: list[str | None], toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Choose the most telling features and fit their weights.

    Without examples of both classes every score is about the share of toxic ones.
    """
    words = [counted(t) for t in texts]
    seen = (Counter(), Counter())
    for w, y in zip(words, toxic):
        if y:
            seen[1].update({f for x in w for f in features_of(x)})
    for w, y in zip(words, toxic):
        if not y:
            seen[0].update({f for x in w for f in features_of(x)} & seen[1].keys())
    n1, n0 = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    worth = {f: math.sqrt(k) * math.log((k + .5) / (n1 + 1) / ((seen[0][f] + .5) / (n0 + 1)))
             for f, k in seen[1].items() if k >= 5}
    best = sorted(worth, key=lambda f: (-worth[f], f))[:FEATURES]
    names = best + sorted(SWAP.keys() - set(best))
    index = {f: i for i, f in enumerate(names)}

    def rows(counts: list[Counter]) -> np.ndarray:
        out = np.zeros((len(counts), 2 * len(names) + 1))
        for r, w in enumerate(counts):
            found: Counter = Counter()
            for x, n in w.items():
                for f in features_of(x):
                    if f in index:
                        found[index[f]] += n
            out[r, :-1], out[r, -1] = described(found, max(1, w.total()), len(names)), 1
        return out

    x = rows(words)
    # Numbered within their class, so that each class meets every term.
    numbers = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)).tolist()
    change = rows([counterfactual(w, i) for w, i in zip(words, numbers)]) - x
    penalty = np.eye(x.shape[1]) * SHRINKAGE
    penalty[-1, -1] = 1e-3
    penalty += INDIFFERENCE * change.T @ change
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + penalty @ beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        beta -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return ToxicityModel(names, beta[:-1], float(beta[-1]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          rows_per_class: int = TRAINING_ROWS_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled texts of each class, chosen by a hash of the key.

    The classes count by their true shares. Of keys that are labelled more than
    once the highest label holds; NULL keys and labels are left out.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(
        (F.max(label) == 1).alias("toxic"))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picks = [known.where(F.col("toxic") == y).orderBy(F.xxhash64(key), key).limit(rows_per_class) for y in (True, False)]
    chosen = F.broadcast(picks[0].union(picks[1]).select(F.col(key).alias("k"), "toxic"))
    rows = docs.select(F.col(key).alias("d"), F.col(text).alias("text")).join(chosen, F.col("d") == F.col("k")).select("d", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["d"], r["text"] or ""))
    toxic = np.array([r["toxic"] for r in rows], bool)
    share = {y: total.get(y, 0) / max(1, (toxic == y).sum()) for y in (True, False)}
    scale = len(rows) / max(1, sum(total.values()))
    return fitted([r["text"] for r in rows], toxic, np.where(toxic, share[True], share[False]) * scale)


def with_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 and never NULL; NULL and empty texts get the model's bias."""
    return docs.withColumn(score, F.pandas_udf(model.score, "double")(F.col(text)))


def held_out(key: str = "doc_id"):
    """A fifth of the keys, by checksum: never trained on."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def learned(spark: SparkSession, docs: DataFrame, source_dir: str) -> ToxicityModel:
    return train(docs, spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out()))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of held-out documents are not used."""
    docs = documents(spark, source_dir)
    scored = with_scores(docs.select("doc_id", "text"), learned(spark, docs, source_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
