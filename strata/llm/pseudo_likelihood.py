"""Language-model scores by masked pseudo-likelihood.

Each token is hidden in turn and predicted from the tokens on both sides by a small
network; the sum of the log-probabilities scores the text. The vocabulary is that of
a byte-level tokenizer, which writes every text in full, so each token has a
probability of its own in every context and none shares it with others.

The network is trained on the windows (left, own, right token) of all texts. The texts are dealt to
tasks; each trains its own copy on its share, and the copies are averaged, row by row,
by how often each task used the row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import documents, stored
from strata.llm.tokens import encoder

DIGITS = 3
HIDDEN = 16
BATCH = 4096
RATE = 0.1
WINDOWS_PER_TASK = 2_000_000
ROUNDS = 2
# A corpus with fewer windows than this is gone through repeatedly, up to so many times.
FEWEST_WINDOWS, MOST_PASSES = 1_000_000, 400
# Rows of the network that travel together when copies are averaged.
SLICE = 512


def flat_ids(texts: pd.Series, size: int) -> np.ndarray:
    """The ids of all texts in one array, with the id ``size`` before, between and after them."""
    edge = np.array([size], "<u4").tobytes()
    return np.frombuffer(edge + b"".join(ids + edge for ids in texts), "<u4")


def windows(ids: np.ndarray, size: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the tokens in ``ids`` and their windows as rows left, own, right; ``most`` at a time."""
    for start in range(1, len(ids) - 1, most):
        part = ids[start - 1:start + most + 1].astype(np.int64)
        part = part if start + most < len(ids) else part[:len(ids) - start + 1]
        around = np.stack([part[:-2], part[1:-1], part[2:]])
        real = np.flatnonzero(around[1] != size)
        yield start + real, around[:, real]


class TokenNetwork:
    """Predicts a token from its neighbours.

    A token's number is written with three digits. The network predicts one digit after the
    other and sees, besides both neighbours, the digits before it. Without any context the
    probabilities are the tokens' shares of the corpus; the network learns what context changes.
    """

    def __init__(self, counts: np.ndarray):
        self.size, self.base = len(counts), 1
        while self.base ** DIGITS < self.size:
            self.base += 1
        mass = np.full(self.base ** DIGITS, 1e-9)
        mass[:self.size] = counts + 0.1
        self.prior = []
        for k in range(DIGITS):
            shares = mass.reshape(self.base ** (k + 1), -1).sum(axis=1).reshape(-1, self.base)
            self.prior.append(np.log(shares / shares.sum(axis=1, keepdims=True)).astype(np.float32))
        # Rows: tokens as left and as right neighbours, known first digits, and the digits to predict.
        self.right = self.size + 1
        self.known = [2 * self.right + sum(self.base ** i for i in range(1, k)) for k in range(DIGITS + 1)]
        self.digits = self.known[DIGITS]
        self.rows = np.random.default_rng(0).normal(0, 0.1, (self.digits + DIGITS * self.base, HIDDEN)).astype(np.float32)
        self.slopes = np.full(len(self.rows), 1e-8, np.float32)
        self.uses = np.zeros(len(self.rows), np.float32)

    def change(self, rows: slice | np.ndarray, slope: np.ndarray) -> None:
        """One step of Adagrad, with one pace for each row."""
        self.slopes[rows] += np.square(slope).mean(axis=1)
        self.rows[rows] -= (RATE / np.sqrt(self.slopes[rows]))[:, None] * slope

    def predict(self, around: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
        """Log-probability of the own token of each window; learns from the windows if told how often each occurs."""
        left, own, right = around
        used, slopes = [left, right + self.right], []
        context = self.rows.take(left, 0) + self.rows.take(used[1], 0)
        starts = np.arange(0, len(own) * self.base, self.base)
        total, context_slope = np.zeros(len(own), np.float32), np.zeros_like(context)
        for k in range(DIGITS):
            before = own // self.base ** (DIGITS - k)
            place = starts + own // self.base ** (DIGITS - k - 1) - before * self.base
            if k:
                used.append(self.known[k] + before)
            hidden = np.tanh(context + self.rows.take(used[-1], 0) if k else context)
            at = slice(self.digits + k * self.base, self.digits + (k + 1) * self.base)
            odds = hidden @ self.rows[at].T
            odds += self.prior[k].take(before, 0)
            np.clip(odds, -80, 80, out=odds)
            flat = odds.reshape(-1)
            total += flat.take(place)
            np.exp(odds, out=odds)
            whole = odds @ np.ones(self.base, np.float32)
            total -= np.log(whole)
            if times is not None:
                odds *= (times / whole)[:, None]
                flat[place] -= times
                slope = (odds @ self.rows[at]) * (1 - hidden * hidden)
                self.change(at, odds.T @ hidden)
                self.uses[at] += times.sum()
                context_slope += slope
                slopes += [slope] if k else []
        if times is not None:
            every = np.concatenate(used)
            uses = np.bincount(every, np.tile(times, len(used)), len(self.rows))
            rows = np.flatnonzero(uses)
            start = np.zeros(len(self.rows), np.int64)
            start[rows] = np.arange(0, len(rows) * HIDDEN, HIDDEN)
            cells = start.take(every)[:, None] + np.arange(HIDDEN)
            summed = np.bincount(cells.ravel(), np.concatenate([context_slope, context_slope, *slopes]).ravel(), len(rows) * HIDDEN)
            self.change(rows, summed.reshape(-1, HIDDEN).astype(np.float32))
            self.uses[rows] += uses[rows]
        return total

    def learn(self, ids: np.ndarray, passes: int) -> None:
        """Train on all windows of ``ids``; equal ones count as one that occurs so many times."""
        rng = np.random.default_rng(0)
        for _, around in windows(ids, self.size, WINDOWS_PER_TASK):
            codes, times = np.unique((around[0] << 42) | (around[1] << 21) | around[2], return_counts=True)
            for _ in range(passes):
                order = rng.permutation(len(codes))
                for start in range(0, len(codes), BATCH):
                    some = order[start:start + BATCH]
                    code = codes[some]
                    self.predict(np.stack([code >> 42, code >> 21 & 0x1FFFFF, code & 0x1FFFFF]), times[some].astype(np.float32))

    def score(self, texts: pd.Series) -> pd.DataFrame:
        """Number of tokens and log-likelihood of each text, given as ids."""
        ids = flat_ids(texts, self.size)
        text_of = np.cumsum(ids == self.size) - 1
        n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for places, around in windows(ids, self.size, BATCH):
            texts_here = text_of[places]
            first = texts_here[0] if len(places) else 0
            n_here = np.bincount(texts_here - first)
            n[first:first + len(n_here)] += n_here
            total[first:first + len(n_here)] += np.bincount(texts_here - first, self.predict(around))
        return pd.DataFrame({"n_tokens": n, "log_likelihood": total})


def definition(tokenizer_file: str | None) -> str:
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def with_ids(docs: DataFrame, text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in its place, as little-endian unsigned 32-bit integers; NULL has none."""
    sent = docs.sparkSession.sparkContext.broadcast(definition(tokenizer_file))

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(sent.value)
        for batch in texts:
            yield batch.map(encode, na_action=None)

    return docs.withColumn(text, ids(text))


def token_counts(ids: DataFrame, text: str, size: int) -> np.ndarray:
    """How often each token of the vocabulary occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(flat_ids(batch[text], size), minlength=size + 1)[:size]
        token = np.flatnonzero(total)
        yield pd.DataFrame({"token": token, "n": total[token]})

    found = ids.select(text).mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[found.token.to_numpy(np.int64)] = found.n.to_numpy(np.int64)
    return out


def averaged(ids: DataFrame, text: str, network: TokenNetwork, passes: int) -> None:
    """Train a copy of the network in every task and take over the mean of what the copies learnt."""
    sent = ids.sparkSession.sparkContext.broadcast(network)

    def train_copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = sent.value
        own = TokenNetwork.__new__(TokenNetwork)
        vars(own).update(vars(start), rows=start.rows.copy(), slopes=start.slopes.copy(), uses=np.zeros_like(start.uses))
        for batch in batches:
            own.learn(flat_ids(batch[text], own.size), passes)
        moved = (own.rows - start.rows).astype(np.float16)
        parts = [slice(i, i + SLICE) for i in range(0, len(moved), SLICE) if own.uses[i:i + SLICE].any()]
        yield pd.DataFrame({"start": [p.start for p in parts], "moved": [moved[p].tobytes() for p in parts],
                            "slopes": [own.slopes[p].tobytes() for p in parts], "uses": [own.uses[p].tobytes() for p in parts]})

    def mean(copies: pd.DataFrame) -> pd.DataFrame:
        moved, slopes, uses = 0.0, 0.0, 0.0
        for c in copies.itertuples():
            use = np.frombuffer(c.uses, np.float32).astype(np.float64)
            moved = moved + use[:, None] * np.frombuffer(c.moved, np.float16).reshape(-1, HIDDEN)
            slopes, uses = slopes + use * np.frombuffer(c.slopes, np.float32), uses + use
        share = 1 / np.maximum(uses, 1)
        return pd.DataFrame({"start": copies.start[:1], "moved": [(moved * share[:, None]).astype(np.float32).tobytes()],
                             "slopes": [np.where(uses > 0, slopes * share, 1e-8).astype(np.float32).tobytes()]})

    copies = ids.select(text).mapInPandas(train_copy, "start long, moved binary, slopes binary, uses binary")
    for r in copies.groupBy("start").applyInPandas(mean, "start long, moved binary, slopes binary").toPandas().itertuples():
        network.rows[r.start:r.start + SLICE] += np.frombuffer(r.moved, np.float32).reshape(-1, HIDDEN)
        network.slopes[r.start:r.start + SLICE] = np.frombuffer(r.slopes, np.float32)


def trained(ids: DataFrame, text: str, size: int) -> TokenNetwork:
    """A network that has learnt from every text of ``ids``, a stored table."""
    counts = token_counts(ids, text, size)
    network, total = TokenNetwork(counts), int(counts.sum())
    if total:
        tasks = total // WINDOWS_PER_TASK + 1
        rounds = min(ROUNDS, tasks)
        passes = min(MOST_PASSES, FEWEST_WINDOWS // total + 1)
        dealt = ids.withColumn("_round", F.monotonically_increasing_id() % rounds)
        for r in range(rounds):
            averaged(dealt.where(F.col("_round") == r).select(text).repartition(-(-tasks // rounds)), text, network, passes)
    return network


def train(docs: DataFrame, text: str = "text", tokenizer_file: str | None = None) -> TokenNetwork:
    """Learn from every text of ``docs``; no texts give a network for which all tokens are alike."""
    ids = stored(with_ids(docs.select(text), text, tokenizer_file), "token-ids")
    return trained(ids, text, encoder(definition(tokenizer_file)).size)


def scored(ids: DataFrame, network: TokenNetwork, key: str, text: str) -> DataFrame:
    sent = ids.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("n_tokens long, log_likelihood double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(sent.value.score, texts)

    return ids.select(key, score(text).alias("s")).select(
        key, "s.n_tokens", "s.log_likelihood",
        F.when(F.col("s.n_tokens") > 0, F.col("s.log_likelihood") / F.col("s.n_tokens")).alias("mean_log_likelihood"))


def with_likelihood(docs: DataFrame, network: TokenNetwork, key: str = "doc_id", text: str = "text",
                    tokenizer_file: str | None = None) -> DataFrame:
    """``key``, ``n_tokens``, ``log_likelihood`` and its mean by token, which is NULL for texts without tokens.

    One row per row of ``docs``, repeated ones included. ``tokenizer_file`` is the one that the network was trained with.
    """
    return scored(with_ids(docs.select(key, text), text, tokenizer_file), network, key, text)


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all documents."""
    ids = stored(with_ids(documents(spark, source_dir).select("doc_id", "text")), "token-ids")
    return scored(ids, trained(ids, "text", encoder(definition(None)).size), "doc_id", "text")
