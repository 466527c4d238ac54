"""Quality rules in the order that rejects bad texts with the least work.

A text is rejected when any rule rejects it, so the order changes only the cost.
On a sample each rule is timed and its rejections counted; rules then run by
rejections per second, and a text's first rejection ends its checks. What
several rules need is measured once, when first asked for.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import documents

SAMPLE_ROWS = 200
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


class Page:
    """One text and its measures. Words end at ASCII white space; NULL has none."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in three-word windows that occur more than once."""
        if self.n_words < 4:
            return 0
        seen: dict[bytes, int] = {}
        ids = np.array([seen.setdefault(w, len(seen)) for w in self.words])
        pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
        _, at, held = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
        again = np.flatnonzero(held[at] > 1)
        covered = np.zeros(self.n_words, bool)
        for i in range(3):
            covered[again + i] = True
        return int(covered.sum())


#: What makes a text unfit.
RULES: dict[str, Callable[[Page], bool]] = {
    "few_words": lambda p: p.n_words < 50,
    "repeated_passages": lambda p: 100 * p.n_repeat_words > 50 * p.n_words,
    "symbols": lambda p: 10 * p.n_symbols > p.n_words,
    "repeated_lines": lambda p: 10 * p.n_dup_lines > 4 * len(p.lines),
    "word_length": lambda p: not 2 * p.n_words <= p.word_chars <= 15 * p.n_words,
    "exclamations": lambda p: 2 * p.text.count("!") > p.n_words,
    "capitals": lambda p: 2 * sum(map(bytes.isupper, p.words)) > p.n_words,
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def cheapest_first(rules: dict[str, Callable[[Page], bool]], sample: list[str | None]) -> list[str]:
    """Rule names by rejections per second on ``sample``, each rule starting from the bare text."""
    worth = {}
    for name, rejects in rules.items():
        start = time.perf_counter()
        hits = sum(rejects(Page(t)) for t in sample)
        worth[name] = (hits + 0.5) / (time.perf_counter() - start + 1e-6)
    return sorted(worth, key=worth.get, reverse=True)


def checked(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: dict[str, Callable[[Page], bool]] = RULES,
            measures: tuple[str, ...] = (), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``key``, the ``measures`` asked for and ``rejected_by``, NULL for texts that pass every rule.

    Of several rules that reject a text the first in the order found is named; as that order
    follows measured times, the name may change between runs, but never whether there is one.
    Repeated rows are judged each on their own.
    Empty and NULL texts have no words and are judged like others.
    """
    sample = [r[0] for r in docs.select(text).limit(sample_rows).collect()]
    order = cheapest_first(rules, sample)

    @F.pandas_udf(", ".join([*(f"{m} long" for m in measures), "rejected_by string"]))
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            pages = map(Page, batch)
            rows = [(next((name for name in order if rules[name](p)), None), *(getattr(p, m) for m in measures)) for p in pages]
            frame = pd.DataFrame(rows, columns=["rejected_by", *measures]).astype({m: "int64" for m in measures})
            yield frame[[*measures, "rejected_by"]].astype({"rejected_by": object})

    return docs.select(key, judge(text).alias("found")).select(key, "found.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    found = checked(documents(spark, source_dir), measures=MEASURES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *MEASURES, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))
