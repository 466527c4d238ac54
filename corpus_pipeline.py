"""From raw documents to training sequences, one stage after another.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; ``run``
writes it as Parquet and gives it to the next. All but the last return
documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import mixing, near_duplicates, packing, private_data, toxicity
from strata.llm.storage import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    score = "score_" + "_".join(docs.columns)
    scored = toxicity.with_scores(docs, toxicity.learned(spark, docs, source_dir), score=score)
    return scored.where(scored[score] < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return private_data.redact(docs, private_data.train(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source supplies its share of words."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give every piece of tokenized text its place in a training sequence."""
    return packing.packed_digest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", redact_private_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
