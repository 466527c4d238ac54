"""Checks of the assistant's answers against what they rest on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import normalize_status
from strata.operators.ordering import join_null_safe
from strata.sources.tables import Sources

# A whole or decimal number that is no part of a word, a sign being none of its own.
NUMBER = r"(?<![\p{L}\p{N}_])[0-9]+(?:\.[0-9]+)?(?![\p{L}\p{N}_])"
SMALLEST_CHECKED = 10


def numbers(text: str | Column) -> Column:
    """The distinct values above 10 in a text, so that 12.50 and 12.5 are one."""
    found = F.transform(F.regexp_extract_all(text, F.lit(NUMBER), 0), lambda n: n.cast("double"))
    return F.filter(F.array_distinct(found), lambda n: n > SMALLEST_CHECKED)


def build_numeric_grounding(conversations: DataFrame) -> DataFrame:
    """Numbers of answers that no other row of the conversation holds.

    Both sides are reduced to distinct numbers before they meet, so a long conversation does not slow the join.
    """
    answer = F.coalesce(normalize_status("role") == "assistant", F.lit(False))
    found = conversations.select("conv_id", "turn", answer.alias("answer"), F.explode(numbers("text")).alias("number"))
    claimed = found.where("answer").select("conv_id", "turn", "number").distinct()
    known = found.where("not answer").select("conv_id", "number").distinct().withColumn("known", F.lit(True))
    return join_null_safe(claimed, known, ["conv_id", "number"], "left").where("known is null").select("conv_id", "turn", "number")


def numeric_grounding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Figures in the assistant's answers that do not occur in the data behind them."""
    return build_numeric_grounding(Sources(spark, source_dir).conversations)
