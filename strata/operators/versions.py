"""Versions of a keyed state from its history of events.

A version starts with the first event that brings another state and ends with the
next one. Events are numbered across tasks (``positions``), and neighbours meet by
their numbers, so a key with very many events is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import positions


def state_versions(events: DataFrame, key: str, order: str, state: list[str], at: str,
                   present: str) -> DataFrame:
    """One row per version of each key: ``key``, ``state``, ``version``, ``valid_from``, ``valid_to``, ``is_current``.

    ``order`` is unique within a key, NULL comes first. Equal states that follow each other are one
    version, NULL being a value like others. Where ``present`` is false the key has no
    state: such a time ends a version but is none.
    """
    states = F.struct(present, *state)
    numbered = positions(events, [key], [order])
    before = numbered.select(key, (F.col("_pos") + 1).alias("_pos"), states.alias("_before"))
    # The first event has nothing before it, which equals no struct.
    changes = numbered.join(before, [key, "_pos"], "left").where(~states.eqNullSafe(F.col("_before")))
    counted = positions(changes.select(key, order, present, *state, at, F.col(present).cast("int").alias("_one")),
                        [key], [order], value="_one")
    after = counted.select(key, (F.col("_pos") - 1).alias("_pos"), F.col(at).alias("valid_to"), F.lit(True).alias("_ended"))
    return counted.join(after, [key, "_pos"], "left").where(present).select(
        key, *state, F.col("_cum").cast("int").alias("version"), F.col(at).alias("valid_from"), "valid_to",
        F.col("_ended").isNull().alias("is_current"))
