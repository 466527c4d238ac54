"""Keep one row per key.

``latest_per_key`` picks the winning row with ``max(struct(order..., rest...))``
inside a ``groupBy``. Unlike ``row_number()`` over a window, this aggregate is
computed partially on the map side before the shuffle, so a key that holds a
third of all rows is reduced to one row per input partition before it moves,
and no task ever has to hold a whole key group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column],
                   order_names: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    NULLs in an ordering column count as the smallest value. Remaining ties
    are broken by the other columns, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    names = order_names or [f"_o{i}" for i in range(len(order))]
    ordered = [(o if isinstance(o, Column) else F.col(o)).alias(n) for o, n in zip(order, names)]
    winner = F.max(F.struct(*ordered, *[F.col(c) for c in rest])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest])


def distinct_on(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key where the input promises that rows with equal keys are identical copies.

    ``dropDuplicates`` on the key keeps column pruning: a later projection
    still reaches the scan, whereas a whole-row ``distinct`` would have to
    read every column. It aggregates partially before the shuffle.
    """
    return df.dropDuplicates(keys)
