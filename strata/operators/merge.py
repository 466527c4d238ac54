"""Keyed merges.

``merge_frames`` is MERGE INTO expressed as joins: target rows whose key is
in the source are replaced, source rows marked as deletes remove the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKeys(ValueError):
    """Raised when a merge source holds a key more than once."""


def check_unique(source: DataFrame, keys: list[str]) -> None:
    """Refuse a merge whose source has repeated keys (one aggregate job)."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKeys(f"source holds key {[dup[0][k] for k in keys]} more than once")


def merge_frames(target: DataFrame, source: DataFrame, keys: list[str], delete_flag: str | None = None) -> DataFrame:
    """Target with matched keys replaced by source rows, new keys inserted, flagged deletes removed."""
    kept = target.join(source.select(*keys), keys, "left_anti")
    upserts = source if delete_flag is None else source.where(~F.coalesce(F.col(delete_flag), F.lit(False)))
    cols = [c for c in target.columns]
    return kept.unionByName(upserts.select(*cols))


def latest_event_per_key(events: DataFrame, key: str, seq: str) -> DataFrame:
    """The event with the greatest log position per key (partial aggregation, skew-safe)."""
    rest = [c for c in events.columns if c not in (key, seq)]
    return events.groupBy(key).agg(F.max(F.struct(seq, *rest)).alias("_e")) \
        .select(key, *[F.col(f"_e.{c}").alias(c) for c in [seq, *rest]])
