"""Sliding-window request counts and rate-limit admission per key.

Counting requests of a user in the trailing window with
``Window.partitionBy(user)`` would put each user's whole history in one task,
and one service account may hold a large share of all requests. Instead time
is cut into buckets one window long: a request at time t only sees requests
in its own bucket and the one before, so each row is written once into its
own bucket and once, as context, into the next one, and the window runs per
(user, bucket) — a group bounded by one user's traffic in two windows.

Admission (refused requests do not count) is sequential by nature. It runs
per *burst*: a user's requests split wherever the gap to the previous request
exceeds the window, because no admitted request reaches across such a gap.
Burst numbers come from a distributed running sum (``positions``); bursts
that never exceed the limit are admitted whole, and only the others are
replayed in a sequential pass over sorted partitions.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordering import positions


def _micros(ts: str):
    """Microseconds since the epoch of a timestamp_ntz, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(ts))


def sliding_counts(df: DataFrame, key: str, ts: str, window_seconds: int = 60,
                   strictly_before: bool = False, name: str = "window_count") -> DataFrame:
    """Add ``window_count``: rows of the same key with time in [t - window, t].

    Both ends are included, and so are other rows at the same instant. With
    ``strictly_before`` only rows with time in [t - window, t) count.
    """
    w_us = window_seconds * 1_000_000
    base = df.withColumn("_t", _micros(ts)).withColumn("_b", F.floor(F.col("_t") / F.lit(w_us)))
    own = base.withColumn("_primary", F.lit(True))
    ctx = base.withColumn("_b", F.col("_b") + 1).withColumn("_primary", F.lit(False))
    both = own.unionByName(ctx)
    upper = -1 if strictly_before else 0
    w = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(-w_us, upper)
    counted = both.withColumn(name, F.count(F.lit(1)).over(w))
    return counted.where("_primary").drop("_t", "_b", "_primary")


def assign_bursts(df: DataFrame, key: str, ts: str, tie: str, window_seconds: int = 60) -> DataFrame:
    """Add ``_burst``: consecutive requests of a key belong to one burst unless more than a window apart."""
    earlier = sliding_counts(df, key, ts, window_seconds, strictly_before=True, name="_earlier")
    # Requests at the same instant: only the first (by tie) may start a burst.
    same = Window.partitionBy(key, ts).orderBy(tie)
    flagged = earlier.withColumn(
        "_start", ((F.col("_earlier") == 0) & (F.row_number().over(same) == 1)).cast("long")).drop("_earlier")
    return positions(flagged, [key], [ts, tie], value="_start").withColumnRenamed("_cum", "_burst") \
        .drop("_pos", "_start")


def _replay(limit: int, window_us: int):
    """Greedy admission over partitions sorted by (key, burst, time, id); state carried across Arrow batches."""
    def run(batches):
        current, admitted_times = None, deque()
        for pdf in batches:
            keys, bursts = pdf["_k"].to_numpy(), pdf["_burst"].to_numpy()
            times, ids = pdf["_t"].to_numpy(), pdf["_id"].to_numpy()
            flags = []
            for k, b, t in zip(keys, bursts, times):
                if (k, b) != current:
                    current, admitted_times = (k, b), deque()
                while admitted_times and admitted_times[0] < t - window_us:
                    admitted_times.popleft()
                ok = len(admitted_times) < limit
                if ok:
                    admitted_times.append(t)
                flags.append(ok)
            yield pd.DataFrame({"_id": ids, "admitted": flags})
    return run


def admit(df: DataFrame, key: str, ts: str, tie: str, limit: int = 10, window_seconds: int = 60) -> DataFrame:
    """Add ``admitted``: greedy replay in (ts, tie) order, at most ``limit`` admitted per [t - window, t].

    A request whose own window holds at most ``limit`` requests is admitted
    whatever happened before, so a burst that never exceeds the limit is
    admitted whole in Spark. Only bursts that do are replayed, by one
    sequential pass per sorted partition (many bursts per task, each burst
    in one task).
    """
    counted = sliding_counts(df.select(key, ts, tie), key, ts, window_seconds)
    bursts = assign_bursts(counted, key, ts, tie, window_seconds)
    hot = bursts.groupBy(key, "_burst").agg(F.max("window_count").alias("_peak")) \
        .where(F.col("_peak") > limit).select(key, "_burst", F.lit(True).alias("_hot"))
    tagged = bursts.join(hot, [key, "_burst"], "left")
    easy = tagged.where(F.col("_hot").isNull()).select(tie, F.lit(True).alias("admitted"))
    slim = tagged.where(F.col("_hot")).select(F.col(key).alias("_k"), "_burst", F.col(tie).alias("_id"),
                                              _micros(ts).alias("_t"))
    laid = slim.repartition("_k", "_burst").sortWithinPartitions("_k", "_burst", "_t", "_id")
    replayed = laid.mapInPandas(_replay(limit, window_seconds * 1_000_000), "_id long, admitted boolean") \
        .withColumnRenamed("_id", tie)
    return df.join(easy.unionByName(replayed), tie)
