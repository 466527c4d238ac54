"""Positions and running totals over a total order, without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
Here the rows are range-partitioned on (group, order) instead, so one group may
span many tasks: each task numbers (and sums) its own slice, a tiny table of
per-slice counts gives each slice its offset, and the two are added. The
range-partitioned frame is checkpointed to the session's reliable checkpoint
folder so that both passes see the same slices even when an executor is lost
and its work is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL keys match each other; keeps one copy of the keys."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def positions(df: DataFrame, group_cols: list[str], order: list[Column | str],
              value: str | list[str] | None = None, slices: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based position within the group) and running sums.

    The running sum of one ``value`` is ``_cum``, those of a list of values are
    ``_cum_<value>``. ``order`` must be a total order within each group (end it
    with a unique key); ties would make positions depend on the slicing.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sums = {value: "_cum"} if isinstance(value, str) else {v: f"_cum_{v}" for v in value or []}
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    tagged = (df.repartitionByRange(_partitions(df, slices), *[F.col(g) for g in group_cols], *order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    part = ["_pid", *group_cols]
    w_local = Window.partitionBy(*part).orderBy(*order_cols)
    so_far = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumns({"_lpos": F.row_number().over(w_local),
                                **{f"_l{c}": F.sum(v).over(so_far) for v, c in sums.items()}})
    # One row per (slice, group): bounded by slices + groups, far smaller than the input.
    stats = tagged.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(f"_s{c}") for v, c in sums.items()])
    w_off = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(*part, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_noff"),
                           *[F.coalesce(F.sum(f"_s{c}").over(w_off), F.lit(0)).alias(f"_o{c}") for c in sums.values()])
    out = join_null_safe(local, offsets, part).withColumns(
        {"_pos": F.col("_lpos") + F.col("_noff"), **{c: F.col(f"_l{c}") + F.col(f"_o{c}") for c in sums.values()}})
    return out.drop("_pid", "_lpos", "_noff", *[f"_{side}{c}" for side in "lo" for c in sums.values()])


def exact_percentiles(df: DataFrame, group_cols: list[str], value: str, tie: str,
                      qs: list[float]) -> DataFrame:
    """Linear-interpolation percentiles per group (value at rank q*(n-1), interpolated).

    Built on ``positions``, so a group that holds a third of all rows is
    ranked by many tasks; only the two rows around each wanted rank are
    kept. NULL values are skipped. Output: group columns, ``requests`` (non-NULL
    values) and one column ``p{q}`` per quantile, named by ``qname``.
    """
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, value, tie)
    ranked = positions(vals, group_cols, [value, tie])
    counts = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("requests"))
    # Wanted 1-based ranks per (group, q): the floor and ceiling around q*(n-1).
    wanted = counts.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs]))).select(
        *group_cols, "requests", "q", (F.col("q") * (F.col("requests") - 1)).alias("_p"))
    wanted = wanted.select(*group_cols, "requests", "q", "_p",
                           (F.floor("_p") + 1).cast("bigint").alias("_lo"),
                           (F.ceil("_p") + 1).cast("bigint").alias("_hi"))
    lo = ranked.select(*group_cols, F.col("_pos").alias("_lo"), F.col(value).alias("_vlo"))
    hi = ranked.select(*group_cols, F.col("_pos").alias("_hi"), F.col(value).alias("_vhi"))
    w = join_null_safe(join_null_safe(wanted, lo, [*group_cols, "_lo"]), hi, [*group_cols, "_hi"])
    w = w.select(*group_cols, "requests", "q",
                 (F.col("_vlo") + (F.col("_p") - F.floor("_p")) * (F.col("_vhi") - F.col("_vlo"))).alias("_v"))
    pivoted = w.groupBy(*group_cols, "requests").agg(
        *[F.max(F.when(F.col("q") == F.lit(float(q)), F.col("_v"))).alias(qname(q)) for q in qs])
    return pivoted


def qname(q: float) -> str:
    return "p" + f"{q * 100:g}".replace(".", "_")
