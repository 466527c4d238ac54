"""Analytical operators over DataFrames: contribution, funnel, ABC, period
comparison, growth, rolling means and anomaly detection.

Each takes a DataFrame in a documented shape and returns a DataFrame. Totals
are computed as a one-row aggregate joined back (broadcast of one row), never
as a window over the whole table. Operators over *period series* (one row per
day or month) use ordinary windows: a series is bounded by the calendar, not
by the data volume, so it is small however large the warehouse grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import round_half_up
from strata.operators.ordering import positions


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row of ``df``.

    ``one_row`` must be an aggregate without grouping (exactly one row), so the
    broadcast side is bounded by one row and the join never multiplies rows.
    """
    return df.crossJoin(F.broadcast(one_row))


def with_total(df: DataFrame, value: str, name: str = "_total") -> DataFrame:
    """Attach the column total of ``value`` to every row (one-row aggregate, broadcast)."""
    return with_one_row(df, df.agg(F.sum(value).alias(name)))


def contribution(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: value (NULL as 0) and its share of the total in percent (0 when total <= 0)."""
    v = df.select(key, F.coalesce(F.col(value), F.lit(0)).alias("value"))
    t = with_total(v, "value")
    share = F.when(F.col("_total") <= 0, F.lit(0.0)).otherwise(
        round_half_up(F.col("value") * 100 / F.col("_total"), 2))
    return t.select(key, round_half_up("value", 2).alias("value"), share.alias("contribution_pct"))


def funnel(stages: DataFrame) -> DataFrame:
    """From (stage_no, stage, count): overall and stage conversion and drop-off in percent.

    overall = count / first stage count, stage = count / previous stage count
    (the first stage against itself); 0 when the divisor is 0. The stage list is
    a handful of rows, so a plain window over it is fine.
    """
    w = Window.orderBy("stage_no")
    first = F.first("count").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.coalesce(F.lag("count").over(w), F.col("count"))

    def rate(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(round_half_up(num * 100.0 / den, 2))

    out = stages.select("stage_no", "stage", "count",
                        rate(F.col("count"), first).alias("overall_conversion_pct"),
                        rate(F.col("count"), prev).alias("stage_conversion_pct"))
    return out.withColumn("dropoff_pct", round_half_up(100.0 - F.col("stage_conversion_pct"), 2))


# ABC class limits on the rounded cumulative share (percent).
ABC_LIMITS = (80.0, 95.0)


def abc_classes(df: DataFrame, key: str, value: str) -> DataFrame:
    """Pareto ABC classes: sort by value desc (ties: key asc), running share of the total.

    cumulative_pct is rounded to 2 decimals *before* the class test, so one
    item above the A limit on its own is B or C. The running sum is computed by
    range-partitioned slices (``positions``), never in a single task.
    """
    ranked = positions(df.select(key, value), [], [F.col(value).desc(), F.col(key).asc()], value=value)
    t = with_one_row(ranked, df.agg(F.sum(value).alias("_total")))
    cum_pct = F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(
        round_half_up(F.col("_cum") * 100 / F.col("_total"), 2))
    out = t.select(key, F.col(value).cast("double").alias(value),
                   round_half_up("_cum", 2).alias("cumulative_value"), cum_pct.alias("cumulative_pct"))
    cls = (F.when(F.col("cumulative_pct") <= ABC_LIMITS[0], "A")
           .when(F.col("cumulative_pct") <= ABC_LIMITS[1], "B").otherwise("C"))
    return out.withColumn("abc_class", cls)


def change_pct(cur: Column, prev: Column) -> Column:
    """(cur - prev) / |prev| * 100 rounded to 2; NULL when prev is NULL or 0."""
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        round_half_up((cur - prev) * 100 / F.abs(prev), 2))


def period_comparison(series: DataFrame, period: str = "period", value: str = "value") -> DataFrame:
    """Last period of a series against the first: absolute and percent change (one row)."""
    agg = series.agg(F.min(period).alias("first_period"), F.max(period).alias("last_period"),
                     F.min_by(value, period).alias("first_value"), F.max_by(value, period).alias("last_value"))
    return agg.select("first_period", "last_period", "first_value", "last_value",
                      round_half_up(F.col("last_value") - F.col("first_value"), 2).alias("absolute_change"),
                      change_pct(F.col("last_value"), F.col("first_value")).alias("pct_change"))


def month_shift(series: DataFrame, months: int, period: str, value: str, name: str) -> DataFrame:
    """Attach the value of the calendar month ``months`` earlier ('yyyy-MM' periods), NULL if absent."""
    earlier = series.select(
        F.date_format(F.add_months(F.to_date(F.concat(F.col(period), F.lit("-01"))), months), "yyyy-MM")
        .alias(period), F.col(value).alias(name))
    return series.join(earlier, period, "left")


def growth_rates(series: DataFrame, period: str = "year_month", value: str = "value") -> DataFrame:
    """Month-over-month and year-over-year growth of a monthly series (calendar months, not rows)."""
    s = month_shift(series, 1, period, value, "prev_value")
    s = month_shift(s, 12, period, value, "prev_year_value")
    return s.select(period, value, "prev_value", change_pct(F.col(value), F.col("prev_value")).alias("mom_pct"),
                    "prev_year_value", change_pct(F.col(value), F.col("prev_year_value")).alias("yoy_pct"))


def rolling_mean(series: DataFrame, n: int, period: str = "year_month", value: str = "value") -> DataFrame:
    """Mean over this row and the n-1 rows before it (rows of the series)."""
    w = Window.orderBy(period).rowsBetween(-(n - 1), Window.currentRow)
    return series.select(period, value, round_half_up(F.avg(value).over(w), 2).alias("rolling_mean"),
                         F.count(value).over(w).cast("int").alias("window_rows"))


def zscore_anomalies(series: DataFrame, period: str, value: str, threshold: float = 2.5,
                     min_values: int = 3) -> DataFrame:
    """Rows with |z| >= threshold, z from the population mean and deviation of the whole series."""
    stats = series.agg(F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_sd"),
                       F.count(value).alias("_n"))
    s = with_one_row(series, stats).where((F.col("_n") >= min_values) & (F.col("_sd") > 0))
    z = (F.col(value) - F.col("_mean")) / F.col("_sd")
    dev = F.when(F.col("_mean") == 0, F.lit(0.0)).otherwise(
        round_half_up((F.col(value) - F.col("_mean")) * 100 / F.col("_mean"), 2))
    return s.where(F.abs(z) >= threshold).select(
        period, F.col(value).cast("double").alias("observed"),
        round_half_up("_mean", 4).alias("baseline_mean"), round_half_up("_sd", 4).alias("std_dev"),
        round_half_up(z, 4).alias("z_score"), dev.alias("deviation_pct"))


def rolling_anomalies(series: DataFrame, period: str, value: str, window: int = 5,
                      threshold_pct: float = 20.0) -> DataFrame:
    """Rows deviating >= threshold % from the mean of the ``window`` preceding rows (full windows only)."""
    w = Window.orderBy(period)
    s = series.select(period, value, F.row_number().over(w).alias("_rn"),
                      F.avg(value).over(w.rowsBetween(-window, -1)).alias("_base"))
    s = s.where((F.col("_rn") > window) & (F.col("_base") != 0))
    dev = F.abs(F.col(value) - F.col("_base")) * 100 / F.col("_base")
    return s.where(dev >= threshold_pct).select(
        period, F.col(value).cast("double").alias("observed"),
        round_half_up("_base", 4).alias("baseline_rolling_mean"), round_half_up(dev, 2).alias("deviation_pct"))


def iqr_anomalies(series: DataFrame, period: str, value: str, k: float = 1.5, min_values: int = 10) -> DataFrame:
    """Rows outside [q1 - k*iqr, q3 + k*iqr] (linear-interpolation quartiles)."""
    q = series.agg(F.percentile(value, 0.25).alias("_q1"), F.percentile(value, 0.75).alias("_q3"),
                   F.count(value).alias("_n"))
    s = with_one_row(series, q).where(F.col("_n") >= min_values)
    lo = F.col("_q1") - k * (F.col("_q3") - F.col("_q1"))
    hi = F.col("_q3") + k * (F.col("_q3") - F.col("_q1"))
    return s.where((F.col(value) < lo) | (F.col(value) > hi)).select(
        period, F.col(value).cast("double").alias("observed"),
        round_half_up(lo, 4).alias("lower_fence"), round_half_up(hi, 4).alias("upper_fence"))


def pct_change_anomalies(series: DataFrame, period: str, value: str, threshold_pct: float = 30.0) -> DataFrame:
    """Rows whose change against the preceding row exceeds ``threshold_pct`` (previous 0 skipped)."""
    w = Window.orderBy(period)
    s = series.select(period, value, F.lag(value).over(w).alias("previous"))
    s = s.where(F.col("previous").isNotNull() & (F.col("previous") != 0))
    chg = (F.col(value) - F.col("previous")) * 100 / F.col("previous")
    return s.where(F.abs(chg) > threshold_pct).select(
        period, F.col(value).cast("double").alias("observed"), F.col("previous").cast("double"),
        round_half_up(chg, 2).alias("change_pct"))


def variance_to_target(actuals: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Join (key, actual) with (key, target): variance, percent of |target|, and status."""
    j = actuals.join(targets, key, "left")
    var = F.col("actual") - F.col("target")
    return j.select(
        key, "actual", "target", round_half_up(var, 2).alias("variance"),
        F.when(F.col("target") == 0, F.lit(None).cast("double"))
        .otherwise(round_half_up(var * 100 / F.abs(F.col("target")), 2)).alias("variance_pct"),
        F.when(F.col("target").isNull(), "TARGET_UNAVAILABLE").otherwise("OK").alias("status"))
