"""Exploration tables: the numbers behind bar charts, box plots, scatter
densities and profiles, as grouped aggregates.

Quantiles are computed from a (group, value) -> frequency histogram: the
histogram is one partially aggregated shuffle whose size is bounded by the
number of distinct values per group, not by the rows, so a group holding a
third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def category_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per level (NULL included) and each level's share of all rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("hours"))
    # The aggregated table has one row per level, so the global window is tiny.
    total = F.sum("hours").over(Window.partitionBy())
    return counts.withColumn("share", F.col("hours") / total)


def histogram(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys..., value, freq)."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("freq")))


def exact_quantiles(hist: DataFrame, keys: list[str], value: str,
                    levels: list[float]) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (position
    1 + p(n-1)), from a histogram; columns q0, q1, ... and n."""
    agg = hist.groupBy(*keys).agg(
        F.percentile(F.col(value).cast("double"), F.array(*[F.lit(p) for p in levels]),
                     F.col("freq")).alias("_q"),
        F.sum("freq").alias("n"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(levels))])


def box_summary(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values within 1.5 IQR, and the
    count of values outside the whiskers, per group."""
    hist = histogram(df, [group], value).cache()
    q = exact_quantiles(hist, [group], value, [0.25, 0.5, 0.75])
    q = q.select(group, F.col("n").alias("hours"), F.col("q0").alias("q1"),
                 F.col("q1").alias("median"), F.col("q2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    joined = hist.join(q, group)
    whiskers = joined.groupBy(group).agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"))
    out = q.join(whiskers, group)
    outside = (hist.join(out.select(group, "lower_whisker", "upper_whisker"), group)
               .groupBy(group).agg(F.sum(F.when(
                   (v < F.col("lower_whisker")) | (v > F.col("upper_whisker")),
                   F.col("freq")).otherwise(0)).alias("outliers")))
    return out.join(outside, group)


def binned_density(df: DataFrame, bins: dict[str, Column], aggs: list[Column]) -> DataFrame:
    """Rows grouped by computed bin columns, with the given aggregates."""
    return df.select("*", *[e.alias(n) for n, e in bins.items()]).groupBy(*bins).agg(*aggs)


def floor_bin(c: str | Column, width: float) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col / F.lit(width)) * F.lit(width)
