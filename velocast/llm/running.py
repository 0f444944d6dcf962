"""Running sums over sorted groups of any size.

A table is cut into ranges of its sort order. Every range sums its own rows,
and a group that began in an earlier range starts from that range's total. So
no group has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.batches import written

RANGE = "range_no"


def in_ranges(df: DataFrame, *keys: str, name: str = "ranges") -> DataFrame:
    """``df`` as a written table in ranges of ``keys``, numbered by ``range_no``.
    The keys must start with the columns of the groups to be summed."""
    return written(df.repartitionByRange(*keys).withColumn(RANGE, F.spark_partition_id()), name)


def running_sums(ranged: DataFrame, group: list[str], order: list[str], **sums: Column | str) -> DataFrame:
    """Add per name the sum of its column over the earlier rows of the row's
    group, 0 for the first one. ``ranged`` comes from ``in_ranges``; no
    ``group`` means one group of all rows. Nulls form a group like any value."""
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(RANGE, *group).agg(*(F.sum(c).alias(n) for n, c in sums.items()))
    # Only the first group of a range can have begun before it, so at most one row per range is left.
    begun = totals.select(
        F.col(RANGE).alias("begun_range"), *(F.col(g).alias(f"begun_{g}") for g in group),
        *(F.sum(n).over(earlier.partitionBy(*group).orderBy(RANGE)).alias(f"begun_{n}") for n in sums),
    ).where(F.col(f"begun_{next(iter(sums))}").isNotNull())
    same = F.col(RANGE) == F.col("begun_range")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"begun_{g}"))
    within = earlier.partitionBy(RANGE, *group).orderBy(*order)
    own = ranged.withColumns({n: F.coalesce(F.sum(c).over(within), F.lit(0)) for n, c in sums.items()})
    return own.join(F.broadcast(begun), same, "left").select(
        *ranged.columns, *((F.col(n) + F.coalesce(f"begun_{n}", F.lit(0))).alias(n) for n in sums))
