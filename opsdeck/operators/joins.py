"""Join shapes used by the reports.

No join here forces an algorithm: with adaptive execution Spark measures each
side at run time and broadcasts only a side under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; larger sides sort-merge, and
skewed partitions (one client holds a large share of the time log) are split by
the skew-join rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_live(left: DataFrame, right: DataFrame, on: Column, flag: str = "_fivetran_deleted",
                   where: Column | None = None) -> DataFrame:
    """Left join whose right-side tests sit in the ON clause: a left row with only
    deleted (or filtered-out) matches survives with NULLs."""
    cond = F.col(flag).eqNullSafe(False)
    if where is not None:
        cond = cond & where
    return left.join(right.where(cond), on, "left")


def match_or_spread(ref: str, target: str, row_key: str) -> Column:
    """Condition ``ref = target`` for a left join in which many rows lack ``ref``.

    Those rows match nothing.  The second equality deals them out by ``row_key``;
    with the first alone they would all meet in one task.
    """
    spread = F.coalesce(F.col(ref), F.col(row_key).cast("string"))
    return (F.col(ref) == F.col(target)) & (spread == F.col(target))


def join_in_period(periods: DataFrame, items: DataFrame, on: str, at: Column, start: str, end: str,
                   or_else: Column | None = None) -> DataFrame:
    """Range join: same ``on`` key, and the item's date ``at`` lies in the period
    (both ends inclusive) **or** ``or_else`` holds.

    The key keeps it an equi-join (hash or sort-merge on ``on``); the period
    test is a residual condition, so no cross product is ever formed.  A union
    of two joins would count an item matching both tests twice.
    """
    joined = periods.join(items, on)
    cond = at.between(F.col(start), F.col(end))
    if or_else is not None:
        cond = cond | or_else
    return joined.where(cond)


def totals_in_periods(periods: DataFrame, daily: DataFrame, on: str, start: str, end: str, day: str,
                      totals: Sequence[str], bucket_days: int = 32) -> DataFrame:
    """Sums of daily totals over each period, both ends inclusive: the columns of ``periods`` and ``totals``.

    ``daily`` has one row per ``on`` and day, so a period meets no more rows than it has
    days, however much happened on them.  The join is keyed by ``on`` and a bucket of days
    rather than by ``on`` alone, which may stand for a large part of all rows.  Periods
    without a day in ``daily``, and those that end before they start, give no row.
    """
    def bucket(c: str) -> Column:
        return F.floor(F.unix_date(c) / F.lit(bucket_days))

    spread = periods.where(F.col(start) <= F.col(end)).withColumn("_bucket", F.explode(F.sequence(bucket(start), bucket(end))))
    met = spread.join(daily.withColumn("_bucket", bucket(day)), [on, "_bucket"]).where(F.col(day).between(F.col(start), F.col(end)))
    return met.groupBy(*periods.columns).agg(*(F.sum(c).alias(c) for c in totals))
