"""Versioned and soft-deleted tables reduced to their current state.

Replicated tables hold several rows per key.  ``latest_per_key`` is a
``row_number() = 1`` over a window partitioned by the key; Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each map task already keeps
only its own newest row per key and the shuffle carries at most one row per key
per task.  Nothing here filters on its own: callers decide whether deletions
are removed before ranking (an older live version stands in) or after it (a
deleted newest version hides the key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETED = "_fivetran_deleted"
SYNCED = "_fivetran_synced"


def newest_first(*cols: str) -> list[Column]:
    """Ordering: each column descending with NULL lowest (last)."""
    return [F.col(c).desc_nulls_last() for c in cols]


# Content columns used, after the version columns, to break ties between rows
# that carry the same version stamps but differ: any of them is a valid
# latest version, and a fixed choice keeps results stable across runs.
TIE_BREAK = {
    "time_entries": ["task_id", "client_id", "user_id", "spent_date", "hours", "rounded_hours", "is_billable",
                     "notes", "external_reference", DELETED],
    "work_tasks": ["name", "billable_by_default", "default_hourly_rate", DELETED],
    "work_clients": ["name", "currency", "is_active", "address", DELETED],
    "tracker_issues": ["updated_at", "identifier", "title", "description", "url", "team_id", "state_id", "cycle_id",
                       "project_id", "parent_id", "estimate", "priority", "priority_label", "created_at",
                       "started_at", "completed_at", "due_date", DELETED],
}


def tie_break(table: str) -> list[Column]:
    """The fixed tie-break ordering for a replicated table (descending, NULL last)."""
    return newest_first(*TIE_BREAK[table])


def live_rows(df: DataFrame, flag: str = DELETED) -> DataFrame:
    """Rows whose soft-delete flag is false; NULL and true are both dropped.

    ``flag <=> false`` reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col(flag).eqNullSafe(False))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.  Rows tied on every order column
    are interchangeable, so callers pass a complete tie-break."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1).drop("_version_rank")


def numbered_versions(df: DataFrame, key: str, order: Sequence[Column], name: str = "version_no") -> DataFrame:
    """Numbers the versions of each key 1, 2, ... in ``order`` (ascending history)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def value_runs(df: DataFrame, key: str, order: Sequence[Column], value: str) -> DataFrame:
    """Groups consecutive versions of a key that carry the same value.

    Adds ``run_no`` (1-based) to each version: it grows whenever the value differs
    (NULL compared as a value) from the previous version's.
    """
    w = Window.partitionBy(key).orderBy(*order)
    changed = ~F.col(value).eqNullSafe(F.lag(value).over(w)) | F.lag(F.lit(1)).over(w).isNull()
    return df.withColumn("_changed", changed.cast("int")).withColumn(
        "run_no", F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    ).drop("_changed")


def active_as_of(df: DataFrame, start: Column, end: Column, as_of: Column) -> DataFrame:
    """Rows whose period contains ``as_of``, both ends inclusive, compared by day."""
    return df.where(as_of.between(start, end))
