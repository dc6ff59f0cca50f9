"""Batch upkeep of stored current-state tables (time entries, live issues)."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import Rollup, VersionedMerge
from ..operators.versions import SYNCED, newest_first, tie_break
from .timesheets import ENTRY_COLUMNS
from .tracker import ISSUE_COLUMNS


def time_entry_store(spark: SparkSession, path: str, rollup: Rollup | None = None) -> VersionedMerge:
    """Per id, the row with greatest updated_at (NULL lowest), then sync time."""
    return VersionedMerge(spark, path, ["id"], newest_first("updated_at", SYNCED) + tie_break("time_entries"),
                          rollup=rollup)


DAILY_CLIENT_HOURS = Rollup(["client_id", "spent_date"], "entries", {"hours": "rounded_hours"})


def issue_store(spark: SparkSession, path: str) -> VersionedMerge:
    """Per id, the latest delivered row (sync time, then updated_at)."""
    return VersionedMerge(spark, path, ["id"], newest_first(SYNCED) + tie_break("tracker_issues"))


def new_files(rows: DataFrame, applied: DataFrame) -> dict[str, str]:
    """Files of a stored table that are not applied yet, by a mark of path, size and time of change.

    Executors read the marks with the rows, so files without rows don't appear.
    """
    file = F.col("_metadata.file_path")
    mark = F.concat_ws(":", file, "_metadata.file_size", F.unix_millis("_metadata.file_modification_time"))
    marks = rows.select(mark.alias("batch_id"), file.alias("file")).distinct()
    return {r.batch_id: unquote(r.file) for r in marks.join(applied, "batch_id", "left_anti").collect()}


def replay(store: VersionedMerge, rows: DataFrame) -> VersionedMerge:
    """Merge the files of ``rows`` that are new or have changed since they were applied.

    Merging a row twice changes nothing, so a file that was written again is read again.
    """
    files = new_files(rows, store.applied())
    if files:
        store.merge(rows.sparkSession.read.schema(rows.schema).parquet(*files.values()), *files)
    return store


def time_entries_merge(spark: SparkSession, time_entries: DataFrame, path: str) -> DataFrame:
    store = replay(time_entry_store(spark, path), time_entries)
    return store.current().select(*ENTRY_COLUMNS)


def issues_merge(spark: SparkSession, tracker_issues: DataFrame, path: str) -> DataFrame:
    store = replay(issue_store(spark, path), tracker_issues)
    return store.current().select(*ISSUE_COLUMNS)
