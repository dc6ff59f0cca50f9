"""Data-quality reports over the replicated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tracker import team_cycles, team_states


def reference_check(relation: str, source: DataFrame, ref: str, targets: DataFrame) -> DataFrame:
    """One row: how many non-NULL references point at no target, and how many distinct."""
    refs = source.select(F.col(ref).alias("_ref")).where(F.col("_ref").isNotNull())
    found = targets.select(F.col(targets.columns[0]).alias("_tgt")).distinct().withColumn("_found", F.lit(True))
    j = refs.join(found, refs["_ref"] == found["_tgt"], "left")
    missing = F.col("_found").isNull()
    return j.agg(F.count(F.lit(1)).alias("checked"), F.count_if(missing).alias("dangling"),
                 F.countDistinct(F.when(missing, F.col("_ref"))).alias("distinct_dangling")).select(
        F.lit(relation).alias("relation"), "checked", "dangling", "distinct_dangling")


def dangling_references(time_entries: DataFrame, work_tasks: DataFrame, work_clients: DataFrame,
                        tracker_issues: DataFrame, tracker_teams: DataFrame, issue_attachments: DataFrame,
                        account_links: DataFrame) -> DataFrame:
    """References between replicated tables that point at no row (versions and deletion ignored)."""
    issue_ids = tracker_issues.select("id")
    checks = [
        reference_check("time_entries.task_id", time_entries, "task_id", work_tasks.select("id")),
        reference_check("time_entries.client_id", time_entries, "client_id", work_clients.select("id")),
        reference_check("tracker_issues.team_id", tracker_issues, "team_id", tracker_teams.select("id")),
        reference_check("tracker_issues.state_id", tracker_issues, "state_id",
                        team_states(tracker_teams).select("state_id")),
        reference_check("tracker_issues.cycle_id", tracker_issues, "cycle_id",
                        team_cycles(tracker_teams).select("cycle_id")),
        reference_check("tracker_issues.parent_id", tracker_issues, "parent_id", issue_ids),
        reference_check("tracker_issues.project_id", tracker_issues, "project_id",
                        account_links.select("linear_project_id")),
        reference_check("issue_attachments.issue_id", issue_attachments, "issue_id", issue_ids),
    ]
    return reduce(DataFrame.unionByName, checks)


def ties_in(table_name: str, df: DataFrame, version: str, key: str = "id") -> DataFrame:
    """One row: keys whose newest versions tie on ``version`` yet differ in content."""
    newest = F.rank().over(Window.partitionBy(key).orderBy(F.col(version).desc()))
    top = df.where(F.col(version).isNotNull()).withColumn("_rank", newest).where("_rank = 1").drop("_rank")
    distinct_top = top.dropDuplicates()
    per_key = distinct_top.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    tied = per_key.where(F.col("_rows") >= 2).agg(F.count(F.lit(1)).alias("tied_ids"),
                                                  F.coalesce(F.sum("_rows"), F.lit(0)).alias("tied_rows"))
    return tied.select(F.lit(table_name).alias("table_name"),
                       df.select(F.countDistinct(key)).scalar().alias("ids"), "tied_ids",
                       F.col("tied_rows").cast("bigint"))


def version_ties(time_entries: DataFrame, work_tasks: DataFrame, work_clients: DataFrame,
                 subscription_history: DataFrame) -> DataFrame:
    """Per table: how many keys have an ambiguous latest version."""
    return reduce(DataFrame.unionByName, [
        ties_in("time_entries", time_entries, "updated_at"), ties_in("work_tasks", work_tasks, "updated_at"),
        ties_in("work_clients", work_clients, "updated_at"),
        ties_in("subscription_history", subscription_history, "_fivetran_start")])


def duplicate_rows_in(table_name: str, df: DataFrame) -> DataFrame:
    """One row: total rows, distinct rows (NULL equal to NULL) and the difference."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"))


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact re-delivered rows per table."""
    return reduce(DataFrame.unionByName, [duplicate_rows_in(name, df) for name, df in tables.items()])
