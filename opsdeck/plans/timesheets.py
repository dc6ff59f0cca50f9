"""Time-tracking reports: current state of the versioned time log, tasks and
clients, the hours report linked to tracker issues, and rollups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day_start, month_start, utc_date, week_start
from ..functions.json import is_valid_json, json_scalar
from ..operators.versions import (SYNCED, TIE_BREAK, latest_per_key, live_rows, newest_first,
                                  numbered_versions, tie_break, value_runs)
from ..operators.joins import left_join_live, match_or_spread
from .tracker import live_issues, team_states

ENTRY_COLUMNS = ["id", "task_id", "client_id", "user_id", "spent_date", "hours", "rounded_hours",
                 "is_billable", "notes", "external_reference", "updated_at"]

def version_order(table: str = "time_entries"):
    """Newest version first: updated_at, then sync time, NULL lowest; then a
    fixed tie-break over the content columns."""
    return newest_first("updated_at", SYNCED) + tie_break(table)


def current_time_entries(time_entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest live version of every time entry; an older live version stands in
    for a deleted newest one (deletions are removed before ranking).

    ``columns`` limits the output (``id`` is always kept).  Ties on the version
    stamps are broken only over the kept columns: the output is the same
    whichever tied row wins, and unused wide columns (notes) stay out of the
    shuffle.
    """
    keep = ["id"] + [c for c in (columns or ENTRY_COLUMNS) if c != "id"]
    order = newest_first("updated_at", SYNCED) + newest_first(
        *[c for c in TIE_BREAK["time_entries"] if c in keep])
    return latest_per_key(live_rows(time_entries), ["id"], order).select(*keep)


def current_tasks(work_tasks: DataFrame) -> DataFrame:
    """Newest live version of every task; names kept as stored."""
    return latest_per_key(live_rows(work_tasks), ["id"], version_order("work_tasks")).select(
        "id", "name", "billable_by_default", "default_hourly_rate", "updated_at")


def current_clients(work_clients: DataFrame) -> DataFrame:
    """Newest version of every client, deleted or not (``deleted`` reports it)."""
    return latest_per_key(work_clients, ["id"], version_order("work_clients")).select(
        "id", "name", "currency", "is_active", "updated_at", F.col("_fivetran_deleted").alias("deleted"))


def hours_spent(time_entries: DataFrame, work_tasks: DataFrame, work_clients: DataFrame,
                tracker_issues: DataFrame, tracker_teams: DataFrame) -> DataFrame:
    """Current live time entries with client, task and the linked live issue.

    Entries are joined to the current task and client *before* ranking, so an
    entry whose newest version points at an unknown task falls back to its
    newest version that does resolve.  Issues are not de-duplicated: every live
    issue row with the referenced identifier gives a row.
    """
    tasks = current_tasks(work_tasks).select(F.col("id").alias("task_id"), F.col("name").alias("task"))
    clients = current_clients(work_clients).select(F.col("id").alias("client_id"), F.col("name").alias("client"))
    entries = (live_rows(time_entries)
               .select("id", "task_id", "client_id", "rounded_hours", "external_reference", "updated_at", SYNCED)
               .join(tasks, "task_id").join(clients, "client_id"))
    # Ties are broken over the columns that reach the output only.
    order = newest_first("updated_at", SYNCED, "task_id", "client_id", "rounded_hours", "external_reference")
    entries = latest_per_key(entries, ["id"], order).withColumn(
        "linear_identifier", json_scalar("external_reference", "$.id"))
    issues = tracker_issues.select(
        F.col("identifier").alias("issue_identifier"), "estimate", "title", "state_id",
        "created_at", "started_at", "completed_at", "_fivetran_deleted")
    states = team_states(tracker_teams).select("state_id", F.col("state_name").alias("issue_status"))
    joined = left_join_live(entries, issues, match_or_spread("linear_identifier", "issue_identifier", "id")).join(
        states, "state_id", "left")
    return joined.select(
        F.col("id").alias("time_entry_id"), "client", "task", "rounded_hours", "linear_identifier",
        "estimate", "title", "issue_status",
        utc_date("created_at").alias("issue_created"), utc_date("started_at").alias("issue_started"),
        utc_date("completed_at").alias("issue_completed"))


def _hours(cond=None):
    v = F.col("rounded_hours") if cond is None else F.when(cond, F.col("rounded_hours"))
    return F.coalesce(F.sum(v), F.lit(0.0))


def hours_by_client_month(time_entries: DataFrame, work_clients: DataFrame) -> DataFrame:
    """Hours per client and calendar month; the partial aggregate runs before the
    shuffle, so a client holding a large share of the log costs one row per map task."""
    current = current_time_entries(time_entries, ["client_id", "spent_date", "rounded_hours", "is_billable"])
    agg = current.groupBy("client_id", month_start("spent_date").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"), _hours().alias("hours"),
        _hours(F.col("is_billable")).alias("billable_hours"))
    names = current_clients(work_clients).select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    return agg.join(names, "client_id", "left").select(
        "client_id", "month", "client_name", "entries", "hours", "billable_hours")


def weekly_user_hours(time_entries: DataFrame) -> DataFrame:
    """Timesheet totals per person and ISO week (Monday start)."""
    current = current_time_entries(
        time_entries, ["user_id", "spent_date", "rounded_hours", "is_billable", "client_id"]).where(
        F.col("spent_date").isNotNull())
    return current.groupBy("user_id", week_start("spent_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("entries"), _hours().alias("hours"),
        _hours(F.col("is_billable")).alias("billable_hours"),
        F.countDistinct("client_id").alias("clients"))


def top_clients_by_hours(time_entries: DataFrame, work_clients: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with most hours; ``share`` is relative to all current hours.

    Only k rows are ranked: ``orderBy().limit(k)`` plans a per-partition top-k
    merge instead of a global sort, and the total is a scalar subquery over the
    per-client totals (one row per client, not per entry).
    """
    current = current_time_entries(time_entries, ["client_id", "rounded_hours"])
    per_client = current.groupBy("client_id").agg(_hours().alias("hours"))
    total = per_client.select(F.sum("hours")).scalar()
    top = per_client.orderBy(F.col("hours").desc(), F.col("client_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("hours").desc(), F.col("client_id").asc())).cast("int"))
    names = current_clients(work_clients).select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    return ranked.join(names, "client_id", "left").select(
        "rank", "client_id", "client_name", "hours", F.try_divide(F.col("hours"), total).alias("share"))


def time_entry_issue_refs(time_entries: DataFrame, tracker_issues: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Classify each current entry's issue reference: none, invalid, matched, unmatched.

    ``extra`` names further columns of the entry to keep, so reports that need them
    read the time log once.
    """
    current = current_time_entries(time_entries, ["external_reference", *extra]).select(
        "id", "external_reference", json_scalar("external_reference", "$.id").alias("issue_ref"), *extra)
    by_identifier = live_issues(tracker_issues).groupBy("identifier").agg(F.min("id").alias("issue_id"))
    joined = current.join(by_identifier, match_or_spread("issue_ref", "identifier", "id"), "left")
    status = (F.when(F.col("external_reference").isNull(), "none")
              .when(F.col("issue_ref").isNull(), "invalid")
              .when(F.col("issue_id").isNotNull(), "matched")
              .otherwise("unmatched"))
    return joined.select(F.col("id").alias("time_entry_id"), "issue_ref", status.alias("ref_status"), "issue_id", *extra)


def hours_vs_estimate_per_issue(time_entries: DataFrame, tracker_issues: DataFrame) -> DataFrame:
    """Hours logged against each matched live issue, and hours per point."""
    matched = time_entry_issue_refs(time_entries, tracker_issues, ["rounded_hours"]).where("ref_status = 'matched'")
    per_issue = matched.groupBy("issue_id").agg(
        F.count(F.lit(1)).alias("entries"), _hours().alias("hours"))
    issues = live_issues(tracker_issues).select(F.col("id").alias("issue_id"), "identifier", "estimate")
    out = per_issue.join(issues, "issue_id", "left")
    return out.select("issue_id", "identifier", "estimate", "entries", "hours",
                      F.when(F.col("estimate") != 0, F.col("hours") / F.col("estimate")).alias("hours_per_point"))


def approx_distinct_users_per_client_month(time_entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct people per client and month from mergeable HyperLogLog sketches.

    A sketch grows with the people it has seen up to a fixed size, which ``rsd``
    (its relative standard error then) sets; most client months have a handful
    of people and cost a few bytes for each.
    """
    current = current_time_entries(time_entries, ["client_id", "spent_date", "user_id"]).where(
        F.col("spent_date").isNotNull() & F.col("user_id").isNotNull())
    # Merged sketches of 2^bits registers have a standard error of 1.04 / sqrt(2^bits); Spark takes 4 to 21 bits.
    bits = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return current.groupBy("client_id", month_start("spent_date").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).alias("users"))


def approx_hours_percentiles_per_task(time_entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of hours per task from a mergeable quantile sketch."""
    current = current_time_entries(time_entries, ["task_id", "rounded_hours"]).where(
        F.col("rounded_hours").isNotNull())
    q = F.percentile_approx("rounded_hours", [0.5, 0.9, 0.99], accuracy)
    return current.groupBy("task_id").agg(F.count(F.lit(1)).alias("entries"), q.alias("_q")).select(
        "task_id", "entries", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def oldest_first(*cols: str):
    """Ascending history order, NULL first; trailing content columns fix the
    order of versions whose stamps are equal."""
    return [F.col(c).asc_nulls_first() for c in cols]


def distinct_versions(df: DataFrame, key: str) -> DataFrame:
    """Exact copies removed.  The de-duplication is combined map-side before its
    shuffle, so even a row delivered very many times costs one row per task;
    the version window then shuffles by ``key``."""
    return df.dropDuplicates()


def time_entry_history(time_entries: DataFrame) -> DataFrame:
    """Type-2 history: one row per distinct version with its validity interval."""
    versions = distinct_versions(time_entries.where(F.col("updated_at").isNotNull()), "id")
    order = oldest_first("updated_at", SYNCED, *TIE_BREAK["time_entries"])
    w = Window.partitionBy("id").orderBy(*order)
    out = numbered_versions(versions, "id", order).withColumn(
        "valid_to", F.lead("updated_at").over(w)).withColumn(
        "is_current", F.lead(F.lit(1)).over(w).isNull())
    return out.select("id", F.col("version_no").cast("int"), F.col("updated_at").alias("valid_from"), "valid_to",
                      "is_current", F.col("_fivetran_deleted").alias("deleted"),
                      "task_id", "client_id", "hours", "rounded_hours")


def client_name_history(work_clients: DataFrame) -> DataFrame:
    """Periods during which each client carried each name (runs of equal names)."""
    versions = distinct_versions(work_clients.where(F.col("updated_at").isNotNull()), "id")
    runs = value_runs(versions, "id", oldest_first("updated_at", SYNCED, *TIE_BREAK["work_clients"]), "name")
    per_run = runs.groupBy("id", "run_no").agg(
        F.first("name").alias("name"),
        F.min("updated_at").alias("valid_from"), F.count(F.lit(1)).cast("int").alias("versions"))
    w = Window.partitionBy("id").orderBy("run_no")
    return per_run.select("id", "run_no", "name", "valid_from",
                          F.lead("valid_from").over(w).alias("valid_to"), "versions")


def validation_rules():
    """Rules in priority order: (reason, failing condition)."""
    return [
        ("missing_updated_at", F.col("updated_at").isNull()),
        ("null_deleted_flag", F.col("_fivetran_deleted").isNull()),
        ("negative_hours", F.col("hours") < 0),
        ("missing_rounded_hours", F.col("rounded_hours").isNull()),
        ("malformed_reference", F.col("external_reference").isNotNull() & ~is_valid_json("external_reference")),
    ]


def with_first_failure(time_entries: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failing validation rule, NULL for a clean row."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(validation_rules()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return time_entries.withColumn("reason", reason)


def time_entry_validation(time_entries: DataFrame) -> DataFrame:
    """Rows that break a basic expectation, with the first failing rule."""
    return with_first_failure(time_entries).where(F.col("reason").isNotNull()).select(
        "id", "updated_at", SYNCED, "reason")


def valid_time_entries(time_entries: DataFrame) -> DataFrame:
    """The rows that pass every rule, unchanged."""
    return with_first_failure(time_entries).where(F.col("reason").isNull()).drop("reason")


def hours_by_issue_month(time_entries: DataFrame, tracker_issues: DataFrame) -> DataFrame:
    """Hours logged per matched live issue and calendar month of the work,
    to follow effort on issues that run for months."""
    refs = time_entry_issue_refs(time_entries, tracker_issues, ["spent_date", "rounded_hours"])
    per = refs.where("ref_status = 'matched'").groupBy("issue_id", month_start("spent_date").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"), _hours().alias("hours"))
    issues = live_issues(tracker_issues).select(F.col("id").alias("issue_id"), "identifier")
    return per.join(issues, "issue_id", "left").select("issue_id", "identifier", "month", "entries", "hours")


def timesheet_restatements(time_entries: DataFrame) -> DataFrame:
    """Client months whose entries changed after the month was over.

    What was known when a month closed is the winning version of every entry among
    those loaded before the next month began.  The winner can only change when a
    version arrives, so one pass over each entry's versions, in the order they arrived,
    gives the state at every close as well as the present one.
    """
    version = F.struct("updated_at", SYNCED, "client_id", "spent_date", "rounded_hours", "_fivetran_deleted")
    arrived = Window.partitionBy("id").orderBy(SYNCED)
    states = time_entries.select("id", SYNCED, F.max(version).over(arrived).alias("won"), F.lead(SYNCED).over(arrived).alias("next"))
    close = day_start(F.add_months(month_start("won.spent_date"), 1))
    now = F.col("next").isNull()
    closed = (F.col(SYNCED) < close) & (now | (close <= F.col("next")))
    known = states.where(F.col("won._fivetran_deleted").eqNullSafe(False)).select(
        "id", "won.client_id", month_start("won.spent_date").alias("month"), "won.rounded_hours", now.alias("now"), closed.alias("closed"))

    def one(state: str) -> list[Column]:
        return [F.max(state).alias(state), F.max(F.when(F.col(state), F.col("rounded_hours"))).alias(f"{state}_hours")]

    entries = known.where("now OR closed").groupBy("id", "client_id", "month").agg(*one("now"), *one("closed"))
    changed = F.col("now") & F.col("closed") & ~F.col("now_hours").eqNullSafe(F.col("closed_hours"))
    totals = entries.groupBy("client_id", "month").agg(
        F.coalesce(F.sum("closed_hours"), F.lit(0.0)).alias("closed_hours"),
        F.coalesce(F.sum("now_hours"), F.lit(0.0)).alias("current_hours"),
        F.count_if(F.col("now") & ~F.col("closed")).alias("added"), F.count_if(F.col("closed") & ~F.col("now")).alias("removed"),
        F.count_if(changed).alias("changed"))
    return totals.where("added + removed + changed > 0")


def rates_by_day(work_tasks: DataFrame, days: DataFrame) -> DataFrame:
    """Hourly rate of each task on each of ``days`` (task_id, day): the newest live version dated that day or earlier.

    Versions and days go through one window per task, which holds no more rows than the task has versions and days.
    """
    version = F.struct("updated_at", SYNCED, F.col("default_hourly_rate").alias("rate"))
    versions = live_rows(work_tasks).select(F.col("id").alias("task_id"), utc_date("updated_at").alias("day"), version.alias("version"))
    dated = versions.groupBy("task_id", "day").agg(F.max("version").alias("version")).withColumn("asked", F.lit(False)).unionByName(
        days.distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True)
    known = F.max("version").over(Window.partitionBy("task_id").orderBy("day"))
    return dated.select("task_id", "day", "asked", known["rate"].alias("rate")).where("asked").drop("asked")


def billable_value_by_client_month(time_entries: DataFrame, work_tasks: DataFrame, work_clients: DataFrame) -> DataFrame:
    """Billable hours of each client and month, valued at the rate that their task had on the day worked.

    Hours are added up by client, task and day before rates are joined.  Hours whose task
    had no rate that day are reported apart.
    """
    entries = current_time_entries(time_entries, ["client_id", "task_id", "spent_date", "rounded_hours", "is_billable"])
    daily = entries.where("is_billable").groupBy("client_id", "task_id", F.col("spent_date").alias("day")).agg(
        F.sum("rounded_hours").alias("rounded_hours"))
    priced = daily.join(rates_by_day(work_tasks, daily.select("task_id", "day")), ["task_id", "day"], "left")
    value = F.coalesce(F.sum(F.col("rounded_hours") * F.col("rate")), F.lit(0.0))
    totals = priced.groupBy("client_id", month_start("day").alias("month")).agg(
        _hours().alias("hours"), _hours(F.col("rate").isNull()).alias("unpriced_hours"), value.alias("amount"))
    newest = F.max(F.struct("updated_at", SYNCED, "currency"))
    currencies = work_clients.groupBy(F.col("id").alias("client_id")).agg(newest["currency"].alias("currency"))
    return totals.join(currencies, "client_id", "left").select(
        "client_id", "month", "currency", "hours", "unpriced_hours", "amount")
