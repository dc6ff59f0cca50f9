"""Issue-tracker reports: current issues, team catalog, exports and cycle metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..operators.versions import SYNCED, latest_per_key, live_rows, newest_first, tie_break

ISSUE_COLUMNS = ["id", "identifier", "title", "team_id", "state_id", "cycle_id", "project_id", "parent_id",
                 "estimate", "priority", "created_at", "started_at", "completed_at", "due_date"]

def issue_version_order():
    """Latest delivery first: sync time, then updated_at, NULL lowest."""
    return newest_first(SYNCED) + tie_break("tracker_issues")


def latest_issues(tracker_issues: DataFrame) -> DataFrame:
    """The latest delivered row of every issue, deleted or not."""
    return latest_per_key(tracker_issues, ["id"], issue_version_order())


def live_issues(tracker_issues: DataFrame) -> DataFrame:
    """One current row per issue (latest delivery wins); deleted issues dropped.

    Deletion is tested after ranking, so an older live copy never replaces a
    deleted latest one.
    """
    return live_rows(latest_issues(tracker_issues)).select(*ISSUE_COLUMNS)


def team_states(tracker_teams: DataFrame) -> DataFrame:
    """Workflow states of every team (deleted teams included), one row each."""
    return tracker_teams.select(F.col("id").alias("team_id"), F.col("key").alias("team_key"),
                                F.explode("states").alias("s")).select(
        "team_id", "team_key", F.col("s.id").alias("state_id"), F.col("s.name").alias("state_name"),
        F.col("s.type").alias("state_type"), F.col("s.position").alias("position"))


def team_cycles(tracker_teams: DataFrame) -> DataFrame:
    """Cycles of every team (deleted teams included), one row each."""
    return tracker_teams.select(F.col("id").alias("team_id"), F.col("key").alias("team_key"),
                                F.explode("cycles").alias("c")).select(
        "team_id", "team_key", F.col("c.id").alias("cycle_id"), F.col("c.number").alias("cycle_number"),
        F.col("c.starts_at").alias("starts_at"), F.col("c.ends_at").alias("ends_at"),
        F.col("c.name").alias("cycle_name"))


def team_catalog(tracker_teams: DataFrame) -> DataFrame:
    """One row per workflow state and per cycle, with the owning team."""
    states = team_states(tracker_teams).select(
        F.lit("state").alias("kind"), "team_id", "team_key", F.col("state_id").alias("item_id"),
        F.col("state_name").alias("name"), "state_type", "position",
        F.lit(None).cast("bigint").alias("cycle_number"), F.lit(None).cast("timestamp").alias("starts_at"),
        F.lit(None).cast("timestamp").alias("ends_at"))
    cycles = team_cycles(tracker_teams).select(
        F.lit("cycle").alias("kind"), "team_id", "team_key", F.col("cycle_id").alias("item_id"),
        F.col("cycle_name").alias("name"), F.lit(None).cast("string").alias("state_type"),
        F.lit(None).cast("double").alias("position"), "cycle_number", "starts_at", "ends_at")
    return states.unionByName(cycles)


def live_slack_attachments(issue_attachments: DataFrame) -> DataFrame:
    """Live attachments whose source is exactly ``slack`` (case-sensitive)."""
    return live_rows(issue_attachments).where(F.col("source_type") == F.lit("slack"))


def newest_slack_per_issue(issue_attachments: DataFrame) -> DataFrame:
    """Per issue: newest live slack attachment (created_at, then url) and the count.

    Reduced per issue before any join, so an issue with many attachments never
    multiplies the issue side.
    """
    cands = live_slack_attachments(issue_attachments)
    newest = F.max(F.struct(F.col("created_at"), F.col("url")))
    return cands.groupBy("issue_id").agg(newest.alias("_n"), F.count(F.lit(1)).alias("slack_attachments")).select(
        "issue_id", F.col("_n.url").alias("slack_link"), F.col("_n.created_at").alias("slack_created_at"),
        "slack_attachments")


def issue_latest_slack_link(tracker_issues: DataFrame, issue_attachments: DataFrame) -> DataFrame:
    """Each live issue with its newest live chat-thread link, or NULLs."""
    issues = live_issues(tracker_issues).select(F.col("id").alias("issue_id"), "identifier")
    links = newest_slack_per_issue(issue_attachments)
    return issues.join(links, "issue_id", "left").select(
        "issue_id", "identifier", "slack_link", "slack_created_at",
        F.coalesce("slack_attachments", F.lit(0)).alias("slack_attachments"))


def issue_export(tracker_issues: DataFrame, tracker_teams: DataFrame, issue_attachments: DataFrame) -> DataFrame:
    """One row per live issue with team, state, cycle and newest slack link.

    Issue rows are not reduced first: the join of every live delivered row is
    ranked by (attachment created_at, attachment url, issue sync time), which
    collapses re-delivered copies.  Attachments are reduced to the newest per
    issue before the join; since every copy of an issue sees the same attachment
    set, this gives the same rows as ranking the full join.
    """
    issues = live_rows(tracker_issues)
    teams = tracker_teams.select(F.col("id").alias("team_id"), F.col("key").alias("team_key"))
    states = team_states(tracker_teams).select("state_id", F.col("state_name").alias("status"),
                                               F.col("state_type").alias("status_type"))
    cycles = team_cycles(tracker_teams).select("cycle_id", F.col("starts_at").alias("cycle_start"),
                                               F.col("ends_at").alias("cycle_end"))
    links = newest_slack_per_issue(issue_attachments).select(
        F.col("issue_id").alias("id"), "slack_link", "slack_created_at")
    joined = (issues.join(teams, "team_id").join(states, "state_id").join(cycles, "cycle_id", "left")
              .join(links, "id", "left"))
    ranked = latest_per_key(joined, ["id"], newest_first("slack_created_at", "slack_link", SYNCED)
                            + tie_break("tracker_issues"))
    return ranked.select(
        F.col("id").alias("issue_id"), "identifier", "title", "description", "created_at", "started_at",
        "completed_at", "team_key", "team_id", "status", "status_type", "cycle_id", "estimate",
        F.col("priority_label").alias("priority"), "cycle_start", "cycle_end", "slack_link")


def team_issues(tracker_issues: DataFrame, tracker_teams: DataFrame, team_key: str = "CORE") -> DataFrame:
    """One team's live issues in triage or in an existing cycle (rows not de-duplicated)."""
    team_ids = tracker_teams.where(F.col("key") == F.lit(team_key)).select(F.col("id").alias("team_id"))
    states = team_states(tracker_teams).select("state_id", F.col("state_name").alias("status"), "state_type")
    cycles = team_cycles(tracker_teams).select(
        F.col("cycle_id").alias("found_cycle_id"), "cycle_number", "starts_at", "ends_at")
    issues = live_rows(tracker_issues).join(team_ids, "team_id").join(states, "state_id")
    joined = issues.join(cycles, issues["cycle_id"] == cycles["found_cycle_id"], "left")
    kept = joined.where((F.col("state_type") == "triage") | F.col("found_cycle_id").isNotNull())
    return kept.select(
        F.col("id").alias("issue_id"), utc_date("created_at").alias("created_date"), "due_date",
        utc_date("completed_at").alias("completed_date"), "created_at", "status", "cycle_id", "cycle_number",
        utc_date("starts_at").alias("cycle_start_date"), utc_date("ends_at").alias("cycle_end"))


def issue_cycle_throughput(tracker_issues: DataFrame, tracker_teams: DataFrame) -> DataFrame:
    """Per cycle: issues planned into it, completed within it, points delivered."""
    cycles = team_cycles(tracker_teams)
    issues = live_issues(tracker_issues).select("cycle_id", "completed_at", "estimate")
    joined = issues.join(cycles, "cycle_id")
    done = F.col("completed_at").between(F.col("starts_at"), F.col("ends_at"))
    agg = joined.groupBy("cycle_id", "team_key", "cycle_number", "starts_at", "ends_at").agg(
        F.count(F.lit(1)).alias("issues"), F.count_if(done).alias("completed"),
        F.coalesce(F.sum(F.when(done, F.col("estimate"))), F.lit(0.0)).alias("points_completed"))
    return agg.select("cycle_id", "team_key", "cycle_number", "starts_at", "ends_at", "issues", "completed",
                      (F.col("issues") - F.col("completed")).alias("carried_over"), "points_completed")
