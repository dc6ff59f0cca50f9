"""Runnable jobs: each takes a SparkSession and the folder holding the
replicated tables (one ``{name}.parquet`` per table) and returns the result
DataFrame.  Jobs that must also store a table, a CSV export or a quarantine
list do so under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from .plans import accounts, automation, contracts, crm, estimates, hierarchy, merges, quality, search, subscriptions, timesheets, tracker, workspace
from .session import shared_work_dir
from .sources.catalog import CatalogTables, create_namespace, publish, register_tables
from .sources.csv import write_csv
from .sources.json_files import read_json_export
from .sources.pages import read_envelopes
from .sources.views import replace_view
from .streaming import jobs as streaming
from .sources.tables import Tables


# ---- time tracking ---------------------------------------------------------

def current_time_entries(spark: SparkSession, root: str) -> DataFrame:
    return timesheets.current_time_entries(Tables(spark, root).time_entries)


def current_tasks(spark: SparkSession, root: str) -> DataFrame:
    return timesheets.current_tasks(Tables(spark, root).work_tasks)


def current_clients(spark: SparkSession, root: str) -> DataFrame:
    return timesheets.current_clients(Tables(spark, root).work_clients)


def hours_spent(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timesheets.hours_spent(t.time_entries, t.work_tasks, t.work_clients, t.tracker_issues, t.tracker_teams)


def hours_by_client_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timesheets.hours_by_client_month(t.time_entries, t.work_clients)


def weekly_user_hours(spark: SparkSession, root: str) -> DataFrame:
    return timesheets.weekly_user_hours(Tables(spark, root).time_entries)


def top_clients_by_hours(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return timesheets.top_clients_by_hours(t.time_entries, t.work_clients, k)


def time_entry_issue_refs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timesheets.time_entry_issue_refs(t.time_entries, t.tracker_issues)


def hours_vs_estimate_per_issue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timesheets.hours_vs_estimate_per_issue(t.time_entries, t.tracker_issues)


def approx_distinct_users_per_client_month(spark: SparkSession, root: str) -> DataFrame:
    return timesheets.approx_distinct_users_per_client_month(Tables(spark, root).time_entries)


def approx_hours_percentiles_per_task(spark: SparkSession, root: str) -> DataFrame:
    return timesheets.approx_hours_percentiles_per_task(Tables(spark, root).time_entries)


def time_entry_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the history table to the work folder and returns it."""
    path = f"{_work(spark, 'time_entry_history', root)}/table"
    timesheets.time_entry_history(Tables(spark, root).time_entries).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def client_name_history(spark: SparkSession, root: str) -> DataFrame:
    return timesheets.client_name_history(Tables(spark, root).work_clients)


def time_entry_validation(spark: SparkSession, root: str) -> DataFrame:
    """Writes the failing rows (whole rows, with the reason) to a quarantine table
    and the passing rows, unchanged, beside it; returns the quarantine list."""
    te = Tables(spark, root).time_entries
    work = _work(spark, "time_entry_validation", root)
    timesheets.with_first_failure(te).where("reason IS NOT NULL").write.mode("overwrite").parquet(
        f"{work}/quarantine")
    timesheets.valid_time_entries(te).write.mode("overwrite").parquet(f"{work}/valid")
    return spark.read.parquet(f"{work}/quarantine").select("id", "updated_at", timesheets.SYNCED, "reason")


# ---- issue tracker ---------------------------------------------------------

def live_issues(spark: SparkSession, root: str) -> DataFrame:
    return tracker.live_issues(Tables(spark, root).tracker_issues)


def team_catalog(spark: SparkSession, root: str) -> DataFrame:
    return tracker.team_catalog(Tables(spark, root).tracker_teams)


def issue_latest_slack_link(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracker.issue_latest_slack_link(t.tracker_issues, t.issue_attachments)


def issue_export(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracker.issue_export(t.tracker_issues, t.tracker_teams, t.issue_attachments)


def team_issues(spark: SparkSession, root: str, team_key: str = "CORE") -> DataFrame:
    t = Tables(spark, root)
    return tracker.team_issues(t.tracker_issues, t.tracker_teams, team_key)


def issue_cycle_throughput(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracker.issue_cycle_throughput(t.tracker_issues, t.tracker_teams)


# ---- CRM -------------------------------------------------------------------

def crm_values_exploded(spark: SparkSession, root: str) -> DataFrame:
    return crm.crm_values_exploded(Tables(spark, root).crm_record_values)


def crm_email_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the e-mail view as ``crm_email_addresses`` for later SQL."""
    df = crm.crm_email_addresses(Tables(spark, root).crm_record_values)
    return replace_view(df, "crm_email_addresses")


def crm_companies(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the company view as ``crm_companies`` for later SQL."""
    df = crm.crm_companies(Tables(spark, root).crm_record_values)
    return replace_view(df, "crm_companies")


def crm_attribute_pivot(spark: SparkSession, root: str) -> DataFrame:
    return crm.crm_attribute_pivot(Tables(spark, root).crm_record_values)


def crm_domain_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return crm.crm_domain_conflicts(Tables(spark, root).crm_record_values)


def crm_shared_domains(spark: SparkSession, root: str) -> DataFrame:
    return crm.crm_shared_domains(Tables(spark, root).crm_record_values)


def crm_shared_emails(spark: SparkSession, root: str) -> DataFrame:
    return crm.crm_shared_emails(Tables(spark, root).crm_record_values)


def crm_value_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    return crm.crm_value_parse_errors(Tables(spark, root).crm_record_values)


def top_email_domains(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return crm.top_email_domains(Tables(spark, root).crm_record_values, k)


def account_link_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return crm.account_link_conflicts(Tables(spark, root).account_links)


# ---- billing ---------------------------------------------------------------

def latest_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return subscriptions.latest_subscriptions(Tables(spark, root).subscription_history)


def active_subscriptions_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return subscriptions.active_subscriptions_as_of(Tables(spark, root).subscription_history, as_of)


def subscription_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return subscriptions.subscription_status_changes(Tables(spark, root).subscription_history)


def resolve_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return subscriptions.resolve_accounts(t.subscription_history, t.crm_record_values, t.account_links)


def unmatched_subscriptions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    return subscriptions.unmatched_subscriptions(t.subscription_history, t.crm_record_values, t.account_links,
                                                 as_of)


def points_tracker(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    return subscriptions.points_tracker(t.subscription_history, t.crm_record_values, t.account_links,
                                        t.tracker_issues, t.tracker_teams, as_of)


def points_usage_vs_allowance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return subscriptions.points_usage_vs_allowance(points_tracker(spark, root, as_of))


# ---- workspace pages -------------------------------------------------------

def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_envelopes(spark, f"{root.rstrip('/')}/page_envelopes.parquet")


def _export(spark: SparkSession, df: DataFrame, name: str, root: str, single_file: bool = True) -> DataFrame:
    write_csv(df, f"{_work(spark, 'exports', root)}/{name}", single_file)
    return df


def page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Writes the distinct page table to the work folder and returns it."""
    path = f"{_work(spark, 'page_rows', root)}/table"
    workspace.page_rows(_envelopes(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def collection_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    return workspace.collection_fetch_summary(_envelopes(spark, root))


def page_properties_long(spark: SparkSession, root: str) -> DataFrame:
    return workspace.page_properties_long(_envelopes(spark, root))


def page_property_catalog(spark: SparkSession, root: str) -> DataFrame:
    return workspace.page_property_catalog(_envelopes(spark, root))


def export_companies(spark: SparkSession, root: str) -> DataFrame:
    return _export(spark, workspace.export_companies(_envelopes(spark, root)), "companies", root)


def export_invoices(spark: SparkSession, root: str) -> DataFrame:
    return _export(spark, workspace.export_invoices(_envelopes(spark, root)), "invoices", root)


def export_contact_emails(spark: SparkSession, root: str) -> DataFrame:
    return _export(spark, workspace.export_contact_emails(_envelopes(spark, root)), "contact_emails", root)


def export_meetings(spark: SparkSession, root: str) -> DataFrame:
    return _export(spark, workspace.export_meetings(_envelopes(spark, root)), "meetings", root)


def export_tasks(spark: SparkSession, root: str) -> DataFrame:
    return _export(spark, workspace.export_tasks(_envelopes(spark, root)), "tasks", root)


def task_page_issue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return workspace.task_page_issue_reconciliation(_envelopes(spark, root), Tables(spark, root).tracker_issues)


def contact_email_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    emails = crm.crm_email_addresses(Tables(spark, root).crm_record_values)
    return workspace.contact_email_reconciliation(_envelopes(spark, root), emails)


def backfill_title_plan(spark: SparkSession, root: str) -> DataFrame:
    """Writes the plan as CSV (before anything is sent) and returns it."""
    plan = workspace.backfill_title_plan(_envelopes(spark, root))
    return _export(spark, plan, "backfill_title_plan", root, single_file=False)


def cover_update_plan(spark: SparkSession, root: str) -> DataFrame:
    """Writes the plan as CSV (before anything is sent) and returns it."""
    plan = workspace.cover_update_plan(_envelopes(spark, root))
    return _export(spark, plan, "cover_update_plan", root, single_file=False)


# ---- automation exports ----------------------------------------------------

def automation_roots(spark: SparkSession, root: str) -> DataFrame:
    """Also sets malformed export files aside in a quarantine table."""
    exports = Tables(spark, root).automation_exports
    automation.invalid_export_files(exports).write.mode("overwrite").parquet(
        f"{_work(spark, 'automation_roots', root)}/quarantine")
    return automation.automation_roots(exports)


def automation_nodes(spark: SparkSession, root: str) -> DataFrame:
    return automation.automation_nodes(Tables(spark, root).automation_exports)


def automation_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Also writes the invalid files' names to a quarantine table."""
    exports = Tables(spark, root).automation_exports
    automation.invalid_export_files(exports).write.mode("overwrite").parquet(
        f"{_work(spark, 'automation_export_files', root)}/quarantine")
    return automation.automation_export_files(exports)


# ---- contracts -------------------------------------------------------------

def billing_periods(spark: SparkSession, root: str) -> DataFrame:
    return contracts.billing_periods(Tables(spark, root).contracts)


def amortization_schedule(spark: SparkSession, root: str) -> DataFrame:
    return contracts.amortization_schedule(Tables(spark, root).contracts)


def contract_validation(spark: SparkSession, root: str) -> DataFrame:
    """Also writes the rejected contracts to a quarantine table."""
    c = Tables(spark, root).contracts
    contracts.with_validation_reason(c).where("reason IS NOT NULL").write.mode("overwrite").parquet(
        f"{_work(spark, 'contract_validation', root)}/quarantine")
    return contracts.contract_validation(c)


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return contracts.revenue_by_month(Tables(spark, root).contracts)


def deferred_revenue_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return contracts.deferred_revenue_as_of(Tables(spark, root).contracts, as_of)


# ---- graphs ----------------------------------------------------------------

def issue_tree_rollup(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.issue_tree_rollup(Tables(spark, root).tracker_issues)


def crm_company_clusters(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.crm_company_clusters(Tables(spark, root).crm_record_values)


# ---- data quality ----------------------------------------------------------

FLAT_TABLES = ["time_entries", "work_tasks", "work_clients", "tracker_issues", "issue_attachments",
               "subscription_history", "crm_record_values", "account_links", "contracts"]


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.dangling_references(t.time_entries, t.work_tasks, t.work_clients, t.tracker_issues,
                                       t.tracker_teams, t.issue_attachments, t.account_links)


def version_ties(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.version_ties(t.time_entries, t.work_tasks, t.work_clients, t.subscription_history)


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.duplicate_row_report({name: t[name] for name in FLAT_TABLES})


# ---- incremental upkeep ----------------------------------------------------

def _table_path(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Stream source for one table: a folder, and the pattern of the table's files in it.

    A table stored as a folder takes every file that lands there.
    """
    folder = root.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (f"{folder}/{name}.parquet", "*") if files.getFileStatus(path).isDirectory() else (folder, f"{name}.parquet")


def _work(spark: SparkSession, name: str, root: str) -> str:
    """Per-job folder below the shared work folder, one per source folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_work_dir(spark)}/{name}/{tag}"


def time_entries_merge(spark: SparkSession, root: str) -> DataFrame:
    return merges.time_entries_merge(spark, Tables(spark, root).time_entries, _work(spark, "time_entries_merge", root))


def issues_merge(spark: SparkSession, root: str) -> DataFrame:
    return merges.issues_merge(spark, Tables(spark, root).tracker_issues, _work(spark, "issues_merge", root))


def stream_current_time_entries(spark: SparkSession, root: str) -> DataFrame:
    return streaming.stream_current_time_entries(spark, _table_path(spark, root, "time_entries"),
                                                 _work(spark, "stream_current_time_entries", root))


def stream_daily_client_hours(spark: SparkSession, root: str) -> DataFrame:
    return streaming.stream_daily_client_hours(spark, _table_path(spark, root, "time_entries"),
                                               _work(spark, "stream_daily_client_hours", root))


def stream_slack_links(spark: SparkSession, root: str) -> DataFrame:
    return streaming.stream_slack_links(spark, _table_path(spark, root, "issue_attachments"),
                                        _work(spark, "stream_slack_links", root))


def stream_crm_email_addresses(spark: SparkSession, root: str) -> DataFrame:
    return streaming.stream_crm_email_addresses(spark, _table_path(spark, root, "crm_record_values"),
                                                _work(spark, "stream_crm_email_addresses", root))


def stream_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    return streaming.stream_page_ingest(spark, _table_path(spark, root, "page_envelopes"),
                                        _work(spark, "stream_page_ingest", root))


def stream_automation_roots(spark: SparkSession, root: str) -> DataFrame:
    return streaming.stream_automation_roots(spark, _table_path(spark, root, "automation_exports"),
                                             _work(spark, "stream_automation_roots", root))


# ---- estimates -------------------------------------------------------------

def issue_estimate_model(spark: SparkSession, root: str) -> DataFrame:
    """Also stores the held-out evaluation next to the predictions."""
    t = Tables(spark, root)
    estimates.evaluate_estimates(t.tracker_issues).write.mode("overwrite").parquet(
        f"{_work(spark, 'issue_estimate_model', root)}/evaluation")
    return estimates.issue_estimate_model(t.tracker_issues)


def project_update(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    return subscriptions.project_update(t.subscription_history, t.crm_record_values, t.account_links,
                                        t.tracker_issues, t.tracker_teams, as_of)


def points_by_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return subscriptions.points_by_status(project_update(spark, root, as_of))


def hours_by_issue_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timesheets.hours_by_issue_month(t.time_entries, t.tracker_issues)


# ---- accounts --------------------------------------------------------------

def _namespace(spark: SparkSession, root: str) -> tuple[str, str]:
    """The catalog namespace for what is published from a folder's tables, and where its rows are stored."""
    work = _work(spark, "catalog", root)
    namespace = f"replica_{work.rsplit('/', 1)[-1]}"
    create_namespace(spark, namespace, f"{work}/tables")
    return namespace, work


def account_directory(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    """Publishes the views ``crm_email_addresses``, ``crm_companies`` and ``account_directory`` for later sessions.

    The source tables are read from the catalog.  Without a ``namespace`` that holds them, those
    of the folder are first registered under one of their own.
    """
    work = _work(spark, "catalog", root)
    if namespace is None:
        namespace, _ = _namespace(spark, root)
        register_tables(spark, namespace, root, ["crm_record_values", "subscription_history", "account_links"])
    t = CatalogTables(spark, namespace)
    emails = publish(crm.crm_email_addresses(t.crm_record_values), f"{namespace}.crm_email_addresses", f"{work}/crm_email_addresses")
    companies = publish(crm.crm_companies(t.crm_record_values), f"{namespace}.crm_companies", f"{work}/crm_companies")
    directory = accounts.account_directory(companies, emails, t.crm_record_values, t.subscription_history, t.account_links)
    return publish(directory, f"{namespace}.account_directory", f"{work}/account_directory")


def company_revenue_vs_effort(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accounts.company_revenue_vs_effort(t.contracts, t.subscription_history, t.crm_record_values, t.account_links,
                                              t.time_entries, t.tracker_issues)


def crm_person_company_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return accounts.crm_person_company_mismatch(Tables(spark, root).crm_record_values)


def account_link_suggestions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accounts.account_link_suggestions(t.subscription_history, t.crm_record_values, t.account_links)


def subscription_period_history(spark: SparkSession, root: str) -> DataFrame:
    return subscriptions.subscription_period_history(Tables(spark, root).subscription_history)


def points_by_billing_period(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return subscriptions.points_by_billing_period(t.subscription_history, t.crm_record_values, t.account_links, t.tracker_issues)


def timesheet_restatements(spark: SparkSession, root: str) -> DataFrame:
    return timesheets.timesheet_restatements(Tables(spark, root).time_entries)


def subscription_retention(spark: SparkSession, root: str) -> DataFrame:
    return subscriptions.subscription_retention(Tables(spark, root).subscription_history)


def billable_value_by_client_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return timesheets.billable_value_by_client_month(t.time_entries, t.work_tasks, t.work_clients)


def contract_service_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accounts.contract_service_gaps(t.contracts, t.subscription_history)


def workspace_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the index as ``workspace_search_index`` in the folder's namespace, where later sessions look up words."""
    namespace, work = _namespace(spark, root)
    index = search.workspace_search_index(Tables(spark, root).tracker_issues, _envelopes(spark, root))
    return publish(index, f"{namespace}.workspace_search_index", f"{work}/workspace_search_index")


def automation_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory over all export files in ``folder``; the names of invalid files go to a quarantine table."""
    exports = read_json_export(spark, folder)
    automation.invalid_export_files(exports).write.mode("overwrite").parquet(
        f"{_work(spark, 'automation_inventory', folder)}/quarantine")
    return automation.automation_inventory(exports)
