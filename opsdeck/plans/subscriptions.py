"""Billing reports: current subscriptions, status history, account resolution
and the points tracker that counts issues against each billing period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_of_date, month_start, utc_date
from ..functions.json import json_scalar
from ..operators.joins import join_in_period, totals_in_periods
from ..operators.versions import SYNCED, active_as_of, latest_per_key, newest_first
from .crm import crm_companies, crm_email_addresses
from .tracker import latest_issues, team_states


def latest_subscriptions(subscription_history: DataFrame) -> DataFrame:
    """Current version of every subscription; status is not filtered."""
    return latest_with_items(subscription_history).drop("items")


def latest_with_items(subscription_history: DataFrame) -> DataFrame:
    """Current version of every subscription, keeping the ``items`` list."""
    latest = latest_per_key(subscription_history, ["id"], newest_first("created", "_fivetran_start", SYNCED))
    return latest.select("id", "customer_id", "customer_email", "status", "created", "current_period_start",
                         "current_period_end", "cancel_at_period_end", "canceled_at",
                         F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("item_count"),
                         "_fivetran_start", "items")


def _active(latest: DataFrame, as_of) -> DataFrame:
    """Latest versions that are active and whose current period holds ``as_of``.

    The status test comes after choosing the latest version, so a canceled
    newest version hides an older active one."""
    active = latest.where(F.col("status") == "active")
    return active_as_of(active, utc_date("current_period_start"), utc_date("current_period_end"), as_of_date(as_of))


def active_subscriptions_as_of(subscription_history: DataFrame, as_of=None) -> DataFrame:
    """Subscriptions whose latest version is active and whose period holds ``as_of``."""
    act = _active(latest_with_items(subscription_history), as_of)
    return act.select("id", "customer_email", utc_date("current_period_start").alias("period_start"),
                      utc_date("current_period_end").alias("period_end"), "item_count")


def subscription_status_changes(subscription_history: DataFrame) -> DataFrame:
    """First version and every status change, in version order."""
    versions = subscription_history.where(F.col("_fivetran_start").isNotNull()).dropDuplicates()
    # Versions with equal stamps are ordered by their content, so the sequence is reproducible.
    tie = ["status", "customer_id", "customer_email", "created", "current_period_start", "current_period_end",
           "cancel_at_period_end", "canceled_at", "_fivetran_end", "_fivetran_active"]
    w = Window.partitionBy("id").orderBy(*[F.col(c).asc_nulls_first() for c in ["_fivetran_start", SYNCED] + tie])
    seq = versions.select("id", "_fivetran_start", "status",
                          F.lag("status").over(w).alias("from_status"),
                          F.row_number().over(w).cast("int").alias("version_no"))
    return seq.where((F.col("version_no") == 1) | ~F.col("status").eqNullSafe(F.col("from_status"))).select(
        F.col("id").alias("subscription_id"), F.col("_fivetran_start").alias("changed_at"), "from_status",
        F.col("status").alias("to_status"), "version_no")


def resolve_accounts(subscription_history: DataFrame, record_values: DataFrame,
                     account_links: DataFrame) -> DataFrame:
    """Billing e-mail → CRM person → company domain → crosswalk → project, exact matches.

    Every match multiplies rows (shared domains, repeated crosswalk rows).
    """
    subs = latest_subscriptions(subscription_history).select(
        F.col("id").alias("subscription_id"), "customer_email")
    emails = crm_email_addresses(record_values).select(
        F.col("email_address").alias("customer_email"), F.col("record_id").alias("person_record_id"),
        F.col("domain"))
    companies = crm_companies(record_values)
    links = account_links.select(F.col("attio_company_id").alias("company_id"), "linear_customer_id",
                                 "linear_project_id")
    return (subs.join(emails, "customer_email").join(companies, "domain").join(links, "company_id")
            .select("subscription_id", "customer_email", "person_record_id", "company_id", "company_name",
                    "linear_customer_id", "linear_project_id"))


def unmatched_subscriptions(subscription_history: DataFrame, record_values: DataFrame,
                            account_links: DataFrame, as_of=None) -> DataFrame:
    """Active subscriptions that reach no tracker project, with the first missing link.

    Each link is checked on distinct keys (semi-joins), so shared domains and
    repeated crosswalk rows never multiply the work.
    """
    subs = _active(latest_with_items(subscription_history), as_of).select(
        F.col("id").alias("subscription_id"), "customer_email")
    emails = crm_email_addresses(record_values).select(
        F.col("email_address").alias("customer_email"), "domain").distinct()
    companies = crm_companies(record_values).select("domain", "company_id").distinct()
    links = account_links.select(F.col("attio_company_id").alias("company_id"),
                                 F.col("linear_project_id")).distinct()
    sub_domains = subs.join(emails, "customer_email").select("subscription_id", "domain").distinct()
    sub_companies = sub_domains.join(companies, "domain").select("subscription_id", "company_id").distinct()
    sub_links = sub_companies.join(links, "company_id").groupBy("subscription_id").agg(
        F.bool_or(F.col("linear_project_id").isNotNull()).alias("has_project"))
    flags = (subs
             .join(subs.join(emails, "customer_email", "left_semi").select(
                 "subscription_id").withColumn("has_person", F.lit(True)), "subscription_id", "left")
             .join(sub_companies.select("subscription_id").distinct().withColumn("has_company", F.lit(True)),
                   "subscription_id", "left")
             .join(sub_links, "subscription_id", "left"))
    stage = (F.when(F.col("customer_email").isNull(), "no_email")
             .when(F.col("has_person").isNull(), "no_person")
             .when(F.col("has_company").isNull(), "no_company")
             .when(F.col("has_project").isNull(), "no_link")
             .otherwise("no_project"))
    return flags.where(~F.coalesce(F.col("has_project"), F.lit(False))).select(
        "subscription_id", "customer_email", stage.alias("stage"))


def points_tracker(subscription_history: DataFrame, record_values: DataFrame, account_links: DataFrame,
                   tracker_issues: DataFrame, tracker_teams: DataFrame, as_of=None) -> DataFrame:
    """Tracker issues counted against each active subscription's current period.

    The plan starts from the few active subscriptions and joins the issue table
    last, on the project key; the period test is a residual on that equi-join.
    Deleted issues are kept, and every match multiplies rows (two items double
    every issue), as the report has always counted.
    """
    subs = _active(latest_with_items(subscription_history), as_of).select(
        "customer_email", utc_date("current_period_start").alias("current_period_start"),
        utc_date("current_period_end").alias("current_period_end"), F.explode("items").alias("item"))
    subs = subs.select("customer_email", "current_period_start", "current_period_end",
                       json_scalar(F.col("item.product_metadata"), "$.monthly_points").alias("monthly_points"))
    emails = crm_email_addresses(record_values).select(F.col("email_address").alias("customer_email"), "domain")
    companies = crm_companies(record_values)
    links = account_links.select(F.col("attio_company_id").alias("company_id"), "linear_customer_id",
                                 "linear_project_id")
    accounts = subs.join(emails, "customer_email").join(companies, "domain").join(links, "company_id")
    states = team_states(tracker_teams).select("state_id", F.col("state_name").alias("linear_issue_status"),
                                               "state_type")
    issues = tracker_issues.select(
        F.col("project_id").alias("linear_project_id"), "state_id", "identifier", "url", "title", "estimate",
        "created_at", "started_at", "completed_at").join(states, "state_id")
    activity = utc_date(F.coalesce("completed_at", "started_at", "created_at"))
    joined = join_in_period(accounts, issues, "linear_project_id", activity, "current_period_start",
                            "current_period_end", or_else=F.col("state_type") == "started")
    return joined.select(
        "company_name", "company_id", "linear_customer_id", "linear_project_id", "current_period_start",
        "current_period_end", "monthly_points", F.col("identifier").alias("linear_issue_identifier"),
        "linear_issue_status", F.col("url").alias("linear_issue_url"), F.col("title").alias("linear_issue_title"),
        F.col("estimate").alias("points"), utc_date("created_at").alias("linear_issue_created_at"),
        utc_date("started_at").alias("linear_issue_started_at"),
        utc_date("completed_at").alias("linear_issue_completed_at"))


def points_usage_vs_allowance(points: DataFrame) -> DataFrame:
    """Points used per subscription item and company against the monthly allowance."""
    keys = ["company_id", "linear_project_id", "current_period_start", "current_period_end", "monthly_points"]
    per = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("issues"),
                                    F.coalesce(F.sum("points"), F.lit(0.0)).alias("points_used"))
    allowance = F.when(F.col("monthly_points").rlike(r"^-?[0-9]+$"),
                       F.col("monthly_points").try_cast("bigint"))
    return per.select(*keys, "issues", "points_used", allowance.alias("allowance")).withColumn(
        "over_allowance", F.when(F.col("allowance").isNotNull(), F.col("points_used") > F.col("allowance")))


def project_update(subscription_history: DataFrame, record_values: DataFrame, account_links: DataFrame,
                   tracker_issues: DataFrame, tracker_teams: DataFrame, as_of=None) -> DataFrame:
    """The points tracker as a status report with display names, sorted by
    status (NULL first) and then points (largest first).

    It picks each subscription's latest version by ``_fivetran_start`` (then
    sync time) rather than by ``created``.  Subscription items select nothing
    but still filter and multiply rows, as in the tracker.
    """
    latest = latest_per_key(subscription_history, ["id"], newest_first("_fivetran_start", SYNCED))
    subs = _active(latest, as_of).select(
        "customer_email", utc_date("current_period_start").alias("current_period_start"),
        utc_date("current_period_end").alias("current_period_end"), F.explode("items").alias("item"))
    emails = crm_email_addresses(record_values).select(F.col("email_address").alias("customer_email"), "domain")
    links = account_links.select(F.col("attio_company_id").alias("company_id"), "linear_project_id")
    accounts = subs.join(emails, "customer_email").join(crm_companies(record_values), "domain").join(links, "company_id")
    states = team_states(tracker_teams).select("state_id", "state_name", "state_type")
    issues = tracker_issues.select(F.col("project_id").alias("linear_project_id"), "state_id", "identifier",
                                   "estimate", "created_at", "started_at", "completed_at").join(states, "state_id")
    activity = utc_date(F.coalesce("completed_at", "started_at", "created_at"))
    joined = join_in_period(accounts, issues, "linear_project_id", activity, "current_period_start",
                            "current_period_end", or_else=F.col("state_type") == "started")
    report = joined.select(
        F.col("identifier").alias("Linear Issue ID"), F.col("state_name").alias("Issue Status"),
        F.col("estimate").alias("Points Assigned"), utc_date("created_at").alias("Created At"),
        utc_date("started_at").alias("Started At"), utc_date("completed_at").alias("Completed At"))
    return report.orderBy(F.col("`Issue Status`").asc_nulls_first(), F.col("`Points Assigned`").desc_nulls_last())


def points_by_status(report: DataFrame) -> DataFrame:
    """Points per status over the status report; copies count, as in the report."""
    return report.groupBy("Issue Status").agg(F.sum("Points Assigned").alias("Points Assigned"))


def _periods(subscription_history: DataFrame) -> DataFrame:
    """The chosen version of every billing period of every subscription, with its ``items``."""
    dated = subscription_history.withColumns({"period_start": utc_date("current_period_start"),
                                              "period_end": utc_date("current_period_end")})
    return latest_per_key(dated, ["id", "period_start"], newest_first("created", "_fivetran_start", SYNCED)).withColumnRenamed(
        "id", "subscription_id")


def subscription_period_history(subscription_history: DataFrame) -> DataFrame:
    """Every billing period that each subscription has had, as recorded.

    Versions whose periods start on the same day are one period; its values come from
    the newest of them, so the current version always stands for its own period.
    """
    return _periods(subscription_history).select(
        "subscription_id", "period_start", "period_end", "customer_id", "customer_email", "status",
        F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0)).cast("int").alias("item_count"))


def email_companies(emails: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies that each e-mail address leads to by its domain, each once: (customer_email, company_id)."""
    addresses = emails.select(F.col("email_address").alias("customer_email"), "domain").distinct()
    return addresses.join(companies.select("domain", "company_id"), "domain").select("customer_email", "company_id").distinct()


def company_projects(account_links: DataFrame) -> DataFrame:
    """Tracker projects of each company in the crosswalk, each once: (company_id, linear_project_id)."""
    return account_links.where("linear_project_id IS NOT NULL").select(
        F.col("attio_company_id").alias("company_id"), "linear_project_id").distinct()


def points_by_billing_period(subscription_history: DataFrame, record_values: DataFrame, account_links: DataFrame,
                             tracker_issues: DataFrame) -> DataFrame:
    """Issues and points of every past and present billing period, against its monthly allowance.

    An issue counts on the day it was completed, else started, else created, in each
    period that holds that day.  Issues are added up by project and day before periods
    are joined, so neither a project with very many issues nor one that very many
    subscriptions lead to multiplies rows.
    """
    def points(item: Column) -> Column:
        text = json_scalar(item["product_metadata"], "$.monthly_points")
        return F.when(text.rlike("^-?[0-9]+$"), text.try_cast("bigint"))

    allowances = F.filter(F.transform("items", points), lambda p: p.isNotNull())
    allowance = F.when(F.size(allowances) > 0, F.aggregate(allowances, F.lit(0).cast("bigint"), lambda a, b: a + b))
    periods = _periods(subscription_history).select("subscription_id", "period_start", "period_end", "customer_email",
                                                    allowance.alias("allowance"))
    reached = email_companies(crm_email_addresses(record_values), crm_companies(record_values)).join(
        company_projects(account_links), "company_id").select("customer_email", "linear_project_id").distinct()
    key = ["subscription_id", "period_start", "period_end"]
    linked = periods.select(*key, "customer_email").join(reached, "customer_email").select(*key, "linear_project_id")
    daily = latest_issues(tracker_issues).where("project_id IS NOT NULL").groupBy(
        F.col("project_id").alias("linear_project_id"),
        utc_date(F.coalesce("completed_at", "started_at", "created_at")).alias("day")).agg(
        F.count("*").alias("issues"), F.coalesce(F.sum("estimate"), F.lit(0.0)).alias("points"))
    counted = totals_in_periods(linked, daily, "linear_project_id", "period_start", "period_end", "day", ["issues", "points"])
    used = counted.groupBy(*key).agg(F.sum("issues").alias("issues"), F.sum("points").alias("points"))
    projects = linked.groupBy(*key).agg(F.count("*").alias("projects"))
    none = F.lit(0).cast("bigint")
    return periods.join(projects, key, "left").join(used, key, "left").select(
        *key, F.coalesce("projects", none).alias("projects"), F.coalesce("issues", none).alias("issues"),
        F.coalesce("points", F.lit(0.0)).alias("points"), "allowance")


def subscription_retention(subscription_history: DataFrame) -> DataFrame:
    """Subscriptions begun in each month, and how many of them are active at the end of every later one.

    A subscription's state holds from the month it was recorded until the next month with a
    version.  Only the months in which states begin and end are added up, so the work grows
    with the versions and not with the months that a subscription lives.  Months end with the
    last one that was over when the newest row arrived.
    """
    recorded = month_start(utc_date("_fivetran_start"))
    states = subscription_history.groupBy("id", recorded.alias("month")).agg(
        F.min("created").alias("created"), F.max(F.struct("_fivetran_start", SYNCED, "status")).alias("last"))
    own = Window.partitionBy("id")
    spans = states.select(
        month_start(utc_date(F.min("created").over(own))).alias("cohort"), "month", (F.col("last.status") == "active").alias("active"),
        F.lead("month").over(own.orderBy("month")).alias("next"), F.row_number().over(own.orderBy("month")).alias("place"))

    def change(month: str, active: int, begun: Column) -> Column:
        counts = F.when(F.col("active"), active).otherwise(0).alias("active")
        return F.struct(F.greatest("cohort", month).alias("month"), counts, begun.cast("int").alias("begun"))

    changes = spans.select("cohort", F.inline(F.array(
        change("month", 1, F.col("place") == 1), F.when(F.col("next").isNotNull(), change("next", -1, F.lit(False))))))
    monthly = changes.groupBy("cohort", "month").agg(F.sum("active").alias("change"), F.sum("begun").alias("begun"))
    last = subscription_history.select(F.add_months(month_start(utc_date(F.max(SYNCED))), -1)).scalar()
    cohorts = monthly.groupBy("cohort").agg(F.sum("begun").alias("subscriptions")).where(F.col("cohort") <= last)
    months = cohorts.select("cohort", "subscriptions", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month")
    return months.join(monthly.drop("begun"), ["cohort", "month"], "left").select(
        "cohort", "month", "subscriptions", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("active"))
