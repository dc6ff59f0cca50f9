"""Reports on CRM accounts: what belongs to a company, what it brings and costs, and where the links are missing or
contradict each other.

Companies, customers and projects are joined as pairs that stand once each, so shared domains and repeated
crosswalk rows never multiply amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, utc_date
from ..functions.json import element_scalar
from ..operators.reshape import explode_json_array
from ..operators.schedules import schedulable, with_schedule
from ..operators.versions import SYNCED, value_runs
from .contracts import contract_schedules, distinct_contracts
from .crm import crm_companies, crm_company_domain_edges, crm_email_addresses
from .subscriptions import company_projects, email_companies, latest_subscriptions
from .timesheets import time_entry_issue_refs
from .tracker import live_issues


def _company_subscriptions(subscription_history: DataFrame, emails: DataFrame, companies: DataFrame,
                           account_links: DataFrame) -> DataFrame:
    """Subscriptions whose billing e-mail leads to a company in the crosswalk: (company_id, subscription_id, customer_id)."""
    linked = email_companies(emails, companies).join(
        account_links.select(F.col("attio_company_id").alias("company_id")), "company_id", "left_semi")
    return latest_subscriptions(subscription_history).select(
        F.col("id").alias("subscription_id"), "customer_id", "customer_email").join(linked, "customer_email").drop("customer_email")


def _listed(pairs: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return pairs.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias(name))


def account_directory(companies: DataFrame, emails: DataFrame, record_values: DataFrame, subscription_history: DataFrame,
                      account_links: DataFrame) -> DataFrame:
    """Every CRM company with its domains, people, subscriptions and tracker projects.

    ``companies`` and ``emails`` are the published CRM views.  Lists are sorted, hold each value
    once and are empty where a company has none.
    """
    people = emails.groupBy("domain").agg(F.countDistinct("record_id").alias("people"))
    lists = [_listed(crm_company_domain_edges(record_values), "company_id", "domain", "domains"),
             _listed(_company_subscriptions(subscription_history, emails, companies, account_links), "company_id", "subscription_id",
                     "subscription_ids"),
             _listed(company_projects(account_links), "company_id", "linear_project_id", "project_ids")]
    found = companies.join(people, "domain", "left")
    for listed in lists:
        found = found.join(listed, "company_id", "left")
    return found.select("company_id", "company_name", F.coalesce("domains", F.array().cast("array<string>")).alias("domains"),
                        F.coalesce("people", F.lit(0).cast("bigint")).alias("people"),
                        F.coalesce("subscription_ids", F.array().cast("array<string>")).alias("subscription_ids"),
                        F.coalesce("project_ids", F.array().cast("array<bigint>")).alias("project_ids"))


def company_revenue_vs_effort(contracts: DataFrame, subscription_history: DataFrame, record_values: DataFrame,
                              account_links: DataFrame, time_entries: DataFrame, tracker_issues: DataFrame) -> DataFrame:
    """Amortized revenue and logged hours of every CRM company by month.

    Revenue is added up by customer and hours by project before either is joined to companies, so
    the two never multiply each other.  A month with hours alone has no currency.
    """
    companies = crm_companies(record_values)
    customers = _company_subscriptions(subscription_history, crm_email_addresses(record_values), companies, account_links).select(
        "company_id", "customer_id").distinct()
    periods = contract_schedules(contracts).select("customer_id", "currency", F.explode_outer("periods").alias("p"))
    earned = periods.groupBy("customer_id", "currency", month_start("p.period_start").alias("month")).agg(F.sum("p.amount").alias("amount"))
    revenue = earned.join(customers, "customer_id").groupBy("company_id", "month", "currency").agg(
        F.sum("amount").cast("decimal(28,2)").alias("revenue"))
    worked = time_entry_issue_refs(time_entries, tracker_issues, ["spent_date", "rounded_hours"]).where("issue_id IS NOT NULL")
    issues = live_issues(tracker_issues).select(F.col("id").alias("issue_id"), F.col("project_id").alias("linear_project_id"))
    by_issue = worked.groupBy("issue_id", month_start("spent_date").alias("month")).agg(F.sum("rounded_hours").alias("hours"))
    logged = by_issue.join(issues, "issue_id").groupBy("linear_project_id", "month").agg(F.sum("hours").alias("hours"))
    projects = company_projects(account_links).join(customers, "company_id", "left_semi")
    effort = logged.join(projects, "linear_project_id").groupBy("company_id", "month").agg(F.sum("hours").alias("hours"))
    return revenue.join(effort, ["company_id", "month"], "full").join(companies, "company_id").select(
        "company_id", "month", "currency", "company_name",
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"), F.coalesce("hours", F.lit(0.0)).alias("hours"))


def _stated_companies(record_values: DataFrame) -> DataFrame:
    """Companies that records name in their current ``company`` attribute: (record_id, company_id)."""
    rows = record_values.where("name = 'company' AND active_until IS NULL").select("record_id", "value")
    return explode_json_array(rows, "value").select(
        "record_id", element_scalar("element", "$.target_record_id").alias("company_id")).where("company_id IS NOT NULL").distinct()


def crm_person_company_mismatch(record_values: DataFrame) -> DataFrame:
    """People whose stated company and e-mail domain lead to different companies.

    One company that both kinds lead to clears a person: it is found by joining the pairs, not by comparing lists.
    """
    companies = crm_companies(record_values)
    people = record_values.where("object_noun = 'Person'").select("record_id").distinct()
    stated = _stated_companies(record_values).join(companies, "company_id", "left_semi").join(people, "record_id", "left_semi")
    domains = crm_email_addresses(record_values).select("record_id", "domain").distinct()
    mailed = domains.join(companies, "domain").select("record_id", "company_id").distinct()
    agreed = stated.join(mailed, ["record_id", "company_id"], "left_semi")
    apart = stated.join(agreed, "record_id", "left_anti")
    both = _listed(apart, "record_id", "company_id", "stated_company_ids").join(
        _listed(mailed.join(apart, "record_id", "left_semi"), "record_id", "company_id", "email_company_ids"), "record_id")
    return both.withColumnRenamed("record_id", "person_record_id")


def _folded(text: Column | str) -> Column:
    """Text without white space around it and in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.btrim(text, F.lit(" \t\r\n"))), F.lit(""))


def account_link_suggestions(subscription_history: DataFrame, record_values: DataFrame, account_links: DataFrame) -> DataFrame:
    """Tracker projects for subscriptions that exact matching leaves without one, with the evidence for each.

    Keys are compared without case and surrounding white space.  The company that a person with the billing
    e-mail states (``stated``) counts for more than one that has the e-mail's domain (``domain``).
    """
    emails = crm_email_addresses(record_values)
    matched = email_companies(emails, crm_companies(record_values)).join(company_projects(account_links), "company_id")
    address = _folded("customer_email")
    subscriptions = latest_subscriptions(subscription_history).join(matched, "customer_email", "left_anti").select(
        F.col("id").alias("subscription_id"), address.alias("address"), F.nullif(F.regexp_extract(address, "@([^@]*)$", 1), F.lit("")).alias("domain"))
    people = emails.select("record_id", _folded("email_address").alias("address")).distinct()
    stated = people.join(_stated_companies(record_values), "record_id").select("address", _folded("company_id").alias("company_id")).distinct()
    owners = crm_company_domain_edges(record_values).select(_folded("domain").alias("domain"), _folded("company_id").alias("company_id")).distinct()
    found = subscriptions.join(stated, "address").select("subscription_id", "company_id", F.lit("stated").alias("evidence")).union(
        subscriptions.join(owners, "domain").select("subscription_id", "company_id", F.lit("domain")))
    projects = company_projects(account_links).select(_folded("company_id").alias("company_id"), "linear_project_id").distinct()
    return found.join(projects, "company_id").groupBy("subscription_id", "linear_project_id").agg(F.max("evidence").alias("evidence"))


def contract_service_gaps(contracts: DataFrame, subscription_history: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a customer had a contract but no active subscription, or the reverse.

    Contracts and active states are reduced to the days on which they begin and end.  These are
    added up by customer before they are put in order, so a customer with very many contracts
    has one row for each such day at most.  Days after the newest row of the history are left out.
    """
    known_until = subscription_history.select(utc_date(F.max(SYNCED))).scalar()
    dated = with_schedule(schedulable(distinct_contracts(contracts)), "start_date", "end_date", None)
    covered = dated.select("customer_id", F.col("start_date").alias("first"), F.element_at("periods", -1)["period_end"].alias("last"),
                           F.lit(1).alias("contract"), F.lit(0).alias("service"))
    states = subscription_history.groupBy("id", utc_date("_fivetran_start").alias("first")).agg(
        F.max(F.struct("_fivetran_start", SYNCED, "status", "customer_id")).alias("state"))
    until = F.date_sub(F.lead("first").over(Window.partitionBy("id").orderBy("first")), 1)
    served = states.withColumn("last", F.coalesce(until, known_until)).where("state.status = 'active'").select(
        "state.customer_id", "first", "last", F.lit(0).alias("contract"), F.lit(1).alias("service"))
    spans = covered.unionByName(served).withColumn("last", F.least("last", known_until)).where("first <= last")
    edges = spans.select("customer_id", F.inline(F.array(
        F.struct(F.col("first").alias("day"), "contract", "service"),
        F.struct(F.date_add("last", 1).alias("day"), (-F.col("contract")).alias("contract"), (-F.col("service")).alias("service")))))
    daily = edges.groupBy("customer_id", "day").agg(F.sum("contract").alias("contract"), F.sum("service").alias("service"))
    ordered = Window.partitionBy("customer_id").orderBy("day")
    contract, service = F.sum("contract").over(ordered) > 0, F.sum("service").over(ordered) > 0
    kinds = daily.select("customer_id", "day", F.date_sub(F.lead("day").over(ordered), 1).alias("until"),
                         F.when(contract & ~service, "contract_only").when(service & ~contract, "subscription_only").alias("kind"))
    runs = value_runs(kinds, "customer_id", [F.col("day")], "kind").where("kind IS NOT NULL")
    return runs.groupBy("customer_id", "run_no", "kind").agg(F.min("day").alias("first_day"), F.max("until").alias("last_day")).select(
        "customer_id", "first_day", "last_day", "kind")
