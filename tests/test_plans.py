"""Physical plans of the reports: no Cartesian products, no nested-loop joins,
and no Python evaluation (only the write-back transport runs Python)."""

import inspect
import re

import pytest

from opsdeck import jobs
from opsdeck.operators.joins import match_or_spread

# Jobs that store tables or run streams when called are covered elsewhere.
SIDE_EFFECTS = {"page_rows", "export_companies", "export_invoices", "export_contact_emails", "export_meetings",
                "export_tasks", "backfill_title_plan", "cover_update_plan", "automation_export_files",
                "contract_validation", "time_entry_validation", "time_entries_merge", "issues_merge",
                "issue_estimate_model", "issue_tree_rollup", "crm_company_clusters", "time_entry_history",
                "automation_roots"}
REPORTS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                 if not name.startswith("_") and fn.__module__ == jobs.__name__
                 and not name.startswith("stream_") and name not in SIDE_EFFECTS)
FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|MapInPandas|"
                       r"FlatMapGroupsInPandas|PythonUDF")


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_is_jvm_only_and_join_keyed(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.search(plan), FORBIDDEN.search(plan).group(0)


@pytest.mark.parametrize("name", ["hours_spent", "time_entry_issue_refs", "hours_vs_estimate_per_issue",
                                  "hours_by_issue_month", "hours_by_client_month"])
def test_time_log_is_read_once(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    outputs = [leaves.apply(i).output().toString() for i in range(leaves.size())]
    assert sum("rounded_hours" in columns or "external_reference" in columns for columns in outputs) == 1


def test_rows_without_a_reference_stay_and_match_nothing(spark):
    rows = spark.createDataFrame([(1, "A-1"), (2, None), (3, "A-9"), (4, None)], "id bigint, ref string")
    # The identifier "2" equals the id of a row without a reference.
    issues = spark.createDataFrame([("A-1", "first"), ("2", "second"), (None, "third")], "identifier string, title string")
    found = rows.join(issues, match_or_spread("ref", "identifier", "id"), "left").select("id", "title").collect()
    assert sorted(map(tuple, found)) == [(1, "first"), (2, None), (3, None), (4, None)]
