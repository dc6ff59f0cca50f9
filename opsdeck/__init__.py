"""opsdeck: business-operations analytics as composable Spark DataFrame functions.

The library reduces replicated, versioned and soft-deleted tables to their current
state, links billing, CRM, time-tracking and issue-tracker data into reports,
flattens JSON and attribute/value records into tables, generates prorated
amortization schedules, and plans, applies and audits bulk record updates.

Every public function takes and returns DataFrames (or Columns), so the work is
planned by Catalyst and runs on the cluster; nothing is collected to the driver.
"""

__all__ = ["jobs", "session"]
