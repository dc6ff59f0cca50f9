"""Approximate aggregates within their stated error, and duplicate-company
clusters against a union-find over the same edges."""

import math

import pandas as pd

from opsdeck.plans.crm import crm_company_domain_edges
from opsdeck.plans.hierarchy import crm_company_clusters
from opsdeck.plans.timesheets import (approx_distinct_users_per_client_month, approx_hours_percentiles_per_task,
                                      current_time_entries)
from opsdeck.sources.tables import scan_table


def test_distinct_users_within_tolerance(spark, sf001):
    te = scan_table(spark, sf001, "time_entries")
    cur = current_time_entries(te).toPandas()
    cur = cur[cur.spent_date.notna() & cur.user_id.notna()]
    cur["month"] = pd.to_datetime(cur.spent_date).dt.to_period("M").dt.start_time.dt.date
    exact = cur.groupby(["client_id", "month"]).agg(entries=("id", "size"), users=("user_id", "nunique"))
    got = approx_distinct_users_per_client_month(te).toPandas().set_index(["client_id", "month"])
    assert len(got) == len(exact)
    for key, row in exact.iterrows():
        g = got.loc[key]
        assert g.entries == row.entries
        tol = 1 if row.users < 20 else 0.05 * row.users
        assert abs(g.users - row.users) <= tol, key


def shuffled_bytes(plan) -> int:
    """Bytes that the exchanges of a finished plan have written."""
    own = plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    return own + sum(shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_client_months_with_few_people_stay_small(spark):
    """Each of many clients has two people a month, one has 3,000: only the latter needs a large sketch."""
    few, many = 2_000, 3_000
    te = spark.range(2 * few + many).selectExpr(
        "id", f"if(id < {2 * few}, id div 2, -1) AS client_id", "id AS user_id", "DATE'2025-03-09' AS spent_date",
        "TIMESTAMP'2025-03-10' AS updated_at", "TIMESTAMP'2025-03-10' AS _fivetran_synced", "false AS _fivetran_deleted")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = approx_distinct_users_per_client_month(te)
        got = {r.client_id: (r.entries, r.users) for r in df.collect()}
        size = shuffled_bytes(df._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert 0 < size < 1_000 * few
    entries, users = got.pop(-1)
    assert entries == many and abs(users - many) <= 0.05 * many
    assert got == {c: (2, 2) for c in range(few)}


def test_percentiles_within_rank_tolerance(spark, sf001):
    te = scan_table(spark, sf001, "time_entries")
    cur = current_time_entries(te).toPandas()
    cur = cur[cur.rounded_hours.notna()]
    got = approx_hours_percentiles_per_task(te).toPandas().set_index("task_id")
    for task, g in cur.groupby("task_id"):
        values = sorted(g.rounded_hours)
        n = len(values)
        row = got.loc[task]
        assert row.entries == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (task, col)


def test_clusters_match_union_find(spark, sf001):
    values = scan_table(spark, sf001, "crm_record_values")
    edges = crm_company_domain_edges(values).toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for domain, g in edges.groupby("domain"):
        ids = list(g.company_id)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for c in edges.company_id.unique():
        members.setdefault(find(c), []).append(c)
    expected = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r.company_id: (r.cluster_id, r.cluster_size) for r in crm_company_clusters(values).collect()}
    assert got == expected
