"""Reports whose row order is part of the result."""

from opsdeck import jobs


def test_status_report_sorted_by_status_then_points(spark, sf001):
    rows = jobs.project_update(spark, sf001, as_of="2025-11-15").collect()
    assert rows
    keys = [((r["Issue Status"] is not None, r["Issue Status"] or ""),
             -(r["Points Assigned"] if r["Points Assigned"] is not None else float("-inf"))) for r in rows]
    assert keys == sorted(keys)


def test_top_lists_are_ranked(spark, sf001):
    clients = jobs.top_clients_by_hours(spark, sf001, k=5).orderBy("rank").collect()
    assert [r["rank"] for r in clients] == list(range(1, len(clients) + 1))
    assert all(a.hours >= b.hours for a, b in zip(clients, clients[1:]))
    domains = jobs.top_email_domains(spark, sf001, k=5).orderBy("rank").collect()
    assert all(a.rows >= b.rows for a, b in zip(domains, domains[1:]))
