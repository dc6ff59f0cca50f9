"""Lasting views, export folders and sums over periods, on small made-up rows."""

import datetime as dt
import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from opsdeck import jobs
from opsdeck.operators.joins import totals_in_periods
from opsdeck.plans.accounts import contract_service_gaps, crm_person_company_mismatch
from opsdeck.plans.search import words
from opsdeck.plans.subscriptions import subscription_retention
from opsdeck.plans.timesheets import billable_value_by_client_month, timesheet_restatements


def test_directory_and_views_outlive_the_session(spark, sf0001):
    found = jobs.account_directory(spark, sf0001)
    namespace = next(n.name for n in spark.newSession().catalog.listDatabases() if n.name.startswith("replica_"))
    later = spark.newSession()
    assert sorted(map(repr, later.table(f"{namespace}.account_directory").collect())) == sorted(map(repr, found.collect()))
    assert later.table(f"{namespace}.crm_companies").count() == jobs.crm_companies(spark, sf0001).count()
    assert later.table(f"{namespace}.crm_email_addresses").count() == jobs.crm_email_addresses(spark, sf0001).count()
    # Publishing again, now from the catalog, replaces what the views show.
    again = jobs.account_directory(later, sf0001, namespace)
    assert again.count() == found.count()


def test_inventory_of_a_folder_of_exports(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    old = {"zaps": [{"id": 1, "title": "a", "status": "on", "nodes": {"9": {"root_id": ""}, "1": {"root_id": 5}}}, {"id": "x"}, 7, {"id": None}]}
    new = {"zaps": [{"id": 1, "title": None, "status": "off", "nodes": []}]}
    for day, name, text in [("2025-01-01", "old.json", json.dumps(old, indent=1)), ("2025-02-01", "new.json", json.dumps(new)),
                            ("2025-03-01", "cut.json", json.dumps(new)[:-3])]:
        os.makedirs(f"{folder}/exported_at={day}", exist_ok=True)
        with open(f"{folder}/exported_at={day}/{name}", "w") as file:
            file.write(text)
    found = {r.automation_id: r for r in jobs.automation_inventory(spark, folder).collect()}
    first, last = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    assert {k: tuple(r)[1:] for k, r in found.items()} == {"1": (None, "off", None, first, last, 2), "x": (None, None, None, first, first, 1)}
    aside = spark.read.parquet(f"{jobs._work(spark, 'automation_inventory', folder)}/quarantine")
    assert [r.file_name for r in aside.collect()] == ["cut.json"]


def test_totals_in_periods_equal_brute_force(spark):
    draw, start = random.Random(3), dt.date(2024, 1, 1)

    def day(n):
        return start + dt.timedelta(days=n)

    periods = [(i, draw.randrange(3), day(a := draw.randrange(200)), day(a + draw.choice([-1, 0, 5, 31, 32, 400]))) for i in range(60)]
    daily = [(p, day(n), draw.randrange(9)) for p in range(2) for n in range(0, 500, 3)]
    found = totals_in_periods(spark.createDataFrame(periods, "id int, p int, a date, b date"),
                              spark.createDataFrame(daily, "p int, day date, n int"), "p", "a", "b", "day", ["n"])
    want = {(*x, sum(n for p, d, n in daily if p == x[1] and x[2] <= d <= x[3])) for x in periods
            if any(p == x[1] and x[2] <= d <= x[3] for p, d, _ in daily)}
    assert {tuple(r) for r in found.select("id", "p", "a", "b", "n").collect()} == want


def test_an_entry_moved_after_the_close_is_removed_and_added(spark):
    def row(i, client, spent, hours, updated, synced, deleted=False):
        return i, client, dt.date.fromisoformat(spent), hours, dt.datetime.fromisoformat(updated), deleted, dt.datetime.fromisoformat(synced)

    rows = [row(1, 7, "2025-01-05", 2.0, "2025-01-05", "2025-01-06"), row(1, 8, "2025-01-05", 2.0, "2025-02-02", "2025-02-03"),
            row(2, 7, "2025-01-31", 1.0, "2025-01-31", "2025-01-31T23:59:59"), row(2, 7, "2025-01-31", 1.5, "2025-02-01", "2025-02-01"),
            row(3, 7, "2025-02-01", 1.0, "2025-02-01", "2025-02-02")]
    table = spark.createDataFrame(rows, "id int, client_id int, spent_date date, rounded_hours double, updated_at timestamp, "
                                        "_fivetran_deleted boolean, _fivetran_synced timestamp")
    january = dt.date(2025, 1, 1)
    assert {tuple(r) for r in timesheet_restatements(table).collect()} == {(7, january, 3.0, 1.5, 0, 1, 1), (8, january, 0.0, 2.0, 1, 0, 0)}


def test_one_shared_company_clears_a_person(spark):
    def values(record, noun, name, *elements):
        return record, noun, name, json.dumps(elements), None

    rows = [values(c, "Company", "domains", {"domain": d}) for c, d in [("c1", "one.example"), ("c2", "two.example"), ("c3", "mail.example")]]
    rows += [values("p1", "Person", "company", {"target_record_id": "c1"}), values("p1", "Person", "email_addresses", {"email_address": "a@two.example", "email_domain": "two.example"}),
             values("p2", "Person", "company", {"target_record_id": "c1"}, {"target_record_id": "c3"}),
             values("p2", "Person", "email_addresses", {"email_address": "b@mail.example", "email_domain": "mail.example"})]
    table = spark.createDataFrame(rows, "record_id string, object_noun string, name string, value string, active_until timestamp")
    assert [tuple(r) for r in crm_person_company_mismatch(table).collect()] == [("p1", ["c1"], ["c2"])]
    assert crm_person_company_mismatch(table.where(F.lit(False))).count() == 0


def test_an_active_month_ends_with_the_status_and_may_come_back(spark):
    def version(i, created, start, status):
        return i, "c1", status, dt.datetime.fromisoformat(created), dt.datetime.fromisoformat(start), dt.datetime(2025, 5, 1)

    rows = [version("a", "2025-01-10", "2025-01-10", "active"), version("a", "2025-01-10", "2025-02-28T23:59:59", "canceled"),
            version("a", "2025-01-10", "2025-04-02", "active"), version("b", "2025-01-31", "2025-03-01", "active")]
    table = spark.createDataFrame(rows * 2, "id string, customer_id string, status string, created timestamp, _fivetran_start timestamp, "
                                            "_fivetran_synced timestamp")
    january = dt.date(2025, 1, 1)
    assert sorted(tuple(r) for r in subscription_retention(table).collect()) == [
        (january, dt.date(2025, month, 1), 2, active) for month, active in [(1, 1), (2, 0), (3, 1), (4, 2)]]
    assert subscription_retention(table.where(F.lit(False))).count() == 0
    contracts = spark.createDataFrame([(1, "c1", dt.date(2025, 1, 5), dt.date(2025, 1, 20)), (2, "c2", dt.date(2025, 4, 30), dt.date(2025, 6, 30)),
                                       (3, "c1", dt.date(2025, 1, 7), None)], "id int, customer_id string, start_date date, end_date date")
    assert sorted(tuple(r) for r in contract_service_gaps(contracts, table).collect()) == [
        ("c1", dt.date(2025, 1, 5), dt.date(2025, 1, 9), "contract_only"),
        ("c1", dt.date(2025, 1, 20), dt.date(2025, 2, 27), "subscription_only"),
        ("c1", dt.date(2025, 3, 1), dt.date(2025, 5, 1), "subscription_only"), ("c2", dt.date(2025, 4, 30), dt.date(2025, 5, 1), "contract_only")]


def test_a_later_rate_never_reprices_earlier_work(spark):
    seen = dt.datetime(2025, 6, 1)
    entries = spark.createDataFrame(
        [(i, 7, 1, task, dt.date(2025, 1, day), 2.0, True, seen, False, seen) for i, (task, day) in enumerate([(1, 1), (1, 2), (1, 9), (2, 9)])],
        "id int, client_id int, user_id int, task_id int, spent_date date, rounded_hours double, is_billable boolean, updated_at timestamp, "
        "_fivetran_deleted boolean, _fivetran_synced timestamp")
    tasks = spark.createDataFrame([(1, 10.0, dt.datetime(2025, 1, 2, 23), False, seen), (1, 30.0, dt.datetime(2025, 1, 9), False, seen),
                                   (2, None, dt.datetime(2025, 1, 1), False, seen)],
                                  "id int, default_hourly_rate double, updated_at timestamp, _fivetran_deleted boolean, _fivetran_synced timestamp")
    clients = spark.createDataFrame([(7, "EUR", seen, seen)], "id int, currency string, updated_at timestamp, _fivetran_synced timestamp")
    assert [tuple(r) for r in billable_value_by_client_month(entries, tasks, clients).collect()] == [
        (7, dt.date(2025, 1, 1), "EUR", 8.0, 4.0, 80.0)]


def test_words_of_a_text(spark):
    text = "Zoë's cóte, ́ ΑΒΓ-12 x_y 漢字"
    found = spark.createDataFrame([(text,)], "text string").select(words(F.col("text"))).first()[0]
    assert found == ["zoë", "s", "cóte", "αβγ", "12", "x", "y", "漢字"]


def test_later_sessions_look_up_words(spark, sf0001):
    found = jobs.workspace_search_index(spark, sf0001)
    name = next(t for n in spark.catalog.listDatabases() if n.name.startswith("replica_")
                for t in [f"{n.name}.workspace_search_index"] if spark.catalog.tableExists(t))
    word = found.first().word
    assert spark.newSession().table(name).where(F.col("word") == word).count() == found.where(F.col("word") == word).count() > 0
