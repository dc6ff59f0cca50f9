"""Billing periods and amortization: worked examples and properties."""

import datetime as dt
import decimal

from opsdeck.plans.contracts import amortization_schedule, billing_periods
from opsdeck.sources.tables import scan_table

D = decimal.Decimal


def contracts_df(spark, rows):
    return spark.createDataFrame(
        rows, "id bigint, customer_id string, start_date date, end_date date, total_amount decimal(18,2), "
              "currency string, signed_at timestamp")


def test_worked_examples(spark):
    rows = [(1, "c", dt.date(2025, 5, 29), dt.date(2026, 3, 27), D("102.91"), "EUR", None),
            (2, "c", dt.date(2025, 1, 15), dt.date(2025, 3, 31), D("100.00"), "EUR", None),
            (2, "c", dt.date(2025, 1, 15), dt.date(2025, 3, 31), D("100.00"), "EUR", None),  # exact copy
            (3, "c", None, dt.date(2025, 3, 31), D("1.00"), "EUR", None),
            (4, "c", dt.date(2025, 3, 31), dt.date(2025, 3, 31), D("1.00"), "EUR", None),
            (5, "c", dt.date(2025, 1, 10), dt.date(2025, 1, 20), D("10.00"), "EUR", None)]
    got = sorted((r.contract_id, r.period_no, r.period_start, r.period_end, r.amount)
                 for r in amortization_schedule(contracts_df(spark, rows)).collect())
    one = [a for (c, _, _, _, a) in got if c == 1]
    assert one == [D("9.95")] + [D("10.33")] * 8 + [D("10.32")]
    two = [(s, e, a) for (c, _, s, e, a) in got if c == 2]
    assert [s for s, _, _ in two] == [dt.date(2025, 1, 15), dt.date(2025, 1, 31), dt.date(2025, 2, 28),
                                      dt.date(2025, 3, 28)]
    assert two[-1][1] == dt.date(2025, 3, 31)
    assert [a for _, _, a in two] == [D("14.29")] + [D("28.57")] * 3
    assert [a for (c, *_rest, a) in got if c == 5] == [D("10.00")]
    assert not [r for r in got if r[0] in (3, 4)]


def test_properties_on_table(spark, sf001):
    contracts = scan_table(spark, sf001, "contracts")
    sched = amortization_schedule(contracts).toPandas()
    totals = contracts.dropDuplicates(["id"]).select("id", "total_amount").toPandas().set_index("id")["total_amount"]
    for cid, g in sched.groupby("contract_id"):
        g = g.sort_values("period_no")
        assert sum(g["amount"]) == totals[cid]
        assert list(g["period_no"]) == list(range(1, len(g) + 1))
        starts, ends = list(g["period_start"]), list(g["period_end"])
        for a, b in zip(ends[:-1], starts[1:]):
            assert b == a + dt.timedelta(days=1)
    periods = billing_periods(contracts).toPandas()
    assert (periods["days"] > 0).all()
