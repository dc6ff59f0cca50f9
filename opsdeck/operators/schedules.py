"""Billing periods and prorated amortization, computed inside each contract row.

A contract's periods depend only on its own dates, so the whole schedule is
built with array expressions in the row (no window, no shuffle) and exploded
only when rows per period are wanted.  Amounts are computed in integer cents
with explicit round-half-to-even, so every schedule sums exactly to its total.

Boundaries: the billing day ``b`` is the day of the end date.  The boundary in
a month is the smaller of ``b`` and the shortest month length seen from the
start month up to that month; this reproduces adding one month at a time with
end-of-month clamping, where a clamped day never recovers (Jan 31, Feb 28,
Mar 28).  The first period runs from the start to the day before the first
boundary after the start; every boundary before the end date opens a period
that ends the day before the next boundary, or on the end date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    A one-element ``transform`` binds the value, so ``body`` may refer to it
    many times without Catalyst copying the expression that computes it.
    """
    return F.get(F.transform(F.array(value), body), 0)


def round_half_even_div(num: Column, den: Column) -> Column:
    """``round(num / den)`` to a whole number, ties to even, for long inputs.

    The decimal quotient keeps 11 fractional digits; with denominators below
    10^5 a non-tie quotient is at least 1e-5 away from .5, so the rounding is
    exact.
    """
    return F.bround(num.cast("decimal(20,0)") / den.cast("decimal(10,0)"), 0).cast("long")


def _cuts(start: Column, end: Column) -> Column:
    """Boundaries strictly after ``start``, ascending, reaching past ``end``."""
    m0 = F.trunc(start, "month")
    months = F.months_between(F.trunc(end, "month"), m0).cast("int") + 2
    lengths = F.transform(F.sequence(F.lit(0), months), lambda j: F.dayofmonth(F.last_day(F.add_months(m0, j))))

    def from_lengths(ls):
        # Running minimum of the month lengths, in one pass.
        start_acc = F.struct(F.array().cast("array<int>").alias("out"), F.lit(31).alias("low"))
        shortest = F.aggregate(ls, start_acc, lambda acc, x: F.struct(
            F.array_append(acc["out"], F.least(acc["low"], x)).alias("out"), F.least(acc["low"], x).alias("low")),
            lambda acc: acc["out"])
        bounds = F.transform(shortest, lambda m, i: F.make_date(
            F.year(F.add_months(m0, i)), F.month(F.add_months(m0, i)), F.least(F.dayofmonth(end), m)))
        return F.filter(bounds, lambda d: d > start)

    return let(lengths, from_lengths)


def _periods(start: Column, end: Column) -> Column:
    def from_cuts(cuts):
        def from_n(n):
            def period(i):
                ps = F.when(i == 0, start).otherwise(F.get(cuts, i - 1))
                pe = F.least(F.date_sub(F.get(cuts, i), 1), end)
                return F.struct((i + 1).cast("int").alias("period_no"), ps.alias("period_start"),
                                pe.alias("period_end"), (F.datediff(pe, ps) + 1).cast("int").alias("days"))
            return F.transform(F.sequence(F.lit(0), n - 1), period)
        return let(F.size(F.filter(cuts, lambda d: d < end)) + 1, from_n)
    return let(_cuts(start, end), from_cuts)


def _cents_to_amount(c: Column) -> Column:
    return (c.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def _with_amounts(periods: Column, total: Column) -> Column:
    def from_periods(ps):
        n = F.size(ps).cast("long")

        def from_cents(cents):
            d1 = F.get(ps, 0).getField("days").cast("long")
            d2 = F.get(ps, 1).getField("days").cast("long")
            first_expr = F.when(n > 1, round_half_even_div(round_half_even_div(cents, n) * d1, d2))

            def from_first(first):
                full_expr = F.when(n > 1, round_half_even_div(cents - first, n - 1))

                def from_full(full):
                    last = cents - first - full * (n - 2)
                    return F.transform(ps, lambda p, i: p.withField("amount", _cents_to_amount(
                        F.when(n == 1, cents).when(i == 0, first).when(i == n - 1, last).otherwise(full))))
                return let(full_expr, from_full)
            return let(first_expr, from_first)
        return let((total * 100).cast("long"), from_cents)
    return let(periods, from_periods)


def schedule(start: Column, end: Column, total: Column | None = None) -> Column:
    """A contract's periods as ``array<struct<period_no, period_start,
    period_end, days, amount>>``; ``amount`` is NULL when ``total`` is None.

    Rows must have ``start < end``, both non-NULL (see ``schedulable``).
    """
    periods = _periods(start, end)
    if total is None:
        return F.transform(periods, lambda p: p.withField("amount", F.lit(None).cast("decimal(18,2)")))
    return _with_amounts(periods, total)


def with_schedule(df: DataFrame, start: str, end: str, total: str | None, out: str = "periods") -> DataFrame:
    """Adds ``out``: the row's schedule (see ``schedule``)."""
    return df.withColumn(out, schedule(F.col(start), F.col(end), F.col(total) if total else None))


def schedulable(df: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Rows whose dates allow a schedule: both present and end after start."""
    return df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start)))
