"""Contract schedules: billing periods, amortization, validation and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_of_date, month_start
from ..operators.schedules import schedulable, with_schedule


def distinct_contracts(contracts: DataFrame) -> DataFrame:
    """Rows equal in id are copies of one contract: keep one per id."""
    return contracts.dropDuplicates(["id"])


def contract_schedules(contracts: DataFrame) -> DataFrame:
    """One row per schedulable contract with its full schedule in ``periods``."""
    c = schedulable(distinct_contracts(contracts)).where(F.col("total_amount").isNotNull())
    return with_schedule(c.select("id", "customer_id", "currency", "total_amount", "start_date", "end_date"),
                         "start_date", "end_date", "total_amount").drop("start_date", "end_date")


def _periods_rows(scheduled: DataFrame, *keep: str) -> DataFrame:
    """One row per period.  ``explode_outer``: every schedulable contract has at
    least one period, and unlike ``explode`` it does not make Spark add a
    ``size(periods) > 0`` filter that would compute the schedule twice."""
    return scheduled.select(*keep, F.explode_outer("periods").alias("p"))


def billing_periods(contracts: DataFrame) -> DataFrame:
    """Every contract cut into a leading partial period and monthly periods."""
    c = schedulable(distinct_contracts(contracts))
    c = with_schedule(c.select("id", "start_date", "end_date"), "start_date", "end_date", None)
    p = _periods_rows(c.withColumnRenamed("id", "contract_id"), "contract_id")
    return p.select("contract_id", "p.period_no", "p.period_start", "p.period_end", "p.days")


def amortization_schedule(contracts: DataFrame) -> DataFrame:
    """Prorated first period, equal later periods, rounding remainder last."""
    s = _periods_rows(contract_schedules(contracts).withColumnRenamed("id", "contract_id"), "contract_id")
    return s.select("contract_id", "p.period_no", "p.period_start", "p.period_end", "p.amount")


def with_validation_reason(contracts: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failing rule, NULL when fine) and ``schedulable``."""
    c = distinct_contracts(contracts)
    reason = (F.when(F.col("start_date").isNull(), "missing_start")
              .when(F.col("end_date").isNull(), "missing_end")
              .when(F.col("total_amount").isNull(), "missing_amount")
              .when(F.col("end_date") <= F.col("start_date"), "end_not_after_start")
              .when(F.col("total_amount") <= 0, "non_positive_amount"))
    return c.withColumn("reason", reason).withColumn(
        "schedulable", F.col("reason").isNull() | (F.col("reason") == "non_positive_amount"))


def contract_validation(contracts: DataFrame) -> DataFrame:
    """Quarantine list: one row per contract with a problem."""
    return with_validation_reason(contracts).where(F.col("reason").isNotNull()).select(
        F.col("id").alias("contract_id"), "reason", "schedulable")


def revenue_by_month(contracts: DataFrame) -> DataFrame:
    """Amortized amounts per currency and calendar month of period start."""
    s = _periods_rows(contract_schedules(contracts), "id", "currency")
    return s.groupBy("currency", month_start("p.period_start").alias("month")).agg(
        F.sum("p.amount").cast("decimal(28,2)").alias("amount"), F.countDistinct("id").alias("contracts"),
        F.count(F.lit(1)).alias("periods"))


def deferred_revenue_as_of(contracts: DataFrame, as_of=None) -> DataFrame:
    """Per contract: amount recognized by ``as_of`` and the amount still deferred.

    Computed from the in-row schedule, so it needs no shuffle beyond the
    de-duplication of contract copies.
    """
    day = as_of_date(as_of)
    s = contract_schedules(contracts)
    started = F.filter("periods", lambda p: p.getField("period_start") <= day)
    zero = F.lit(0).cast("decimal(28,2)")
    recognized = F.aggregate(started, zero, lambda acc, p: (acc + p.getField("amount")).cast("decimal(28,2)"))
    return s.select(F.col("id").alias("contract_id"), "currency", "total_amount", recognized.alias("recognized"),
                    (F.col("total_amount") - recognized).cast("decimal(28,2)").alias("deferred"),
                    F.size(started).cast("int").alias("periods_started"),
                    F.size("periods").cast("int").alias("periods"))
