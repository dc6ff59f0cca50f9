"""Running totals in groups of any size.

One group may hold a large part of all rows, so rows are dealt into stretches of
the order rather than by group.  Each stretch is totalled by itself; of a stretch
only the total of its last group is needed to go on in the next, one row for each
partition.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Aggregates that can be carried on, and how two of their results combine.
TOTALS = {"sum": (F.sum, operator.add, operator.add), "xor": (F.bit_xor, operator.xor, lambda a, b: a.bitwiseXOR(b))}


def running(rows: DataFrame, by: Sequence[str], order: Sequence[str], **totals: tuple[str, Column]) -> DataFrame:
    """``rows`` with running totals, the row itself included, over its group in an ascending order.

    ``by`` names the columns of the group (none: all rows), and each total is a kind
    of ``TOTALS`` with a bigint column that is never NULL.  NULL is a group of its own,
    and comes first in the order.  Rows equal in ``order`` are counted one after
    another.  The result keeps a column ``_stretch``, which can be dropped.
    """
    key = F.struct(*by) if by else F.struct(F.lit(0))
    dealt = rows.repartitionByRange(*by, *order).withColumns(
        {"_stretch": F.spark_partition_id(), "_group": F.xxhash64(key)}).checkpoint()
    ends = dealt.groupBy("_stretch").agg(F.min_by("_group", key).alias("first"), F.max_by("_group", key).alias("last"))
    # One row for each partition.
    last = dealt.join(F.broadcast(ends), "_stretch").where("_group = last").groupBy("_stretch", "first", "last").agg(
        *(TOTALS[kind][0](value).alias(name) for name, (kind, value) in totals.items()))
    carried, group, held = [], None, None
    for stretch, first, final, *total in sorted(last.collect()):
        if first == group:
            carried.append((stretch, first, *held))
            if first == final:
                total = [TOTALS[kind][1](a, b) for (kind, _), a, b in zip(totals.values(), held, total, strict=True)]
        group, held = final, total
    schema = "_stretch int, _group bigint, " + ", ".join(f"_{name} bigint" for name in totals)
    before = rows.sparkSession.createDataFrame(carried, schema)
    here = Window.partitionBy("_stretch", "_group", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = dealt.withColumns({name: TOTALS[kind][0](value).over(here) for name, (kind, value) in totals.items()})
    joined = within.join(F.broadcast(before), ["_stretch", "_group"], "left")
    return joined.select(*rows.columns, "_stretch", *(
        F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(TOTALS[kind][2](F.col(name), F.col(f"_{name}"))).alias(name)
        for name, (kind, _) in totals.items()))
