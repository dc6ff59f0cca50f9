"""Each row together with the one that follows it in the order of an id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_ID = -(1 << 63)


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the next row's text beside each row; lent rows only serve as the next one."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        own = rows.slice(0, len(rows) - 1)
        pairs = pa.RecordBatch.from_arrays([own["id"], own["text"], rows["text"].slice(1)],
                                           ["id", "text", "next_text"])
        # The row after a lent one belongs to another range.
        yield pairs.filter(pc.invert(own["lent"]))
        held = rows.slice(len(rows) - 1)


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, next_text) for every row, the last being followed by the first.

    Rows are dealt into as many ranges of the id as there are shuffle partitions and
    read in order there, so every text moves once; the first row of each range is
    lent to the range before it as well.  Rows without an id come first, rows with
    the same id are ordered by text, and NULL texts are empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = rows.select(F.coalesce("id", F.lit(NO_ID)).alias("at"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = np.unique(np.array(at.approxQuantile("at", shares, 0.1 / ranges) if shares else [], dtype=np.int64))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(NO_ID).to_numpy(), side="right").astype(np.int32))

    firsts = {r["first"]: r["range"] for r in at.groupBy(range_of("at").alias("range")).agg(
        F.min("at").alias("first")).collect()}
    used = [firsts[first] for first in sorted(firsts)]
    borrower = dict(zip(sorted(firsts), [used[-1], *used[:-1]] if used else [], strict=True))

    @F.arrow_udf("int")
    def lent_to(ids: pa.Array) -> pa.Array:
        return pa.array([borrower.get(i) for i in ids.fill_null(NO_ID).to_pylist()], pa.int32())

    places = F.array(F.struct(range_of("id").alias("range"), F.lit(False).alias("lent")),
                     F.struct(lent_to("id").alias("range"), F.lit(True).alias("lent")))
    dealt = rows.select("id", "text", F.inline(places)).where("range IS NOT NULL")
    ordered = dealt.repartitionById(ranges, "range").sortWithinPartitions("range", "lent", "id", "text")
    return ordered.mapInArrow(_pair_up, "id bigint, text string, next_text string")
