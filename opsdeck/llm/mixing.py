"""Mixing sources to target weights by drawing how often each document repeats.

A source that should fill a larger share than it has needs its documents more
than once, on average at the rate share wanted / share held.  Each document draws
its own count from a Poisson distribution with that mean.  The draw inverts the
distribution at a number made from a hash of the document, so a lost task that
runs again gets the same counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Means above this are split in equal parts; independent draws of the parts add up to the same distribution.
PART_MEAN = 8.0
#: Counts considered in one draw. More than that has a chance below 1e-20 at the largest part mean.
PART_COUNTS = 50
#: Up to so many sources, their rates are sent to all tasks; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7,
                     epochs: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Mean number of times that each source's documents should appear: (source, rate).

    ``weights`` gives the wanted share of characters by source; a source without one
    gets none.  By default a source weighs its characters to the power ``exponent``,
    which favours small sources.  The mixture has ``epochs`` times the characters of
    ``docs``.  NULL is a source of its own under the default weights.  A source whose
    texts are all empty takes no share, and its rate is ``epochs``.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(F.length(text_col)), F.lit(0)).cast("double").alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        wanted = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        weighed = sizes.join(F.broadcast(wanted), "source", "left").na.fill(0.0, ["weight"])
    weighed = weighed.checkpoint()
    held = F.when(F.col("weight") > 0, F.col("size")).otherwise(0.0)
    total, weight = weighed.agg(F.sum("size"), F.sum(F.when(held > 0, F.col("weight")))).first()
    share = F.try_divide(F.col("weight") * F.lit(total or 0.0), F.lit(weight or 0.0) * F.col("size"))
    empty = F.lit(1.0) if weights is None else F.signum("weight")
    return weighed.select("source", (F.coalesce(share, empty) * epochs).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """Chances of at most 0, 1, 2, ... events at a small mean."""
    chances = F.aggregate(F.sequence(F.lit(1), F.lit(PART_COUNTS)), F.array(F.exp(-mean)),
                          lambda done, k: F.concat(done, F.array(F.element_at(done, -1) * mean / k)))
    return F.aggregate(F.slice(chances, 2, PART_COUNTS), F.slice(chances, 1, 1),
                       lambda done, p: F.concat(done, F.array(F.element_at(done, -1) + p)))


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) made from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``docs`` with each row repeated by its Poisson count, in a random order over all partitions.

    Adds ``copy``, 1 to the count of the row (a column of that name is replaced).
    Rows that repeat id and text draw the same count.  A source that ``rates`` does
    not name is left out.  The order and the counts depend only on the rows and
    ``seed``.
    """
    parts = F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1)).cast("int")
    chances = rates.where("rate > 0").select("source", parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("chances"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        chances = F.broadcast(chances)
    # The caller's columns stay in one struct, so that no name of theirs can clash.
    doc = F.struct(*(F.col(c) for c in docs.columns if c != "copy"))
    keyed = docs.select(doc.alias("doc"), F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key"),
                        F.col(source_col).alias("own_source"))
    rated = keyed.join(chances, F.col("own_source").eqNullSafe(F.col("source")))
    draws = F.transform(F.sequence(F.lit(1), F.col("parts")), lambda part: F.size(
        F.filter("chances", lambda chance: chance <= _uniform(F.col("key"), part))))
    count = F.aggregate(draws, F.lit(0), lambda total, drawn: total + drawn)
    drawn = rated.select("doc", "key", count.alias("count")).where("count > 0")
    copies = drawn.select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    order = F.xxhash64(F.col("key"), F.col("copy"), F.lit("order"))
    return copies.select("doc", "copy", order.alias("order")).repartition("order").sortWithinPartitions("order").select("doc.*", "copy")
