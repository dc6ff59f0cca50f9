"""Lines that many sites share, such as licence notices and page furniture.

For every line a HyperLogLog sketch of the sites that carry it is built while
the lines are aggregated, so a line that stands in every document costs one small
sketch per task.  Lines whose estimate is close to the threshold are counted
exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the sketch's registers: a standard error of 1.6 per cent.
SKETCH_BITS = 12
#: Estimates within this share of the threshold are counted exactly; over six standard errors.
MARGIN = 0.1
#: Lines under so many characters are short, and from so many on long (some 35 to 50 words).
SHORT, LONG = 20, 200
#: Groups that the documents with one line are dealt into when they meet what is known of the line.
GROUPS = 16


def _line_hashes(text: Column) -> Column:
    """Hash of each line of a text, without the spaces around it; NULL for blank lines."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(line.rlike(r"(?U)\S"), F.xxhash64(F.trim(line))))


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str, needed: Callable[[Column], Column]) -> DataFrame:
    """One row for each different line of each document, with the number of sites at which it counts as shared."""
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    text = F.col(text_col)
    sites = F.transform(F.split(text, "\n"), lambda line: needed(F.length(F.trim(line))))
    each = F.array_distinct(F.arrays_zip(_line_hashes(text).alias("line"), sites.alias("needed")))
    return docs.select(row.alias("row"), F.col(site_col).cast("string").alias("site"), F.inline(each)).where(
        "line IS NOT NULL")


def _meet(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Each line of a document beside what is known of it; no task has to take all documents with a common line."""
    dealt = lines.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(GROUPS)).cast("int"))
    copies = known.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    return dealt.join(copies, ["line", "group"])


def sites_needed(min_sites: int, short_sites: int, long_sites: int) -> Callable[[Column], Column]:
    """Number of sites at which a line counts as shared, from its length."""
    return lambda size: F.when(size < SHORT, short_sites).when(size < LONG, min_sites).otherwise(long_sites)


def shared_lines(docs: DataFrame, min_sites: int = 3, short_sites: int = 15, long_sites: int = 2, id_col: str = "doc_id",
                 text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Lines that many sites have: (line, sites, first).

    The shorter a line, the likelier sites have it by chance: ``min_sites`` is for
    ordinary lines, ``short_sites`` for those under 20 characters and ``long_sites``
    for passages from 200 characters.  ``line`` is the line's hash and ``first`` the
    row (id, text hash) with the smallest id among those that have it.  Rows with a
    NULL site count for no site.
    """
    lines = _lines(docs, id_col, text_col, site_col, sites_needed(min_sites, short_sites, long_sites))
    spread = lines.groupBy("line", "needed").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"),
                                                 F.min("row").alias("first"))
    wide = spread.select("line", "needed", "first", F.hll_sketch_estimate("sketch").alias("sites")).where(
        F.col("sites") >= F.col("needed") * (1 - MARGIN)).checkpoint()
    near = wide.where(F.col("sites") <= F.col("needed") * (1 + MARGIN))
    exact = _meet(lines, near.select("line").distinct()).select("line", "site").distinct().groupBy(
        "line").agg(F.count("site").alias("exact"))
    counted = wide.join(exact, "line", "left").withColumn("sites", F.coalesce("exact", "sites"))
    return counted.where("sites >= needed").select("line", "sites", "first")


def remove_shared_lines(docs: DataFrame, min_sites: int = 3, short_sites: int = 15, long_sites: int = 2,
                        id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` without the lines that sites share (see ``shared_lines``); adds ``lines_removed``.

    The first document that has such a line keeps it, so that a text copied to many
    sites is not lost from all of them.  Blank lines always stay.  Every row comes
    back, with an empty text if all its lines went; NULL texts stay NULL.  A column
    named ``lines_removed`` is replaced.
    """
    columns = [c for c in docs.columns if c != "lines_removed"]
    shared = shared_lines(docs, min_sites, short_sites, long_sites, id_col, text_col, site_col).checkpoint()
    lines = _lines(docs, id_col, text_col, site_col, sites_needed(min_sites, short_sites, long_sites)).select("row", "line")
    found = _meet(lines, shared.select("line", "first").distinct()).where("row != first")
    gone = found.groupBy("row").agg(F.collect_set("line").alias("gone"))
    # The caller's columns stay in one struct, so that no name of theirs can clash.
    keyed = docs.select(F.struct(*map(F.col, columns)).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("hash"))
    joined = keyed.join(gone, F.col("id").eqNullSafe(F.col("row.id")) & (F.col("hash") == F.col("row.hash")), "left")
    lines = F.arrays_zip(F.split("text", "\n").alias("line"), _line_hashes(F.col("text")).alias("hash"))
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("gone", x["hash"]), F.lit(False)))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept["line"], "\n"))
    removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    cleaned = joined.select("doc", text.alias("text"), removed.alias("removed"))
    return cleaned.select(*(F.col("text" if c == text_col else f"doc.`{c}`").alias(c) for c in columns),
                          F.col("removed").alias("lines_removed"))
