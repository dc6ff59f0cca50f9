"""Near duplicates by SimHash fingerprints within a few bits of each other.

A document's fingerprint holds, for each of 64 bit positions, the majority of
that bit over the hashes of its word shingles.  Fingerprints within a small
distance are found by meeting in the middle: each distinct fingerprint emits
every variant within half the distance, so two fingerprints that are close
enough share at least one variant.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.graph import linked_components

BITS = 64
#: Shingles hashed at a time, which bounds the memory that one very long text takes.
BLOCK = 1 << 16


def text_fingerprint(text: str, words: int) -> int:
    """SimHash of one text as a signed 64-bit number.

    Words are separated by ASCII white space and lose the case of A-Z.  A text of
    fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    count, ones = len(tokens) - size + 1, np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, BLOCK):
        part = tokens[start:min(start + BLOCK, count) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: Column | str, words: int = 3) -> Column:
    """SimHash of a text column as a bigint; NULL counts as the empty text."""
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or "", words) for t in texts], pa.int64())

    return hashed(text)


def ball_masks(radius: int) -> list[int]:
    """Every 64-bit pattern with at most ``radius`` ones, as signed numbers."""
    masks = [sum(1 << bit for bit in chosen) for n in range(radius + 1) for chosen in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_fingerprints(fingerprints: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    ``max_distance`` must be even.  All fingerprints that emit one variant lie
    within half the distance of it, hence within the whole distance of each other,
    so linking each to the smallest of them connects all.  Such a group never holds
    more distinct fingerprints than there are variants of one, however the data
    are skewed.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: half of it is the radius of the emitted variants")
    masks = F.array(*map(F.lit, ball_masks(max_distance // 2)))
    one = fingerprints.select(F.col(column).alias("b")).where("b IS NOT NULL").distinct()
    variants = one.select("b", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("b")))).alias("variant"))
    met = variants.select(F.min("b").over(Window.partitionBy("variant")).alias("a"), "b").where("a != b").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprint of every row, and for each fingerprint the first row (id, text hash) of its group."""
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    hashed = docs.select(row.alias("row"), fingerprint(F.col(text_col), words).alias("fp")).checkpoint()
    firsts = hashed.groupBy("fp").agg(F.min("row").alias("row")).checkpoint()
    labels = linked_components(close_fingerprints(firsts, "fp", max_distance), "a", "b")
    grouped = firsts.join(labels.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "row", F.coalesce("label", "fp").alias("label")).checkpoint()
    return hashed, grouped.join(grouped.groupBy("label").agg(F.min("row").alias("first")), "label").select("fp", "first")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """Group of near copies of every document: (id, fingerprint bigint, component_id).

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` differing bits.  One row comes back per input row, also for
    repeated ids.  NULL, empty and blank texts have fingerprint 0 and are linked
    like any other.  ``component_id`` is NULL only where a whole group has no id.
    """
    hashed, firsts = _grouped(docs, id_col, text_col, words, max_distance)
    return hashed.join(firsts, "fp").select(
        F.col("row.id").alias(id_col), F.col("fp").alias("fingerprint"), F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                         max_distance: int = 2) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    The row with the smallest id stays; a row without an id stays only if no row
    of its group has one.  Of rows that repeat both id and text, one stays.
    """
    _, firsts = _grouped(docs, id_col, text_col, words, max_distance)
    stay = firsts.select("first.id", "first.hash").distinct()
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"))
    kept = keyed.join(stay, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("hash")), "left_semi")
    return kept.dropDuplicates(["own_id", "own_hash"]).select("doc.*")
