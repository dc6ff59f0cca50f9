"""Exact copies of texts, found through a perfect hash over the digests already known.

The distinct digests of the texts loaded so far are dealt into shards of bounded
size.  Each shard gets a minimal perfect hash: every digest owns one slot, and
the slot stores the whole digest and the row that stays.  Digests of arriving
texts are looked up there and compared byte by byte; those that have no slot
form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST = 32
SHARD_DIGESTS = 50_000
INDEX_SCHEMA = "shard bigint, levels array<binary>, digests binary, winners array<bigint>, copies array<bigint>"
WINNER_SCHEMA = "digest binary, winner bigint, copies bigint"


def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest (a row of four 64-bit words) in a level of ``size`` bits."""
    mixed = (digests[:, level % 4] ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_slots(digests: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Minimal perfect hash of distinct digests: its levels, and the slot of each digest.

    In each level the digests that have a place to themselves settle there, and the
    rest go on to the next; a slot is the rank of the place among all settled ones.
    """
    slots, levels, rest, taken = np.zeros(len(digests), dtype=np.int64), [], np.arange(len(digests)), 0
    while len(rest):
        size = -(-2 * len(rest) // 8) * 8
        at = _positions(digests[rest], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        settled = alone[at]
        slots[rest[settled]] = taken + np.cumsum(alone)[at[settled]] - 1
        taken += int(alone.sum())
        levels.append(np.packbits(alone))
        rest = rest[~settled]
    return levels, slots


def find_slots(levels: list[bytes], digests: np.ndarray) -> np.ndarray:
    """Slot that each digest would own; -1 if no level has its place set."""
    slots, rest, taken = np.full(len(digests), -1, dtype=np.int64), np.arange(len(digests)), 0
    for number, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, dtype=np.uint8))
        at = _positions(digests[rest], number, len(bits))
        settled = bits[at] == 1
        slots[rest[settled]] = taken + np.cumsum(bits, dtype=np.int64)[at[settled]] - 1
        taken += int(bits.sum())
        rest = rest[~settled]
    return slots


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 4)


def _index_shard(key: tuple, groups: pd.DataFrame) -> pd.DataFrame:
    levels, slots = build_slots(_words(groups["digest"]))
    by_slot = groups.iloc[np.argsort(slots)]
    return pd.DataFrame({"shard": [key[0]], "levels": [[x.tobytes() for x in levels]],
                         "digests": [b"".join(by_slot["digest"])],
                         "winners": [[None if pd.isna(x) else int(x) for x in by_slot["winner"]]],
                         "copies": [by_slot["copies"].tolist()]})


def _merge_shard(arriving: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """Winner and number of copies of every digest of a shard, known or arriving."""
    if index.empty:
        return arriving[["digest", "winner", "copies"]]
    stored = index.iloc[0]
    known = pd.DataFrame({"digest": [stored["digests"][i:i + DIGEST] for i in range(0, len(stored["digests"]), DIGEST)],
                          "winner": pd.array(stored["winners"], dtype="Int64"), "copies": stored["copies"]})
    if arriving.empty:
        return known
    slots = find_slots(list(stored["levels"]), _words(arriving["digest"]))
    held = known["digest"].to_numpy()[slots]
    member = (slots >= 0) & (held == arriving["digest"].to_numpy())
    hits, new = slots[member], arriving[member]
    winners = known["winner"].to_numpy(dtype=object, na_value=None)
    winners[hits] = [max((x for x in pair if not pd.isna(x)), default=None)
                     for pair in zip(winners[hits], new["winner"].astype("Int64"), strict=True)]
    known["winner"] = pd.array(winners, dtype="Int64")
    known.loc[hits, "copies"] += new["copies"].to_numpy()
    return pd.concat([known, arriving.loc[~member, ["digest", "winner", "copies"]].astype({"winner": "Int64"})])


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def build_index(winners: DataFrame, shards: int) -> DataFrame:
    """Perfect-hash index (one row per shard) of distinct digests with their winners and numbers of copies."""
    return winners.select(_shard(shards), "digest", "winner", "copies").groupBy("shard").applyInPandas(
        _index_shard, INDEX_SCHEMA)


def merge_arriving(index: DataFrame, winners: DataFrame, shards: int) -> DataFrame:
    """Winners over the indexed and the arriving digests together; the larger id wins."""
    arriving = winners.select(_shard(shards), "digest", "winner", "copies")
    return arriving.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_merge_shard, WINNER_SCHEMA)


def exact_duplicates(docs: DataFrame, known: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each set of equal texts stays: (id, digest, keep_id, group_size, kept).

    ``known`` marks the rows loaded earlier, whose digests are indexed; the others
    arrive and are looked up.  The result is the same for every choice of it.  NULL
    counts as the empty text.  The row with the largest id stays.  One row comes back
    per input row; of rows that repeat both id and text, one counts as kept.  Where
    no row of a group has an id, ``keep_id`` is NULL and one of them is kept.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    entries = docs.groupBy(digest.alias("digest"), F.col(id_col).cast("bigint").alias("id"),
                           F.coalesce(known, F.lit(False)).alias("known")).agg(F.count(F.lit(1)).alias("rows"))
    entries = entries.checkpoint()
    shards = 1 + entries.count() // SHARD_DIGESTS

    def winners(part: Column) -> DataFrame:
        return entries.where(part).groupBy("digest").agg(F.max("id").alias("winner"), F.sum("rows").alias("copies"))

    index = build_index(winners(F.col("known")), shards)
    merged = merge_arriving(index, winners(~F.col("known")), shards)
    rows = entries.groupBy("digest", "id").agg(F.sum("rows").alias("rows")).join(merged, "digest")
    each = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy"))
    return each.select(F.col("id").alias(id_col), "digest", F.col("winner").alias("keep_id"),
                       F.col("copies").alias("group_size"),
                       (F.col("id").eqNullSafe(F.col("winner")) & (F.col("copy") == 1)).alias("kept"))
