"""Passages that repeat across documents, found in prefix-partitioned suffix trees.

Every word begins a suffix, and two documents share a passage where their suffixes
meet in a node as deep as the passage is long.  Most suffixes never meet another, so
documents are first cut into stretches that depend on the words alone: each window
belongs to the stretch of the phrase in it with the smallest hash.  Stretches with a
phrase that stands in one document only are done.  Of equal stretches, only the one in
the first document can still learn anything from the trees.

The suffixes of the stretches left are read as a few letters, each for a number of
words.  Sorted by their letters they are the leaves of the tree, in order, and are dealt
into groups of even size at prefixes that are as long as that takes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Words of a phrase that stretches are cut by.
PHRASE = 16
#: Letters that a suffix is read as, down to the depth of a window.
LETTERS = 4
#: Words looked at together, besides those of the last window.
BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


@cache
def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number, modulo 2^64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class PhraseHashes:
    """Hashes of any run of the given words, each worked out at once from sums over all of them."""

    def __init__(self, words: list[bytes], most: int):
        hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), most + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, most + 1)[:len(words)], out=self.sums[1:])

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the first smallest value among ``size`` neighbours, for each first neighbour."""
    least, reach = np.arange(len(values)), 1
    while reach < size:
        step = min(reach, size - reach)
        left, right = least[:len(least) - step], least[step:]
        least, reach = np.where(values[right] < values[left], right, left), reach + step
    return least


def stretches(text: str | None, window: int) -> tuple[list[np.ndarray], ...]:
    """Stretches of a text's windows: hashes of their phrase and of all their words, and their first and last window."""
    words, found = words_of(text), ([], [], [], [])
    phrase = min(PHRASE, window)
    for offset in range(0, len(words) - window + 1, BLOCK):
        part = words[offset:offset + BLOCK + window - 1]
        hashes, every = PhraseHashes(part, BLOCK + window), np.arange(len(part) - phrase + 1)
        phrases = hashes.between(every, every + phrase)
        least = least_in_windows(phrases, window - phrase + 1)
        first = np.flatnonzero(np.diff(least, prepend=-1))
        last = np.append(first[1:], len(least)) - 1
        for column, values in zip(found, (phrases[least[first]].view(np.int64), hashes.between(first, last + window).view(np.int64),
                                          first + offset, last + offset), strict=True):
            column.append(values)
    return found


def _lists(rows: list[list[np.ndarray]], kind: pa.DataType) -> pa.ListArray:
    """One list for each row, from the parts of it."""
    ends = np.cumsum([0, *(sum(map(len, parts)) for parts in rows)], dtype=np.int32)
    values = [part for parts in rows for part in parts]
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*values, np.empty(0, np.int64)]).astype(np.int64), kind))


def _stretches(text: Column | str, window: int) -> Column:
    @F.arrow_udf("struct<phrase: array<bigint>, words: array<bigint>, first: array<int>, last: array<int>>")
    def cut(texts: pa.Array) -> pa.Array:
        rows = list(zip(*(stretches(t.as_py(), window) for t in texts), strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.StructArray.from_arrays(list(map(_lists, rows, kinds)), ["phrase", "words", "first", "last"])

    return cut(text)


def _suffixes(text: Column | str, spots: Column | str, window: int) -> Column:
    """Letters of the suffixes that begin in the given stretches of a text."""
    bounds = np.linspace(0, window, LETTERS + 1).astype(np.int64)
    kind = pa.struct([("start", pa.int32()), *((f"l{i}", pa.int64()) for i in range(LETTERS))])

    def read(text: str, spots: list[dict]) -> pa.StructArray:
        words, parts = words_of(text), []
        starts = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spots]))
        # Words that stand in no such suffix are not read.
        apart = (np.diff(starts) > window) | (np.diff(starts // BLOCK) > 0)
        for block in np.split(starts, np.flatnonzero(apart) + 1):
            hashes, begin = PhraseHashes(words[block[0]:block[-1] + window], BLOCK + window), block - block[0]
            parts.append([block, *(hashes.between(begin + a, begin + b).view(np.int64) for a, b in zip(bounds, bounds[1:]))])
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(
            [columns[0].astype(np.int32), *columns[1:]], kind, strict=True)], fields=list(kind))

    @F.arrow_udf("array<struct<start: int, " + ", ".join(f"l{i}: bigint" for i in range(LETTERS)) + ">>")
    def lettered(texts: pa.Array, spots: pa.Array) -> pa.Array:
        rows = [read(t.as_py(), s.as_py()) for t, s in zip(texts, spots, strict=True)]
        values = pa.concat_arrays(rows) if rows else pa.array([], kind)
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), values)

    return lettered(text, spots)


def _meetings(window: int, letters: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Follows the leaves of a group of subtrees in order: suffixes below a node as deep as a window, but for the first.

    The first node of a group may have begun in the group before.  Its first document, and that of the
    last node, are marked with the node, so that they can be compared.
    """
    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, initial = None, True  # the row that the present node began with
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([batch] if start is None else [start, batch]).combine_chunks().to_batches()[0]
            path = np.stack([rows[name].to_numpy() for name in letters])
            begins = np.append(True, (path[:, 1:] != path[:, :-1]).any(axis=0))
            node, ids = np.flatnonzero(begins)[np.cumsum(begins) - 1], rows["id"].to_numpy()
            open_end = initial & (node == 0) & (ids == ids[0])
            found = (ids > ids[node]) | open_end
            yield _marked(rows.filter(pa.array(found)), letters, open_end[found])
            initial, start = initial and not node[-1], rows.slice(node[-1], 1)
        if start is not None:
            yield _marked(start, letters, np.ones(1, dtype=bool))

    return met


def _marked(rows: pa.RecordBatch, letters: list[str], open_end: np.ndarray) -> pa.RecordBatch:
    """Suffixes that begin a repeat, with the path of their node if that is still to be compared."""
    paths = [pa.array(rows[name].to_numpy(), pa.int64(), mask=~open_end) for name in letters]
    return pa.RecordBatch.from_arrays([rows["id"], rows["hash"], rows["start"], *paths], ["id", "hash", "start", *letters])


def _repeats(texts: DataFrame, spots: DataFrame, window: int) -> DataFrame:
    """(row, starts): windows in the stretches left over that a document with a smaller id has too."""
    letters = [f"l{i}" for i in range(LETTERS)]
    suffixes = texts.join(spots, "row").select("row.id", "row.hash", F.inline(_suffixes("text", "spots", window)))
    leaves = suffixes.repartitionByRange(*letters, "id").sortWithinPartitions(*letters, "id")
    met = leaves.mapInArrow(_meetings(window, letters), "id bigint, hash bigint, start int, " + ", ".join(f"{c} bigint" for c in letters))
    sure = F.col(letters[0]).isNull()
    # Only the ends of groups share a node; each of the others is compared with itself.
    node = F.when(sure, F.struct("id", "hash", "start")), F.when(~sure, F.struct(*letters))
    first = F.min("id").over(Window.partitionBy(*node))
    return met.withColumn("first", first).where(sure | (F.col("id") > F.col("first"))).groupBy(
        F.struct("id", "hash").alias("row")).agg(F.collect_list("start").alias("starts"))


def _copied(texts: DataFrame, window: int) -> DataFrame:
    """(row, copied, spots): stretches that an earlier document has too, and those that the trees have to settle."""
    each = texts.where("row.id IS NOT NULL").select("row", _stretches("text", window).alias("cut")).select(
        "row.id", "row.hash", F.inline(F.arrays_zip("cut.phrase", "cut.words", "cut.first", "cut.last")))
    shared = each.groupBy("phrase").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("phrase")
    held = each.join(shared, "phrase").checkpoint()
    same = held.groupBy("phrase", "words").agg(F.min("id").alias("holder"))
    varied = same.groupBy("phrase").agg((F.count("*") > 1).alias("varied"))
    settled = held.join(same.join(varied, "phrase"), ["phrase", "words"])
    stretch = F.struct("first", "last")
    return settled.groupBy(F.struct("id", "hash").alias("row")).agg(
        F.collect_list(F.when(F.col("id") > F.col("holder"), stretch)).alias("copied"),
        F.collect_list(F.when((F.col("id") == F.col("holder")) & F.col("varied"), stretch)).alias("spots")).checkpoint()


def _kept(text: Column | str, copied: Column | str, starts: Column | str, window: int) -> Column:
    @F.arrow_udf("struct<words: bigint, removed: bigint, text: string>")
    def kept(texts: pa.Array, copied: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, spans, single in zip(texts, copied, starts, strict=True):
            words = words_of(text.as_py())
            spans = [(s["first"], s["last"]) for s in spans.as_py() or []] + [(s, s) for s in single.as_py() or []]
            if spans:
                first, last = np.array(spans).T
                edges = np.bincount(first, minlength=len(words) + 1) - np.bincount(last + window, minlength=len(words) + 1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            else:
                left = words
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "surrogatepass")))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
                                          ["words", "removed", "text"])

    return kept(text, copied, starts)


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that one with a smaller id has: (id, words, removed, text).

    A word goes if any ``window`` words in a row that hold it also stand, unchanged, in a
    document with a smaller id; what is left is joined by single spaces.  Repeats within a
    document stay, as do all words of documents without an id, which no other document
    loses a word to either.  One row comes back per input row; a NULL text has no words.
    """
    # Both joins take the texts by the same key, so that they are shuffled once.
    texts = docs.select(F.struct(F.col(id_col).cast("bigint").alias("id"), F.crc32(text_col).alias("hash")).alias("row"),
                        F.col(text_col).alias("text"))
    copied = _copied(texts, window)
    repeats = _repeats(texts, copied.where("size(spots) > 0").select("row", "spots"), window)
    joined = texts.join(copied.select("row", "copied"), "row", "left").join(repeats, "row", "left")
    return joined.select(F.col("row.id").alias(id_col), _kept("text", "copied", "starts", window).alias("kept")).select(id_col, "kept.*")
