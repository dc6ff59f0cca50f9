"""Fingerprints that stay alike when part of a text changes.

A rolling hash over a few bytes decides where a text is cut, so the cuts move with
the text.  Each chunk gives one letter of the signature.  The expected chunk
size doubles until a signature is short enough; a fingerprint holds the signatures
at that block size and at the next one, and two fingerprints are compared by edit
distance wherever they share a block size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
LEAST_BLOCK = 4
LONGEST = 64
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: An odd number, so that powers of it can be divided out again modulo 2^64.
BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time, which bounds the memory that one very long text takes.
BLOCK = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


UP = _powers(BASE, BLOCK + WINDOW)
DOWN = _powers(pow(BASE, -1, 1 << 64), BLOCK + WINDOW)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _cuts(rolled: np.ndarray, block: int) -> np.ndarray:
    return np.flatnonzero((rolled & np.uint64(block - 1)) == 0)


def _chunks(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hash at the end of every chunk of the least block size, and a hash of the chunk.

    Chunks at a larger block size are made of neighbouring ones.
    """
    codes = np.frombuffer(data, dtype=np.uint8)
    cuts, sums = [], []
    for start in range(0, len(codes), BLOCK):
        near = codes[max(0, start - WINDOW + 1):start + BLOCK].astype(np.uint64) + np.uint64(1)
        lead = min(start, WINDOW - 1)
        total = np.append(np.uint64(0), np.cumsum(near * UP[:len(near)]))
        ends = np.arange(lead + 1, len(near) + 1)
        begins = np.maximum(ends - WINDOW, 0)
        rolled = _mix((total[ends] - total[begins]) * DOWN[begins])
        cut = _cuts(rolled, LEAST_BLOCK)
        edges = np.append(cut, len(ends) - 1) + lead + 1
        pieces = np.diff(total[np.concatenate([[lead], edges])]) * DOWN[np.concatenate([[lead], edges[:-1]])]
        cuts.append(np.append(rolled[cut], np.uint64(1)))
        sums.append(pieces)
    return np.concatenate(cuts), np.concatenate(sums)


def piecewise_hash(text: str) -> str:
    """Fingerprint ``block size:signature:signature at twice the block size`` of one text."""
    if not text:
        return f"{LEAST_BLOCK}::"
    rolled, pieces = _chunks(text.encode("utf-8", "surrogatepass"))
    block, cuts = LEAST_BLOCK, _cuts(rolled, LEAST_BLOCK)
    while len(cuts) >= LONGEST:
        block *= 2
        cuts = _cuts(rolled, block)
    return f"{block}:{_signature(pieces, cuts)}:{_signature(pieces, _cuts(rolled, 2 * block))}"


def _signature(pieces: np.ndarray, cuts: np.ndarray) -> str:
    """One letter for each chunk; the last chunk ends with the text."""
    starts = np.concatenate([[0], cuts + 1])
    starts = starts[starts < len(pieces)]
    return "".join(LETTERS[i] for i in _mix(np.add.reduceat(_mix(pieces), starts)) & np.uint64(63))


def edit_distance(a: str, b: str) -> int:
    """Least number of letters to insert, delete or replace to turn ``a`` into ``b``.

    One column of the usual table is held as two numbers whose bits say where its
    values rise and fall.
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    full, top, rise, fall, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), (1 << len(a)) - 1, 0, len(a)
    for letter in b:
        same = places.get(letter, 0)
        across = (((same & rise) + rise) ^ rise) | same
        up, down = fall | ~(across | rise) & full, rise & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 | 1, down << 1
        rise, fall = (down | ~(same | fall | up)) & full, up & (same | fall) & full
    return distance


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, 0 to 1; 0 if their block sizes are further apart than a factor of 2."""
    if a == b:
        return 1.0
    (size_a, *of_a), (size_b, *of_b) = a.split(":"), b.split(":")
    at_a = {int(size_a) * (i + 1): x for i, x in enumerate(of_a)}
    at_b = {int(size_b) * (i + 1): x for i, x in enumerate(of_b)}
    shared = [(at_a[size], at_b[size]) for size in at_a.keys() & at_b.keys()]
    return max((1 - edit_distance(x, y) / max(len(x), len(y)) for x, y in shared if x and y), default=0.0)


def fingerprint(text: Column | str) -> Column:
    """Piecewise hash of a text column; NULL counts as the empty text."""
    @F.arrow_udf("string")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([piecewise_hash(t.as_py() or "") for t in texts], pa.string())

    return hashed(text)


def fingerprint_likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness of two fingerprint columns; NULL if either is."""
    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else likeness(x, y)
                         for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.float64())

    return compared(a, b)
