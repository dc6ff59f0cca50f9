"""Secrets in texts: patterns that always count, and a network for everything else that may be one.

The patterns find the well-known forms.  Every other token that could be a secret
is read by a small convolutional network together with the characters around it.
The network learns from the findings of the patterns and from tokens of the same
texts that are none; its scores are calibrated on findings it has not seen, and
the threshold always finds the wanted share of those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int]

#: Names that introduce a secret, then its value; values under 12 characters don't count.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
NAMES = re.compile("passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{16,}")
PATTERN_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "learned"
#: Tokens that may be a secret, with or without digits.
CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{12,}")

BEFORE, INSIDE, AFTER = 24, 48, 16
WIDTH = BEFORE + INSIDE + AFTER
FIELD = 5
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789 \n\"'=:/+-_.,"
SIGNS = 2 * 26 + len(ALPHABET) - 26 + 2  # upper case apart; one for other characters, one for no character
SYMBOLS = 2 * SIGNS  # those around a token apart, so that a key doesn't make its neighbours look like one
CODE = {c: i for i, c in enumerate(ALPHABET + "ABCDEFGHIJKLMNOPQRSTUVWXYZ")}
OTHER, NOTHING = SIGNS - 2, SIGNS - 1


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Spans (start, end) of each kind of pattern, in code points, end exclusive."""
    assigned = ASSIGN.finditer(text) if NAMES.search(text) else ()
    return {"assign": [m.span() for m in assigned if len(m[2]) >= 12],
            "access": [m.span() for m in ACCESS.finditer(text)],
            "hex": [m.span() for m in HEX.finditer(text)]}


def _overlaps(spans: list[Span], taken: list[Span]) -> Iterator[tuple[Span, bool]]:
    """Each span with whether it overlaps any of ``taken``; both are in order, the latter without overlaps."""
    i = 0
    for start, end in spans:
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        yield (start, end), i < len(taken) and taken[i][0] < end


def _merged(found: dict[str, list[Span]]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(span for spans in found.values() for span in spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def candidates(text: str, found: dict[str, list[Span]]) -> list[Span]:
    """Tokens that may be a secret and that no pattern has found; a single repeated character is none."""
    tokens = [m.span() for m in CANDIDATE.finditer(text) if len(set(m[0])) > 1]
    return [span for span, known in _overlaps(tokens, _merged(found)) if not known]


def window(text: str, span: Span) -> list[int]:
    """Symbols of a token, or a stretch of one, and its surroundings."""
    start, end = span
    parts = (text[max(0, start - BEFORE):start], BEFORE), (text[start:end], INSIDE), (text[end:end + AFTER], AFTER)
    coded = [[CODE.get(c, OTHER) for c in part] + [NOTHING] * (size - len(part)) for part, size in parts]
    return [SIGNS + c for c in coded[0]] + coded[1] + [SIGNS + c for c in coded[2]]


def stretches(span: Span) -> list[Span]:
    """The token itself, or overlapping parts of one that is longer than its place in a window."""
    start, end = span
    if end - start <= INSIDE:
        return [span]
    return [(at, at + INSIDE) for at in (*range(start, end - INSIDE, INSIDE // 2), end - INSIDE)]


def without_digits(token: str) -> str:
    """The token with random letters for its digits, in the cases that it has."""
    random = Random(token)
    letters = "".join(s for s in (ascii_lowercase, ascii_uppercase) if set(s) & set(token)) or ascii_lowercase
    return "".join(random.choice(letters) if c.isdigit() else c for c in token)


@dataclass
class SecretModel:
    """Network layers by name, the line that calibrates its output, and the threshold on the calibrated score."""
    layers: dict[str, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5

    def forward(self, windows: np.ndarray) -> dict[str, np.ndarray]:
        p = self.layers
        near = np.lib.stride_tricks.sliding_window_view(p["symbols"][windows], FIELD, axis=1)
        near = near.transpose(0, 1, 3, 2).reshape(len(windows), WIDTH - FIELD + 1, -1)
        heard = near @ p["filters"] + p["offset"]
        at = heard.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(heard, at[:, None], axis=1)[:, 0], 0)
        return {"near": near, "at": at, "pooled": pooled, "output": pooled @ p["judge"] + p["base"]}

    def score(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated chance that each token is a secret.

        What each filter hears from a symbol at each place is looked up, not multiplied anew.
        """
        p = self.layers
        tables = p["symbols"] @ p["filters"].reshape(FIELD, p["symbols"].shape[1], -1)
        heard = sum(table[windows[:, i:i + WIDTH - FIELD + 1]] for i, table in enumerate(tables))
        pooled = np.maximum(heard.max(axis=1) + p["offset"], 0)
        return _squash(self.slope * (pooled @ p["judge"] + p["base"]) + self.offset)

    def slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss for every layer."""
        p, f = self.layers, self.forward(windows)
        error = (_squash(f["output"]) - labels) / len(labels)
        to_filter = error[:, None] * p["judge"] * (f["pooled"] > 0)
        chosen = np.take_along_axis(f["near"], f["at"][:, :, None], axis=1)
        to_near = (to_filter[:, :, None] * p["filters"].T[None]).reshape(*f["at"].shape, FIELD, -1)
        read = np.take_along_axis(windows[:, None], f["at"][:, :, None] + np.arange(FIELD), axis=2)
        symbols = np.zeros_like(p["symbols"])
        np.add.at(symbols, read, to_near)
        return {"symbols": symbols, "filters": (chosen * to_filter[:, :, None]).sum(axis=0).T,
                "offset": to_filter.sum(axis=0), "judge": f["pooled"].T @ error, "base": error.sum(keepdims=True)}


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_model(filters: int = 24, depth: int = 8) -> SecretModel:
    random = np.random.default_rng(3)
    return SecretModel({"symbols": random.normal(0, 0.5, (SYMBOLS, depth)),
                        "filters": random.normal(0, (FIELD * depth) ** -0.5, (FIELD * depth, filters)),
                        "offset": np.zeros(filters), "judge": random.normal(0, filters ** -0.5, filters),
                        "base": np.zeros(1)})


def train(windows: np.ndarray, labels: np.ndarray, recall: float = 0.98, rounds: int = 250, batch: int = 128,
          rate: float = 0.01) -> SecretModel:
    """Network learned from labelled windows.

    Every fourth window is kept back.  Their scores are calibrated to chances.  The
    threshold, a half at least, shuts out all kept-back tokens that are no secret, but
    is lowered where it would find less than ``recall`` of the kept-back secrets.
    Without both kinds of labels nothing can be learned, and the model finds none.
    """
    model, random = new_model(), np.random.default_rng(4)
    back = np.arange(len(labels)) % 4 == 3
    if len(set(labels[~back])) < 2 or len(set(labels[back])) < 2:
        model.threshold = np.inf
        return model
    mean = {name: np.zeros_like(x) for name, x in model.layers.items()}
    square = {name: np.zeros_like(x) for name, x in model.layers.items()}
    seen = np.flatnonzero(~back)
    for step in range(1, rounds + 1):
        rows = random.choice(seen, min(batch, len(seen)), replace=False)
        for name, slope in model.slopes(windows[rows], labels[rows]).items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope ** 2
            model.layers[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    output = model.forward(windows[back])["output"]
    for _ in range(500):
        error = _squash(model.slope * output + model.offset) - labels[back]
        model.slope -= 0.1 * float((error * output).mean())
        model.offset -= 0.1 * float(error.mean())
    chance = model.score(windows[back])
    found, others = np.sort(chance[labels[back] == 1]), chance[labels[back] == 0]
    model.threshold = float(min(found[int(len(found) * (1 - recall))], max(0.5, np.nextafter(others.max(), 1))))
    return model


def _examples(text: str) -> list[tuple[list[int], int]]:
    """Windows of the secrets that patterns find in a text, and of as many other tokens, at least two.

    Each comes with its surroundings and without, so that what introduces a known
    secret is not all that the network learns.  Secrets come once more with letters for
    their digits, and all in upper case, so that it takes neither for what makes a key.
    Runs of one character, such as dividers, are no secrets.  Keys also come between
    parts of another token, as in the middle of a path, and words do as well.
    """
    found = pattern_spans(text)
    secrets = _merged({"access": found["access"], "hex": found["hex"]})
    values = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    secrets += [span for span, known in _overlaps(values, secrets) if not known]
    others = candidates(text, found)
    windows = []
    for (start, end), label in [(s, 1) for s in secrets[:20]] + [(s, 0) for s in others[:2 + 2 * len(secrets)][:20]]:
        end = min(end, start + INSIDE)
        token = text[start:end]
        windows += [(window(text, (start, end)), label), (window(token, (0, len(token))), label)]
        if label:
            lettered = without_digits(token)
            around = text[max(0, start - BEFORE):start], text[end:end + AFTER]
            at = len(around[0])
            windows += [(window(lettered.join(around), (at, at + len(token))), 1), (window(lettered, (0, len(token))), 1)]
            other = text[slice(*others[len(windows) % len(others)])] if others else ""
            for middle, kind in ((token, 1), (other, 0)):
                inner = f"{other[:INSIDE // 4]}/{middle[:INSIDE // 2 - 2]}/{other[-INSIDE // 4:]}"
                windows.append((window(inner, (0, len(inner))), kind))
            run = Random(lettered).choice(token + "-=_") * len(token)
            windows.append((window(run, (0, len(run))), 0))
            token = lettered
        windows.append((window(token.upper(), (0, len(token))), label))
    return windows


def fit(docs: DataFrame, text_col: str = "text", sample_rows: int = 4000) -> SecretModel:
    """Model learned from at most ``sample_rows`` texts, half of them with findings, and 40 tokens
    of each."""
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    likely = F.col("text").rlike("AKIA[A-Z0-9]{14}|[0-9a-f]{16}|(?i:passw|secret|token|api_?key)")

    @F.arrow_udf("array<struct<window: binary, label: int>>")
    def examples(column: pa.Array) -> pa.Array:
        return pa.array([[{"window": bytes(w), "label": y} for w, y in _examples(t.as_py())] for t in column],
                        pa.list_(pa.struct([("window", pa.binary()), ("label", pa.int32())])))

    keys = texts.select(F.xxhash64("text").alias("key"), likely.alias("likely")).distinct()
    chosen = keys.where("likely").orderBy("key").limit(sample_rows // 2).union(
        keys.where("NOT likely").orderBy("key").limit(sample_rows // 2)).select("key")
    rows = texts.withColumn("key", F.xxhash64("text")).join(F.broadcast(chosen), "key").dropDuplicates(["key"])
    sample = sorted(rows.select("key", F.inline(examples("text"))).collect())
    windows = np.frombuffer(b"".join(r["window"] for r in sample), np.uint8).reshape(-1, WIDTH).astype(np.int64)
    return train(windows, np.array([r["label"] for r in sample], dtype=float))


def highest_scores(text: str, spans: list[Span], model: SecretModel) -> np.ndarray:
    """Score of each token; that of its most suspicious stretch if it is long."""
    parts = [(i, part) for i, span in enumerate(spans) for part in stretches(span)]
    scores = np.zeros(len(spans))
    for first in range(0, len(parts), 256):
        some = parts[first:first + 256]
        np.maximum.at(scores, [i for i, _ in some], model.score(np.array([window(text, part) for _, part in some])))
    return scores


def find_secrets(text: Column | str, model: SecretModel) -> Column:
    """All spans of secrets in a text column: array of (kind, start, end, score) by start, then kind.

    Patterns give the kinds ``assign``, ``access`` and ``hex``, the network
    ``learned``.  The network reads every candidate and scores it; those of the
    patterns stay whatever their score.  Positions count code points, the end being
    exclusive.  NULL and empty texts have none.
    """
    fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    order = {name: i for i, name in enumerate((*PATTERN_KINDS, LEARNED_KIND))}

    def scanned(text: str) -> list[dict]:
        spans = pattern_spans(text)
        spans[LEARNED_KIND] = candidates(text, spans)
        marked = sorted((start, order[kind], end, kind) for kind, own in spans.items() for start, end in own)
        found = []
        for first in range(0, len(marked), 256):
            part = marked[first:first + 256]
            scores = highest_scores(text, [(start, end) for start, _, end, _ in part], model)
            found += [{"kind": kind, "start": start, "end": end, "score": float(score)}
                      for (start, _, end, kind), score in zip(part, scores, strict=True)
                      if kind != LEARNED_KIND or score >= model.threshold]
        return found

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, score: double>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([scanned(t.as_py() or "") for t in texts], pa.list_(fields))

    return found(text)
