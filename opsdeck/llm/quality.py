"""Document quality by attention over passages.

A label says whether a document is good, not which passage makes it so.  Every
passage is encoded; a gated attention layer, learned from the document labels
alone, weighs the passages; and the weighted sum of their encodings gives the
document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE = 1024
#: Bytes read at a time (whole passages), which bounds the memory that one very long text takes.
BLOCK = 256 * PASSAGE
#: Kinds of characters whose neighbourhoods are counted: letters by case, digits, spaces, marks, other scripts.
KINDS = np.full(256, 15, dtype=np.int64)
for _kind, _chars in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".",
                                ",;:", "!", "?", "|", "'\"`", "()[]{}<>", "-_/\\=+", "@#$%&*^~"]):
    KINDS[list(_chars.encode())] = _kind
KINDS[128:] = 14
GRAMS = 512
WIDTH = 16 * 16 + 1


def passage_features(text: str) -> np.ndarray:
    """One row per passage: shares of pairs of character kinds, and the variety of its trigrams."""
    codes = np.frombuffer((text or " ").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    blocks = []
    for start in range(0, len(codes), BLOCK):
        near = np.concatenate([codes[start:start + BLOCK], np.full(2, 32, np.uint8)])
        number, kinds = np.arange(len(near) - 2) // PASSAGE, KINDS[near]
        count = int(number[-1]) + 1
        pairs = np.bincount(number * 256 + kinds[:-2] * 16 + kinds[1:-1], minlength=count * 256).reshape(count, 256)
        wide = near.astype(np.uint32)
        grams = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(23)
        seen = np.bincount(number * GRAMS + grams, minlength=count * GRAMS).reshape(count, GRAMS) > 0
        size = pairs.sum(axis=1, keepdims=True)
        variety = seen.sum(axis=1, keepdims=True) / np.minimum(size, GRAMS)
        blocks.append(np.hstack([np.sqrt(pairs / size), variety]))
    return np.concatenate(blocks).astype(np.float32)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """``shift`` and ``scale`` of the features, and the layers by name."""
    shift: np.ndarray
    scale: np.ndarray
    layers: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages begin at ``starts``, with what training needs."""
        p, x = self.layers, (features - self.shift) / self.scale
        code = np.tanh(x @ p["encode"] + p["offset"])
        content, gate = np.tanh(code @ p["content"]), _squash(code @ p["gate"])
        doc = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        energy = (content * gate) @ p["attend"]
        raised = np.exp(energy - np.maximum.reduceat(energy, starts)[doc])
        weight = raised / np.add.reduceat(raised, starts)[doc]
        pooled = np.add.reduceat(code * weight[:, None], starts)
        return {"x": x, "code": code, "content": content, "gate": gate, "doc": doc, "weight": weight,
                "pooled": pooled, "score": _squash(pooled @ p["judge"] + p["base"])}

    def slopes(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss for every layer."""
        p, f = self.layers, self.forward(features, starts)
        error = (f["score"] - labels) / len(labels)
        to_pooled = error[:, None] * p["judge"]
        to_weight = (to_pooled[f["doc"]] * f["code"]).sum(axis=1)
        mean = np.add.reduceat(to_weight * f["weight"], starts)[f["doc"]]
        to_energy = (f["weight"] * (to_weight - mean))[:, None]
        to_content = to_energy * p["attend"] * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_energy * p["attend"] * f["content"] * f["gate"] * (1 - f["gate"])
        to_code = to_pooled[f["doc"]] * f["weight"][:, None] + to_content @ p["content"].T + to_gate @ p["gate"].T
        to_code *= 1 - f["code"] ** 2
        return {"encode": f["x"].T @ to_code, "offset": to_code.sum(axis=0), "content": f["code"].T @ to_content,
                "gate": f["code"].T @ to_gate, "attend": (to_energy * f["content"] * f["gate"]).sum(axis=0),
                "judge": f["pooled"].T @ error, "base": error.sum(keepdims=True)}


def new_model(features: np.ndarray, hidden: int = 24, gates: int = 12) -> QualityModel:
    random = np.random.default_rng(5)
    shapes = {"encode": (features.shape[1], hidden), "offset": (hidden,), "content": (hidden, gates),
              "gate": (hidden, gates), "attend": (gates,), "judge": (hidden,), "base": (1,)}
    layers = {name: random.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()}
    layers["offset"], layers["base"] = np.zeros(hidden), np.zeros(1)
    return QualityModel(features.mean(axis=0), features.std(axis=0) + 0.01, layers)


def train(documents: list[np.ndarray], labels: np.ndarray, rounds: int = 200, rate: float = 0.01,
          decay: float = 1e-4) -> QualityModel:
    """Model for documents given as passage features, by Adam over all of them at once."""
    features = np.concatenate(documents) if documents else np.zeros((1, WIDTH), np.float32)
    model = new_model(features)
    starts = np.cumsum([0, *map(len, documents)])[:-1]
    mean = {name: np.zeros_like(x) for name, x in model.layers.items()}
    square = {name: np.zeros_like(x) for name, x in model.layers.items()}
    for step in range(1, rounds + 1 if documents else 1):
        for name, slope in model.slopes(features, starts, labels).items():
            slope = slope + decay * model.layers[name]
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope ** 2
            model.layers[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        sample_rows: int = 3000, sample_chars: int = 200_000) -> QualityModel:
    """Model learned from a sample of the labelled documents.

    The sample has at most ``sample_rows`` labels, chosen by a hash of the id, and
    leaves out texts over ``sample_chars`` characters and texts that are NULL.  Rows
    without a label are not used, and without any labels all scores are near a half.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = docs.where(F.length(text_col) <= sample_chars).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"])

    @F.arrow_udf("binary")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([passage_features(t.as_py()).tobytes() for t in column], pa.binary())

    sample = sorted(rows.select("id", "label", features("text").alias("features")).collect())
    return train([np.frombuffer(r["features"], np.float32).reshape(-1, WIDTH) for r in sample],
                 np.array([r["label"] for r in sample]))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Chance that a text would be labelled good, 0 to 1; NULL counts as the empty text, one blank passage."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        scores = []
        for start in range(0, len(texts), 64):
            passages = [passage_features(t.as_py() or "") for t in texts.slice(start, 64)]
            starts = np.cumsum([0, *map(len, passages)])[:-1]
            scores.append(model.forward(np.concatenate(passages), starts)["score"])
        return pa.array(np.concatenate([*scores, np.empty(0)]))

    return scored(text)
