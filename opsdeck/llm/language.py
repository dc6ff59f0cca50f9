"""Language of a text by error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary classifier per position of
the codewords reads the text's letter trigrams and predicts that position.  The
language whose codeword costs the least against all predictions wins, so a few
wrong classifiers do no harm; a text is ambiguous when the second costs hardly
more.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
UNDETERMINED = "und"
#: Bytes read at a time, which bounds the memory that one very long text takes.
BLOCK = 1 << 20
#: Up to so many languages, every split of them has a classifier; beyond, random splits do.
EXHAUSTIVE = 6
#: ASCII characters other than letters count as a space.
LETTERS = np.array([c if c > 127 or chr(c).isalpha() else 32 for c in range(256)], dtype=np.uint32)


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of a text's hashed byte trigrams, in lower case; a vector of length 1."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(codes), BLOCK):
        near = LETTERS[codes[start:start + BLOCK + 2]]
        grams = (near[:-2] << 16 | near[1:-1] << 8 | near[2:]) * np.uint32(2654435761) >> np.uint32(20)
        counts += np.bincount(grams, minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """Codewords as rows of +1 and -1."""
    if languages <= EXHAUSTIVE:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0)) if -1 in rest]
        return np.array(splits, dtype=np.float32).reshape(len(splits), languages).T
    random, best = np.random.default_rng(1), None
    length = int(np.ceil(10 * np.log2(languages)))
    for _ in range(200):
        code = random.choice(np.array([1, -1], dtype=np.float32), (languages, length))
        nearest = (code @ code.T - 2 * length * np.eye(languages)).max()
        if best is None or nearest < best[0]:
            best = nearest, code
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def losses(self, profiles: np.ndarray) -> np.ndarray:
        """Cost of every language's codeword for each profile."""
        margins = profiles @ self.weights + self.bias
        return np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(axis=2)


def train(profiles: np.ndarray, languages: list[str], rounds: int = 300, rate: float = 0.5,
          decay: float = 1e-5) -> LanguageModel:
    """Logistic regression for each position of the codewords, by Adam over all rows at once."""
    names = sorted(set(languages))
    code = codewords(len(names))
    wanted = code[[names.index(x) for x in languages]] if names else np.zeros((0, code.shape[1]), np.float32)
    rows = np.hstack([profiles, np.ones((len(profiles), 1), np.float32)])
    weights = np.zeros((rows.shape[1], code.shape[1]), np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1 if len(rows) else 1):
        pull = -wanted / (1 + np.exp(wanted * (rows @ weights)))
        slope = rows.T @ pull / len(rows) + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return LanguageModel(names, code, weights[:-1], weights[-1])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 2000) -> LanguageModel:
    """Model learned from a sample of labelled rows, equally many different texts for each language.

    ``sample_rows`` bounds the sample, whatever the size of the table; each language
    gets one row at least.  Rows with a NULL text or language are not used.
    """
    keyed = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    keys = keyed.select("lang", "key").distinct()
    sizes = keys.groupBy("lang").count().collect()
    each = max(1, sample_rows // max(1, len(sizes)))
    # Hashes are spread evenly, so the lowest ones lie below a bound that only some four times as many stay under.
    share = F.create_map(*(F.lit(x) for lang, size in sizes for x in (lang, min(1.0, (4 * each + 40) / size))))
    low = keys.where(F.col("key") / 2.0 ** 64 + 0.5 <= share[F.col("lang")]) if sizes else keys
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = low.withColumn("place", place).where(F.col("place") <= each).select("lang", "key")
    rows = keyed.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"])

    @F.arrow_udf("binary")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([trigram_profile(t.as_py()).tobytes() for t in texts], pa.binary())

    sample = sorted(rows.select("lang", "key", profile("text").alias("profile")).collect())
    profiles = np.frombuffer(b"".join(r["profile"] for r in sample), dtype=np.float32).reshape(-1, BUCKETS)
    return train(profiles, [r["lang"] for r in sample])


def detect(text: Column | str, model: LanguageModel, ambiguous_below: float = 0.5) -> Column:
    """Struct (language, score, ambiguous) for a text column.

    ``score`` is the language's share of the belief, 0 to 1.  ``ambiguous`` is true
    where the second language's score is so close that the winner has less than
    ``ambiguous_below`` of it.  Texts that are NULL or have no letter give ``und``
    with score 0, and so does every text under a model without languages.
    """
    kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])

    @F.arrow_udf("struct<language string, score double, ambiguous boolean>")
    def detected(texts: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(texts), 256):
            part = [t.as_py() or "" for t in texts.slice(start, 256)]
            losses = model.losses(np.stack([trigram_profile(t) for t in part]))
            belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
            for row in belief / belief.sum(axis=1, keepdims=True):
                best = int(row.argmax())
                found.append((model.languages[best], float(row[best]), bool(row[best] < ambiguous_below)))
        return pa.array([dict(zip(kind.names, x, strict=True)) for x in found], kind)

    none = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return none
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"\p{L}"), detected(text)).otherwise(none)
