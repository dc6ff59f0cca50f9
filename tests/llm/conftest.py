import os

import pytest
from pyspark.sql import functions as F

#: Made-up rows: NULLs in every column, empty, blank and long texts, repeated rows and ids, and columns whose
#: names the operators use for their own results.
ODD_ROWS = [
    (1, "the quick brown fox jumps over the lazy dog", "en", "a", 43), (1, "the quick brown fox jumps over the lazy dog", "en", "a", 43),
    (2, "the quick brown fox jumps over the lazy dog", None, "b", None), (3, "", "en", None, 0), (3, None, "de", "a", 0),
    (None, "ein kleiner Satz ohne Nummer", "de", "b", 28), (None, None, None, None, None), (4, " \n\t ", "en", "c", 4),
    (5, "word " * 40_000, "en", "c", 200_000), (6, "x" * 100_000, None, "c", 100_000), (7, "日本語 🎉 é\x00", "ja", "d", 8),
]
ODD_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_docs(spark):
    docs = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    names = ("id", "copy", "digest", "fingerprint", "lines_removed", "row", "rate", "hash", "line", "key", "count", "order", "doc",
             "_hash", "_id", "_key", "_count", "_order", "_source", "_gone", "_text_hash", "group", "gone", "own_id")
    return docs.withColumns({c: F.lit("clash") for c in names})


@pytest.fixture(scope="session")
def bpe_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
