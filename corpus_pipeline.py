"""From raw documents to token ids, in stages that each take all that the one before kept.

``STAGES`` lists (name, function); every function takes the session, the documents
and the folder with the tables, and returns a DataFrame.  ``run`` writes each
stage's result as Parquet into the shared folder of the cluster and reads it again
for the next, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdeck.llm import language, line_dedup, mixing, queries, simhash
from opsdeck.llm import sentencepiece_bpe as bpe
from opsdeck.session import shared_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told: no letters, or too close between two languages."""
    found = language.detect("text", language.fit(docs))
    return docs.where((found["language"] != language.UNDETERMINED) & ~found["ambiguous"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out lines that many sources share, and counts the characters again."""
    cleaned = line_dedup.remove_shared_lines(docs)
    counted = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", counted.cast("bigint")).drop("lines_removed")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.drop_near_duplicates(docs, words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and shuffles the documents so that small sources weigh more."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs)).drop("copy")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, in the order of the mixture, and the text they decode to."""
    tokens = bpe.round_trip("text", queries.bpe_model_path())
    return docs.select("doc_id", "source", tokens.alias("tokens")).select("doc_id", "source", "tokens.*")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    work = f"{shared_work_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
