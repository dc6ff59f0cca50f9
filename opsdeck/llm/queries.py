"""The corpus operators applied to the tables of a folder, each over all rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import scan_table
from . import (exact_dedup, language, line_dedup, mixing, neighbours, piecewise_hash, quality, repeated_passages, secrets,
               simhash, url_filter)
from . import sentencepiece_bpe as bpe

#: Rules of the example site list: the longest that fits decides.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
              "com/de/": "block"}
BPE_MODEL = "piece_bpe_32k.model"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "documents")


def _held_out() -> Column:
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _plain(text: str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def bpe_model_path(tokenizer_dir: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizer files, by default that named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BPE_MODEL)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document, at up to 2 differing bits."""
    groups = simhash.near_duplicates(_documents(spark, folder), words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page's url."""
    return url_filter.judge_urls(scan_table(spark, folder, "pages"), SITE_RULES)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated and shuffled so that small sources weigh more."""
    docs = _documents(spark, folder)
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    tokens = _documents(spark, folder).select("doc_id", bpe.round_trip("text", bpe_model_path()).alias("tokens")).select(
        "doc_id", "tokens.*")
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def fingerprints_after_edit(spark: SparkSession, folder: str) -> DataFrame:
    """Piecewise fingerprint of every document, of the next one, and of the document with its last quarter replaced
    by the beginning of the next."""
    pairs = neighbours.with_next(_documents(spark, folder))
    size = F.length("text")
    kept = (size - F.floor(size / 4)).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), kept), F.substring(F.col("next_text"), F.lit(1), size - kept))
    texts = pairs.select(F.col("id").alias("doc_id"), size.cast("long").alias("n_chars"), "text", "next_text",
                         edited.alias("edited"))
    marked = texts.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                          piecewise_hash.fingerprint("text").alias("fingerprint"),
                          piecewise_hash.fingerprint("edited").alias("edited_fingerprint"),
                          piecewise_hash.fingerprint("next_text").alias("next_fingerprint"))
    return marked.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         piecewise_hash.fingerprint_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                         piecewise_hash.fingerprint_likeness("fingerprint", "next_fingerprint").alias("near_next"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which of several equal texts stays, the lower half of the ids being the part loaded earlier."""
    docs = _documents(spark, folder)
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    found = exact_dedup.exact_duplicates(docs, known=F.col("doc_id") <= F.lit(middle))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that several sources share."""
    return line_dedup.remove_shared_lines(_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: numbers by kind, and all spans as ``kind:start:end``."""
    docs = _documents(spark, folder)
    found = docs.select("doc_id", secrets.find_secrets("text", secrets.fit(docs)).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != secrets.LEARNED_KIND)
    return found.select("doc_id", *map(counted, secrets.PATTERN_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    docs = _documents(spark, folder)
    model = quality.fit(docs, scan_table(spark, folder, "labels").where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _documents(spark, folder)
    model = language.fit(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), language.detect("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words and digest of what stays of every document without the passages of 50 words that an earlier one has."""
    left = repeated_passages.remove_repeats(_documents(spark, folder))
    return left.select("doc_id", F.col("words").alias("n_words"), F.col("removed").alias("n_removed"),
                       F.sha2("text", 256).alias("kept_sha256"))
