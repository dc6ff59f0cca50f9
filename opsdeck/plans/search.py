"""Words of issues and workspace pages, for finding records by what they say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.versions import live_rows
from ..sources.pages import distinct_pages
from .tracker import latest_issues


def words(text: Column) -> Column:
    """Longest runs of letters, marks and numbers, in lower case; runs of marks alone are no words."""
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.transform(F.filter(runs, lambda run: run.rlike(r"[\p{L}\p{N}]")), F.lower)


def _whole_text(fragments: Column) -> Column:
    """The text that a list of fragments shows; a word may run from one into the next."""
    return F.array_join(F.transform(fragments, lambda f: f["plain_text"]), "")


def record_texts(tracker_issues: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Every text of live issues and distinct pages: (source, record_id, text)."""
    issues = live_rows(latest_issues(tracker_issues)).select(
        F.lit("issue").alias("source"), F.col("id").cast("string").alias("record_id"),
        F.explode(F.array("title", "description")).alias("text"))
    properties = distinct_pages(envelopes).select("collection_id", "page_id", F.explode(F.map_values("page.properties")).alias("p"))
    pages = properties.select("collection_id", "page_id", F.explode(F.array(
        _whole_text(F.col("p.title")), _whole_text(F.col("p.rich_text")))).alias("text"))
    return issues.union(pages).where("text IS NOT NULL")


def workspace_search_index(tracker_issues: DataFrame, envelopes: DataFrame) -> DataFrame:
    """How often each word stands in each live issue and workspace page, in the order of the words.

    Rows in order let a reader who looks for a word skip all files and row groups without it.
    A word that nearly every record has is spread over several of them.
    """
    found = record_texts(tracker_issues, envelopes).select(F.explode(words(F.col("text"))).alias("word"), "source", "record_id")
    return found.groupBy("word", "source", "record_id").agg(F.count(F.lit(1)).alias("occurrences")).orderBy("word", "source", "record_id")
