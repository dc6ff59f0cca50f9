"""Stored workspace API response envelopes to page rows.

Each envelope row holds one paged API response: up to ``page_size`` pages in
``results``.  Envelopes are read with a declared nested schema (no inference
pass), and pages keep their user-defined properties in a map so that property
names with spaces, dots or varying case survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.versions import latest_per_key, newest_first

TEXT = "array<struct<plain_text: string, href: string>>"
PROPERTY = (f"struct<type: string, title: {TEXT}, rich_text: {TEXT}, url: string, email: string, number: double, "
            "date: struct<start: string, end: string>, unique_id: struct<prefix: string, number: bigint>>")
PAGE = (f"struct<id: string, created_time: timestamp, last_edited_time: timestamp, archived: boolean, url: string, "
        f"properties: map<string, {PROPERTY}>, cover: struct<type: string, external: struct<url: string>>>")
ENVELOPE_SCHEMA = (f"collection_id string, collection_kind string, request_seq bigint, fetched_at timestamp, "
                   f"has_more boolean, next_cursor string, results array<{PAGE}>")


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read stored envelopes (Parquet) with the declared schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def delivered_pages(envelopes: DataFrame, kind: str | None = None) -> DataFrame:
    """Every page element of every envelope, as delivered (repeats kept).

    Columns: collection_id, collection_kind, fetched_at, request_seq, page.
    The kind filter is applied to the envelope rows, so it reaches the scan.
    """
    if kind is not None:
        envelopes = envelopes.where(F.col("collection_kind") == F.lit(kind))
    return envelopes.select("collection_id", "collection_kind", "fetched_at", "request_seq",
                            F.explode("results").alias("page"))


def distinct_pages(envelopes: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per (collection_id, page id): the copy from the newest envelope
    (greatest fetched_at, then request_seq)."""
    pages = delivered_pages(envelopes, kind).withColumn("page_id", F.col("page.id"))
    return latest_per_key(pages, ["collection_id", "page_id"], newest_first("fetched_at", "request_seq"))


def page_property(page: Column | str, name: str) -> Column:
    """The property struct called ``name`` (exact key), NULL when absent."""
    p = F.col(page) if isinstance(page, str) else page
    return F.try_element_at(p.getField("properties"), F.lit(name))


def read_pages(envelopes: DataFrame, kind: str | None = None) -> DataFrame:
    """Stored envelopes to one row per delivered page (the whole-database read)."""
    return delivered_pages(envelopes, kind)


# Property extractors for ``flatten_properties``: kind -> Column from the property struct.
_EXTRACT = {
    "title": lambda p: F.get(p.getField("title"), 0).getField("plain_text"),
    "rich_text": lambda p: F.get(p.getField("rich_text"), 0).getField("plain_text"),
    "text": lambda p: F.when(F.size(p.getField("rich_text")) > 0,
                             F.get(p.getField("rich_text"), 0).getField("plain_text"))
    .when(F.size(p.getField("title")) > 0, F.get(p.getField("title"), 0).getField("plain_text")),
    "url": lambda p: p.getField("url"),
    "email": lambda p: p.getField("email"),
    "number": lambda p: p.getField("number"),
    "date.start": lambda p: p.getField("date").getField("start"),
    "date.end": lambda p: p.getField("date").getField("end"),
    "unique_id.number": lambda p: p.getField("unique_id").getField("number"),
}


def flatten_properties(pages: DataFrame, spec: dict[str, tuple[str, str]], keep: list[str] | None = None,
                       page: str = "page") -> DataFrame:
    """Typed page properties to columns.

    ``spec`` maps an output column to (property name, kind); kinds are
    ``title``, ``rich_text`` (first fragment's text), ``text`` (first rich_text
    fragment, else first title fragment), ``url``, ``email``, ``number``,
    ``date.start``, ``date.end`` and ``unique_id.number``.  A missing property,
    list or fragment gives NULL.  ``page_id`` is always the first column.
    """
    cols = [F.col(f"{page}.id").alias("page_id")] + [F.col(c) for c in (keep or [])]
    for out, (prop, kind) in spec.items():
        cols.append(_EXTRACT[kind](page_property(F.col(page), prop)).alias(out))
    return pages.select(*cols)
