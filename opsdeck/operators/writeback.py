"""Calling a remote workspace service from executors: paged reads and patches.

The service is reached through a caller-supplied *transport factory*: a
picklable callable returning an object with

* ``query(collection_id, cursor, page_size) -> dict`` with ``results`` (list of
  page dicts), ``has_more`` and ``next_cursor``;
* ``patch(page_id, body) -> str``: send one update body (JSON text), return the
  response text, raise on failure;
* ``get(page_id) -> str``: the page as JSON text.

A transport is created once per partition.  These are the only Python steps on
executors; everything else is Spark expressions.  The number of partitions
caps the concurrent load on the service.  Outcomes of patches are kept in a
ledger, so that a job that starts again sends only the rest.  A task that Spark
runs again repeats its own patches; they set absolute values, so that is harmless.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.pages import PAGE

# Task functions below are shipped by value, so executors need not have this
# package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENVELOPE_ROWS = ("collection_id string, collection_kind string, request_seq bigint, fetched_at timestamp, "
                 "has_more boolean, next_cursor string, results_json string")
LEDGER_ROWS = "patch_id string, page_id string, response string, error string, sent_at timestamp"
_SECRET = re.compile(r"(?i)(bearer\s+|token[=:]\s*|secret[=:]\s*|key[=:]\s*)\S+")


def scrub(text: str) -> str:
    """Error text with anything that looks like a credential masked."""
    return _SECRET.sub(lambda m: m.group(1) + "***", text)


def _fetch_partition(make_transport: Callable, page_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            for row in batch.itertuples(index=False):
                out, cursor, seen, seq = [], None, set(), 0
                while True:
                    resp = transport.query(row.collection_id, cursor, page_size)
                    out.append((row.collection_id, row.collection_kind, seq, dt.datetime.now(dt.timezone.utc),
                                bool(resp.get("has_more")), resp.get("next_cursor"),
                                json.dumps(resp.get("results") or [])))
                    seq += 1
                    cursor = resp.get("next_cursor")
                    yield pd.DataFrame(out, columns=["collection_id", "collection_kind", "request_seq", "fetched_at",
                                                     "has_more", "next_cursor", "results_json"])
                    out = []
                    if not resp.get("has_more"):
                        break
                    if not cursor:
                        raise RuntimeError(f"{row.collection_id} has more pages, but no cursor leads to them")
                    if cursor in seen:
                        raise RuntimeError(f"cursor repeated while paging {row.collection_id}")
                    seen.add(cursor)
    return run


def fetch_collections(collections: DataFrame, make_transport: Callable, page_size: int = 100,
                      partitions: int | None = None) -> DataFrame:
    """One stored response envelope per request, following each collection's cursor.

    A cursor chain is sequential, so one collection is paged by one task;
    different collections page in parallel.  Returns envelopes with the
    declared page schema (``results`` parsed from the raw JSON).
    """
    src = collections.select("collection_id", "collection_kind")
    if partitions:
        src = src.repartition(partitions, "collection_id")
    raw = src.mapInPandas(_fetch_partition(make_transport, page_size), ENVELOPE_ROWS)
    return raw.select("collection_id", "collection_kind", "request_seq", "fetched_at", "has_more", "next_cursor",
                      F.from_json("results_json", f"array<{PAGE}>").alias("results"))


def _patch_partition(make_transport: Callable):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            rows = []
            for patch_id, page_id, body in zip(batch["patch_id"], batch["page_id"], batch["patch"]):
                sent = dt.datetime.now(dt.timezone.utc)
                try:
                    rows.append((patch_id, page_id, transport.patch(page_id, body), None, sent))
                except Exception as exc:  # a failed row is recorded, not fatal
                    rows.append((patch_id, page_id, None, scrub(f"{type(exc).__name__}: {exc}"), sent))
            yield pd.DataFrame(rows, columns=["patch_id", "page_id", "response", "error", "sent_at"])
    return run


def _sent_before(plan: DataFrame, ledger_path: str) -> DataFrame:
    """(patch_id, outcome): the newest recorded outcome of every patch in the ledger."""
    recorded = plan.sparkSession.read.schema(LEDGER_ROWS).parquet(ledger_path)
    return recorded.groupBy("patch_id").agg(F.max_by(F.struct("response", "error", "sent_at"), "sent_at").alias("outcome"))


def apply_updates(plan: DataFrame, make_transport: Callable, ledger_path: str, partitions: int = 8,
                  wave: int = 10_000) -> DataFrame:
    """Send each planned patch once, and return the plan with the raw outcome of each.

    ``plan`` needs ``page_id`` and ``patch``; its other columns are kept.  Patches go out in
    waves of about ``wave``, and the outcomes of each wave are added to the ledger, a Parquet
    folder, before the next begins.  A job that was stopped and starts again with the same
    ledger sends what is not recorded there, and what failed.  Use a new ledger for a new plan:
    a page that was emptied since needs its patch again.  Equal patches of one page go out once.
    """
    spark = plan.sparkSession
    key = F.sha2(F.to_json(F.struct("page_id", "patch")), 256)
    plan = plan.withColumn("patch_id", key).checkpoint()  # what is sent and what is reported are the same plan
    spark.createDataFrame([], LEDGER_ROWS).write.mode("append").parquet(ledger_path)
    delivered = _sent_before(plan, ledger_path).where("outcome.error IS NULL")
    left = plan.select("patch_id", "page_id", "patch").dropDuplicates(["patch_id"]).join(
        delivered, "patch_id", "left_anti").checkpoint()
    waves = -(-left.count() // wave)
    for number in range(waves):
        due = left.where(F.pmod(F.xxhash64("patch_id"), F.lit(waves)) == number)
        due.repartition(partitions, "patch_id").mapInPandas(_patch_partition(make_transport), LEDGER_ROWS).write.mode(
            "append").parquet(ledger_path)
    return plan.join(_sent_before(plan, ledger_path), "patch_id", "left").select(
        *(f"`{c}`" for c in plan.columns if c != "patch_id"), "outcome.*")


def _get_partition(make_transport: Callable):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            rows = []
            for page_id in batch["page_id"]:
                try:
                    rows.append((page_id, transport.get(page_id), None))
                except Exception as exc:
                    rows.append((page_id, None, scrub(f"{type(exc).__name__}: {exc}")))
            yield pd.DataFrame(rows, columns=["page_id", "page_json", "read_error"])
    return run


def refetch_pages(page_ids: DataFrame, make_transport: Callable, partitions: int = 8) -> DataFrame:
    """Re-read pages by id; ``page`` is parsed with the declared page schema."""
    got = page_ids.select("page_id").distinct().repartition(partitions, "page_id").mapInPandas(
        _get_partition(make_transport), "page_id string, page_json string, read_error string")
    return got.select("page_id", F.from_json("page_json", PAGE).alias("page"), "read_error")


# ---- judging outcomes ------------------------------------------------------

def title_of(page: Column, prop: str) -> Column:
    """First title fragment of property ``prop`` of a parsed page."""
    return F.get(F.try_element_at(page.getField("properties"), F.lit(prop)).getField("title"), 0).getField(
        "plain_text")


def classify_responses(audit: DataFrame, rule: str, prop: str = "Name", sent_col: str = "book_title") -> DataFrame:
    """Adds ``success`` and ``error`` judged from the raw response.

    Rules: ``title_equals`` (the response's first title fragment of ``prop``
    equals the value sent), ``cover_external`` (the response has an external
    cover; the URL is not compared), ``no_error`` (the call returned).  A call
    that raised is a failure with its error text.
    """
    page = F.from_json("response", PAGE)
    raised = F.col("response").isNull()
    if rule == "title_equals":
        ok = title_of(page, prop).eqNullSafe(F.col(sent_col))
        message = F.lit("Name not set in response")
    elif rule == "cover_external":
        ok = F.coalesce(page.getField("cover").getField("type") == F.lit("external"), F.lit(False))
        message = F.lit("Cover not set in response")
    elif rule == "no_error":
        ok, message = F.lit(True), F.lit(None).cast("string")
    else:
        raise ValueError(f"unknown rule {rule!r}")
    success = F.when(raised, F.lit(False)).otherwise(ok)
    error = F.when(raised, F.col("error")).when(~ok, message)
    return audit.withColumn("success", success).withColumn("error", error)


def outcome_summary(audit: DataFrame) -> DataFrame:
    """One row: total, successful and failed (a NULL outcome counts only in total)."""
    return audit.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("success")).alias("successful"),
                     F.count_if(~F.col("success")).alias("failed"))


def failures(audit: DataFrame) -> DataFrame:
    """Failed patches with their error text."""
    return audit.where(~F.col("success")).select("page_id", "error")


def verify(audit: DataFrame, refetched: DataFrame, field: Callable[[Column], Column], sent_col: str) -> DataFrame:
    """For every successful patch: is the field present on re-read, and does it match?"""
    ok = audit.where(F.col("success")).select("page_id", F.col(sent_col).alias("sent"))
    j = ok.join(refetched, "page_id", "left")
    value = field(F.col("page"))
    return j.select("page_id", "sent", value.alias("observed"), value.isNotNull().alias("present"),
                    value.eqNullSafe(F.col("sent")).alias("matches"), "read_error")
