"""Bulk page updates with an audit: backfill blank titles, set covers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ..operators.writeback import (apply_updates, classify_responses, failures, outcome_summary, refetch_pages,
                                   title_of, verify)
from ..sources.csv import write_csv
from .workspace import backfill_title_plan, cover_update_plan


def backfill_titles(envelopes: DataFrame, make_transport: Callable, work: str, partitions: int = 8
                    ) -> dict[str, DataFrame]:
    """Plan, write the plan, send, judge, summarise, list failures and verify.

    Started again with the same ``work`` folder, it sends only what is not delivered yet.
    Returns the stored outputs by name: plan, audit, summary, failures, verified.
    """
    plan = backfill_title_plan(envelopes)
    write_csv(plan, f"{work}/plan_csv")
    audit = classify_responses(apply_updates(plan, make_transport, f"{work}/ledger", partitions),
                               "title_equals", prop="Name", sent_col="book_title")
    audit.write.mode("overwrite").parquet(f"{work}/audit")
    audit = envelopes.sparkSession.read.parquet(f"{work}/audit")
    write_csv(audit.select("page_id", "current_name", "book_title", "success", "error"), f"{work}/audit_csv")
    refetched = refetch_pages(audit.where("success"), make_transport, partitions)
    verified = verify(audit, refetched, lambda page: title_of(page, "Name"), "book_title")
    return {"plan": plan, "audit": audit.select("page_id", "current_name", "book_title", "success", "error"),
            "summary": outcome_summary(audit), "failures": failures(audit), "verified": verified}


def set_covers(envelopes: DataFrame, make_transport: Callable, work: str, partitions: int = 8
               ) -> dict[str, DataFrame]:
    """Set each planned cover, with the same audit steps as the title backfill."""
    plan = cover_update_plan(envelopes)
    write_csv(plan, f"{work}/plan_csv")
    audit = classify_responses(apply_updates(plan, make_transport, f"{work}/ledger", partitions),
                               "cover_external")
    audit.write.mode("overwrite").parquet(f"{work}/audit")
    audit = envelopes.sparkSession.read.parquet(f"{work}/audit")
    write_csv(audit.select("page_id", "cover_url", "success", "error"), f"{work}/audit_csv")
    refetched = refetch_pages(audit.where("success"), make_transport, partitions)
    verified = verify(audit, refetched, lambda page: page.getField("cover").getField("external").getField("url"),
                      "cover_url")
    return {"plan": plan, "audit": audit.select("page_id", "cover_url", "success", "error"),
            "summary": outcome_summary(audit), "failures": failures(audit), "verified": verified}


def collections_of(envelopes: DataFrame) -> DataFrame:
    """The collections named in stored envelopes (to page them again)."""
    return envelopes.select("collection_id", "collection_kind").distinct()

