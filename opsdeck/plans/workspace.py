"""Workspace database pages: whole-collection reads, exports and update plans.

Everything starts from stored response envelopes (see ``sources.pages``), so
the exports never call the remote service and scale with the stored data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import backfill_candidates, blank, first_text, non_blank, prefixed_id
from ..operators.reshape import unpivot_non_blank
from ..sources.pages import delivered_pages, distinct_pages, flatten_properties, read_pages
from .tracker import live_issues



def page_rows(envelopes: DataFrame) -> DataFrame:
    """One row per distinct page with its summary columns (archived kept)."""
    return page_rows_from_pages(distinct_pages(envelopes))


def page_rows_from_pages(pages: DataFrame) -> DataFrame:
    """Summary columns of page rows (collection_id, collection_kind, page_id, page)."""
    return pages.select(
        "collection_id", "collection_kind", "page_id", F.col("page.created_time").alias("created_time"),
        F.col("page.last_edited_time").alias("last_edited_time"), F.col("page.archived").alias("archived"),
        F.col("page.url").alias("url"),
        F.coalesce(F.size("page.properties"), F.lit(0)).cast("int").alias("property_count"),
        F.col("page.cover").isNotNull().alias("has_cover"))


def collection_fetch_summary(envelopes: DataFrame) -> DataFrame:
    """Paging health per collection: counts, repeated pages, broken cursors."""
    env = envelopes.groupBy("collection_id").agg(
        F.max("collection_kind").alias("collection_kind"), F.count(F.lit(1)).alias("envelopes"),
        F.coalesce(F.sum(F.size("results")), F.lit(0)).cast("bigint").alias("pages"),
        F.count_if(F.col("has_more") & (F.col("next_cursor").isNull() | (F.col("next_cursor") == "")))
        .alias("broken_cursors"),
        F.count_if(~F.col("has_more")).alias("final_envelopes"), F.max("fetched_at").alias("last_fetched_at"))
    ids = delivered_pages(envelopes.select("collection_id", "collection_kind", "fetched_at", "request_seq",
                                           "results")).groupBy("collection_id").agg(
        F.countDistinct("page.id").alias("distinct_pages"))
    out = env.join(ids, "collection_id", "left").withColumn("distinct_pages",
                                                            F.coalesce("distinct_pages", F.lit(0)))
    return out.select("collection_id", "collection_kind", "envelopes", "pages", "distinct_pages",
                      (F.col("pages") - F.col("distinct_pages")).alias("repeated_pages"), "broken_cursors",
                      "final_envelopes", "last_fetched_at")


def page_properties_long(envelopes: DataFrame) -> DataFrame:
    """Every property of every distinct page as one typed row."""
    pages = distinct_pages(envelopes).select("collection_id", "page_id",
                                             F.explode("page.properties").alias("property", "v"))
    v = F.col("v")
    fragments = F.coalesce(F.size(v.getField("title")), F.lit(0)) + F.coalesce(F.size(v.getField("rich_text")),
                                                                               F.lit(0))
    return pages.select(
        "collection_id", "page_id", "property", v.getField("type").alias("type"), first_text(v).alias("text"),
        fragments.cast("int").alias("fragments"), v.getField("url").alias("url"), v.getField("email").alias("email"),
        v.getField("number").alias("number"), v.getField("date").getField("start").alias("date_start"),
        v.getField("date").getField("end").alias("date_end"),
        v.getField("unique_id").getField("number").alias("unique_number"))


def page_property_catalog(envelopes: DataFrame) -> DataFrame:
    """Property names and types per collection, and the share of pages carrying each."""
    pages = distinct_pages(envelopes)
    totals = pages.groupBy("collection_id").agg(F.count(F.lit(1)).alias("_total"))
    props = pages.select("collection_id", "collection_kind", "page_id",
                         F.explode("page.properties").alias("property", "v"))
    per = props.groupBy("collection_id", "property", F.col("v.type").alias("type")).agg(
        F.max("collection_kind").alias("collection_kind"), F.count(F.lit(1)).alias("pages"))
    return per.join(totals, "collection_id").select(
        "collection_id", "collection_kind", "property", "type", "pages",
        (F.col("pages") / F.col("_total")).alias("share"))


# ---- exports (pages as delivered, repeats kept) ----------------------------

def export_companies(envelopes: DataFrame) -> DataFrame:
    """Company name, website and prefixed company number per page."""
    flat = flatten_properties(read_pages(envelopes, "companies"), {
        "name": ("Company Name", "title"), "url": ("Website", "url"), "_number": ("ID", "unique_id.number")})
    return flat.select("page_id", "name", "url", prefixed_id("COM-", "_number").alias("company_id"))


def export_invoices(envelopes: DataFrame) -> DataFrame:
    """Invoice number (first title fragment) per page."""
    return flatten_properties(read_pages(envelopes, "invoices"), {"invoice_number": ("Invoice Number", "title")})


CONTACT_EMAILS = {"primary": ("Primary Email", "email"), "secondary": ("Secondary Email", "email")}


def export_contact_emails(envelopes: DataFrame) -> DataFrame:
    """Primary and secondary e-mails in long form; blank values dropped, none trimmed."""
    wide = flatten_properties(read_pages(envelopes, "contacts"), CONTACT_EMAILS)
    return unpivot_non_blank(wide, ["page_id"], {"primary": "Primary", "secondary": "Secondary"},
                             "email_type", "email")


def export_meetings(envelopes: DataFrame) -> DataFrame:
    """Calendar event id and raw date range for pages that carry an event id."""
    flat = flatten_properties(read_pages(envelopes, "meetings"), {
        "event_id": ("Google Calendar Event ID", "rich_text"), "start_date": ("Date", "date.start"),
        "end_date": ("Date", "date.end")})
    return flat.where(F.col("event_id").isNotNull())


TASK_REFERENCES = {"identifier": ("Issue Identifier", "rich_text"), "issue_id": ("Issue ID", "rich_text")}


def export_tasks(envelopes: DataFrame) -> DataFrame:
    """Tracker issue identifier and id text per task page, unfiltered."""
    return flatten_properties(read_pages(envelopes, "tasks"), TASK_REFERENCES)


# ---- reconciliations -------------------------------------------------------

def task_page_issue_reconciliation(envelopes: DataFrame, tracker_issues: DataFrame) -> DataFrame:
    """Check each distinct task page's tracker reference against live issues."""
    pages = flatten_properties(distinct_pages(envelopes, "tasks"), TASK_REFERENCES)
    live = live_issues(tracker_issues)
    known = live.select(F.col("identifier").alias("_ident")).distinct().withColumn("_known", F.lit(True))
    pairs = live.select(F.col("identifier").alias("_ident2"), F.col("id").cast("string").alias("_id_text")
                        ).distinct().withColumn("_pair", F.lit(True))
    j = (pages.join(known, pages["identifier"] == known["_ident"], "left")
         .join(pairs, (F.col("identifier") == F.col("_ident2")) & (F.col("issue_id") == F.col("_id_text")), "left"))
    status = (F.when(blank("identifier") & blank("issue_id"), "no_reference")
              .when(blank("identifier"), "id_only")
              .when(F.col("_known").isNull(), "unknown_identifier")
              .when(blank("issue_id"), "identifier_only")
              .when(F.col("_pair").isNotNull(), "matched")
              .otherwise("id_mismatch"))
    return j.select("page_id", "identifier", "issue_id", status.alias("status"))


def folded(c: Column | str) -> Column:
    """Lower case without leading or trailing white space."""
    x = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(x, r"^\s+|\s+$", ""))


def contact_email_reconciliation(envelopes: DataFrame, crm_emails: DataFrame) -> DataFrame:
    """Each distinct contact page e-mail checked against CRM addresses."""
    wide = flatten_properties(distinct_pages(envelopes, "contacts"), CONTACT_EMAILS)
    emails = unpivot_non_blank(wide, ["page_id"], {"primary": "Primary", "secondary": "Secondary"},
                               "email_type", "email")
    crm = crm_emails.where(F.col("email_address").isNotNull())
    exact = crm.select(F.col("email_address").alias("_exact")).distinct().withColumn("exact_match", F.lit(True))
    by_fold = crm.groupBy(folded("email_address").alias("_fold")).agg(
        F.countDistinct("record_id").alias("crm_records"))
    j = (emails.join(exact, emails["email"] == exact["_exact"], "left")
         .join(by_fold, folded("email") == F.col("_fold"), "left"))
    return j.select("page_id", "email_type", "email", F.coalesce("exact_match", F.lit(False)).alias("exact_match"),
                    F.col("crm_records").isNotNull().alias("folded_match"),
                    F.coalesce("crm_records", F.lit(0)).alias("crm_records"))


# ---- update plans ----------------------------------------------------------

def title_patch(prop: str, text: Column) -> Column:
    """Update body setting a title property: {properties: {prop: {title: [text]}}}."""
    fragment = F.struct(F.lit("text").alias("type"), F.struct(text.alias("content")).alias("text"))
    body = F.struct(F.create_map(F.lit(prop), F.struct(F.array(fragment).alias("title"))).alias("properties"))
    return F.to_json(body)


def cover_patch(url: Column) -> Column:
    """Update body setting an external cover: {cover: {type: external, external: {url}}}."""
    return F.to_json(F.struct(F.struct(F.lit("external").alias("type"),
                                       F.struct(url.alias("url")).alias("external")).alias("cover")))


def backfill_title_plan(envelopes: DataFrame, kind: str = "books", target: str = "Name",
                        source: str = "bookTitle") -> DataFrame:
    """Pages whose name is blank and whose book title is not, with the update body."""
    pages = flatten_properties(distinct_pages(envelopes, kind), {
        "current_name": (target, "title"), "book_title": (source, "text")})
    plan = backfill_candidates(pages, "current_name", "book_title")
    return plan.select("page_id", "current_name", "book_title", title_patch(target, F.col("book_title")).alias("patch"))


def cover_update_plan(envelopes: DataFrame, kind: str = "books", source: str = "remoteImageUrl") -> DataFrame:
    """Pages with a non-blank image URL property, with the cover update body.

    Existing covers are not compared, so a page already showing the URL is
    planned again (the update is idempotent)."""
    pages = flatten_properties(distinct_pages(envelopes, kind), {"cover_url": (source, "url")},
                               keep=["page.cover.external.url"]).withColumnRenamed("url", "current_cover_url")
    plan = pages.where(non_blank("cover_url"))
    return plan.select("page_id", "cover_url", "current_cover_url", cover_patch(F.col("cover_url")).alias("patch"))
