"""CRM attribute/value store to tables: e-mail and company views, pivots and
consistency reports.

Each attribute row's ``value`` is a JSON array; it is parsed once per row and every
field is read from that parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import element_json, element_scalar, is_valid_json, json_elements
from ..operators.reshape import explode_json_array, pivot_attributes

VALUE_COLUMNS = ["record_id", "object_noun", "name", "active_from", "active_until"]


def crm_values_exploded(record_values: DataFrame) -> DataFrame:
    """Every element of every value array as its own row (element as JSON text)."""
    ex = explode_json_array(record_values.select(*VALUE_COLUMNS, "value"), "value")
    return ex.select("record_id", "object_noun", "name", F.col("position").cast("int"),
                     element_json("element").alias("element"), "active_from", "active_until")


def crm_email_addresses(record_values: DataFrame) -> DataFrame:
    """One row per element of ``email_addresses`` attributes; nothing folded or removed."""
    rows = record_values.where(F.col("name") == "email_addresses").select("record_id", "value")
    ex = explode_json_array(rows, "value")
    return ex.select("record_id", element_scalar(F.col("element"), "$.email_address").alias("email_address"),
                     element_scalar(F.col("element"), "$.email_domain").alias("domain"))


def crm_companies(record_values: DataFrame) -> DataFrame:
    """One row per Company record: greatest name and greatest domain."""
    rows = record_values.where(F.col("object_noun") == "Company").select("record_id", "name", "value")
    ex = explode_json_array(rows, "value")
    # Each attribute reads its own field of the element.
    value = (F.when(F.col("name") == "name", element_scalar(F.col("element"), "$.value"))
             .when(F.col("name") == "domains", element_scalar(F.col("element"), "$.domain")))
    pivoted = pivot_attributes(ex, "record_id", "name", value, {"company_name": "name", "domain": "domains"})
    return pivoted.select(F.col("record_id").alias("company_id"), "company_name", "domain")


def _named(attr: str):
    return F.col("name") == attr


def crm_attribute_pivot(record_values: DataFrame) -> DataFrame:
    """One row per record with its current (open-ended) attribute values as columns."""
    rows = record_values.where(F.col("active_until").isNull()).select("record_id", "object_noun", "name", "value")
    ex = explode_json_array(rows, "value")
    el = F.col("element")
    name_text = F.greatest(element_scalar(el, "$.value"), element_scalar(el, "$.full_name"))
    return ex.groupBy("record_id").agg(
        F.max("object_noun").alias("object_noun"),
        F.max(F.when(_named("name"), name_text)).alias("name"),
        F.array_sort(F.collect_set(F.when(_named("domains"), element_scalar(el, "$.domain")))).alias("domains"),
        F.array_sort(F.collect_set(F.when(_named("email_addresses"),
                                          element_scalar(el, "$.email_address")))).alias("email_addresses"),
        F.max(F.when(_named("company"), element_scalar(el, "$.target_record_id"))).alias("company_record_id"),
        F.countDistinct("name").cast("int").alias("attributes"))


def crm_domain_conflicts(record_values: DataFrame) -> DataFrame:
    """Companies with several distinct domains; the company view keeps the greatest."""
    rows = record_values.where((F.col("object_noun") == "Company") & (F.col("name") == "domains")).select(
        "record_id", "value")
    ex = explode_json_array(rows, "value").select(
        "record_id", element_scalar(F.col("element"), "$.domain").alias("domain")).where(
        F.col("domain").isNotNull())
    per = ex.groupBy("record_id").agg(F.array_sort(F.collect_set("domain")).alias("domains"))
    return per.where(F.size("domains") >= 2).select(
        F.col("record_id").alias("company_id"), "domains", F.element_at("domains", -1).alias("kept_domain"),
        F.size("domains").alias("domain_count"))


def crm_shared_domains(record_values: DataFrame) -> DataFrame:
    """Domains claimed by two or more companies, with the people at each."""
    companies = crm_companies(record_values).where(F.col("domain").isNotNull())
    per = companies.groupBy("domain").agg(
        F.countDistinct("company_id").alias("companies"),
        F.array_sort(F.collect_set("company_id")).alias("company_ids")).where(F.col("companies") >= 2)
    people = crm_email_addresses(record_values).where(F.col("domain").isNotNull()).groupBy("domain").agg(
        F.countDistinct("record_id").alias("people"))
    return per.join(people, "domain", "left").select(
        "domain", "companies", "company_ids", F.coalesce("people", F.lit(0)).alias("people"))


def crm_shared_emails(record_values: DataFrame) -> DataFrame:
    """E-mail addresses found on two or more distinct records."""
    emails = crm_email_addresses(record_values).where(F.col("email_address").isNotNull())
    per = emails.groupBy("email_address").agg(F.countDistinct("record_id").alias("records"))
    shared = per.where(F.col("records") >= 2)
    # Record lists are built only for the shared addresses.
    ids = emails.join(shared.select("email_address"), "email_address", "left_semi").groupBy("email_address").agg(
        F.array_sort(F.collect_set("record_id")).alias("record_ids"))
    return shared.join(ids, "email_address").select("email_address", "records", "record_ids")


def crm_value_parse_errors(record_values: DataFrame) -> DataFrame:
    """Attribute rows the views drop silently, with the reason."""
    arr = json_elements("value")
    problem = (F.when(F.col("value").isNull(), "null_value")
               .when(~is_valid_json("value"), "malformed")
               .when(arr.isNull(), "not_array")
               .when(F.size(arr) == 0, "empty"))
    return record_values.select("record_id", "object_noun", "name", problem.alias("problem")).where(
        F.col("problem").isNotNull())


def top_email_domains(record_values: DataFrame, k: int = 20) -> DataFrame:
    """The k most common e-mail domains, and whether a company claims each."""
    emails = crm_email_addresses(record_values).where(F.col("domain").isNotNull())
    per = emails.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"),
                                       F.countDistinct("record_id").alias("records"))
    top = per.orderBy(F.col("rows").desc(), F.col("domain").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rows").desc(), F.col("domain").asc())).cast("int"))
    claimed = crm_companies(record_values).where(F.col("domain").isNotNull()).select(
        "domain").distinct().withColumn("matches_company", F.lit(True))
    return ranked.join(claimed, "domain", "left").select(
        "rank", "domain", "rows", "records", F.coalesce("matches_company", F.lit(False)).alias("matches_company"))


def account_link_conflicts(account_links: DataFrame) -> DataFrame:
    """Crosswalk companies mapped to more than one tracker project."""
    rows = account_links.where(F.col("attio_company_id").isNotNull())
    per = rows.groupBy("attio_company_id").agg(
        F.countDistinct("linear_project_id").alias("projects"),
        F.array_sort(F.collect_set("linear_project_id")).alias("project_ids"),
        F.count(F.lit(1)).alias("rows"))
    return per.where(F.col("projects") >= 2).select(
        F.col("attio_company_id").alias("company_id"), "projects", "project_ids", "rows")


def crm_company_domain_edges(record_values: DataFrame) -> DataFrame:
    """(company_id, domain) pairs from Company ``domains`` rows, any period."""
    rows = record_values.where((F.col("object_noun") == "Company") & (F.col("name") == "domains")).select(
        "record_id", "value")
    return explode_json_array(rows, "value").select(
        F.col("record_id").alias("company_id"),
        element_scalar(F.col("element"), "$.domain").alias("domain")).where(
        F.col("domain").isNotNull()).distinct()

