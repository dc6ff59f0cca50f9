"""Access to the replicated tables stored as Parquet under one root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one replicated table ``{root}/{name}.parquet``.

    Parquet carries the schema, so nothing is inferred from data; filters and
    projections applied later are pushed into the scan by Catalyst.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy, named access to the business tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # JSON objects may repeat a key; the last one counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def __getitem__(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    @cached_property
    def time_entries(self) -> DataFrame:
        return self["time_entries"]

    @cached_property
    def work_tasks(self) -> DataFrame:
        return self["work_tasks"]

    @cached_property
    def work_clients(self) -> DataFrame:
        return self["work_clients"]

    @cached_property
    def tracker_issues(self) -> DataFrame:
        return self["tracker_issues"]

    @cached_property
    def tracker_teams(self) -> DataFrame:
        return self["tracker_teams"]

    @cached_property
    def issue_attachments(self) -> DataFrame:
        return self["issue_attachments"]

    @cached_property
    def subscription_history(self) -> DataFrame:
        return self["subscription_history"]

    @cached_property
    def crm_record_values(self) -> DataFrame:
        return self["crm_record_values"]

    @cached_property
    def account_links(self) -> DataFrame:
        return self["account_links"]

    @cached_property
    def page_envelopes(self) -> DataFrame:
        return self["page_envelopes"]

    @cached_property
    def automation_exports(self) -> DataFrame:
        return self["automation_exports"]

    @cached_property
    def contracts(self) -> DataFrame:
        return self["contracts"]


# Declared schemas of the tables read as streams: a stream must not depend on
# inferring its schema from whatever files have landed so far.
TABLE_SCHEMAS = {
    "time_entries": ("id bigint, task_id bigint, client_id bigint, user_id bigint, spent_date date, hours double, "
                     "rounded_hours double, is_billable boolean, notes string, external_reference string, "
                     "updated_at timestamp, _fivetran_deleted boolean, _fivetran_synced timestamp"),
    "issue_attachments": ("id string, issue_id bigint, url string, source_type string, title string, "
                          "metadata string, created_at timestamp, updated_at timestamp, _fivetran_deleted boolean, "
                          "_fivetran_synced timestamp"),
    "crm_record_values": ("record_id string, record_object_id bigint, object_noun string, name string, "
                          "value string, active_from timestamp, active_until timestamp, _fivetran_synced timestamp"),
    "automation_exports": "file_name string, exported_at timestamp, size_bytes bigint, body string",
}
