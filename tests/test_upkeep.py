"""Jobs that run again after rows have landed, and documents that are malformed or very large."""

import pytest

from opsdeck import jobs
from opsdeck.functions.json import is_valid_json, json_scalar
from opsdeck.operators.writeback import fetch_collections, scrub


def rows(df):
    """Rows as text; sums of hours may differ in their last digits with the order of the rows."""
    return sorted(str([round(x, 6) if isinstance(x, float) else x for x in row]) for row in df.collect())


@pytest.mark.parametrize("table, job", [
    ("time_entries", jobs.time_entries_merge), ("time_entries", jobs.stream_current_time_entries),
    ("time_entries", jobs.stream_daily_client_hours), ("tracker_issues", jobs.issues_merge),
    ("issue_attachments", jobs.stream_slack_links), ("crm_record_values", jobs.stream_crm_email_addresses),
    ("page_envelopes", jobs.stream_page_ingest), ("automation_exports", jobs.stream_automation_roots)])
def test_rows_that_land_later_are_read(spark, sf0001, tmp_path, table, job):
    whole = spark.read.parquet(f"{sf0001}/{table}.parquet")
    first, later = whole.randomSplit([0.5, 0.5], seed=3)
    folder = str(tmp_path)
    first.coalesce(2).write.parquet(f"{folder}/{table}.parquet")
    before = rows(job(spark, folder))
    later.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    after = rows(job(spark, folder))
    assert before != after == rows(job(spark, sf0001))


def test_json_must_be_one_whole_document(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = {'{"id":"X"}': "X", '{"id":"X"} junk': None, '{"id":"X"},{"id":"Y"}': None, '{"id":"X","id":"Y"}': "Y", "": None,
             '{"id":"X"': None, ' {"id":7} ': "7", '{"id":"X"}]': None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.v, r.ok) for r in df.select("t", json_scalar("t", "$.id").alias("v"), is_valid_json("t").alias("ok")).collect()}
    assert got == {t: (v, v is not None) for t, v in texts.items()}


def test_paging_without_a_cursor_fails(spark):
    class Stuck:
        """A made-up service that promises more pages and gives no cursor."""

        def query(self, collection_id, cursor, page_size):
            return {"has_more": True, "next_cursor": None, "results": []}

    with pytest.raises(Exception, match="no cursor leads"):
        fetch_collections(spark.createDataFrame([("c", "k")], "collection_id string, collection_kind string"), Stuck).collect()


def test_error_texts_are_kept_whole():
    assert len(scrub("x" * 5000)) == 5000
