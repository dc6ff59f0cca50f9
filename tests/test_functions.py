"""Edge cases of the column helpers, readers and writers, on small made-up rows."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from opsdeck import jobs
from opsdeck.functions.json import element_json, element_scalar, is_valid_json, json_scalar
from opsdeck.operators.reshape import explode_json_array
from opsdeck.operators.writeback import classify_responses, failures, outcome_summary, scrub
from opsdeck.sources.csv import read_csv, write_csv


def test_json_scalar_only_strings_and_numbers(spark):
    cases = [('{"id":"CORE-12"}', "CORE-12"), ('{"id":12}', "12"), ('{"id":" core-3 "}', " core-3 "),
             ('{"id":null}', None), ("{}", None), ('{"id":{"a":1}}', None), ('{"id":[1]}', None),
             ('{"id":"CORE-1","perm', None), (None, None), ("[1,2]", None), ('{"id":true}', None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "j string")
    got = [r.v for r in df.select(json_scalar("j", "$.id").alias("v")).collect()]
    assert got == [e for _, e in cases]
    valid = [r.v for r in df.select(is_valid_json("j").alias("v")).collect()]
    assert valid == [True, True, True, True, True, True, True, False, None, True, True]


def test_only_arrays_are_unnested(spark):
    df = spark.createDataFrame([("a", '[{"x":1},{"x":2}]'), ("b", '{"x":3}'), ("c", "[]"), ("d", None),
                                ("e", "[{"), ("f", '[1,"t",null]')], "k string, v string")
    rows = explode_json_array(df, "v").select("k", "position", element_json("element").alias("e")).collect()
    assert [(r.k, r.position, r.e) for r in rows] == [
        ("a", 0, '{"x":1}'), ("a", 1, '{"x":2}'), ("f", 0, "1"), ("f", 1, '"t"'), ("f", 2, "null")]


def test_csv_round_trip_keeps_na_empty_and_quotes(spark):
    # Made-up values: padded text, an empty string, a NULL, embedded quotes and a line break.
    rows = [("p1", " padded ", 'say "hi"'), ("p2", "", None), ("p3", "line\nbreak", "NA-like")]
    df = spark.createDataFrame(rows, "page_id string, a string, b string")
    path = write_csv(df, os.path.join(tempfile.mkdtemp(prefix="csv-"), "out"))
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0]), encoding="utf-8").read()
    assert text.startswith("page_id,a,b\n") and ",NA\n" in text
    back = read_csv(spark, path, "page_id string, a string, b string").orderBy("page_id").collect()
    assert [tuple(r) for r in back] == rows


def test_outcomes_count_zero_on_empty_audit_and_mask_secrets(spark):
    empty = spark.createDataFrame([], "page_id string, response string, error string")
    judged = classify_responses(empty, "no_error")
    assert tuple(outcome_summary(judged).collect()[0]) == (0, 0, 0)
    assert failures(judged).count() == 0
    assert "abc123" not in scrub("401 for Bearer abc123 and token=abc123")  # made-up credential


def test_title_rule_and_cover_rule(spark):
    # Made-up service responses.
    ok = json.dumps({"id": "a", "properties": {"Name": {"type": "title", "title": [{"plain_text": "Book"}]}}})
    wrong = json.dumps({"id": "b", "properties": {"Name": {"type": "title", "title": [{"plain_text": "Other"}]}}})
    cover = json.dumps({"id": "c", "cover": {"type": "external", "external": {"url": "u"}}})
    audit = spark.createDataFrame([("a", ok, None, "Book"), ("b", wrong, None, "Book"), ("c", cover, None, "x"),
                                   ("d", None, "RuntimeError: boom", "Book")],
                                  "page_id string, response string, error string, book_title string")
    titles = {r.page_id: (r.success, r.error) for r in classify_responses(audit, "title_equals").collect()}
    assert titles == {"a": (True, None), "b": (False, "Name not set in response"),
                      "c": (False, "Name not set in response"), "d": (False, "RuntimeError: boom")}
    covers = {r.page_id: r.success for r in classify_responses(audit, "cover_external").collect()}
    assert covers == {"a": False, "b": False, "c": True, "d": False}


def test_large_json_arrays_keep_their_elements(spark):
    row = '{"email_address": "a@example.org", "note": "'
    df = spark.range(1, 4).selectExpr("id AS k", f"""CASE id WHEN 1 THEN concat('[{row}', repeat('x', 21000000 + int(id)), '"}}, "text", 7]')
        WHEN 2 THEN concat('["', repeat('x', 21000000 + int(id)), '"] x') ELSE '["small"]' END AS v""")
    assert [r.ok for r in df.orderBy("k").select(is_valid_json("v").alias("ok")).collect()] == [True, False, True]
    found = explode_json_array(df, "v").select("k", "position", element_scalar("element", "$.email_address").alias("e"),
                                               F.schema_of_variant("element.value").alias("type")).collect()
    assert sorted((r.k, r.position, r.e) for r in found if r.e) == [(1, 0, "a@example.org")]
    assert [r.type for r in sorted(found, key=lambda r: (r.k, r.position))][1:] == ["STRING", "BIGINT", "STRING"]


def test_only_exports_go_through_one_writer(spark, sf0001, monkeypatch):
    written = {}
    monkeypatch.setattr(jobs, "write_csv", lambda df, path, single_file=True: written.update({path.split("/")[-1]: single_file}))
    for job in (jobs.backfill_title_plan, jobs.cover_update_plan, jobs.export_companies):
        job(spark, sf0001)
    assert written == {"backfill_title_plan": False, "cover_update_plan": False, "companies": True}
