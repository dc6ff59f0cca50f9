"""Paged fetching and audited patching through a transport built for the test."""

import json
import os
import sys
import tempfile
from collections import Counter
from uuid import uuid4

import pytest
from pyspark import cloudpickle

from opsdeck.operators.writeback import apply_updates, classify_responses, fetch_collections, outcome_summary

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MadeUpWorkspace:
    """A made-up service: each collection holds `size` generated pages."""

    def __init__(self, size=250, stuck_cursor=False):
        self.size = size
        self.stuck_cursor = stuck_cursor

    def __call__(self):
        return self

    def query(self, collection_id, cursor, page_size):
        start = int(cursor or 0)
        end = min(start + page_size, self.size)
        pages = [{"id": f"{collection_id}-{i}", "archived": False, "properties": {
            "Name": {"type": "title", "title": [{"plain_text": f"n{i}", "href": None}]}}} for i in range(start, end)]
        more = end < self.size
        cursor_out = "100" if self.stuck_cursor else str(end)
        return {"results": pages, "has_more": more, "next_cursor": cursor_out if more else None}

    def patch(self, page_id, body):
        if page_id.endswith("-3"):
            raise RuntimeError("409 conflict (made up)")
        return json.dumps({"id": page_id, **json.loads(body)})


def test_fetch_follows_cursors_per_collection(spark):
    cols = spark.createDataFrame([("a", "books"), ("b", "books")], "collection_id string, collection_kind string")
    env = fetch_collections(cols, MadeUpWorkspace(250), page_size=100, partitions=2).collect()
    by = {}
    for e in env:
        by.setdefault(e.collection_id, []).append(e)
    assert sorted(by) == ["a", "b"]
    for rows in by.values():
        rows.sort(key=lambda r: r.request_seq)
        assert [len(r.results) for r in rows] == [100, 100, 50]
        assert [r.has_more for r in rows] == [True, True, False]
        assert rows[0].results[0].properties["Name"].title[0].plain_text == "n0"


def test_fetch_fails_on_a_repeated_cursor(spark):
    cols = spark.createDataFrame([("a", "books")], "collection_id string, collection_kind string")
    with pytest.raises(Exception, match="cursor repeated"):
        fetch_collections(cols, MadeUpWorkspace(500, stuck_cursor=True), page_size=100).collect()


def test_patches_are_sent_once_and_failures_recorded(spark):
    plan = spark.createDataFrame(
        [(f"p-{i}", json.dumps({"cover": {"type": "external", "external": {"url": f"u{i}"}}})) for i in range(6)],
        "page_id string, patch string")
    audit_path = tempfile.mkdtemp(prefix="audit-") + "/audit"
    audit = classify_responses(apply_updates(plan, MadeUpWorkspace(), audit_path, partitions=3), "cover_external")
    rows = {r.page_id: (r.success, r.error) for r in audit.collect()}
    assert rows["p-3"][0] is False and "409" in rows["p-3"][1]
    assert all(ok for pid, (ok, _) in rows.items() if pid != "p-3")
    assert tuple(outcome_summary(audit).collect()[0]) == (6, 5, 1)
    # The stored audit is read back, so a second action does not send again.
    assert spark.read.parquet(audit_path).count() == 6


class StoppingWorkspace:
    """A made-up service that notes every patch as a file in ``log``, and takes the job down after ``most`` of them."""

    def __init__(self, log, most):
        self.log, self.most = log, most

    def __call__(self):
        return self

    def patch(self, page_id, body):
        if len(os.listdir(self.log)) >= self.most:
            raise SystemExit("the job is stopped (made up)")
        open(os.path.join(self.log, f"{page_id}.{uuid4().hex}"), "w").close()
        return body


def test_a_restarted_job_sends_only_what_is_not_recorded(spark):
    plan = spark.createDataFrame([(f"p{i}", json.dumps({"n": i}), i) for i in range(40)], "page_id string, patch string, n int")
    log, ledger = tempfile.mkdtemp(prefix="sent-"), tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    with pytest.raises(Exception):
        apply_updates(plan, StoppingWorkspace(log, 25), ledger, partitions=2, wave=8)
    recorded = {r.page_id for r in spark.read.parquet(ledger).collect()}
    assert 0 < len(recorded) <= 25
    outcome = apply_updates(plan, StoppingWorkspace(log, 1000), ledger, partitions=2, wave=8)
    assert sorted((r.n, r.response, r.error) for r in outcome.collect()) == [(i, json.dumps({"n": i}), None) for i in range(40)]
    calls = Counter(name.split(".")[0] for name in os.listdir(log))
    assert len(calls) == 40 and all(calls[page] == 1 for page in recorded)
    apply_updates(plan, StoppingWorkspace(log, 0), ledger)  # nothing is left to send


def test_failed_patches_are_sent_again(spark):
    plan = spark.createDataFrame([("p-3", "{}"), ("p-4", "{}"), ("p-4", "{}")], "page_id string, patch string")
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    assert apply_updates(plan, MadeUpWorkspace(), ledger).where("error IS NOT NULL").count() == 1
    log = tempfile.mkdtemp(prefix="sent-")
    assert apply_updates(plan, StoppingWorkspace(log, 10), ledger).where("error IS NULL").count() == 3
    assert [name.split(".")[0] for name in os.listdir(log)] == ["p-3"]
