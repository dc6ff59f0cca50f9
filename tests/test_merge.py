"""The stored merge must not depend on batch split, order or replays."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from opsdeck.operators.merge import MARKER, VersionedMerge
from opsdeck.operators.versions import newest_first
from opsdeck.plans.merges import new_files, time_entry_store
from opsdeck.plans.timesheets import ENTRY_COLUMNS
from opsdeck.sources.tables import scan_table

T = dt.datetime


def rows(spark, data):
    return spark.createDataFrame(data, "id bigint, task_id bigint, client_id bigint, user_id bigint, spent_date date, "
                                       "hours double, rounded_hours double, is_billable boolean, notes string, "
                                       "external_reference string, updated_at timestamp, _fivetran_deleted boolean, "
                                       "_fivetran_synced timestamp")


def entry(i, upd, deleted, synced, hours=1.0):
    return (i, 1, 1, 1, dt.date(2025, 1, 1), hours, hours, True, None, None, upd, deleted, synced)


def test_late_older_row_does_not_resurrect_a_deleted_entry(spark):
    store = time_entry_store(spark, tempfile.mkdtemp(prefix="merge-"))
    store.merge(rows(spark, [entry(1, T(2025, 1, 2), True, T(2025, 1, 3))]), "b1")
    store.merge(rows(spark, [entry(1, T(2025, 1, 1), False, T(2025, 2, 1))]), "b2")  # late, older version
    store.merge(rows(spark, [entry(2, None, False, T(2025, 1, 1)), entry(2, T(2025, 1, 1), False, T(2024, 1, 1), 2.0)]), "b3")
    assert store.merge(rows(spark, [entry(3, T(2025, 1, 1), False, T(2025, 1, 1))]), "b3") is False  # replay skipped
    got = {r.id: r.hours for r in store.current().collect()}
    assert got == {2: 2.0}


def test_any_split_gives_the_same_table(spark, sf001):
    te = scan_table(spark, sf001, "time_entries")
    expected = None
    for split, order in [(1, [0]), (3, [2, 0, 1]), (5, [4, 3, 2, 1, 0])]:
        store = time_entry_store(spark, tempfile.mkdtemp(prefix="merge-"))
        parts = te.withColumn("_b", F.abs(F.hash("id", "_fivetran_synced")) % split)
        for b in order:
            store.merge(parts.where(F.col("_b") == b).drop("_b"), f"part-{b}")
        got = sorted(tuple(r) for r in store.current().select(*ENTRY_COLUMNS).collect())
        expected = expected or got
        assert got == expected


def test_rollup_follows_changes_and_deletions(spark, sf001):
    from opsdeck.plans.merges import DAILY_CLIENT_HOURS
    te = scan_table(spark, sf001, "time_entries")
    store = time_entry_store(spark, tempfile.mkdtemp(prefix="merge-"), rollup=DAILY_CLIENT_HOURS)
    parts = te.withColumn("_b", F.abs(F.hash("id")) % 4)
    for b in [3, 1, 0, 2]:
        store.merge(parts.where(F.col("_b") == b).drop("_b"), f"part-{b}")
    store.merge(te.where(F.col("_fivetran_deleted")), "deletions-again")  # a re-delivery of deletions
    expected = store.current().groupBy("client_id", "spent_date").agg(
        F.count(F.lit(1)).alias("entries"), F.coalesce(F.sum("rounded_hours"), F.lit(0.0)).alias("hours"))
    exp = {(r.client_id, r.spent_date): (r.entries, r.hours) for r in expected.collect()}
    got = {(r.client_id, r.spent_date): (r.entries, r.hours) for r in store.rollup().collect()}
    assert got.keys() == exp.keys()
    for k, (n, h) in exp.items():
        assert got[k][0] == n and abs(got[k][1] - h) < 1e-9


def test_replay_after_stop_and_small_batches_touch_few_buckets(spark, sf001):
    import os
    te = scan_table(spark, sf001, "time_entries")
    path = tempfile.mkdtemp(prefix="merge-")
    store = time_entry_store(spark, path)
    store.merge(te.where(F.year("_fivetran_synced") < 2025), "early")
    # Stop after staging the next batch but before its commit, then go on with a different one.
    late = te.where(F.year("_fivetran_synced") >= 2025)
    buckets = store._buckets_for(late)
    store._note(["late"], buckets, f"{path}/pending/{store._next()}")
    store._stage(late, f"{path}/staging/{store._next()}", buckets)
    store.merge(te.where("_fivetran_synced IS NULL"), "rest")
    assert {"early", "late", "rest"} == store.applied_batches() and not store.merge(late, "late")
    reference = time_entry_store(spark, tempfile.mkdtemp(prefix="merge-"))
    reference.merge(te, "all")
    assert sorted(map(tuple, store.current().select(*ENTRY_COLUMNS).collect())) == sorted(
        map(tuple, reference.current().select(*ENTRY_COLUMNS).collect()))
    # A one-entry batch rewrites one bucket folder only.
    folders = {d: os.path.getmtime(os.path.join(path, "state", d)) for d in os.listdir(os.path.join(path, "state"))
               if d.startswith("_bucket=")}
    one = te.where(F.col("id") == te.select(F.min("id")).first()[0])
    store.merge(one, "one")
    changed = [d for d, t in folders.items() if os.path.getmtime(os.path.join(path, "state", d)) != t]
    assert len(folders) > 10 and len(changed) <= 1


def test_buckets_follow_the_size_of_the_table(spark):
    store = VersionedMerge(spark, tempfile.mkdtemp(prefix="merge-"), ["id"], newest_first("v"), deleted=None, buckets=2, bucket_rows=50)
    expected = {}
    for number, (start, end) in enumerate([(0, 60), (40, 90), (30, 400), (395, 396)]):
        store.merge(spark.range(start, end).select("id", F.lit(number).alias("v")), f"b{number}")
        expected |= dict.fromkeys(range(start, end), number)
        assert sorted(map(tuple, store.state().collect())) == sorted(expected.items())
    assert store._stored_buckets() == 16
    # A marker names its own batch only, however many came before.
    markers = spark.read.schema(MARKER).json(f"{store.path}/_progress/*").collect()
    assert sorted(m.applied for m in markers) == [["b0"], ["b1"], ["b2"], ["b3"]]


def test_tables_with_buckets_numbered_from_zero_are_taken_over(spark):
    path = tempfile.mkdtemp(prefix="merge-")
    bucket = F.pmod(F.xxhash64("id"), F.lit(64)).cast("int")
    spark.range(100).select("id", F.lit(1).alias("v"), bucket.alias("_bucket")).write.partitionBy("_bucket").parquet(f"{path}/state")
    spark.createDataFrame([(["a", "b"],)], "applied array<string>").coalesce(1).write.json(f"{path}/_progress/00000000")
    store = VersionedMerge(spark, path, ["id"], newest_first("v"), deleted=None)
    assert store.state().count() == 100 and not store.merge(spark.range(1), "b")
    store.merge(spark.range(99, 102).select("id", F.lit(2).alias("v")), "c")
    assert sorted(map(tuple, store.state().collect())) == [*((i, 1) for i in range(99)), (99, 2), (100, 2), (101, 2)]


def test_only_new_and_changed_files_are_read_again(spark):
    folder = tempfile.mkdtemp(prefix="files with space %41-")
    spark.range(10).coalesce(1).write.parquet(f"{folder}/t", mode="append")
    first = new_files(spark.read.parquet(f"{folder}/t"), spark.createDataFrame([], "batch_id string"))
    spark.range(10, 15).coalesce(1).write.parquet(f"{folder}/t", mode="append")
    applied = spark.createDataFrame([(mark,) for mark in first], "batch_id string")
    later = new_files(spark.read.parquet(f"{folder}/t"), applied)
    assert len(first) == len(later) == 1 and spark.read.parquet(*later.values()).count() == 5
