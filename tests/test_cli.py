"""The command-line runner stores a job's result."""

import tempfile

from opsdeck.__main__ import job_names, main


def test_runs_a_job_and_writes_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/hours"
    main(["hours_spent", sf001, out])
    assert spark.read.parquet(out).count() > 0
    assert "points_tracker" in job_names() and "_envelopes" not in job_names()
