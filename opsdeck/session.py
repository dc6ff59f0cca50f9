"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job in this library is written against.  Dates are derived in
# UTC explicitly (see functions.dates), so the session zone only affects how
# timestamps are displayed, but UTC keeps CSV exports stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "opsdeck", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder).  Jobs that store tables or checkpoints need it to live on storage
    every executor can reach, so there is deliberately no local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path.rstrip("/")
