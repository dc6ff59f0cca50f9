"""Whole-file JSON documents (automation export files) as rows."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _folder_value(name: str) -> Column:
    """Value of a folder ``name=value`` on a file's path, NULL if there is none."""
    found = F.regexp_extract(F.col("_metadata.file_path"), f"/{quote(name)}=([^/]*)/", 1)
    return F.url_decode(F.url_decode(F.nullif(found, F.lit(""))))


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path``, in folders of any depth, as one document row.

    Columns match the stored export table: file_name, exported_at, size_bytes and body.
    A file was exported when it was last changed, unless it lies in a folder
    ``exported_at=<time>``; a folder ``file_name=<name>`` likewise names it.  Files are read in
    parallel, one document per row; the parsing happens in the plans, so a malformed
    file becomes a row to quarantine rather than a failed job.
    """
    raw = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    exported = F.coalesce(_folder_value("exported_at").cast("timestamp"), F.col("_metadata.file_modification_time"))
    return raw.select(F.coalesce(_folder_value("file_name"), F.col("_metadata.file_name")).alias("file_name"),
                      exported.alias("exported_at"), F.col("_metadata.file_size").alias("size_bytes"), F.col("value").alias("body"))
