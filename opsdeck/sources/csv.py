"""CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",           # missing values are written as NA; empty strings stay ""
    "quote": '"',
    "escape": '"',               # embedded quotes are doubled
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write ``df`` as CSV with a header row, no row numbers and NA for missing.

    ``single_file`` gives one part file: the rows are shuffled into one
    partition right before the write, so everything upstream still runs in
    parallel and the single writer streams rows without holding them.  For
    very large exports pass ``single_file=False`` to keep one file per task.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read an export back with its schema (NA read as NULL)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
