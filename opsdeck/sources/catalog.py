"""Tables and views that are known by name in the Spark catalog, across sessions."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from .tables import Tables


class CatalogTables(Tables):
    """The business tables, read as ``namespace.name`` from the catalog instead of from a folder."""

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.root}.{name}")


def create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    """Create a namespace if it does not exist; ``folder`` holds what is stored in it."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{folder}'")


def register_tables(spark: SparkSession, namespace: str, root: str, names: Iterable[str]) -> None:
    """Make the Parquet tables ``{root}/{name}.parquet`` known as ``namespace.name``, without copying them."""
    for name in names:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} USING parquet OPTIONS (path '{root.rstrip('/')}/{name}.parquet')")
        spark.catalog.refreshTable(f"{namespace}.{name}")


def publish(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Store ``df`` and let the view ``name`` (``namespace.view``) show it, in this and later sessions.

    Each call writes a folder of its own below ``folder`` and then points the view at it, so readers see
    the old rows or the new ones, never a part.  Earlier folders stay for readers that still use them.
    Returns the view's rows.
    """
    spark, path = df.sparkSession, f"{folder.rstrip('/')}/{uuid4().hex}"
    df.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)
