"""Publishing results under a name for later SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_view(df: DataFrame, name: str, global_view: bool = False) -> DataFrame:
    """Drop and recreate a named view over ``df`` (``CREATE OR REPLACE VIEW``).

    The view is a lazy plan, so later queries that read it are optimised
    together with it.  Returns ``df`` for chaining.
    """
    if global_view:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)
    return df
