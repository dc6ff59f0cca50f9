"""Semi-structured data to rows and columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import json_elements
from ..functions.text import non_blank


def explode_json_array(df: DataFrame, col: str, position: str = "position",
                       element: str = "element") -> DataFrame:
    """One row per element of a JSON array column (lateral ``UNNEST``).

    The text is parsed once per row; NULL, malformed and non-array values (a lone
    object included) and empty arrays give no rows.  ``element`` holds the parsed
    value for ``element_scalar`` and ``element_json``, so callers can extract several
    fields from one parse; ``position`` is 0-based.
    """
    return df.select(*df.columns, F.posexplode(json_elements(col)).alias(position, element))


def unpivot_non_blank(df: DataFrame, ids: Sequence[str], columns: dict[str, str],
                      name_col: str, value_col: str) -> DataFrame:
    """Wide to long, keeping only non-blank values and relabelling the source.

    ``columns`` maps each wide column to the label written in ``name_col``.  This is
    a narrow ``Expand`` (no shuffle).
    """
    stack = F.explode(F.array(*[
        F.struct(F.lit(label).alias(name_col), F.col(c).alias(value_col)) for c, label in columns.items()
    ])).alias("_kv")
    long = df.select(*ids, stack).select(*ids, f"_kv.{name_col}", f"_kv.{value_col}")
    return long.where(non_blank(value_col))


def pivot_attributes(df: DataFrame, key: str, name_col: str, value: Column,
                     spec: dict[str, str]) -> DataFrame:
    """Attribute rows to columns: ``MAX(CASE WHEN name = a THEN value END)`` per key.

    ``spec`` maps each output column to the attribute name it takes.  The partial
    aggregate runs before the shuffle, so a key's rows are combined map-side.
    """
    aggs = [F.max(F.when(F.col(name_col) == F.lit(attr), value)).alias(out) for out, attr in spec.items()]
    return df.groupBy(key).agg(*aggs)
