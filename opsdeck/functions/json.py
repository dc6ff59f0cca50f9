"""JSON helpers built on Spark's variant type.

``try_parse_json`` parses the whole document, so a truncated document is
rejected as a whole instead of yielding the fields that happen to precede the
break (which a streaming path extractor would return).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names (as reported by schema_of_variant) that count as a JSON
# scalar whose text is a usable value: strings and numbers.
_SCALAR = "^(STRING|BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Closes a text that is parsed as an array, to tell a whole document from one with text after it.
_END = "~end~"
#: A text from this size on may not fit into one variant, or hold a string too long for its parser.
_LARGE = 16_000_000
_READ_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false"}


def read_json(text: Column | str, schema: str) -> Column:
    """``from_json`` for texts that may hold strings of any length; NULL when malformed."""
    return F.from_json(_col(text), schema, _READ_OPTIONS)


def array_texts(text: Column | str) -> Column:
    """The elements of a JSON array as JSON texts, of any size; NULL when it is malformed."""
    return read_json(text, "array<string>")


def closed(text: Column | str) -> Column:
    """The text as the first element of a JSON array whose second and last is a marker."""
    return F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]'))


def whole_document(text: Column | str) -> Column:
    """The text itself if it is one whole JSON document, of any size, else NULL."""
    parts = array_texts(closed(text))
    return F.when((F.size(parts) == 2) & (F.element_at(parts, 2) == _END), F.element_at(parts, 1))


def _is_whole(text: Column) -> Column:
    """True if a text of any size is one whole JSON document."""
    parts = array_texts(closed(text))
    return F.coalesce((F.size(parts) == 2) & (F.element_at(parts, 2) == _END), F.lit(False))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is named there."""
    return F.get(F.transform(F.array(value), use), 0)


def parse_json(text: Column | str) -> Column:
    """Text to variant; NULL for NULL or malformed text, also when text follows the document."""
    def first(both: Column) -> Column:
        whole = F.try_variant_get(both, "$[1]", "string").eqNullSafe(_END) & F.try_variant_get(both, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))

    return _with(F.try_parse_json(closed(text)), first)


def variant_scalar_text(v: Column, path: str) -> Column:
    """Text of the string or number at ``path`` in a variant, else NULL.

    NULL when the path is absent, JSON null, an object, an array or a boolean.
    Strings come back without quotes and untrimmed; numbers in decimal.
    """
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind.rlike(_SCALAR), F.try_variant_get(v, path, "string"))


def _large_scalar(text: Column, path: str) -> Column:
    """The string or number in one field, ``$.name``, of a JSON object whose text may be too large for a variant."""
    field = path.removeprefix("$.")
    read = read_json(text, f"struct<`{field}`: variant>").getField(field)
    return F.when(F.ltrim(text).startswith("{"), variant_scalar_text(read, "$"))


def json_scalar(text: Column | str, path: str) -> Column:
    """``JSON_VALUE``: the string or number at ``path``, ``$.name``, of a JSON text of any size, as text."""
    c = _col(text)
    small = _with(parse_json(c), lambda v: variant_scalar_text(v, path))
    return F.when(F.octet_length(c) >= _LARGE, F.when(_is_whole(c), _large_scalar(c, path))).otherwise(small)


def _json_text(value: Column) -> Column:
    """JSON text of an array's element that was read as a string, which takes the quotes off strings."""
    written = F.to_json(F.struct(value.alias("v")))
    is_json = F.ltrim(value).substr(1, 1).isin("{", "[") | F.try_parse_json(value).isNotNull()
    return F.when(value.isNull(), "null").when(is_json, value).otherwise(written.substr(F.lit(6), F.length(written) - 6))


def json_elements(text: Column | str) -> Column:
    """The elements of a JSON array text as ``array<struct<value: variant, text: string>>``.

    ``text`` is set instead of ``value`` in an array that has an element too large for a
    variant.  NULL when the text is NULL, malformed, or any JSON value but an array (a
    lone object is not wrapped into a one-element array).
    """
    c = _col(text)

    def held(v: Column) -> Column:
        return F.struct(v.alias("value"), F.lit(None).cast("string").alias("text"))

    texts = F.transform(array_texts(c), lambda x: F.struct(F.lit(None).cast("variant").alias("value"), _json_text(x).alias("text")))
    large = F.when(_is_whole(c) & F.ltrim(c).startswith("["), F.coalesce(F.transform(read_json(c, "array<variant>"), held), texts))
    return F.when(F.octet_length(c) >= _LARGE, large).otherwise(
        F.transform(F.try_variant_get(parse_json(c), "$", "array<variant>"), held))


def element_scalar(element: Column | str, path: str) -> Column:
    """The string or number in one field, ``$.name``, of an element of ``json_elements``, as text."""
    e = _col(element)
    return F.when(e["text"].isNull(), variant_scalar_text(e["value"], path)).otherwise(_large_scalar(e["text"], path))


def element_json(element: Column | str) -> Column:
    """JSON text of an element of ``json_elements``."""
    e = _col(element)
    return F.coalesce(e["text"], F.to_json(e["value"]))


def is_valid_json(text: Column | str) -> Column:
    """True when the text parses as JSON, False when malformed, NULL for NULL."""
    c = _col(text)
    valid = F.when(F.octet_length(c) >= _LARGE, _is_whole(c)).otherwise(parse_json(c).isNotNull())
    return F.when(c.isNotNull(), valid)
