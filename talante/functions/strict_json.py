"""Strict JSON parsing and validation for untrusted input.

Spark's JSON functions are lenient: they accept single quotes, ignore trailing content and coerce
numbers to strings. These expressions validate strictly and never raise.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Match non-string values read as strings. Spark renders a double overflow as a quoted "Infinity".
_NUMBER_PATTERN = r"-?[0-9]++(\.[0-9]++)?+([eE][+-]?[0-9]++)?+\z"
_AMBIGUOUS_VALUE_PATTERN = rf'^([\[{{"]|true\z|false\z|{_NUMBER_PATTERN})'


def parse(document: Column, schema: str) -> Column:
    """Parse the fields in `schema`, case-sensitively. Duplicate keys resolve to the last value."""
    return F.from_json(document, schema, _STRICT_OPTIONS)


def is_valid(document: Column) -> Column:
    """Check whether a string is exactly one JSON value. Returns false for null.

    The document is parsed as the first of two array elements, so trailing text is an error. The
    second is a sentinel, the document's hash, which it cannot forge by closing the array early.
    """
    sentinel = F.xxhash64(document).cast("string")
    wrapped = F.concat(F.lit("["), document, F.lit(","), sentinel, F.lit("]"))
    return F.slice(parse(wrapped, "array<string>"), 2, 2).eqNullSafe(F.array(sentinel))


def is_object(valid_document: Column) -> Column:
    """Check whether a valid JSON document is an object."""
    return valid_document.rlike(r"^\s*\{")


def string_or_null(value: Column, document: Column, *path: str) -> Column:
    """Return `value`, read as a string by `parse`, if it is a JSON string at `path`, else null.

    Read as strings, 5 and "5" are identical. Only ambiguous values are reparsed to check the type.
    """
    variant = _extract_variant(document, path)
    is_string = (F.schema_of_variant(variant) == "STRING") & (
        variant.try_cast("string") == value
    )
    return F.when(
        value.isNull() | ~value.rlike(_AMBIGUOUS_VALUE_PATTERN) | is_string, value
    )


def number_or_null(value: Column, document: Column, *path: str) -> Column:
    """Cast `value`, read as a string by `parse`, to double if it is a JSON number, else null."""
    is_number = F.schema_of_variant(_extract_variant(document, path)) != "STRING"
    return F.when(
        value.rlike(f"^{_NUMBER_PATTERN}") & is_number, value.try_cast("double")
    )


def _extract_variant(document: Column, path: tuple[str, ...]) -> Column:
    """Parse only the field at `path`, as a duplicate key in a variant breaks further parsing."""
    schema = reduce(
        lambda inner, key: f"struct<`{key}`: {inner}>", reversed(path), "variant"
    )
    return reduce(operator.getitem, path, parse(document, schema))
