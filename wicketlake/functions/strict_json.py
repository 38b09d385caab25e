"""Make Spark's JSON parser accept exactly one standard JSON value, of any size.

By default, the parser stops after the first value and ignores trailing content. To detect this,
the text is wrapped in an array between two random sentinels that the input cannot predict. The
result has three elements with a sentinel at each end only if the text neither closed the array
nor added extra elements.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    exists,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

LONG_KEY_PLACEHOLDER = f"long{uuid4().hex}"
"""Placeholder that ``replace_long_keys`` substitutes for keys too long for the parser."""

_SENTINEL = f"seal{uuid4().hex}"
_UNLIMITED_DEPTH = str(2**31 - 1)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
    "maxStringLen": _UNLIMITED_DEPTH,
    "maxNumLen": _UNLIMITED_DEPTH,
}

# The only parser limit that is not configurable.
_MAX_KEY_LENGTH = 50_000
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_KEY_PATTERN = (
    rf'"{_STRING_CHAR_PATTERN}{{{_MAX_KEY_LENGTH // 2},}}+"(?=[ \t\r\n]*:)'
)
_UP_TO_LONG_KEY_PATTERN = rf'\G((?:[^"]++|(?!{_LONG_KEY_PATTERN})"{_STRING_CHAR_PATTERN}*+")*+){_LONG_KEY_PATTERN}'


def parse_strict_json(
    text: Column,
    schema: DataType,
    reject_if: Callable[[Column], Column] | None = None,
    max_depth: int | None = None,
) -> Column:
    """Parse exactly one JSON value using a struct, map or variant ``schema``.

    Returns null if parsing fails or ``reject_if`` is true for the parsed value.
    """

    def extract_value(envelope: Column) -> Column:
        value = get(envelope["values"], 1)
        is_valid = _is_valid_envelope(envelope, schema)
        if reject_if:
            is_valid &= ~reject_if(value).eqNullSafe(True)
        return when(
            is_valid,
            value.dropFields(_SENTINEL) if type(schema) is StructType else value,
        )

    # Wrap the result in an array so it can be validated and used without being parsed twice.
    return transform(array(_parse_envelope(text, schema, max_depth)), extract_value)[0]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value, without materializing it."""

    def is_single_value(candidate: Column) -> Column:
        # Only a single value is valid both as a field value and as the contents of an array.
        as_field = concat(lit('{"skipped":'), candidate, lit("}"))
        as_element = concat(lit('{"skipped":['), candidate, lit("]}"))
        return is_object(as_field) & is_object(as_element)

    return is_object(text) | exists(array(replace_long_keys(text)), is_single_value)


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. Keys must fit the parser's length limit."""

    def contains_single_object(envelope: Column) -> Column:
        return (
            _is_valid_envelope(envelope, StructType())
            & get(envelope["values"], 1).isNotNull()
        )

    return exists(array(_parse_envelope(text, StructType())), contains_single_object)


def replace_long_keys(text: Column) -> Column:
    sanitized = regexp_replace(
        text, _UP_TO_LONG_KEY_PATTERN, f'$1"{LONG_KEY_PLACEHOLDER}"'
    )
    return when(octet_length(text) > _MAX_KEY_LENGTH, sanitized).otherwise(text)


def _parse_envelope(
    text: Column, schema: DataType, max_depth: int | None = None
) -> Column:
    if type(schema) is StructType:
        schema = StructType(schema.fields[:]).add(_SENTINEL, "string")
    envelope_schema = StructType([StructField("values", ArrayType(schema))]).add(
        "rejected", "string"
    )
    sentinel = f'{{"{_SENTINEL}":""}}'
    wrapped = concat(lit(f'{{"values":[{sentinel},'), text, lit(f",{sentinel}]}}"))
    return from_json(
        wrapped,
        envelope_schema,
        _PARSER_OPTIONS | {"maxNestingDepth": str(max_depth or _UNLIMITED_DEPTH)},
    )


def _is_valid_envelope(envelope: Column, schema: DataType) -> Column:
    def is_sentinel(index: int) -> Column:
        element = get(envelope["values"], index)
        if type(schema) is VariantType:
            return try_variant_get(element, f"$.{_SENTINEL}", "string").isNotNull()
        return element[_SENTINEL].isNotNull()

    is_well_formed = envelope["rejected"].isNull() & (
        array_size(envelope["values"]) == 3
    )
    return is_well_formed & is_sentinel(0) & is_sentinel(2)
