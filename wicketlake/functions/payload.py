"""Parse JSON payloads into typed columns, tolerating malformed source data.

A *shape* is the Spark schema of the fields to read. Its leaf types accept these values:

* ``string``: a JSON string, or the digits of a JSON integer.
* ``bigint``: a JSON number or a decimal string, rounded half away from zero.
* ``boolean``: JSON ``true`` or ``false``.

Anything else is null: a missing field, a type mismatch, or any field of a payload that is not
valid JSON. An invalid value does not affect other values, and array positions are preserved.

Size alone never causes valid JSON to be read as null. If a payload exceeds the variant size or
depth limit and also has a mistyped array or object, the job fails with an error naming the record.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exists,
    inline,
    lit,
    map_values,
    nullif,
    raise_error,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wicketlake.functions.strict_json import (
    LONG_KEY_PLACEHOLDER,
    is_object,
    parse_strict_json,
    replace_long_keys,
)

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# Matches an array, object, boolean or float that from_json has serialized into a string field.
_SERIALIZED_JSON_PATTERN = r"^(?:[\[{]|(?:true|false|-?[0-9]+[.eE][-+0-9eE]+)\z)"

# Variant types accepted as strings. Integers beyond 64 bits are stored as wide decimals.
_TEXT_TYPES_PATTERN = r"^(?:STRING|BIGINT|DECIMAL\((?:19|[23][0-9]),0\))\z"

# Variants are built recursively, so limit the depth to avoid a stack overflow.
_MAX_VARIANT_DEPTH = 500
_OBJECT_START_PATTERN = r"^[ \t\r\n]*\{"


def decoded(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def clean_text(value: Column | str) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null."""
    return nullif(trim(value), lit(""))


def parse_rounded_integer(text: Column) -> Column:
    """Parse a decimal string as a bigint, rounding half away from zero. Other text becomes null."""
    return when(_is_decimal(text), _round_to_bigint(text))


def with_payload_fields(
    df: DataFrame, shape: str, payload: str = "raw_payload"
) -> DataFrame:
    """Add one column for each top-level field of the struct type ``shape``.

    The fields are produced by a generator expression, which stops the optimizer from inlining the
    parse into each filter that uses them. Every payload is therefore parsed only once.
    """
    id_columns = tuple(
        name for name in ("record_id", "match_id", "source_file") if name in df.columns
    )
    return df.select("*", inline(array(_read(payload, shape, id_columns))))


@cache
def _read(payload: str, shape: str, names: tuple[str, ...]) -> Column:
    """Parse directly into ``shape``, falling back to variant casts for nonconforming payloads.

    Casting variants costs several times as much as parsing, so conforming payloads skip it.
    """
    text = col(payload)
    data_type = DataType.fromDDL(shape)
    variant_schema = _with_variant_leaves(data_type)
    parsed = parse_strict_json(
        text, data_type, lambda x: _may_contain_serialized_json(x, data_type)
    )
    fallback = transform(
        array(parse_strict_json(text, VariantType(), max_depth=_MAX_VARIANT_DEPTH)),
        lambda variant: when(
            variant.isNotNull(), variant.try_cast(variant_schema)
        ).when(
            text.rlike(_OBJECT_START_PATTERN),
            _parse_per_leaf(text, variant_schema, names),
        ),
    )
    return coalesce(
        parsed, transform(fallback, lambda x: _cast_variant_leaves(x, data_type))[0]
    )


def _parse_per_leaf(
    text: Column, variant_schema: DataType, names: tuple[str, ...]
) -> Column:
    """Parse a payload too large or deep for one variant, leaf by leaf. Invalid JSON is null."""

    def has_replaced_key(value: Column) -> Column:
        return value.cast("string").contains(LONG_KEY_PLACEHOLDER)

    def parse_or_raise(sanitized: Column) -> Column:
        message = concat_ws(
            " ", lit("Irregular JSON beyond the parser's limits in"), *names
        )
        value = coalesce(
            parse_strict_json(sanitized, variant_schema, has_replaced_key),
            raise_error(message),
        )
        return when(is_object(sanitized), value)

    return transform(array(replace_long_keys(text)), parse_or_raise)[0]


def _may_contain_serialized_json(value: Column, data_type: DataType) -> Column:
    """Check whether any string leaf may have been coerced from a non-string JSON value."""
    match data_type:
        case StringType():
            starts_with_uppercase = value.between("A", "Z~")
            return ~starts_with_uppercase & value.rlike(_SERIALIZED_JSON_PATTERN)
        case ArrayType(elementType=inner):
            return exists(
                value, lambda element: _may_contain_serialized_json(element, inner)
            )
        case MapType(valueType=inner):
            return _may_contain_serialized_json(map_values(value), ArrayType(inner))
        case StructType(fields=fields):
            return reduce(
                or_,
                (
                    _may_contain_serialized_json(value[f.name], f.dataType)
                    for f in fields
                ),
            )
    return lit(False)


def _with_variant_leaves(data_type: DataType) -> DataType:
    match data_type:
        case ArrayType(elementType=inner):
            return ArrayType(_with_variant_leaves(inner))
        case MapType(valueType=inner):
            return MapType(StringType(), _with_variant_leaves(inner))
        case StructType(fields=fields):
            return StructType(
                [StructField(f.name, _with_variant_leaves(f.dataType)) for f in fields]
            )
    return VariantType()


def _cast_variant_leaves(value: Column, data_type: DataType) -> Column:
    """Cast the variant leaves of ``value`` to match ``data_type``, using this module's rules."""
    match data_type:
        case StringType():
            return when(
                schema_of_variant(value).rlike(_TEXT_TYPES_PATTERN),
                value.cast("string"),
            )
        case LongType():
            text = value.cast("string")
            has_exponent = schema_of_variant(value) == "DOUBLE"
            return when(has_exponent | _is_decimal(text), _round_to_bigint(text))
        case BooleanType():
            return when(schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))
        case ArrayType(elementType=inner):
            return transform(
                value, lambda element: _cast_variant_leaves(element, inner)
            )
        case MapType(valueType=inner):
            return transform_values(
                value, lambda _, element: _cast_variant_leaves(element, inner)
            )
        case StructType(fields=fields):
            return struct(
                *(
                    _cast_variant_leaves(value[f.name], f.dataType).alias(f.name)
                    for f in fields
                )
            )
    raise TypeError(f"A payload shape cannot hold {data_type.simpleString()}")


def _is_decimal(text: Column) -> Column:
    return text.rlike(rf"^ *{DECIMAL_PATTERN} *\z")


def _round_to_bigint(text: Column) -> Column:
    return text.try_cast("decimal(38,0)").try_cast("bigint")
