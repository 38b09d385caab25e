"""Parse ZIP, JSON and CSV records into a common schema for profiling and validation."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    md5,
    when,
)
from pyspark.sql.types import MapType, StringType

from wicketlake.functions.json_values import digest, load_json
from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.functions.strict_json import parse_strict_json
from wicketlake.operators.combine import union_by_name
from wicketlake.sources import archives, csv_files, json_files
from wicketlake.sources.records import filter_by_format
from wicketlake.storage.scratch import materialize

register_pickle_by_value(__name__)

_FLAT_RECORD_SCHEMA = "columns array<string>, filled array<string>, fingerprint string"
_NOT_AN_OBJECT_SUFFIX = " is not a JSON object"


def inspect(files: DataFrame) -> DataFrame:
    """Return one row per record, or one row with ``is_record`` false for a file with no records.

    ``columns`` lists the record's columns and ``filled`` the populated ones. Records with the
    same ``fingerprint`` are duplicates. A file is readable if it has rows and none has an error
    message in ``problem``; archives without JSON members and files of unknown format yield no
    rows. ``fault`` is the error category, and ``record_id`` the member name or record position.
    """
    inspectors = {"zip": _inspect_archives, "json": _inspect_json, "csv": _inspect_csv}
    return union_by_name(
        inspector(
            filter_by_format(files, fmt).select(
                "file_id", "file_name", "content", "uri"
            )
        )
        for fmt, inspector in inspectors.items()
    )


def file_columns(files: DataFrame) -> DataFrame:
    """Return the columns of each readable file and the number of records that populate each."""
    # Most records in a file populate the same columns, so this aggregate is much smaller.
    column_sets = materialize(
        inspect(files)
        .groupBy("file_id", isnull("problem").alias("is_valid"), "columns", "filled")
        .agg(count_if("is_record").alias("records")),
        "layouts",
    )
    readable_files = (
        column_sets.groupBy("file_id")
        .agg(
            F.sum("records").alias("records"), bool_and("is_valid").alias("is_readable")
        )
        .filter("is_readable")
    )
    populated = when(
        array_contains("filled", col("column_name")), col("records")
    ).otherwise(0)
    return (
        column_sets.withColumn("column_name", explode("columns"))
        .groupBy("file_id", "column_name")
        .agg(F.sum(populated).alias("records_filled"))
        .join(readable_files, "file_id")
        .select("file_id", "column_name", "records", "records_filled")
    )


def _inspect_archives(files: DataFrame) -> DataFrame:
    """Inspect ZIP members, using top-level keys as columns and the member name as fingerprint.

    Only members that Spark's parser rejects, valid or not, fall back to parsing in Python.
    """
    fields = parse_strict_json(col("raw_payload"), MapType(StringType(), StringType()))
    parsed = archives.members(files).withColumn("fields", explode(array(fields)))
    non_null_entries = F.filter(
        map_entries("fields"), lambda entry: entry["value"].isNotNull()
    )
    unparsed = when(isnull("fields"), col("raw_payload"))
    parsed = parsed.withColumn(
        "flat", arrow_udf(_extract_top_level_fields, _FLAT_RECORD_SCHEMA)(unparsed)
    )
    columns = coalesce(array_distinct(map_keys("fields")), "flat.columns")
    error = coalesce(
        archives.member_problem(), concat("record_id", lit(_NOT_AN_OBJECT_SUFFIX))
    )
    error_category = (
        when(~col("is_unpacked"), "broken_archive")
        .when(isnull("raw_payload"), "not_utf8")
        .when(col("problem").endswith(_NOT_AN_OBJECT_SUFFIX), "not_an_object")
        .when(isnotnull("problem"), "invalid_json")
    )
    return parsed.withColumn("problem", when(columns.isNull(), error)).select(
        "file_id",
        "record_id",
        lit(True).alias("is_record"),
        "problem",
        error_category.alias("fault"),
        columns.alias("columns"),
        coalesce(non_null_entries["key"], "flat.filled").alias("filled"),
        col("record_id").alias("fingerprint"),
    )


def _inspect_csv(files: DataFrame) -> DataFrame:
    return csv_files.rows(files).select(
        "file_id",
        "record_id",
        isnotnull("record_id").alias("is_record"),
        "problem",
        _classify_parse_error("invalid_csv"),
        col("header").alias("columns"),
        F.filter("header", lambda _, index: get("cells", index) != "").alias("filled"),
        md5("raw_payload").alias("fingerprint"),
    )


def _inspect_json(files: DataFrame) -> DataFrame:
    """Inspect JSON records, unwrapping the ``data`` key if the document has one."""
    flattened = arrow_udf(_flatten_records, _FLAT_RECORD_SCHEMA)("raw_payload")
    non_object_error = concat(lit("record "), "record_id", lit(_NOT_AN_OBJECT_SUFFIX))
    error = coalesce("problem", when(isnull("flat.columns"), non_object_error))
    records = json_files.decode(files, unwrap="data").withColumn("flat", flattened)
    return records.withColumn("problem", error).select(
        "file_id",
        "record_id",
        isnotnull("record_id").alias("is_record"),
        "problem",
        _classify_parse_error("invalid_json"),
        "flat.*",
    )


def _classify_parse_error(default_category: str) -> Column:
    error = col("problem")
    return (
        when(error == "not UTF-8", "not_utf8")
        .when(error.endswith(_NOT_AN_OBJECT_SUFFIX), "not_an_object")
        .when(error.isNotNull(), default_category)
        .alias("fault")
    )


def _flatten_records(records: pa.Array) -> pa.Array:
    """Flatten and describe records in Python; Spark expressions cannot handle arbitrary nesting."""
    return _describe_records(records, _cells)


def _extract_top_level_fields(records: pa.Array) -> pa.Array:
    return _describe_records(records, dict.items)


def _describe_records(
    records: pa.Array, extract_fields: Callable[[dict], Iterable]
) -> pa.Array:
    def describe(record: str | None) -> dict:
        try:
            parsed = record and load_json(record)
        except ValueError:
            return {}
        if not isinstance(parsed, dict):
            return {}
        fields = dict(extract_fields(parsed))
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        return {
            # JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
            "columns": [name.encode(errors="backslashreplace") for name in fields],
            "filled": [
                name.encode(errors="backslashreplace") for name in non_null_fields
            ],
            "fingerprint": digest(non_null_fields).hex(),
        }

    names_type = pa.list_(pa.string())
    result_type = pa.struct(
        {"columns": names_type, "filled": names_type, "fingerprint": pa.string()}
    )
    return pa.array(list(map(describe, records.to_pylist())), result_type)


def _cells(record: dict) -> Iterator[tuple[str, Any]]:
    stack = [("", record)]
    while stack:
        prefix, fields = stack.pop()
        for key, value in fields.items():
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", value))
            else:
                yield prefix + key, value
