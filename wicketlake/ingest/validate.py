"""Validate downloaded files before loading them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    isnull,
    lit,
    nullif,
    when,
)

from wicketlake.gate import Gate
from wicketlake.ingest.inspection import inspect
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.session import decoding_batches
from wicketlake.storage.scratch import materialize
from wicketlake.storage.warehouse import Layer, Warehouse

RequiredColumns = Mapping[str, Sequence[str]]

REQUIRED_COLUMNS: RequiredColumns = {
    "matches": ("innings",),
    "deliveries": ("match_id", "innings", "over", "ball"),
    "players": ("id",),
    "teams": ("id",),
}


def check_files(
    files: DataFrame, required: RequiredColumns = REQUIRED_COLUMNS
) -> DataFrame:
    """Return file metadata with validation ``errors`` (``''`` if valid), dropping ``content``.

    ``detail`` explains why a file is unreadable. Each file is decoded once, and the result is
    materialized for downstream steps.
    """
    content_errors = concat_ws(
        "; ",
        when((col("records") == 0) | ~col("has_columns"), "data is empty"),
        concat(lit("missing required columns: "), _missing_columns(required)),
        when(col("most_repeats") > 1, "completely duplicate records found"),
    )
    errors = (
        when(isnull("size"), "file does not exist")
        .when(col("size") == 0, "file is empty")
        .when(col("is_readable"), content_errors)
        .otherwise("unable to read data")
    )
    is_archive = col("file_format") == "zip"
    no_rows_reason = when(is_archive, "no JSON member").otherwise("unknown format")
    is_unreadable = (col("size") > 0) & ~col("is_readable").eqNullSafe(True)
    detail = when(is_unreadable, coalesce("problem", no_rows_reason))
    metadata = files.drop("content")
    checked_files = metadata.join(
        _summarize_files(files, required), "file_id", "left"
    ).select(*metadata.columns, errors.alias("errors"), detail.alias("detail"))
    with decoding_batches(files.sparkSession):
        return materialize(checked_files, "checked-files")


def report(warehouse: Warehouse, checked_files: DataFrame) -> Gate:
    """Write per-file and per-fetch results and return a quality gate that fails on any error."""
    is_valid = col("errors") == ""
    fetches = checked_files.groupBy("fetch_id").agg(
        bool_and(is_valid).alias("fetch_passed")
    )
    results = left_join_lookup(checked_files, fetches, ["fetch_id"]).select(
        "file_id", "fetch_id", "file_name", "errors", "fetch_passed", "detail"
    )
    audit_table = warehouse.replace(
        Layer.AUDIT,
        "file_validation",
        results,
        "What the last validation found in each file.",
    )
    return Gate.over("downloaded files", audit_table, ~is_valid)


def _summarize_files(files: DataFrame, required: RequiredColumns) -> DataFrame:
    """Aggregate inspection rows per file. Group by fingerprint first to limit large-file skew."""
    flags = {
        "has_columns": array_size("columns") > 0,
        **{
            flag: array_contains("columns", name)
            for name, flag in _presence_flag_columns(required).items()
        },
    }
    distinct_records = (
        inspect(files)
        .groupBy("file_id", "fingerprint")
        .agg(
            count_if("is_record").alias("repeats"),
            F.min("problem").alias("problem"),
            *(
                bool_or(value.eqNullSafe(True)).alias(flag)
                for flag, value in flags.items()
            ),
        )
    )
    return distinct_records.groupBy("file_id").agg(
        F.sum("repeats").alias("records"),
        F.max("repeats").alias("most_repeats"),
        F.min("problem").alias("problem"),
        F.min("problem").isNull().alias("is_readable"),
        *(bool_or(flag).alias(flag) for flag in flags),
    )


def _missing_columns(required: RequiredColumns) -> Column:
    """Return a file's missing required columns, sorted and comma-separated, or null if none."""

    def name_if_missing(name: str, flag: str) -> Column:
        datasets = [dataset for dataset, names in required.items() if name in names]
        return when(col("dataset").isin(datasets) & ~col(flag), name)

    missing = (
        name_if_missing(name, flag)
        for name, flag in _presence_flag_columns(required).items()
    )
    return nullif(concat_ws(", ", *missing), lit(""))


def _presence_flag_columns(required: RequiredColumns) -> dict[str, str]:
    """Map each required column, in sorted order, to the name of its presence flag column."""
    names = sorted(set().union(*required.values()))
    return {name: f"has_required_{index}" for index, name in enumerate(names)}
