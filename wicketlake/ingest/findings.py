"""Report why each file failed validation, down to the archive member, record or column.

Only the files that failed are decoded again.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    is_valid_utf8,
    isnull,
    lit,
    when,
)

from wicketlake.ingest.inspection import inspect
from wicketlake.ingest.validate import REQUIRED_COLUMNS, RequiredColumns
from wicketlake.operators.combine import union_by_name
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.session import decoding_batches
from wicketlake.sources.records import FORMATS
from wicketlake.storage.scratch import working_copy
from wicketlake.storage.warehouse import Layer, Warehouse

MESSAGES = {
    "missing": "the file does not exist",
    "empty": "the file has no bytes",
    "unknown_format": "the file is not named .zip, .json or .csv",
    "broken_archive": "the archive or one of its JSON members cannot be unpacked",
    "no_json_members": "the archive has no JSON member",
    "not_utf8": "the text is not UTF-8",
    "invalid_json": "the text is not one valid JSON value",
    "invalid_csv": "the text is not a table under one header",
    "not_an_object": "the record is not a JSON object",
    "no_data": "the file has no records, or none with a column",
    "missing_column": "this column is required, and no record has it",
    "duplicate_record": "the record repeats an earlier one",
}


def report(
    warehouse: Warehouse,
    files: DataFrame,
    checked_files: DataFrame,
    required: RequiredColumns = REQUIRED_COLUMNS,
) -> DataFrame:
    """Write one row per ``problem`` in each failed file, with its ``subject`` and ``detail``.

    A file-level error suppresses the file's other findings. Otherwise, every unreadable record is
    identified by member name or position. Only readable files are checked for missing columns and
    duplicates.
    """
    failed_files = files.join(
        checked_files.filter("errors != ''"), "file_id", "left_semi"
    )
    with (
        decoding_batches(files.sparkSession),
        working_copy(inspect(failed_files).drop("filled")) as records,
        working_copy(_find_file_errors(failed_files, records)) as file_status,
    ):
        records_with_status = records.join(file_status, "file_id")
        readable_files = file_status.filter("is_readable")
        finding_dfs = [
            _to_findings(file_status, col("file_fault")),
            _to_findings(
                records_with_status.filter("file_fault IS NULL"),
                col("fault"),
                "record_id",
            ),
            _to_findings(readable_files.filter("NOT has_data"), lit("no_data")),
            _to_findings(
                _find_missing_columns(readable_files, records, required),
                lit("missing_column"),
                "name",
            ),
            _to_findings(
                _find_duplicates(records_with_status.filter("is_readable")),
                lit("duplicate_record"),
                "record_id",
            ),
        ]
        distinct_findings = (
            union_by_name(finding_dfs).filter("problem IS NOT NULL").distinct()
        )
        message = create_map(*map(lit, chain(*MESSAGES.items())))[col("problem")]
        reason = when(col("problem") == "invalid_csv", col("reason"))
        detail = concat_ws(": ", "subject", message, reason).alias("detail")
        findings = distinct_findings.join(file_status, "file_id").select(
            "file_id", "fetch_id", "file_name", "problem", "subject", detail
        )
        description = "What is at fault in each file that failed the last validation."
        return warehouse.replace(
            Layer.AUDIT, "validation_findings", findings, description
        )


def _to_findings(
    df: DataFrame, problem: Column, subject_column: str | None = None
) -> DataFrame:
    subject = col(subject_column) if subject_column else lit(None).cast("string")
    return df.select("file_id", problem.alias("problem"), subject.alias("subject"))


def _find_file_errors(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per file, with its file-level error, if any, in ``file_fault``."""
    is_file_level = ~col("is_record") | (col("fault") == "broken_archive")
    summaries = records.groupBy("file_id").agg(
        F.min(when(is_file_level, col("fault"))).alias("file_fault"),
        F.min("problem").alias("reason"),
        (count_if(col("is_record") & (array_size("columns") > 0)) > 0).alias(
            "has_data"
        ),
    )
    is_archive = col("file_format") == "zip"
    precheck_error = (
        when(isnull("size"), "missing")
        .when(col("size") == 0, "empty")
        .when(~col("file_format").isin(*FORMATS).eqNullSafe(True), "unknown_format")
        .when(~is_archive & ~is_valid_utf8(col("content").cast("string")), "not_utf8")
    )
    no_members_error = when(is_archive & isnull("has_data"), "no_json_members")
    return (
        files.withColumn("by_bytes", precheck_error)
        .drop("content")
        .join(summaries, "file_id", "left")
        .withColumn("file_fault", coalesce("by_bytes", "file_fault", no_members_error))
        .withColumn("is_readable", isnull("file_fault") & isnull("reason"))
    )


def _find_missing_columns(
    files: DataFrame, records: DataFrame, required: RequiredColumns
) -> DataFrame:
    """Return ``file_id`` and ``name`` for required columns absent from all of a file's records."""
    names = [
        when(col("dataset") == dataset, name)
        for dataset in required
        for name in required[dataset]
    ]
    expected = files.select(
        "file_id", explode(array(*names).cast("array<string>")).alias("name")
    )
    actual = records.select("file_id", explode("columns").alias("name")).distinct()
    return expected.dropna().join(actual, ["file_id", "name"], "left_anti")


def _find_duplicates(records: DataFrame) -> DataFrame:
    """Return archive members that share a name, and other records that duplicate an earlier one."""
    dedup_keys = ["file_id", "fingerprint"]
    position = col("record_id").try_cast("bigint")
    groups = records.groupBy(dedup_keys).agg(
        F.min(position).alias("first"), count("*").alias("times")
    )
    should_report = (col("file_format") == "zip") | (position > col("first"))
    return left_join_lookup(records, groups, dedup_keys).filter(
        (col("times") > 1) & should_report
    )
