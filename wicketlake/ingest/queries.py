"""Ingestion jobs that run against a folder of input tables.

Jobs never write to their input folder. Output tables and files go to the ``into`` warehouse or the
``root`` folder, defaulting to scratch space.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wicketlake.ingest import audit, findings, inspection, load, publish, validate
from wicketlake.ingest.history import MatchArchive
from wicketlake.ingest.load import RawStore
from wicketlake.ingest.validate import REQUIRED_COLUMNS, RequiredColumns
from wicketlake.operators.combine import merge_on_keys, union_by_name
from wicketlake.sources import downloads, records
from wicketlake.sources.tables import (
    DATASETS,
    INGESTION_METADATA_TABLE,
    RAW_TABLES,
    earlier_loads,
    read_table,
    table_path,
)
from wicketlake.storage.scratch import materialize, scratch_folder
from wicketlake.storage.warehouse import Layer, Warehouse

_log = logging.getLogger(__name__)


def read_archive_records(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    into: Warehouse | None = None,
) -> DataFrame:
    """Read one raw record per JSON member from the ZIP archives (landed, or in ``folder``)."""
    raw_records = _read(_read_downloads(spark, data_dir, folder), "zip", into)
    return raw_records.select("file_id", "record_id", "file_hash", "raw_payload")


def read_json_records(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    into: Warehouse | None = None,
) -> DataFrame:
    """Read one raw record per element or document from JSON files (landed, or in ``folder``)."""
    return _with_field_count(
        _read(_read_downloads(spark, data_dir, folder), "json", into)
    )


def read_csv_records(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    into: Warehouse | None = None,
) -> DataFrame:
    """Read one raw record per data row from the CSV files (landed, or in ``folder``)."""
    return _with_field_count(
        _read(_read_downloads(spark, data_dir, folder), "csv", into)
    )


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable ZIP, JSON and CSV files with their failure reasons."""
    return records.find_unreadable_files(_read_downloads(spark, data_dir))


def raw_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's observed columns and the number of records that populate each."""
    return inspection.file_columns(_read_downloads(spark, data_dir))


def publish_raw_zone(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the landed files and return each file's dataset, hash and record count."""
    return publish.publish(
        _read_downloads(spark, data_dir), root or scratch_folder(spark, "raw-zone")
    )


def validate_raw_files(
    spark: SparkSession,
    data_dir: str,
    required: RequiredColumns = REQUIRED_COLUMNS,
    raise_on_errors: bool = False,
    into: Warehouse | None = None,
) -> DataFrame:
    """Return each landed file's validation errors and whether its fetch passed validation."""
    checked_files = validate.check_files(_read_downloads(spark, data_dir), required)
    gate = validate.report(into or Warehouse.temporary(spark), checked_files)
    return (gate.require() if raise_on_errors else gate.report).drop("detail")


def validation_findings(
    spark: SparkSession,
    data_dir: str,
    required: RequiredColumns = REQUIRED_COLUMNS,
    into: Warehouse | None = None,
) -> DataFrame:
    """Report the offending member, record or column in each failed file, for upstream fixes."""
    files = _read_downloads(spark, data_dir)
    warehouse = into or Warehouse.temporary(spark)
    checked_files = validate.check_files(files, required)
    validate.report(warehouse, checked_files)
    return findings.report(warehouse, files, checked_files, required).drop("detail")


def load_raw_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the landed files that are not yet in the ledger and return each file's load status."""
    files = _read_downloads(spark, data_dir)
    root = root or scratch_folder(spark, "raw")
    store = RawStore(
        spark,
        root,
        {INGESTION_METADATA_TABLE: table_path(data_dir, INGESTION_METADATA_TABLE)},
    )
    return load.load(store, files, validate.check_files(files))


def load_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate crash recovery: abort a load just before its commit, retry it, then run it again.

    Return the visible row count of each raw table before the load, after the abort and at the end.
    Every attempt and every reader reopens the tables from storage, with no shared table state.
    """
    root = root or scratch_folder(spark, "raw")
    files = _read_downloads(spark, data_dir)
    checked_files = validate.check_files(files)

    aborted_store = RawStore(spark, root, earlier_loads(data_dir))
    counts_before = _row_counts(RawStore(spark, root), "rows_before")
    load.stage_new_files(
        aborted_store,
        files,
        load.assign_load_status(
            checked_files, aborted_store.table(INGESTION_METADATA_TABLE)
        ),
    )
    counts_after_abort = _row_counts(RawStore(spark, root), "rows_after_stop")

    load.load(RawStore(spark, root), files, checked_files)
    load.load(RawStore(spark, root), files, checked_files)

    final_store = RawStore(spark, root)
    ledger_counts = (
        final_store.table(INGESTION_METADATA_TABLE)
        .filter(col("dataset_name").isin(*DATASETS))
        .groupBy(col("dataset_name").alias("dataset"))
        .agg(count("*").alias("ledger_rows"))
    )
    counts = [
        counts_before,
        counts_after_abort,
        _row_counts(final_store, "rows_after"),
        ledger_counts,
    ]
    return merge_on_keys(counts, ["dataset"]).fillna(0)


def compact_match_copies(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive the raw match history with deduplicated payloads and return per-version stats."""
    archive = MatchArchive(spark, root or scratch_folder(spark, "match-archive"))
    archive.replace(read_table(spark, data_dir, "raw_matches"))
    return archive.versions()


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the raw tables to find missing, unrecorded or miscounted files."""
    return audit.reconcile_ledger(partial(read_table, spark, data_dir))


def payload_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in the match documents to detect schema drift."""
    return audit.profile_paths(read_table(spark, data_dir, "raw_matches"))


def _read_downloads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    if folder is not None:
        return downloads.from_folder(spark, folder)
    return downloads.from_table(read_table(spark, data_dir, "landed_files"))


def _read(files: DataFrame, file_format: str, into: Warehouse | None) -> DataFrame:
    """Decode a format's files once, report unreadable files and return records from the rest."""
    inputs = files.select(
        "file_id", "file_name", "file_hash", "file_format", "content", "uri"
    )
    decoded = materialize(records.decode(inputs, [file_format]), "decoded")
    warehouse = into or Warehouse.temporary(files.sparkSession)
    table = f"unreadable_{file_format}_files"
    unreadable = warehouse.replace(
        Layer.AUDIT,
        table,
        records.get_decode_errors(decoded),
        "Files that gave no records because they could not be read.",
    )
    _log.info(
        "Unreadable files are listed in %s/%s", warehouse.folder(Layer.AUDIT), table
    )
    return records.get_decoded_records(decoded).join(unreadable, "file_id", "left_anti")


def _with_field_count(raw_records: DataFrame) -> DataFrame:
    return raw_records.select("file_id", "record_id", "raw_payload", "field_count")


def _row_counts(store: RawStore, name: str) -> DataFrame:
    return union_by_name(
        store.table(table).agg(lit(dataset).alias("dataset"), count("*").alias(name))
        for dataset, table in RAW_TABLES.items()
    )
