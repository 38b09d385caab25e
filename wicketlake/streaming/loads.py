"""Ingest files as they land and monitor daily load volumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    floor,
    unix_seconds,
    when,
)

from wicketlake.ingest import load, validate
from wicketlake.ingest.load import RawStore
from wicketlake.sources import downloads
from wicketlake.sources.tables import INGESTION_METADATA_TABLE
from wicketlake.storage.keyed_tables import KeyedTableSpec, KeyedTables
from wicketlake.streaming.runner import process_available_batches

QUARANTINE = "quarantine"
UNKNOWN_DATASET = "file name matches no dataset"

_QUARANTINE_SCHEMA = (
    "file_id bigint, fetch_id bigint, file_name string, source_url string, fetched_at timestamp, "
    "content binary, reason string"
)
_DAILY_LOAD_KEYS = ("dataset", "load_date")
_SECONDS_PER_DAY = 86_400


def ingest_landed_files(
    landed_files_df: DataFrame,
    store: RawStore,
    required_columns: validate.RequiredColumns = validate.REQUIRED_COLUMNS,
) -> None:
    """Load each valid file in a stream once; quarantine invalid files with content and a reason.

    Files are validated individually because the rest of a fetch may not have arrived yet. Each
    micro-batch commits its records, ingestion metadata and quarantined files atomically.
    """

    def process_batch(batch_df: DataFrame) -> None:
        files_df = downloads.from_table(batch_df)
        validation_df = validate.check_files(files_df, required_columns)
        status_df = load.assign_load_status(
            validation_df, store.table(INGESTION_METADATA_TABLE), unit="file_id"
        )
        staged = load.stage_new_files(store, files_df, status_df)

        reason = when(col("errors") == "", UNKNOWN_DATASET).otherwise(col("errors"))
        rejected_df = (
            status_df.filter(col("status") == load.BLOCKED)
            .join(read_quarantined_files(store), "file_id", "left_anti")
            .select("file_id", reason.alias("reason"))
        )
        locations = dict(staged.locations) if staged else {}
        if not rejected_df.isEmpty():
            locations[QUARANTINE] = store.tables.new_location(QUARANTINE)
            batch_df.join(rejected_df, "file_id").write.parquet(locations[QUARANTINE])
        store.commit(locations)

    process_available_batches(landed_files_df, store.tables.root, process_batch)


def read_quarantined_files(store: RawStore) -> DataFrame:
    """Return the quarantined files. Once fixed, they can be resubmitted for ingestion."""
    return store.tables.read(QUARANTINE, _QUARANTINE_SCHEMA)


def monitor_loads(raw_df: DataFrame, root: str) -> DataFrame:
    """Update and return record count, file count and latest load time per dataset and UTC day.

    ``raw_df`` is a stream of raw records with a ``dataset`` column. Results are stored at ``root``.
    The state store holds one running count per file and day, which gives exact file counts without
    retaining individual records.
    """
    table_specs = {
        "files": KeyedTableSpec(("load_date", "dataset", "file_hash")),
        "days": KeyedTableSpec(_DAILY_LOAD_KEYS),
    }
    tables = KeyedTables(raw_df.sparkSession, root, table_specs)

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = tables.stage("files", batch_df)
        existing_df = tables.lookup("files", updates_df, on=("load_date", "dataset"))
        files_df = existing_df.join(
            updates_df, [*_DAILY_LOAD_KEYS, "file_hash"], "left_anti"
        ).unionByName(updates_df)
        daily_stats_df = files_df.groupBy(*_DAILY_LOAD_KEYS).agg(
            F.sum("records").alias("records"),
            count("*").alias("files"),
            F.max("latest_loaded_at").alias("latest_loaded_at"),
        )
        tables.stage("days", daily_stats_df)
        tables.commit()

    utc_day = date_from_unix_date(floor(unix_seconds("loaded_at") / _SECONDS_PER_DAY))
    file_stats_df = raw_df.groupBy(
        "dataset", utc_day.alias("load_date"), "file_hash"
    ).agg(count("*").alias("records"), F.max("loaded_at").alias("latest_loaded_at"))
    process_available_batches(file_stats_df, root, process_batch, output_mode="update")
    return tables.read("days")
