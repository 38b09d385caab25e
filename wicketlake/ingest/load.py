"""Load validated files into the raw tables, exactly once per content hash."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    raise_error,
    struct,
    try_parse_json,
    when,
)

from wicketlake.gate import Gate
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.session import decoding_batches
from wicketlake.sources import records
from wicketlake.sources.tables import (
    INGESTION_METADATA_TABLE,
    RAW_SCHEMA,
    RAW_TABLES,
    SCHEMAS,
)
from wicketlake.storage.folder import Folder
from wicketlake.storage.scratch import materialize
from wicketlake.storage.table_group import TableGroup

LOADED = "LOADED"
SKIPPED = "SKIPPED"
BLOCKED = "BLOCKED"


@dataclass(frozen=True)
class StagedLoad:
    """Records and ledger rows that are written but not visible to readers until committed."""

    locations: dict[str, str]
    ledger_rows: DataFrame


class RawStore:
    """The four raw tables and their ingestion ledger. Loads are append-only."""

    def __init__(
        self, spark: SparkSession, root: str, adopt: Mapping[str, str] | None = None
    ):
        """Open the tables at ``root``, creating them if absent.

        ``adopt`` maps table names to existing Parquet data. New tables are initialized with that
        data, which is read in place and never modified.
        """
        self.spark = spark
        self.tables = TableGroup(spark, root)
        if self.tables.version == 0:
            empty = {
                name: [] for name in (*RAW_TABLES.values(), INGESTION_METADATA_TABLE)
            }
            self.tables.commit(
                empty | {name: [path] for name, path in (adopt or {}).items()}
            )

    def table(self, name: str) -> DataFrame:
        return self.tables.read(name, SCHEMAS[name])

    def parsed(self, name: str) -> DataFrame:
        """Return a raw table with an added ``payload`` variant column for ad hoc path queries."""
        return self.table(name).withColumn("payload", try_parse_json("raw_payload"))

    def compact(self, name: str, skip: int = 0) -> None:
        """Compact a table's folders after the first ``skip`` into one to limit the folder count."""
        folders = self.tables.locations(name)
        location = self.tables.new_location(name)
        if len(folders) > skip + 1:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(*folders[skip:])
            df.write.parquet(location, compression="zstd")
            self.tables.commit({name: [*folders[:skip], location]})

    def stage(self, files: DataFrame, files_to_load: DataFrame) -> StagedLoad:
        """Stage records and ledger rows for ``files_to_load`` (validated, with distinct hashes)."""
        with decoding_batches(files.sparkSession):
            locations = self._stage_records(
                files.join(files_to_load, "file_id", "left_semi")
            )
        staged_records = self.spark.read.schema(RAW_SCHEMA).parquet(*locations.values())
        counts = staged_records.groupBy("file_hash").agg(
            count("*").alias("record_count")
        )
        locations[INGESTION_METADATA_TABLE] = self.tables.new_location(
            INGESTION_METADATA_TABLE
        )
        file_changed_error = raise_error(
            concat("file_name", lit(" changed after it was checked"))
        )
        files_to_load.join(counts, "file_hash", "left").select(
            "file_hash",
            col("dataset").alias("dataset_name"),
            col("file_name").alias("source_file"),
            "source_url",
            coalesce("record_count", file_changed_error).alias("record_count"),
            col("fetched_at").alias("loaded_at"),
            lit(LOADED).alias("load_status"),
        ).write.parquet(locations[INGESTION_METADATA_TABLE])
        ledger_rows = self.spark.read.schema(SCHEMAS[INGESTION_METADATA_TABLE]).parquet(
            locations[INGESTION_METADATA_TABLE]
        )
        return StagedLoad(locations, ledger_rows)

    def commit(self, locations: Mapping[str, str]) -> None:
        """Atomically append the staged folders to their tables."""
        self.tables.commit(
            {
                name: [*self.tables.locations(name), path]
                for name, path in locations.items()
            }
        )

    def _stage_records(self, files: DataFrame) -> dict[str, str]:
        """Decode and write all datasets in one pass. Return the folder of each table with rows."""
        location = self.tables.new_location("records")
        records.read(files.drop("fetch_id", "source_url", "size")).select(
            "dataset",
            "record_id",
            col("file_name").alias("source_file"),
            "file_hash",
            "raw_payload",
            col("fetched_at").alias("loaded_at"),
        ).write.parquet(location, partitionBy="dataset", compression="zstd")
        folders = {
            name: f"{location}/dataset={dataset}"
            for dataset, name in RAW_TABLES.items()
        }
        return {
            name: path
            for name, path in folders.items()
            if Folder(self.spark, path).exists()
        }


def assign_load_status(
    checked_files: DataFrame, ledger: DataFrame, unit: str = "fetch_id"
) -> DataFrame:
    """Add ``status`` to each file. Files with the same ``unit`` pass or fail together.

    ``BLOCKED``: a file in the unit has errors or no dataset. ``SKIPPED``: the ledger or an earlier
    unblocked file has the same content hash. ``LOADED``: the file is selected for loading.
    """
    is_invalid = (col("errors") != "") | isnull("dataset")
    unit_flags = checked_files.groupBy(unit).agg(
        bool_or(is_invalid).alias("is_blocked")
    )
    flagged_files = left_join_lookup(checked_files, unit_flags, [unit])
    sort_key = struct("fetch_id", "file_name", "file_id")
    new_files = (
        flagged_files.filter(~col("is_blocked"))
        .groupBy("file_hash")
        .agg(F.min(sort_key)["file_id"].alias("file_id"))
        .join(ledger, "file_hash", "left_anti")
        .select("file_id", lit(LOADED).alias("status"))
    )
    fallback_status = when(col("is_blocked"), BLOCKED).otherwise(SKIPPED)
    file_statuses = flagged_files.join(new_files, "file_id", "left").select(
        *checked_files.columns, coalesce("status", fallback_status).alias("status")
    )
    return materialize(file_statuses, "load-decisions")


def stage_new_files(
    store: RawStore, files: DataFrame, file_statuses: DataFrame
) -> StagedLoad | None:
    """Stage the files selected for loading, or return None if there are none."""
    files_to_load = file_statuses.filter(col("status") == LOADED)
    return None if files_to_load.isEmpty() else store.stage(files, files_to_load)


def load(store: RawStore, files: DataFrame, checked_files: DataFrame) -> DataFrame:
    """Load all new, unblocked files and return the load status of each file.

    All records and ledger rows are committed atomically. A load that fails before the commit
    leaves the tables unchanged and can safely be rerun.
    """
    file_statuses = assign_load_status(
        checked_files, store.table(INGESTION_METADATA_TABLE)
    )
    staged = stage_new_files(store, files, file_statuses)
    if staged:
        store.commit(staged.locations)
    ledger_rows = (
        staged.ledger_rows if staged else store.table(INGESTION_METADATA_TABLE).limit(0)
    )
    counts = ledger_rows.select(
        "file_hash", col("load_status").alias("status"), "record_count"
    )
    return file_statuses.join(counts, ["file_hash", "status"], "left").select(
        "file_id",
        "fetch_id",
        "file_name",
        "dataset",
        "file_hash",
        "status",
        coalesce("record_count", lit(0)).alias("records_loaded"),
    )


def blocked_files_gate(load_report: DataFrame) -> Gate:
    """Return a quality gate that fails if any file in the load report is blocked."""
    return Gate.over("file loads", load_report, col("status") == BLOCKED)
