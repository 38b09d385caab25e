"""Read the input tables, each stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

DATASETS = ("matches", "deliveries", "players", "teams")
RAW_TABLES = {dataset: f"raw_{dataset}" for dataset in DATASETS}
INGESTION_METADATA_TABLE = "ingestion_metadata"

RAW_SCHEMA = (
    "record_id string, source_file string, file_hash string, raw_payload string, "
    "loaded_at timestamp"
)
SCHEMAS = {
    **dict.fromkeys(RAW_TABLES.values(), RAW_SCHEMA),
    INGESTION_METADATA_TABLE: (
        "file_hash string, dataset_name string, source_file string, source_url string, "
        "record_count bigint, loaded_at timestamp, load_status string"
    ),
    "landed_files": (
        "file_id bigint, fetch_id bigint, file_name string, source_url string, "
        "fetched_at timestamp, content binary"
    ),
    "team_renames": "old_name string, new_name string",
}

TableSource = Callable[[str], DataFrame]
"""A callable that returns an input table by name."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def earlier_loads(data_dir: str) -> dict[str, str]:
    """Return the paths of the raw tables and the ingestion metadata table, keyed by table name."""
    return {
        table: table_path(data_dir, table)
        for table in (*RAW_TABLES.values(), INGESTION_METADATA_TABLE)
    }


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    # The streaming source treats a plain path as a directory; a glob also matches a single file.
    pattern = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
