"""Streaming jobs that incrementally read new files from a directory of input tables.

Each job processes all available data and returns its output table. Given the ``root`` of a
previous run, it resumes from that checkpoint; otherwise it starts in a new scratch directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wicketlake.ingest.audit import union_raw_tables
from wicketlake.ingest.load import RawStore
from wicketlake.sources.tables import (
    INGESTION_METADATA_TABLE,
    read_table,
    stream_table,
    table_path,
)
from wicketlake.storage.scratch import scratch_folder
from wicketlake.streaming import loads, matches, scores


def stream_file_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest landed files and return each new file's metadata record count and raw row count."""
    root = root or scratch_folder(spark, "raw")
    store = RawStore(
        spark,
        root,
        {INGESTION_METADATA_TABLE: table_path(data_dir, INGESTION_METADATA_TABLE)},
    )
    loads.ingest_landed_files(stream_table(spark, data_dir, "landed_files"), store)

    raw_row_counts = (
        union_raw_tables(store.table)
        .groupBy("file_hash")
        .agg(count("*").alias("raw_rows"))
    )
    return (
        store.table(INGESTION_METADATA_TABLE)
        .join(
            read_table(spark, data_dir, INGESTION_METADATA_TABLE),
            "file_hash",
            "left_anti",
        )
        .join(raw_row_counts, "file_hash", "left")
        .select("file_hash", "dataset_name", "source_file", "record_count", "raw_rows")
    )


def stream_current_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each match's current result, updated as new versions and corrections arrive."""
    return matches.maintain_results(
        stream_table(spark, data_dir, "raw_matches"),
        read_table(spark, data_dir, "team_renames"),
        root or scratch_folder(spark, "results"),
    )


def stream_team_standings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return season standings, retracting results that are superseded by corrections."""
    return matches.maintain_standings(
        stream_table(spark, data_dir, "raw_matches"),
        read_table(spark, data_dir, "team_renames"),
        root or scratch_folder(spark, "standings"),
    )


def stream_innings_scores(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return innings scores from the live feed, deduplicating resent and corrected ball events."""
    raw_deliveries = stream_table(spark, data_dir, "raw_deliveries")
    return scores.maintain_scores(
        raw_deliveries, root or scratch_folder(spark, "scores")
    )


def stream_load_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the record count, file count and latest load time per raw table and day."""
    raw_rows = union_raw_tables(partial(stream_table, spark, data_dir))
    return loads.monitor_loads(raw_rows, root or scratch_folder(spark, "load-monitor"))
