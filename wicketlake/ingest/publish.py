"""Publish downloaded files, byte for byte, to the raw zone."""

import re
import shutil
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, isnotnull, struct, when

from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.sources import archives, csv_files, json_files
from wicketlake.sources.file_access import Storage
from wicketlake.storage.editions import current_edition_path, replace_edition
from wicketlake.storage.folder import Folder
from wicketlake.storage.scratch import materialize

register_pickle_by_value(__name__)

MANIFEST = "_manifest"

_DESCRIPTION = (
    "file_id",
    "fetch_id",
    "file_name",
    "source_url",
    "fetched_at",
    "dataset",
)
_NOT_IN_A_NAME = re.compile(r"[/\\\x00]")
_LONGEST_NAME_BYTES = 255


def publish(files: DataFrame, raw_zone: str) -> DataFrame:
    """Publish each file whose records can be counted, and return a report on all files.

    Files are written to ``<raw_zone>/<fetch_id>/<file_id>/<file_name>`` to avoid name collisions
    within a fetch. Slashes in names become underscores, and names over the file system limit are
    truncated in the middle; the manifest records the full ``file_name`` and the ``stored_path``.

    Executors write to a temporary path and then move the file, so task retries are idempotent.
    Temporary files from failed tasks are deleted with the staging folder. The JSON manifest is
    written last, to a separate location, and replaces the previous version only once complete.
    """
    spark = files.sparkSession
    zone = Folder(spark, raw_zone)
    storage = Storage.of(spark)
    if not storage.reaches(zone.uri()):
        raise ValueError(f"Tasks cannot write single files to {raw_zone}")
    files_with_counts = files.withColumn("record_count", _record_count(storage))
    with zone.working_child("_drafts") as staging_dir:
        path = _store(storage, zone.uri(), staging_dir.uri(), isnotnull("record_count"))
        columns = (
            *_DESCRIPTION,
            "file_hash",
            "record_count",
            path.alias("stored_path"),
        )
        report = materialize(files_with_counts.select(*columns), "publication")
    is_published = isnotnull("stored_path")
    replace_edition(report.filter(is_published), f"{zone.path}/{MANIFEST}", "json")
    return report.withColumn("published", is_published).drop("stored_path")


def read_manifest(spark: SparkSession, raw_zone: str) -> DataFrame:
    return spark.read.json(current_edition_path(f"{raw_zone}/{MANIFEST}"))


def _record_count(storage: Storage) -> Column:
    def get_source_columns(file_format: str) -> list[Column]:
        matches_format = col("file_format") == file_format
        return [when(matches_format, col(column)) for column in ("content", "uri")]

    return coalesce(
        archives.record_count(storage, *get_source_columns("zip")),
        csv_files.record_count(storage, *get_source_columns("csv")),
        json_files.record_count(storage, *get_source_columns("json")),
    )


def _store(
    storage: Storage, zone_uri: str, staging_uri: str, should_write: Column
) -> Column:
    """Return a UDF column that writes the selected files and yields their zone-relative paths."""

    def write_batch(files: pa.Array) -> pa.Array:
        file_system, zone = storage.locate(zone_uri)
        _, staging_dir = storage.locate(staging_uri)

        def write_file(file: dict) -> str:
            temp_path = f"{staging_dir}/{uuid4().hex}"
            with (
                storage.open(file["content"], file["uri"]) as source,
                file_system.open_output_stream(temp_path) as target,
            ):
                shutil.copyfileobj(source, target)
            path = f"{file['fetch_id']}/{file['file_id']}/{_sanitize_file_name(file['file_name'])}"
            location = f"{zone.rstrip('/')}/{path}"
            file_system.create_dir(location.rpartition("/")[0])
            file_system.move(temp_path, location)
            return path

        return pa.array(
            [file and write_file(file) for file in files.to_pylist()], pa.string()
        )

    file = when(
        should_write, struct("fetch_id", "file_id", "file_name", "content", "uri")
    )
    # Marked nondeterministic so that the optimizer does not duplicate or reorder the writes.
    return arrow_udf(write_batch, "string").asNondeterministic()(file)


def _sanitize_file_name(file_name: str) -> str:
    """Prevent path traversal and truncate long names, keeping the dataset name and extension."""
    name = _NOT_IN_A_NAME.sub("_", file_name)
    return (
        name
        if len(name.encode()) <= _LONGEST_NAME_BYTES
        else f"{name[:30]}...{name[-30:]}"
    )
