"""Decode downloaded files of any supported format into raw records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from wicketlake.operators.combine import union_by_name
from wicketlake.sources import archives, csv_files, json_files

_DECODERS = {"zip": archives.decode, "json": json_files.decode, "csv": csv_files.decode}
FORMATS = tuple(_DECODERS)


def filter_by_format(files_df: DataFrame, file_format: str) -> DataFrame:
    return files_df.filter(col("file_format") == file_format)


def decode(files_df: DataFrame, formats: Iterable[str] = FORMATS) -> DataFrame:
    """Decode files into ``record_id``, ``raw_payload`` and ``problem``, plus the file's columns.

    Each file is decoded once. A file is unreadable if any of its rows has a non-null ``problem``.
    """
    return union_by_name(
        _DECODERS[fmt](filter_by_format(files_df, fmt)) for fmt in formats
    )


def get_decode_errors(decoded_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``file_name`` and one ``problem`` for each unreadable file."""
    errors_df = decoded_df.filter(isnotnull("problem"))
    return errors_df.groupBy("file_id", "file_name").agg(
        F.min("problem").alias("problem")
    )


def get_decoded_records(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(isnotnull("record_id")).drop("problem")


def find_unreadable_files(
    files_df: DataFrame, formats: Iterable[str] = FORMATS
) -> DataFrame:
    """Decode files in the given formats and return one error row per unreadable file."""
    projected_df = files_df.select(
        "file_id", "file_name", "file_format", "content", "uri"
    )
    return get_decode_errors(decode(projected_df, formats))


def read(readable_files_df: DataFrame, formats: Iterable[str] = FORMATS) -> DataFrame:
    """Read records from files confirmed readable by ``find_unreadable_files`` or validation."""
    return get_decoded_records(decode(readable_files_df, formats))
