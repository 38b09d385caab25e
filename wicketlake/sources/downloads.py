"""Read downloaded files into a DataFrame from a table or a folder.

Both sources produce the same schema, which all readers and ingestion steps expect:
``file_id``, ``fetch_id``, ``file_name``, ``source_url``, ``fetched_at``, ``content``, ``uri``,
``size``, ``file_hash``, ``file_format`` and ``dataset``. Missing files have a null ``size``.
Large files have a null ``content`` and are streamed from their ``uri``.
"""

from collections.abc import Sequence
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    current_timestamp,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from wicketlake.operators.combine import merge_on_keys, union_by_name
from wicketlake.sources.file_access import Storage
from wicketlake.sources.tables import DATASETS
from wicketlake.storage.folder import Folder

LARGE_FILE_BYTES = 32 << 20

_EXTENSION = r"\.([^.]*)\z"
_SCHEME_AND_HOST = r"^[^/:]+:(?://[^/]*)?"


def file_format(file_name: Column | str) -> Column:
    """Return the lowercase file extension without the leading dot."""
    return regexp_extract(lower(file_name), _EXTENSION, 1)


def dataset(file_name: Column | str) -> Column:
    """Infer the dataset from the file stem or its prefix (``teams_2024.csv``); null if unknown."""
    stem = regexp_replace(lower(file_name), _EXTENSION, "")
    prefix = substring_index(stem, "_", 1)
    return when(prefix.isin(*DATASETS), prefix)


def from_table(landed_files_df: DataFrame) -> DataFrame:
    """Add file metadata columns to a table that stores file bytes in ``content``."""
    return _with_format_and_dataset(
        landed_files_df.select(
            "*",
            lit(None).cast("string").alias("uri"),
            length("content").cast("bigint").alias("size"),
            sha2("content", 256).alias("file_hash"),
        )
    )


def from_folder(
    spark: SparkSession,
    folder: str,
    expected: Sequence[str] = (),
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read the files under ``folder``. Each subfolder is one fetch; top-level files form another.

    ``expected`` lists required relative paths; any that are absent are reported as missing files.
    If only Spark supports the file system, large files are loaded into ``content`` as well.
    """
    uri = Folder(spark, folder).uri()
    root = unquote(urlparse(uri).path).rstrip("/") + "/"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )

    def to_relative_path(path: Column | str) -> Column:
        absolute_path = regexp_replace(path, _SCHEME_AND_HOST, "")
        return substr(absolute_path, lit(len(root) + 1)).alias("relative_path")

    metadata_cols = (
        to_relative_path("path"),
        col("_metadata.file_path").alias("uri"),
        col("length").alias("size"),
        col("modificationTime").alias("fetched_at"),
    )

    # Metadata-only filters are pushed down to the file listing, before any content is read.
    is_large = (col("_metadata.file_size") > large_file_bytes) & lit(
        Storage.reaches(uri)
    )
    inline_files_df = files_df.filter(~is_large).select(
        *metadata_cols, "content", sha2("content", 256).alias("file_hash")
    )
    large_files_df = files_df.filter(is_large).select(
        *metadata_cols,
        _stored_file_hash(Storage.of(spark), "_metadata.file_path").alias("file_hash")
    )

    # Spark's scan skips zero-byte files, so recover them from its file listing.
    decoded_uri = url_decode(replace("value", lit("+"), lit("%2B")))
    listed_df = _listed_uris(files_df).select(
        to_relative_path(decoded_uri), lit(0).cast("bigint").alias("size")
    )
    expected_df = spark.range(1).select(
        explode(lit(list(expected)).cast("array<string>")).alias("relative_path")
    )
    empty_or_missing_df = (
        merge_on_keys([listed_df, expected_df], ["relative_path"])
        .join(files_df.select(*metadata_cols), "relative_path", "left_anti")
        .withColumn("fetched_at", current_timestamp())
    )

    return _with_format_and_dataset(
        union_by_name([inline_files_df, large_files_df, empty_or_missing_df]).select(
            xxhash64("relative_path").alias("file_id"),
            xxhash64(regexp_extract("relative_path", "^([^/]*)/", 1)).alias("fetch_id"),
            substring_index("relative_path", "/", -1).alias("file_name"),
            col("uri").alias("source_url"),
            "fetched_at",
            "content",
            "uri",
            "size",
            "file_hash",
        )
    )


def _stored_file_hash(storage: Storage, uri_col: str) -> Column:
    def hash_files(uris: pa.Array) -> pa.Array:
        return pa.array(map(storage.file_hash, uris.to_pylist()), pa.string())

    return arrow_udf(hash_files, "string")(uri_col)


def _listed_uris(files_df: DataFrame) -> DataFrame:
    """Return a scan's input file URIs as a ``value`` column, without moving them out of the JVM."""
    spark = files_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def _with_format_and_dataset(files_df: DataFrame) -> DataFrame:
    return files_df.withColumns(
        {"file_format": file_format("file_name"), "dataset": dataset("file_name")}
    )
