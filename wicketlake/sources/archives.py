"""Read ZIP archives of JSON documents.

One task splits each archive into its still-compressed members, which are then repartitioned and
decompressed. This lets many tasks decode a single large archive in parallel and reduces the
shuffle to about 1/15 of the uncompressed size.
"""

import copy
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, isnull, lit, when

from wicketlake.functions.payload import decoded
from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.functions.strict_json import is_json
from wicketlake.operators.expand import expand
from wicketlake.sources.file_access import Storage

register_pickle_by_value(__name__)

# Spark's row size limit. A larger member fails the job with an error giving its name and size.
MAX_ROW_BYTES = 2**31 - 2**16

# Exceptions zipfile raises for corrupt data, encryption or unsupported compression methods.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MEMBER = (
    "record_id string, data binary, is_deflated boolean, length bigint, checksum bigint"
)


def members(files: DataFrame) -> DataFrame:
    """Return one row per JSON member, with its name as ``record_id`` and text as ``raw_payload``.

    The payload is null if the member cannot be decompressed or is not UTF-8. An invalid or
    truncated archive produces one row with a null name and payload. Other input columns are
    preserved. ``is_unpacked`` distinguishes invalid UTF-8 from corrupt data.
    """
    extract_fn = partial(_extract_members, Storage.of(files.sparkSession))
    compressed = expand(
        files, ["content", "uri"], extract_fn, _MEMBER, also=["file_name"]
    )
    rebalanced = compressed.hint("rebalance", "file_id", "record_id")
    input_cols = ["data", "is_deflated", "length", "checksum"]
    decompressed = expand(rebalanced, input_cols, _inflate, "raw_payload binary")
    data = col("raw_payload")
    return decompressed.withColumns(
        {"is_unpacked": data.isNotNull(), "raw_payload": decoded(data)}
    )


def decode(files: DataFrame) -> DataFrame:
    """Decode the JSON members, reporting any validation error in the ``problem`` column."""
    return members(files).withColumn("problem", member_problem()).drop("is_unpacked")


@cache
def member_problem() -> Column:
    return (
        when(isnull("record_id"), lit("not a whole ZIP archive"))
        .when(
            isnull("raw_payload"), concat("record_id", lit(" is damaged or not UTF-8"))
        )
        .when(
            ~is_json(col("raw_payload")), concat("record_id", lit(" is not valid JSON"))
        )
    )


def record_count(storage: Storage, content: Column, uri: Column) -> Column:
    """Count the JSON members without decoding them, returning null for a corrupt archive."""

    def count_batch(contents: pa.Array, uris: pa.Array) -> pa.Array:
        counts = map(
            partial(_count_json_members, storage),
            contents.to_pylist(),
            uris.to_pylist(),
        )
        return pa.array(counts, pa.int64())

    return arrow_udf(count_batch, "bigint")(content, uri)


def _json_names(archive: zipfile.ZipFile) -> list[str]:
    return [name for name in archive.namelist() if name.lower().endswith(".json")]


def _extract_members(
    storage: Storage, content: bytes | None, uri: str | None, file: str
) -> Iterator[dict]:
    with storage.open(content, uri) as stream:
        try:
            archive = zipfile.ZipFile(stream)
        except _DAMAGE:
            yield {"record_id": None}
            return
        for name in _json_names(archive):
            member = archive.getinfo(name)
            if (
                member.file_size > MAX_ROW_BYTES
                and _measure_member_size(archive, member) > MAX_ROW_BYTES
            ):
                raise OverflowError(
                    f"{name} in {file} has {member.file_size} bytes: over one row"
                )
            yield {
                "record_id": name,
                "length": member.file_size,
                **_read_compressed_member(archive, member),
            }


def _measure_member_size(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> int:
    """Count decompressed bytes to distinguish an oversized member from a corrupt size field."""
    try:
        with archive.open(member) as stream:
            return sum(map(len, iter(partial(stream.read, 1 << 20), b"")))
    except _DAMAGE:
        return 0


def _read_compressed_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> dict:
    is_deflated = member.compress_type == zipfile.ZIP_DEFLATED
    entry = copy.copy(member)
    if is_deflated:
        # Reading the member as ZIP_STORED returns its raw compressed bytes.
        entry.compress_type = zipfile.ZIP_STORED
        entry.file_size = member.compress_size
        entry.CRC = None
    try:
        return {
            "data": archive.read(entry),
            "is_deflated": is_deflated,
            "checksum": member.CRC,
        }
    except _DAMAGE:
        return {"data": None}


def _inflate(
    data: bytes | None, is_deflated: bool, length: int, checksum: int
) -> Iterator[dict]:
    """Decompress a member. Data exceeding its declared length is corrupt and fails the checksum."""
    try:
        if is_deflated:
            max_length = min(length, MAX_ROW_BYTES)
            data = zlib.decompressobj(-zlib.MAX_WBITS).decompress(data, max_length + 1)
    except zlib.error:
        data = None
    yield {
        "raw_payload": (
            data if data is not None and zlib.crc32(data) == checksum else None
        )
    }


def _count_json_members(
    storage: Storage, content: bytes | None, uri: str | None
) -> int | None:
    with storage.open(content, uri) as stream:
        try:
            return len(_json_names(zipfile.ZipFile(stream)))
        except _DAMAGE:
            return None
