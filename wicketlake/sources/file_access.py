"""File access from executor tasks, using Spark's own URIs and Hadoop configuration."""

import hashlib
import io
import string
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from wicketlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_READ_AHEAD_BYTES = 8 << 20

_S3_SCHEMES = ("s3", "s3a", "s3n")
_AZURE_SCHEMES = ("abfs", "abfss", "wasb", "wasbs")
_SCHEMES = ("file", "hdfs", "gs", *_S3_SCHEMES, *_AZURE_SCHEMES)

# Maps PyArrow S3 options to their Hadoop config names.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}
_SETTING_NAMES = rf"^fs\.(s3a\.(bucket\..+\.)?({'|'.join(_S3_OPTIONS.values())})|azure\.account\.key\..+)$"


class StorageError(Exception):
    """A storage failure that does not imply a corrupt file. The task fails and is retried."""


class _StoredFile(io.RawIOBase):
    """Distinguishes storage failures from the ``OSError`` that decoders raise for corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


@dataclass(frozen=True)
class Storage:
    """Opens Spark URIs through PyArrow, using the session's credentials and endpoints."""

    settings: dict[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "Storage":
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        return cls(dict(hadoop_conf.getValByRegex(_SETTING_NAMES)))

    @staticmethod
    def reaches(uri: str) -> bool:
        return urlparse(uri).scheme in _SCHEMES

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to a file system and path. Spark leaves non-ASCII characters unescaped."""
        parts = urlparse(uri)
        if parts.scheme in _S3_SCHEMES:
            bucket = parts.netloc
            return fs.S3FileSystem(**self._s3_options(bucket)), bucket + unquote(
                parts.path
            )
        if parts.scheme in _AZURE_SCHEMES:
            container, _, host = parts.netloc.partition("@")
            account_key = self.settings.get(f"fs.azure.account.key.{host}")
            azure_fs = fs.AzureFileSystem(
                host.partition(".")[0], account_key=account_key
            )
            return azure_fs, container + unquote(parts.path)
        return fs.FileSystem.from_uri(quote(uri, safe=string.punctuation))

    def open(self, content: bytes | None, uri: str | None) -> BinaryIO:
        """Open a seekable stream over ``content`` if present, otherwise the file at ``uri``."""
        if content is not None or uri is None:
            return io.BytesIO(content or b"")
        try:
            file_system, path = self.locate(uri)
            file = file_system.open_input_file(path)
        except (OSError, ValueError) as error:
            raise StorageError(f"Cannot open {uri}") from error
        return io.BufferedReader(_StoredFile(file), _READ_AHEAD_BYTES)

    def file_hash(self, uri: str) -> str:
        """Compute the SHA-256 of the file at ``uri``, reading it in chunks."""
        with self.open(None, uri) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    def _s3_options(self, bucket: str) -> dict[str, str | None]:
        def get_setting(name: str) -> str | None:
            default = self.settings.get(f"fs.s3a.{name}")
            return self.settings.get(f"fs.s3a.bucket.{bucket}.{name}", default) or None

        return {option: get_setting(name) for option, name in _S3_OPTIONS.items()}
