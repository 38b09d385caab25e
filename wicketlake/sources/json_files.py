"""Decode plain JSON files. An array is a list of records; any other value is a single record.

A task streams each file once, in chunks, and extracts each record's raw text, so arrays can be any
length and numbers and escapes are preserved. The records are then rebalanced across partitions.
"""

import io
import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wicketlake.functions.json_values import read_value, skip_whitespace
from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.operators.expand import expand
from wicketlake.sources.file_access import Storage

register_pickle_by_value(__name__)

# Keys under which an export may nest its array of records, in priority order.
WRAPPER_KEYS = ("data", "records", "matches", "deliveries", "players", "teams")

_PIECE_CHARACTERS = 1 << 20
# A value or error this close to the end of the buffer may change once the next chunk is read.
_MARGIN = 16


def decode(files: DataFrame, unwrap: str | None = None) -> DataFrame:
    """Return one row per record, with its index as ``record_id`` and the file's other columns.

    An unreadable file ends with a row that has only ``problem`` set, and an empty array yields one
    row of nulls. If a top-level object has the key ``unwrap``, that key's value is decoded instead.
    """
    extract_fn = partial(_extract_records, Storage.of(files.sparkSession), unwrap)
    schema = "record_id string, raw_payload string, field_count int, problem string"
    return expand(files, ["content", "uri"], extract_fn, schema).hint(
        "rebalance", "file_id", "record_id"
    )


def record_count(storage: Storage, content: Column, uri: Column) -> Column:
    """Return the length of a top-level or wrapped array, 1 for any other object, otherwise null."""

    def count_records_per_file(contents: pa.Array, uris: pa.Array) -> pa.Array:
        counts = map(
            partial(_count_records, storage), contents.to_pylist(), uris.to_pylist()
        )
        return pa.array(counts, pa.int64())

    return arrow_udf(count_records_per_file, "bigint")(content, uri)


class _JsonReader:
    """Streaming parser for a document's outer levels. Raises ``ValueError`` on invalid JSON."""

    def __init__(self, stream: BinaryIO):
        self._reader = io.TextIOWrapper(stream, "utf-8", newline="")
        self._text, self._at = "", 0

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at EOF."""
        self._at = skip_whitespace(self._text, self._at)
        while self._at == len(self._text) and self._read_on():
            self._at = skip_whitespace(self._text, self._at)
        return self._text[self._at : self._at + 1]

    def value(self) -> tuple[Any, str]:
        """Parse the next value and return it with its raw text."""
        self.peek()
        while True:
            try:
                value, end = read_value(self._text, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = (
                    error.pos > len(self._text) - _MARGIN or "Unterminated" in error.msg
                )
                if maybe_truncated and self._read_on():
                    continue
                raise
            if end <= len(self._text) - _MARGIN or not self._read_on():
                start, self._at = self._at, end
                return value, self._text[start:end]

    def records(self) -> Iterator[tuple[Any, str]]:
        """Yield the elements of the next value if it is an array, otherwise the value itself."""
        for _ in self._entries("[", "]") if self.peek() == "[" else [None]:
            yield self.value()

    def keys(self) -> Iterator[str]:
        """Yield the keys of the next object. The caller must consume each key's value."""
        for _ in self._entries("{", "}"):
            if self.peek() != '"':
                raise ValueError("Expecting a key")
            key, _ = self.value()
            self._skip(":")
            yield key

    def _entries(self, open_token: str, close_token: str) -> Iterator[None]:
        self._skip(open_token)
        if self.peek() != close_token:
            yield
            while self.peek() == ",":
                self._skip(",")
                yield
        self._skip(close_token)

    def _skip(self, token: str) -> None:
        if self.peek() != token:
            raise ValueError(f"Expecting {token}")
        self._at += 1

    def _read_on(self) -> bool:
        chunk = self._reader.read(
            max(_PIECE_CHARACTERS, 3 * (len(self._text) - self._at))
        )
        if chunk:
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)


@contextmanager
def _open_document(
    storage: Storage, content: bytes | None, uri: str | None
) -> Iterator[_JsonReader]:
    with storage.open(content, uri) as stream:
        reader = _JsonReader(stream)
        yield reader
        if reader.peek():
            raise ValueError("Extra data")


def _extract_records(
    storage: Storage, unwrap: str | None, content: bytes | None, uri: str | None
) -> Iterator[dict]:
    try:
        index = None
        for index, (value, text) in enumerate(
            _iter_records(storage, unwrap, content, uri)
        ):
            field_count = len(value) if isinstance(value, dict) else None
            yield {
                "record_id": str(index),
                "raw_payload": text,
                "field_count": field_count,
            }
        if index is None:
            yield {}
    except UnicodeDecodeError:
        yield {"problem": "not UTF-8"}
    except ValueError:
        yield {"problem": "not valid UTF-8 JSON"}


def _iter_records(
    storage: Storage, unwrap: str | None, content: bytes | None, uri: str | None
) -> Iterator[tuple[Any, str]]:
    with _open_document(storage, content, uri) as reader:
        if unwrap is None or reader.peek() != "{":
            yield from reader.records()
            return
        is_wrapper = False
        for key in reader.keys():
            is_wrapper |= key == unwrap
            yield from (record for record in reader.records() if key == unwrap)
    if not is_wrapper:
        yield from _iter_records(storage, None, content, uri)


def _count_records(
    storage: Storage, content: bytes | None, uri: str | None
) -> int | None:
    def count_array_elements(reader: _JsonReader) -> int | None:
        is_array = reader.peek() == "["
        length = sum(1 for _ in reader.records())
        return length if is_array else None

    try:
        with _open_document(storage, content, uri) as reader:
            if reader.peek() != "{":
                return count_array_elements(reader)
            lengths = {key: count_array_elements(reader) for key in reader.keys()}
    except ValueError:
        return None
    return next((n for n in map(lengths.get, WRAPPER_KEYS) if n is not None), 1)
