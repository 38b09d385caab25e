"""Read CSV files, each with its own header, as one JSON object per row.

Spark's CSV source requires one schema for all files and cannot read a binary column. Instead, one
task splits each file into blocks of rows, which are repartitioned and converted to records with
Spark expressions. Rows end at LF or CRLF; a bare CR is treated as part of the cell value.
"""

import csv
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    regexp_replace,
    to_json,
    transform,
    when,
)

from wicketlake.functions.payload import DECIMAL_PATTERN
from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.operators.expand import expand
from wicketlake.sources.file_access import Storage

register_pickle_by_value(__name__)

_ROWS_PER_BLOCK = 1000
_LONGEST_CELL = 2**31 - 1
_NUMERAL = re.compile(DECIMAL_PATTERN)
# csv.reader ends a row at a bare CR, so mask it with a lone surrogate, which cannot occur in UTF-8.
_LONE_RETURN, _HIDDEN_RETURN = re.compile(r"\r(?!\n)"), "\ud800"
_NEEDS_ESCAPING = r'["\\\x00-\x1f]'
_BLOCK = (
    "problem string, header array<string>, is_numeric array<boolean>, first_row bigint, "
    "rows array<array<string>>"
)

# Regex replacements that normalize numeric strings to a canonical, valid JSON form.
_NUMBER_SPELLING = (
    (r"^\+|(?<=^|[+-])0+(?=[0-9])", ""),
    (r"(?<![0-9])\.", "0."),
    (r"\.0*$|(\.[0-9]*[1-9])0+$", "$1"),
    (r"^-0$", "0"),
)


class _CsvProfile(NamedTuple):
    header: list[str]
    is_numeric: list[bool]
    row_count: int


def rows(files: DataFrame) -> DataFrame:
    """Parse each CSV data row into ``record_id``, ``raw_payload``, ``header`` and ``cells``.

    A file with no data rows produces one row with a null ``record_id``, with ``problem`` set
    if the file is unreadable. Other input columns are preserved.
    """
    extract_fn = partial(_extract_records, Storage.of(files.sparkSession))
    blocks = expand(files, ["content", "uri"], extract_fn, _BLOCK, batch_rows=50)

    def encode_field(cell: Column, index: Column) -> Column:
        value = when(col("is_numeric")[index], _json_number(cell)).otherwise(
            _json_string(cell)
        )
        return when(cell != "", concat(col("keys")[index], lit(":"), value))

    payload = concat(
        lit("{"), array_join(transform("cells", encode_field), ","), lit("}")
    )
    return (
        blocks.hint("rebalance", "file_id", "first_row")
        .withColumn("keys", transform("header", _json_string))
        .select("*", posexplode_outer("rows").alias("offset", "cells"))
        .withColumn("record_id", (col("first_row") + col("offset")).cast("string"))
        .withColumn("raw_payload", payload)
        .drop("keys", "is_numeric", "first_row", "offset", "rows")
    )


def decode(files: DataFrame) -> DataFrame:
    """Decode CSV rows into records, excluding empty cells from the payload and ``field_count``."""
    field_count = array_size(array_remove("cells", ""))
    return rows(files).withColumn("field_count", field_count).drop("header", "cells")


def record_count(storage: Storage, content: Column, uri: Column) -> Column:
    """Count the data rows, returning null if the file is unreadable."""

    def count_rows(content: bytes | None, uri: str | None) -> int | None:
        try:
            return _profile_csv(_read_rows(storage, content, uri)).row_count
        except ValueError:
            return None

    def count_batch(contents: pa.Array, uris: pa.Array) -> pa.Array:
        return pa.array(
            map(count_rows, contents.to_pylist(), uris.to_pylist()), pa.int64()
        )

    return arrow_udf(count_batch, "bigint")(content, uri)


def _json_string(text: Column) -> Column:
    escaped = btrim(to_json(array(text)), lit("[]"))
    quote = lit('"')
    return when(text.rlike(_NEEDS_ESCAPING), escaped).otherwise(
        concat(quote, text, quote)
    )


def _json_number(text: Column) -> Column:
    normalized = text
    for pattern, replacement in _NUMBER_SPELLING:
        normalized = regexp_replace(normalized, pattern, replacement)
    return coalesce(text.try_cast("bigint").cast("string"), normalized)


def _read_rows(
    storage: Storage, content: bytes | None, uri: str | None
) -> Iterator[list[str]]:
    """Yield each row's cells, skipping empty lines. Raise ``ValueError`` for malformed input."""
    reached_eof = has_bare_cr = False

    def read_lines() -> Iterator[str]:
        nonlocal reached_eof, has_bare_cr
        with io.TextIOWrapper(
            storage.open(content, uri), "utf-8-sig", newline="\n"
        ) as text:
            for line in text:
                line, replacement_count = _LONE_RETURN.subn(_HIDDEN_RETURN, line)
                has_bare_cr |= replacement_count > 0
                yield line
        reached_eof = True

    csv.field_size_limit(_LONGEST_CELL)
    try:
        for cells in filter(None, csv.reader(read_lines())):
            # The reader only hits EOF before yielding a row if a quoted cell is unterminated.
            if reached_eof:
                raise ValueError("ends inside quotes")
            if has_bare_cr:
                cells = [cell.replace(_HIDDEN_RETURN, "\r") for cell in cells]
            yield cells
    except UnicodeDecodeError as error:
        raise ValueError("not UTF-8") from error


def _profile_csv(csv_rows: Iterator[list[str]]) -> _CsvProfile:
    """Validate the entire file, count its data rows and infer which columns are numeric."""
    header = next(csv_rows, None)
    if header is None:
        raise ValueError("no header")
    if len(set(header)) < len(header):
        raise ValueError("a header name is repeated")
    is_numeric, row_count = [True] * len(header), 0
    for block in batched(csv_rows, _ROWS_PER_BLOCK):
        if max(map(len, block)) > len(header):
            raise ValueError("a row is longer than the header")
        row_count += len(block)
        for index, was_numeric in enumerate(is_numeric):
            values = (
                {cells[index] for cells in block if index < len(cells)}
                if was_numeric
                else ()
            )
            is_numeric[index] = was_numeric and all(
                map(_NUMERAL.fullmatch, filter(None, values))
            )
    return _CsvProfile(header, is_numeric, row_count)


def _extract_records(
    storage: Storage, content: bytes | None, uri: str | None
) -> Iterator[dict]:
    """Yield blocks of rows, reading the file twice because type inference needs a full scan."""
    read_rows = partial(_read_rows, storage, content, uri)
    try:
        header, is_numeric, row_count = _profile_csv(read_rows())
    except ValueError as error:
        yield {"problem": str(error)}
        return
    blocks = (
        batched(islice(read_rows(), 1, None), _ROWS_PER_BLOCK) if row_count else [()]
    )
    for block_index, block in enumerate(blocks):
        first_row = block_index * _ROWS_PER_BLOCK
        yield {
            "header": header,
            "is_numeric": is_numeric,
            "first_row": first_row,
            "rows": block,
        }
