"""Pure-Python, per-file reference implementation of the ingest rules, to verify the Spark jobs."""

import csv
import hashlib
import io
import json
import re
import zipfile
import zlib
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Any

from tests.builders import read_table_rows

REQUIRED_COLUMNS = {
    "matches": {"innings"},
    "deliveries": {"match_id", "innings", "over", "ball"},
    "players": {"id"},
    "teams": {"id"},
}


def landed_files(data_dir: str) -> list["PlainFile"]:
    return [PlainFile(**row) for row in read_table_rows(data_dir, "landed_files")]


def expected_load_statuses(data_dir: str) -> dict[int, str]:
    files = landed_files(data_dir)
    seen_hashes = {
        entry["file_hash"] for entry in read_table_rows(data_dir, "ingestion_metadata")
    }
    blocked_fetch_ids = {file.fetch_id for file in files if not file.is_good}
    statuses = {}
    for file in sorted(
        files, key=lambda file: (file.fetch_id, file.file_name, file.file_id)
    ):
        if file.fetch_id in blocked_fetch_ids:
            statuses[file.file_id] = "BLOCKED"
        else:
            statuses[file.file_id] = (
                "SKIPPED" if file.file_hash in seen_hashes else "LOADED"
            )
            seen_hashes.add(file.file_hash)
    return statuses


def parse_json(text: str) -> Any:
    return json.loads(text, parse_constant=int)


@dataclass
class PlainFile:
    file_id: int
    fetch_id: int
    file_name: str
    source_url: str | None
    fetched_at: datetime
    content: bytes | None

    @property
    def extension(self) -> str:
        return (
            self.file_name.lower().rpartition(".")[2] if "." in self.file_name else ""
        )

    @property
    def dataset(self) -> str | None:
        stem = self.file_name.lower().rsplit(".", 1)[0]
        return next(
            (name for name in REQUIRED_COLUMNS if f"{stem}_".startswith(f"{name}_")),
            None,
        )

    @property
    def file_hash(self) -> str | None:
        return (
            None if self.content is None else hashlib.sha256(self.content).hexdigest()
        )

    @property
    def is_good(self) -> bool:
        return self.dataset is not None and not self.errors

    @cached_property
    def records(self) -> list[tuple[str, str]] | None:
        """The (record ID, JSON payload) pairs, or None if the file is unreadable."""
        try:
            if self.extension == "zip":
                zip_file = zipfile.ZipFile(io.BytesIO(self.content))
                members = [
                    (name, zip_file.read(name).decode())
                    for name in self._member_names()
                ]
                for _, text in members:
                    parse_json(text)
                return members
            values = {"json": self._json_values, "csv": self._csv_values}[
                self.extension
            ]()
        except (ValueError, KeyError, csv.Error, zipfile.BadZipFile, zlib.error):
            return None
        return [(str(index), json.dumps(value)) for index, value in enumerate(values)]

    @property
    def record_count(self) -> int | None:
        if self.extension == "zip":
            is_valid_zip = zipfile.is_zipfile(io.BytesIO(self.content))
            return len(self._member_names()) if is_valid_zip else None
        if self.records is None:
            return None
        document = parse_json(self._text()) if self.extension == "json" else []
        if isinstance(document, dict):
            envelope_values = map(
                document.get, "data records matches deliveries players teams".split()
            )
            return next(
                (len(value) for value in envelope_values if isinstance(value, list)), 1
            )
        return len(self.records) if isinstance(document, list) else None

    @cached_property
    def table(self) -> tuple[set[str], list[dict]] | None:
        """The column names and each record's non-null fields, or None if the file is unreadable."""
        if self.records is None or (self.extension == "zip" and not self.records):
            return None
        rows = [parse_json(text) for _, text in self.records]
        if self.extension == "json" and isinstance(parse_json(self._text()), dict):
            payload = rows[0].get("data", rows[0])
            rows = payload if isinstance(payload, list) else [payload]
        if not all(isinstance(row, dict) for row in rows):
            return None
        if self.extension == "json":
            rows = [_flatten_record(row) for row in rows]
        columns = (
            set(self._csv_lines()[0]) if self.extension == "csv" else set().union(*rows)
        )
        return columns, [
            {k: v for k, v in row.items() if v is not None} for row in rows
        ]

    @cached_property
    def errors(self) -> str:
        if not self.content:
            return "file does not exist" if self.content is None else "file is empty"
        if self.table is None:
            return "unable to read data"
        columns, rows = self.table
        missing_columns = sorted(REQUIRED_COLUMNS.get(self.dataset, set()) - columns)
        dedup_keys = self._member_names() if self.extension == "zip" else rows
        findings = {
            "data is empty": not rows or not columns,
            f"missing required columns: {', '.join(missing_columns)}": missing_columns,
            "completely duplicate records found": any(
                dedup_keys.count(key) > 1 for key in dedup_keys
            ),
        }
        return "; ".join(message for message, failed in findings.items() if failed)

    def _text(self) -> str:
        return (self.content or b"").decode()

    def _member_names(self) -> list[str]:
        names = zipfile.ZipFile(io.BytesIO(self.content)).namelist()
        return [name for name in names if name[-5:].lower() == ".json"]

    def _json_values(self) -> list:
        document = parse_json(self._text())
        return document if isinstance(document, list) else [document]

    def _csv_lines(self) -> list[list[str]]:
        text = io.StringIO(self._text().removeprefix("\ufeff"), newline="")
        return [line for line in csv.reader(text, strict=True) if line]

    def _csv_values(self) -> list[dict]:
        header, *lines = self._csv_lines()
        if len(set(header)) != len(header) or any(
            len(line) > len(header) for line in lines
        ):
            raise ValueError("not a table")
        rows = [
            {name: value for name, value in zip(header, line) if value}
            for line in lines
        ]
        for name in header:
            non_null_rows = [row for row in rows if name in row]
            if all(
                re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", row[name], re.ASCII)
                for row in non_null_rows
            ):
                for row in non_null_rows:
                    row[name] = float(row[name]) if "." in row[name] else int(row[name])
        return rows


def _flatten_record(record: dict) -> dict:
    while nested_fields := [
        name for name, value in record.items() if isinstance(value, dict)
    ]:
        for name in nested_fields:
            record |= {
                f"{name}.{key}": value for key, value in record.pop(name).items()
            }
    return record
