"""Compare the ingest jobs with a pure-Python reference reader over the same files."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.plain_files import landed_files, expected_load_statuses
from wicketlake.ingest import queries
from wicketlake.streaming.queries import stream_file_load


@pytest.fixture(scope="module")
def files(awkward_dir):
    return landed_files(awkward_dir)


def _normalize_json(json_text: str) -> str:
    return json.dumps(json.loads(json_text, parse_int=float), sort_keys=True)


def test_archive_reader_returns_json_members_unchanged(spark, awkward_dir, files):
    expected = [
        (file.file_id, name, file.file_hash, text)
        for file in files
        if file.extension == "zip"
        for name, text in file.records or []
    ]
    assert_same_rows(queries.read_archive_records(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("extension", "read"),
    [("json", queries.read_json_records), ("csv", queries.read_csv_records)],
)
def test_json_and_csv_readers_return_numbered_records(
    spark, awkward_dir, files, extension, read
):
    expected = [
        (
            file.file_id,
            position,
            _normalize_json(text),
            len(json.loads(text)) if text[0] == "{" else None,
        )
        for file in files
        if file.extension == extension
        for position, text in file.records or []
    ]
    actual = [
        (row.file_id, row.record_id, _normalize_json(row.raw_payload), row.field_count)
        for row in read(spark, awkward_dir).collect()
    ]
    assert_same_rows(actual, expected)


def test_unreadable_files_are_reported_with_a_reason(spark, awkward_dir, files):
    reported = queries.unreadable_files(spark, awkward_dir).collect()
    reasons = {row.file_name: row.problem for row in reported}

    assert sorted(row.file_id for row in reported) == sorted(
        file.file_id
        for file in files
        if file.extension in ("zip", "json", "csv") and file.records is None
    )
    assert reasons["matches_cut.zip"] == "not a whole ZIP archive"
    assert reasons["matches_flipped.zip"] == "1.json is damaged or not UTF-8"
    assert reasons["matches_tail.zip"] == "2.json is not valid JSON"
    assert reasons["teams_open.csv"] == "ends inside quotes"


def test_profiles_columns_of_each_readable_file(spark, awkward_dir, files):
    expected = [
        (file.file_id, column, len(rows), sum(column in row for row in rows))
        for file in files
        for columns, rows in filter(None, [file.table])
        for column in columns
    ]
    assert_same_rows(queries.raw_file_columns(spark, awkward_dir), expected)


def test_publish_reports_metadata_for_every_file(spark, awkward_dir, files):
    expected = [
        (file.file_id, file.fetch_id, file.file_name, file.source_url, file.fetched_at)
        + (
            file.dataset,
            file.file_hash,
            file.record_count,
            file.record_count is not None,
        )
        for file in files
    ]
    assert_same_rows(queries.publish_raw_zone(spark, awkward_dir), expected)


def test_validation_reports_file_errors_and_fetch_status(spark, awkward_dir, files):
    failed_fetches = {file.fetch_id for file in files if file.errors}
    expected = [
        (
            file.file_id,
            file.fetch_id,
            file.file_name,
            file.errors,
            file.fetch_id not in failed_fetches,
        )
        for file in files
    ]
    assert_same_rows(queries.validate_raw_files(spark, awkward_dir), expected)


def test_load_deduplicates_by_content_and_excludes_blocked_fetches(
    spark, awkward_dir, files
):
    statuses = expected_load_statuses(awkward_dir)
    expected = [
        (file.file_id, file.fetch_id, file.file_name, file.dataset, file.file_hash)
        + (
            statuses[file.file_id],
            len(file.records) if statuses[file.file_id] == "LOADED" else 0,
        )
        for file in files
    ]
    assert set(statuses.values()) == {"LOADED", "SKIPPED", "BLOCKED"}
    assert_same_rows(queries.load_raw_files(spark, awkward_dir), expected)


def test_restarted_load_matches_uninterrupted_load(spark, awkward_dir, files):
    statuses = expected_load_statuses(awkward_dir)
    ledger = pq.read_table(f"{awkward_dir}/ingestion_metadata.parquet")[
        "dataset_name"
    ].to_pylist()
    expected = []
    for dataset in ("matches", "deliveries", "players", "teams"):
        before = pq.read_table(f"{awkward_dir}/raw_{dataset}.parquet").num_rows
        new_files = [
            f for f in files if f.dataset == dataset and statuses[f.file_id] == "LOADED"
        ]
        after = before + sum(len(file.records) for file in new_files)
        expected.append(
            (dataset, before, before, after, ledger.count(dataset) + len(new_files))
        )
    assert_same_rows(queries.load_restart(spark, awkward_dir), expected)


def test_stream_loads_new_valid_content_once_regardless_of_fetch(
    spark, awkward_dir, files
):
    known_hashes = pq.read_table(f"{awkward_dir}/ingestion_metadata.parquet")[
        "file_hash"
    ].to_pylist()
    candidates = {
        (
            file.file_hash,
            file.dataset,
            file.file_name,
            len(file.records),
            len(file.records),
        )
        for file in files
        if file.is_good and file.file_hash not in known_hashes
    }
    loaded = stream_file_load(spark, awkward_dir).collect()

    assert sorted(row.file_hash for row in loaded) == sorted(
        {row[0] for row in candidates}
    )
    assert {tuple(row) for row in loaded} <= candidates


def test_path_profile_counts_every_value(spark, awkward_dir):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(value, path):
        yield path, type_names.get(type(value), "number")
        if isinstance(value, list):
            for element in value:
                yield from walk(element, f"{path}[]")
        if isinstance(value, dict):
            has_dynamic_keys = path in ("$.info.players", "$.info.registry.people")
            for key, child in value.items():
                yield from walk(child, f"{path}.{'*' if has_dynamic_keys else key}")

    occurrences = Counter()
    document_counts = Counter()
    for payload in pq.read_table(f"{awkward_dir}/raw_matches.parquet")[
        "raw_payload"
    ].to_pylist():
        try:
            typed_paths = list(walk(json.loads(payload), "$"))
        except ValueError:
            typed_paths = [("$", "invalid")]
        occurrences.update(typed_paths)
        document_counts.update(set(typed_paths))

    expected = [
        (*key, count, document_counts[key]) for key, count in occurrences.items()
    ]
    assert_same_rows(queries.payload_path_profile(spark, awkward_dir), expected)
