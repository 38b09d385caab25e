"""Tests for each validation finding type, using deliberately malformed synthetic files."""

import zipfile

from tests.builders import archive, landed_file, write_tables
from tests.comparing import assert_same_rows
from tests.plain_files import landed_files
from wicketlake.ingest.queries import validation_findings

VALID_MATCH = {"innings": []}
UNCOMPRESSED_ARCHIVE = archive(
    ("a.json", VALID_MATCH), ("b.json", "["), compression=zipfile.ZIP_STORED
)
MIXED_VALIDITY_ARCHIVE = archive(
    ("a.json", b"\xff"), ("x/b.json", "{"), ("c.json", [1]), ("d.json", VALID_MATCH)
)
CASES = [
    ("teams.csv", None, [("missing", None)]),
    ("teams.txt", b"", [("empty", None)]),
    ("teams.txt", "id", [("unknown_format", None)]),
    ("matches.zip", UNCOMPRESSED_ARCHIVE[:30], [("broken_archive", None)]),
    (
        "matches.zip",
        UNCOMPRESSED_ARCHIVE.replace(b"innings", b"outings"),
        [("broken_archive", None)],
    ),
    ("matches.zip", archive(("notes.txt", "x")), [("no_json_members", None)]),
    (
        "matches.zip",
        MIXED_VALIDITY_ARCHIVE,
        [
            ("not_utf8", "a.json"),
            ("invalid_json", "x/b.json"),
            ("not_an_object", "c.json"),
        ],
    ),
    (
        "matches.zip",
        archive(("a.json", "["), ("a.json", VALID_MATCH)),
        [("duplicate_record", "a.json")],
    ),
    ("teams.json", b"]\xff", [("not_utf8", None)]),
    ("teams.json", "[1,", [("invalid_json", None)]),
    (
        "teams.json",
        {"data": [1, {}, None]},
        [("not_an_object", "0"), ("not_an_object", "2")],
    ),
    ("teams.json", "[]", [("no_data", None), ("missing_column", "id")]),
    ("teams.csv", "id\n1,2\n", [("invalid_csv", None)]),
    ("teams.csv", "id\n", [("no_data", None)]),
    (
        "teams.csv",
        "id\n7\n8\n7\n7\n",
        [("duplicate_record", "2"), ("duplicate_record", "3")],
    ),
    ("teams.csv", "id\n7\n", []),
]


def test_findings_report_problem_type_and_subject(spark, tmp_path):
    files = [
        landed_file(file_id, name, content)
        for file_id, (name, content, _) in enumerate(CASES)
    ]

    findings_df = validation_findings(spark, write_tables(tmp_path, landed_files=files))

    expected = [
        (n, n, name, *finding)
        for n, (name, _, findings) in enumerate(CASES)
        for finding in findings
    ]
    assert_same_rows(findings_df, expected)


def test_files_with_findings_match_files_with_errors(spark, awkward_dir):
    flagged_file_ids = {
        row.file_id for row in validation_findings(spark, awkward_dir).collect()
    }

    assert flagged_file_ids == {
        file.file_id for file in landed_files(awkward_dir) if file.errors
    }
