"""Check that the match archive deduplicates payloads and can restore every loaded row."""

from hashlib import sha256

import pytest

from tests.builders import day, make_dataframe, raw, write_tables
from tests.comparing import assert_same_rows
from wicketlake.ingest.history import MatchArchive
from wicketlake.ingest.queries import compact_match_copies


def test_archive_restores_all_rows_and_rejects_lossy_replacement(spark, tmp_path):
    old = '{"meta":{"revision":1}}'
    new = '{"meta":{"revision":2}}'
    no_revision = '{"meta": {}}'
    rows = [raw("m", old, 0), raw("m", old, 0), raw("m", new, 1), raw("m", old, 2)]
    rows += [
        raw("m", no_revision, 3),
        raw("n", "{é", 0),
        raw("n", "[", 1),
        raw("n", "{é", 2),
    ]
    data_dir = write_tables(tmp_path / "tables", raw_matches=rows)
    archive_dir = str(tmp_path / "archive")

    def make_version_row(
        match_id, payload, n_copies, n_files, first_day, last_day, is_current
    ):
        identity = (
            match_id,
            sha256(payload.encode()).hexdigest(),
            len(payload.encode()),
        )
        return (*identity, n_copies, n_files, day(first_day), day(last_day), is_current)

    assert_same_rows(
        compact_match_copies(spark, data_dir, archive_dir),
        [
            make_version_row("m", old, 3, 2, 0, 2, False),
            make_version_row("m", new, 1, 1, 1, 1, True),
            make_version_row("m", no_revision, 1, 1, 3, 3, False),
            make_version_row("n", "{é", 2, 2, 0, 2, True),
            make_version_row("n", "[", 1, 1, 1, 1, False),
        ],
    )
    conflicting_payloads_df = make_dataframe(
        spark, "raw_matches", [raw("m", old), raw("m", new)]
    )
    with pytest.raises(ValueError, match="does not restore"):
        MatchArchive(spark, archive_dir).replace(conflicting_payloads_df)
    assert_same_rows(
        MatchArchive(spark, archive_dir).restored(),
        make_dataframe(spark, "raw_matches", rows),
    )
