"""Tests that streaming results equal batch results regardless of order, batching and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    append_parquet_file,
    landed_file,
    match,
    raw,
    read_table_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql
from wicketlake.ingest.load import RawStore
from wicketlake.sources.tables import RAW_TABLES
from wicketlake.storage.keyed_tables import KeyedTables
from wicketlake.storage.table_group import TableGroup
from wicketlake.streaming import loads, queries, sql


@pytest.fixture
def stopped(monkeypatch):
    """Return a stream runner that injects a failure just before or after the table commit."""

    def run_with_failure(job, *job_args, after_commit: bool) -> None:
        original_commit = TableGroup.commit

        def failing_commit(group, tables):
            if after_commit:
                original_commit(group, tables)
            raise OSError("made to stop")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableGroup, "commit", failing_commit)
            job(*job_args)

    return run_with_failure


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.stream_current_matches, sql.STREAM_CURRENT_MATCHES),
        (queries.stream_team_standings, sql.STREAM_TEAM_STANDINGS),
        (queries.stream_innings_scores, sql.STREAM_INNINGS_SCORES),
        (queries.stream_load_monitor, sql.STREAM_LOAD_MONITOR),
    ],
    ids=["results", "standings", "scores", "monitor"],
)
def test_out_of_order_stream_with_restarts_equals_batch_result(
    spark, awkward_dir, tmp_path, stopped, job, statement
):
    def read_shuffled_rows(table: str) -> list[dict]:
        rows = read_table_rows(awkward_dir, table)
        return random.Random(3).sample(rows, len(rows))

    def append_batch(batch_index: int) -> None:
        for table in RAW_TABLES.values():
            append_parquet_file(
                data_dir, table, read_shuffled_rows(table)[batch_index::3]
            )

    data_dir = write_tables(
        tmp_path / "tables", team_renames=read_shuffled_rows("team_renames")
    )
    job_args = (spark, data_dir, str(tmp_path / "stream"))

    append_batch(0)
    stopped(job, *job_args, after_commit=False)
    job(*job_args)
    append_batch(1)
    stopped(job, *job_args, after_commit=True)
    append_batch(2)

    assert_same_rows(job(*job_args), run_reference_sql(awkward_dir, statement))


def test_correction_retracts_previous_revision_from_standings(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", raw_matches=[raw("m", match())])
    job_args = (spark, data_dir, str(tmp_path / "stream"))
    assert_same_rows(
        queries.stream_team_standings(*job_args),
        [("2022", "Owls", 1, 1), ("2022", "Foxes", 1, 0)],
    )

    corrected = match(revision=2, teams=["Owls", "Hares"], outcome={"winner": "Hares"})
    append_parquet_file(data_dir, "raw_matches", [raw("m", corrected, loaded=-400)])

    assert_same_rows(
        queries.stream_team_standings(*job_args),
        [("2022", "Owls", 1, 0), ("2022", "Hares", 1, 1)],
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_files_are_loaded_or_quarantined_exactly_once(
    spark, tmp_path, stopped, after_commit
):
    valid_csv = "id\n1\n2\n"
    first_batch = [
        landed_file(1, "teams.csv", valid_csv),
        landed_file(2, "teams_cut.json", "[", fetch_id=1),
    ]
    data_dir = write_tables(tmp_path / "tables", landed_files=first_batch)
    raw_dir = str(tmp_path / "raw")
    RawStore(spark, raw_dir)

    stopped(
        queries.stream_file_load, spark, data_dir, raw_dir, after_commit=after_commit
    )
    append_parquet_file(
        data_dir,
        "landed_files",
        [
            landed_file(3, "teams_2.csv", valid_csv),
            landed_file(4, "notes.csv", valid_csv),
        ],
    )
    loaded_df = queries.stream_file_load(spark, data_dir, raw_dir)

    assert_same_rows(loaded_df.drop("file_hash"), [("teams", "teams.csv", 2, 2)])
    assert_same_rows(
        loads.read_quarantined_files(RawStore(spark, raw_dir)).select(
            "file_id", "content", "reason"
        ),
        [
            (2, b"[", "unable to read data"),
            (4, valid_csv.encode(), loads.UNKNOWN_DATASET),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.stream_file_load,
        queries.stream_team_standings,
        queries.stream_innings_scores,
    ],
)
def test_micro_batch_avoids_lookups_and_leaves_no_scratch_files(
    spark, tmp_path, monkeypatch, job
):
    tables = {
        "landed_files": [landed_file(1, "teams.csv", "id\n1\n")],
        "raw_matches": [raw("m", match())],
        "raw_deliveries": [
            raw("0", {"match_id": "m", "innings": 0, "over": 0, "ball": 0})
        ],
    }
    monkeypatch.delattr(KeyedTables, "lookup")
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())

    result_df = job(
        spark, write_tables(tmp_path / "tables", **tables), str(tmp_path / "stream")
    )

    assert not result_df.isEmpty() and set(scratch_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    "job", [queries.stream_team_standings, queries.stream_innings_scores]
)
def test_streams_over_empty_tables_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
