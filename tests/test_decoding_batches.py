"""Check that decoder input and output batches stay small regardless of a task's file count."""

import pytest

from tests.builders import landed_file, write_tables
from wicketlake.ingest import queries
from wicketlake.operators.expand import _payload_size, expand
from wicketlake.sources import csv_files

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def refuse_large_batches(monkeypatch):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield batch

    def expand_with_size_check(df, *args, **kwargs):
        return expand(
            df.coalesce(1).mapInArrow(check_batch_sizes, df.schema), *args, **kwargs
        )

    monkeypatch.setattr(csv_files, "expand", expand_with_size_check)


def write_large_files(data_dir, header):
    """Write a landed_files table with 60 synthetic team CSV files of 100 KB each."""
    files = [
        landed_file(n, "teams.csv", f"{header}\n{n},{'x' * 100_000}\n")
        for n in range(60)
    ]
    return write_tables(data_dir, landed_files=files)


def test_load_decodes_in_small_batches_and_preserves_session_config(spark, tmp_path):
    original_batch_bytes = spark.conf.get(BATCH_BYTES_CONF)

    counts_df = queries.load_restart(spark, write_large_files(tmp_path, "id,name"))

    assert counts_df.filter("dataset = 'teams'").first().rows_after == 60
    assert spark.conf.get(BATCH_BYTES_CONF) == original_batch_bytes


def test_payload_size_includes_nested_values():
    assert _payload_size(["ab", b"c", 7, None, (["de", "f"], ["g"])]) == 7


def test_validation_findings_are_computed_in_small_batches(spark, tmp_path):
    findings_df = queries.validation_findings(
        spark, write_large_files(tmp_path, "number,name")
    )

    assert [row.problem for row in findings_df.collect()] == ["missing_column"] * 60
